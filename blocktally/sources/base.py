"""Common source interface for reading input tables by name with schema validation."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from blocktally.functions.times import TimeWindow
from blocktally.operators import counting
from blocktally.sources.inline import alias_table
from blocktally.sources.schemas import get_column_types

REPORT_COLUMNS = ("builder_pubkey", "inserted_at")


class MissingColumns(ValueError):
    """Raised when an input table is missing required columns."""


class Source(ABC):
    """Base class for input sources. Missing tables or columns raise instead of yielding nulls."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._alias_pairs: Mapping[str, str] | None = None

    @abstractmethod
    def _scan(self, table: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read the raw table, which may have extra columns or types other than `column_types`."""

    def with_aliases(self, aliases: Mapping[str, str]) -> Self:
        """Return a copy that uses a description-to-organisation mapping as its `aliases` table."""
        source = copy(self)
        source._alias_pairs = aliases
        return source

    def table(self, table: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table cast to its declared types. Only the requested `columns` must exist."""
        column_types = get_column_types(table, columns)
        if table == "aliases" and self._alias_pairs is not None:
            return alias_table(self.spark, self._alias_pairs).select(*column_types)
        return cast_to_schema(self._scan(table, column_types), table, column_types)

    def tables(self, *tables: str) -> list[DataFrame]:
        """Read multiple input tables in the given order."""
        return [self.table(table) for table in tables]

    def uninspected(self, table: str) -> DataFrame:
        """Read any table without schema validation, for jobs that do not depend on its columns."""
        return self._scan(table, {})

    def deliveries_in(
        self, window: TimeWindow, columns: Sequence[str] = REPORT_COLUMNS
    ) -> DataFrame:
        """Read the deliveries in `window`, pruning `insert_date` partitions if present."""
        column_types = get_column_types("deliveries", [*columns, "inserted_at"])
        raw_df = self._scan("deliveries", column_types)
        if "insert_date" in raw_df.columns:
            raw_df = raw_df.filter(window.touches("insert_date"))
        deliveries = cast_to_schema(raw_df, "deliveries", column_types)
        return deliveries.filter(window.holds("inserted_at")).select(*columns)

    def builder_counts(self, window: TimeWindow) -> DataFrame:
        """Return (builder_pubkey, blocks, n_rows) for `window`, with aggregate pushdown if supported."""
        return counting.count_by_builder(self.deliveries_in(window))

    def row_count(self, table: str) -> DataFrame:
        """Return a single row with the table's row `count`, regardless of its schema."""
        return counting.row_count(self.uninspected(table))


class Catalog(Source):
    """A source backed by Spark catalog tables or views. `names` overrides default table names."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        super().__init__(spark)
        self.names = names or {}

    def _scan(self, table: str, column_types: Mapping[str, str]) -> DataFrame:
        return self.spark.table(self.names.get(table, table))


def require_columns(
    df: DataFrame, table: str, columns: Iterable[str]
) -> dict[str, str]:
    """Validate that `df` has all `columns` and return its types by lowercase column name."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in columns if name not in actual_types]:
        raise MissingColumns(f"Table {table} lacks {', '.join(missing)}")
    return actual_types


def cast_to_schema(
    df: DataFrame, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Select and cast to `column_types`, treating timestamps without a time zone as UTC."""
    actual_types = require_columns(df, table, column_types)

    def build_cast_expr(name: str) -> str:
        if actual_types[name] == column_types[name]:
            return name
        if actual_types[name] == "timestamp_ntz" and not _is_utc_session(
            df.sparkSession
        ):
            return f"CAST(concat(string({name}), 'Z') AS timestamp) AS {name}"
        return f"CAST({name} AS {column_types[name]}) AS {name}"

    return df.selectExpr(*map(build_cast_expr, column_types))


def _is_utc_session(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC")

"""User-defined Spark SQL reports."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import TimeWindow
from blocktally.operators.text_table import render_table
from blocktally.plans.reports.messages import format_messages
from blocktally.sources import Source
from blocktally.sources.schemas import SCHEMAS
from blocktally.workspace import materialise

PAGE_ROWS = 1000

# Matches a trailing semicolon and any whitespace or line comments after it.
_TERMINATOR = re.compile(r";(\s|--[^\n'\"]*)*+\Z")


@dataclass(frozen=True)
class SqlReport:
    """A report defined by an outbox name, a title and a SQL query over the input tables.

    The query can use `:window_start` and `:window_end`. The `deliveries` scan is limited to that
    window unless `whole_history` is set. Other tables are never filtered.
    """

    name: str
    title: str
    statement: str
    whole_history: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]+", self.name):
            raise ValueError(
                f"A report's name has letters, digits, _ and - only: {self.name!r}"
            )

    def messages(self, source: Source, window: TimeWindow) -> DataFrame:
        """Render the full query result, in order, as (report, window_rows, page, message)."""
        table_names = [
            name for name in SCHEMAS if re.search(rf"\b{name}\b", self.statement, re.I)
        ]
        tables = {name: self._table(source, name, window) for name in table_names}
        result = run_statement(source.spark, self.statement, tables, window.end)
        pages, n_pages = render_pages(result)
        pages = pages.withColumn("window_rows", F.lit(None).cast("bigint"))
        return format_messages(pages, self.name, self.title, n_pages)

    def _table(self, source: Source, name: str, window: TimeWindow) -> DataFrame:
        if name == "deliveries" and not self.whole_history:
            return source.deliveries_in(window, list(SCHEMAS[name]))
        return source.table(name)


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    as_of: datetime | None = None,
) -> DataFrame:
    """Run a query over `tables`, with the day up to `as_of` as `:window_start` and `:window_end`.

    The tables are bound as CTEs scoped to this statement, so the session's views are unaffected
    and any non-query statement is a syntax error.
    """
    window = TimeWindow.ending(as_of)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = _TERMINATOR.sub("", statement).replace("{", "{{").replace("}", "}}")
    query_params = {"window_start": window.start, "window_end": window.end}
    return spark.sql(
        f"{'WITH' if tables else ''} {ctes} (\n{query}\n)", query_params, **tables
    )


def render_pages(
    result: DataFrame, page_size: int = PAGE_ROWS
) -> tuple[DataFrame, int]:
    """Paginate a result of any size, returning (page, table_text) and the page count (at least 1).

    Row indices are computed from per-partition counts, so numbering does not shuffle the rows.
    """
    column_names = [f"column_{i}" for i in range(len(result.columns))]
    cast_exprs = (f"string({name}) AS {name}" for name in column_names)
    df = result.toDF(*column_names).selectExpr(
        *cast_exprs, "monotonically_increasing_id() AS id"
    )
    # The lower 33 bits of `id` are the row index within the partition; the rest are its partition ID.
    df = materialise(df)
    partition_id = F.shiftright("id", 33)
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(n, 0) for n in range(max(row_counts, default=0) + 1)
        ),
    ]
    df = df.withColumn("place", F.lit(offsets)[partition_id] + F.col("id") % 2**33)
    if not row_counts:
        return (
            render_table(df, column_names, headers=result.columns).withColumn(
                "page", F.lit(1)
            ),
            1,
        )
    paged = df.withColumn("page", F.expr(f"int(place div {page_size} + 1)"))
    page_offset = (F.col("page").cast("long") - 1) * page_size
    return render_table(paged, column_names, ["page"], result.columns, page_offset), -(
        -offsets[-1] // page_size
    )

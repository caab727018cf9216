"""Data quality checks for the source tables."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.masks import bitmap_bucket, bitmap_agg
from blocktally.functions.times import MINUTE, TimeGrid, elapsed, to_micros
from blocktally.sources import Source
from blocktally.workspace import materialise, small_tasks

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def count_check(source: Source, table: str) -> DataFrame:
    """Verify that a table is readable with two sequential counts, returning (task, row_count).

    'get_count' runs eagerly, so an unreadable table fails fast. 'get_one' is the same count with
    its result limited to one row. It is planned after the first succeeds and evaluated lazily.
    """
    (first_count,) = source.row_count(table).first()
    stack_expr = (
        f"stack(2, 'get_count', {first_count}L, 'get_one', count) AS (task, row_count)"
    )
    return source.row_count(table).limit(1).selectExpr(stack_expr)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts and max string length per column.

    Each table is scanned once, and all columns share one shuffle. Integers and timestamps are
    packed into 64-bit bitmaps, which reduces shuffle size for IDs and other dense columns. Each
    task holds its distinct values in memory, so the aggregation runs eagerly under `small_tasks`.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    column_offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    cells = reduce(
        DataFrame.union, map(_unpivot_cells, tables.values(), column_offsets)
    )
    value_counts = cells.groupBy("position", "text", bitmap_bucket("number")).agg(
        F.count("*").alias("n"), bitmap_agg("number").alias("mask")
    )
    column_stats = value_counts.groupBy("position").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(n) FILTER (WHERE text IS NULL AND mask IS NULL) AS n_null"),
        F.expr("sum(n) FILTER (WHERE text = '') AS n_empty"),
        F.expr("count(text) + coalesce(sum(bit_count(mask)), 0) AS n_distinct"),
        F.expr("max(length(text)) AS max_length"),
    )
    with small_tasks(cells):
        column_stats = materialise(column_stats)
    # Left join from the column metadata to retain the columns of empty tables.
    column_metadata = cells.sparkSession.tvf.posexplode(
        F.lit([list(column) for column in columns])
    )
    return (
        column_metadata.toDF("position", "entry")
        .join(column_stats, "position", "left")
        .selectExpr(
            "entry[0] AS table_name",
            "entry[1] AS column_name",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(n_null, 0) AS n_null",
            "if(entry[2] = 'string', coalesce(n_empty, 0), 0) AS n_empty",
            "coalesce(n_distinct, 0) AS n_distinct",
            "if(entry[2] = 'string', max_length, NULL) AS max_length",
        )
    )


def _unpivot_cells(rows: DataFrame, first_position: int) -> DataFrame:
    """Unpivot to one row per cell, with its column `position` and a `text` or integer `number`."""
    cell_exprs = [
        f"{position}, {_text_or_number(col_name, dtype)}"
        for position, (col_name, dtype) in enumerate(rows.dtypes, first_position)
    ]
    return rows.selectExpr(
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (position, text, number)"
    )


def _text_or_number(col_name: str, dtype: str) -> str:
    if dtype == "timestamp":
        return f"string(NULL), unix_micros(`{col_name}`)"
    if dtype in _INTEGER_TYPES:
        return f"string(NULL), bigint(`{col_name}`)"
    return f"string(`{col_name}`), bigint(NULL)"


def delivery_gaps(
    deliveries: DataFrame, longer_than: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return (gap_start, gap_end, gap_seconds) for each delivery gap exceeding `longer_than`.

    Such a gap cannot fit within a time bucket of width `longer_than`, so only each bucket's min
    and max timestamps are sorted. The sort scales with the time range rather than the row count.
    """
    bucket_bounds = (
        deliveries.filter("inserted_at IS NOT NULL")
        .groupBy(TimeGrid(longer_than).floor("inserted_at"))
        .agg(F.min("inserted_at").alias("first"), F.max("inserted_at").alias("last"))
    )
    gaps = bucket_bounds.select(
        F.lag("last").over(Window.orderBy("first")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    return gaps.filter(
        elapsed("gap_start", "gap_end") > to_micros(longer_than)
    ).withColumn("gap_seconds", elapsed("gap_start", "gap_end", timedelta(seconds=1)))

"""Plain-text tables for chat messages, rendered by Spark expressions.

+---+-------+--------+
|   |  org  | blocks |
+---+-------+--------+
| 0 | alpha |  142   |
+---+-------+--------+
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBERED_ROWS = (
    "transform(ranked, (entry, i) -> concat(array(string(first + i)), entry.cells))"
)
_WIDTHS = "transform(grid[0], (header, i) -> array_max(transform(grid, line -> length(line[i]))))"
_RULE = "concat('+', array_join(transform(widths, width -> repeat('-', width + 2)), '+'), '+')"
_CENTRED = "(cell, width) -> rpad(concat(space(int((width - length(cell)) div 2)), cell), width)"
_LINE = f"concat('| ', array_join(zip_with(line, widths, {_CENTRED}), ' | '), ' |')"
_LINES = f"transform(grid, line -> {_LINE})"
_TABLE = r"concat_ws('\n', rule, lines[0], rule, slice(lines, 2, size(lines)), rule)"


def render_table(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    headers: Sequence[str] | None = None,
    start_index: Column | int = 0,
) -> DataFrame:
    """Render `columns` as one text table per group, ordered by `place`. Returns (*by, table_text).

    Rows are numbered from `start_index`. Cells are centred, with any extra space on the right.
    Nulls render as empty cells, and text is never trimmed or escaped. Each group becomes a single
    string, so limit its size first, e.g. with `top_k`. Without `by`, exactly one table is
    returned, even for empty input.
    """
    cells = F.array(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )
    header = F.array(*map(F.lit, ["", *(headers or columns)]))
    sorted_rows = F.sort_array(F.collect_list(F.struct("place", cells.alias("cells"))))
    return (
        df.groupBy(*by)
        .agg(sorted_rows.alias("ranked"))
        .withColumn("first", F.lit(start_index))
        .select(*by, F.concat(F.array(header), F.expr(_NUMBERED_ROWS)).alias("grid"))
        .selectExpr(*by, "grid", f"{_WIDTHS} AS widths")
        .selectExpr(*by, f"{_RULE} AS rule", f"{_LINES} AS lines")
        .selectExpr(*by, f"{_TABLE} AS table_text")
    )

"""Calculate and format percentage shares. A zero total yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for shares of 100.0% or more, since the column fits only two integer digits.
OVERFLOW_TEXT = "##.#%"


def percent(part_col: str, total_col: str) -> Column:
    """Return 100 * part / total as a double."""
    return F.expr(
        f"try_divide(100 * CAST({part_col} AS double), CAST({total_col} AS double))"
    )


def format_share(part_col: str, total_col: str) -> Column:
    """Format a count's share of the total as a percentage like '6.3%', rounded half up.

    Uses integer arithmetic in tenths of a percent because doubles can round ties incorrectly:
    23 of 80 is 28.75% and must display as '28.8%'.
    """
    tenths = f"((2000L * {part_col} + {total_col}) div nullif(2L * {total_col}, 0))"
    formatted = f"concat({tenths} div 10, '.', {tenths} % 10, '%')"
    return F.expr(f"if({tenths} >= 1000, '{OVERFLOW_TEXT}', {formatted})")

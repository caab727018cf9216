"""Integer sets encoded as 64-bit bitmaps, for exact distinct counts with a small shuffle.

Group by `bitmap_bucket`, aggregate with `bitmap_agg`, and sum the bitmaps' `bit_count`. Dense ids
shuffle up to 64 times fewer rows than a plain distinct count, and sparse ids never shuffle more.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_bucket(col_name: str) -> Column:
    """Return the bitmap bucket index of an integer."""
    return F.shiftright(col_name, 6)


def bitmap_agg(col_name: str) -> Column:
    """Aggregate a `bitmap_bucket` group into a bitmap with one bit set per distinct value."""
    return F.expr(f"bit_or(shiftleft(1L, int({col_name} & 63)))")

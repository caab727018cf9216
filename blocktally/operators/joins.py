"""Skew joins and time range joins, for cases that a plain equi-join handles poorly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import HOURS

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 10_000
MAX_SALTS = 8192
MAX_BROADCAST_INTERVAL_HOURS = 500_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a plan's inputs without running a job.

    An input of unknown size, such as a database table, is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a plan's total input size is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it `is_broadcastable`; otherwise return it as is.

    Spark estimates the size of a join result as the product of its input sizes, so without the
    hint it would shuffle both sides before discovering that such a table is small.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return (key, n_salts): the most frequent keys and the number of salt buckets for each.

    The result has at most `MAX_HOT_KEYS` rows, so it can always be broadcast. A key excluded by
    this limit accounts for at most 1 / `MAX_HOT_KEYS` of the rows.
    """
    return find_hot_keys_from_counts(df.groupBy(key).count(), key)


def find_hot_keys_from_counts(counts: DataFrame, key: str) -> DataFrame:
    """Find hot keys as in `find_hot_keys`, using a precomputed row `count` per key."""
    return (
        counts.filter(f"{key} IS NOT NULL AND count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key, f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS n_salts"
        )
    )


def lookup(
    df: DataFrame, table: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Left-join `df`, whose join key may be skewed, with a lookup `table` of any size.

    A small `table` is broadcast. If neither side is small, hot keys are salted and only their
    `table` rows are replicated per salt. Pass `hot_keys` if they can be computed more cheaply than
    by scanning `df` twice; they affect performance only.
    """
    if is_broadcastable(table):
        return df.join(F.broadcast(table), key, "left")
    if is_broadcastable(df):
        return df.join(table, key, "left")
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    salted = _add_salt(df, hot_keys, key)
    replicated = _replicate_per_salt(table, hot_keys, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt", "n_salts")


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join like `lookup`, but handle key skew on the right side."""
    if is_broadcastable(right):
        return left.join(F.broadcast(right), key, "left")
    hot_keys = find_hot_keys(right, key)
    salted = _add_salt(right, hot_keys, key).withColumn("matched", F.lit(True))
    joined = _replicate_per_salt(left, hot_keys, key).join(
        salted, [key, "salt"], "left"
    )
    # A hot key always has matches, so an empty salt bucket must not emit an unmatched row.
    return joined.filter("matched OR n_salts IS NULL").drop(
        "salt", "n_salts", "matched"
    )


def _add_salt(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Salt hot and null keys with a full-row hash, which is deterministic across task retries."""
    n_salts = F.expr(f"if({key} IS NULL, {MAX_SALTS}, coalesce(n_salts, 1))")
    salt = F.pmod(F.xxhash64(*df.columns), n_salts).alias("salt")
    return df.join(F.broadcast(hot_keys), key, "left").select(*df.columns, salt)


def _replicate_per_salt(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), key, "left")
    return joined.selectExpr(
        "*", "explode(sequence(0L, coalesce(n_salts, 1) - 1)) AS salt"
    )


def join_intervals(
    df: DataFrame, time: str, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each row to the intervals that contain its `time`, with both bounds inclusive.

    Intervals are exploded into hourly buckets, turning the range join into an equi-join. The
    buckets are counted, then broadcast if there are few enough and shuffled by hour otherwise.
    """
    covered_hours = F.sequence(HOURS.floor(start), HOURS.floor(end))
    hourly_buckets = intervals.withColumn("hour", F.explode(covered_hours))
    if hourly_buckets.count() <= MAX_BROADCAST_INTERVAL_HOURS:
        hourly_buckets = F.broadcast(hourly_buckets)
    return (
        df.withColumn("hour", HOURS.floor(time))
        .join(hourly_buckets, "hour")
        .filter(f"{time} BETWEEN {start} AND {end}")
        .drop("hour")
    )

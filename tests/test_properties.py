"""Test report invariants that must hold for any set of deliveries."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blocktally.functions.shares import format_share
from blocktally.functions.times import DAY, MICROSECOND, timestamp_literal
from blocktally.plans.reports.leaderboards import builder_leaderboard, daily_leaderboard
from blocktally.plans.reports.shares import daily_org_share, org_share
from blocktally.sources import alias_table
from tests.comparison import assert_rows, collect_rows
from tests.tables import END, NOON, delivery, make_df

KEYS = ["a", "A", "b", "", "unregistered", None]
TIMES = [END - DAY - MICROSECOND, END - DAY, NOON, END, END + MICROSECOND, None]
ONE_ROW_PER_KEY = [("a", "alpha-1"), ("A", "alpha"), ("b", None), ("", "")]

bursts = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(TIMES), st.integers(1, 12))
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(bursts=bursts)
def test_reports_preserve_totals_and_match_daily_series(spark, bursts):
    rows = [
        delivery(key, time)
        for key, time, n in [("a", NOON, 11), *bursts]
        for _ in range(n)
    ]
    keys_in_window = [
        key for _, key, time, *_ in rows if time and END - DAY <= time <= END
    ]
    deliveries = make_df(spark, "deliveries", rows)
    builders = make_df(spark, "builders", ONE_ROW_PER_KEY)
    aliases = alias_table(spark, {"alpha-1": "alpha"})

    leaderboard = collect_rows(builder_leaderboard(deliveries, builders, END))
    shares = collect_rows(org_share(deliveries, builders, aliases, END))
    assert sum(row[1] for row in leaderboard) == len(keys_in_window)
    assert sum(row[1] for row in shares) == sum(
        key is not None for key in keys_in_window
    )

    shuffled_df = deliveries.repartition(3)
    day_filter = F.col("report_end") == timestamp_literal(END)
    for series_df, expected in [
        (daily_leaderboard(shuffled_df, builders), leaderboard),
        (daily_org_share(shuffled_df, builders, aliases), shares),
    ]:
        assert_rows(series_df.filter(day_filter).drop("report_end", "place"), expected)


def test_format_share_matches_decimal_arithmetic(spark):
    totals_df = spark.range(401).union(spark.range(1999, 2002))
    fractions_df = totals_df.selectExpr(
        "explode(sequence(0, id + 1)) AS part", "id AS total"
    )
    for part, total, text in collect_rows(
        fractions_df.select("*", format_share("part", "total"))
    ):
        if total == 0:
            assert text is None
        else:
            share = (Decimal(100 * part) / total).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            assert text == (f"{share}%" if share < 100 else "##.#%")

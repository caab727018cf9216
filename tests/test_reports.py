"""Test the daily leaderboard and organisation share reports on small, hand-calculated cases."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from blocktally.functions.times import DAY, HOUR, MICROSECOND
from blocktally.plans.reports.counts import daily_counts, window_counts
from blocktally.plans.reports.leaderboards import builder_leaderboard
from blocktally.plans.reports.messages import leaderboard_messages, org_share_messages
from blocktally.plans.reports.shares import compute_balanced_org_share, org_share
from blocktally.sources import alias_table
from tests.comparison import assert_rows, collect_rows
from tests.tables import END, make_deliveries, delivery, make_df

ALIASES = {"alpha-1": "alpha", "alpha-2": "alpha", "alpha": "never applied to an alias"}
TIED_KEYS = [f"k{n:02}" for n in range(1, 23)]


def others(blocks):
    return ("others", blocks, "others")


# Deliveries, registry, expected leaderboard and expected share report.
CASES = {
    "no deliveries": ([], [("a", "A")], [others(None)], []),
    "both ends of the window count": (
        [delivery("a", END - DAY - offset) for offset in (timedelta(0), MICROSECOND)]
        + [delivery("b", time) for time in (END, END + MICROSECOND, None)],
        [("a", "A"), ("b", "B")],
        [others(None)],
        [("A", 1, "50.0%"), ("B", 1, "50.0%")],
    ),
    "ten blocks do not qualify": (
        make_deliveries({"a": 11, "b": 10}),
        [("a", "A"), ("b", "B")],
        [("a", 11, "A"), others(10)],
        [("A", 11, "52.4%"), ("B", 10, "47.6%")],
    ),
    "exact halves go up": (
        make_deliveries({"a": 57, "b": 23}),
        [("a", "A"), ("b", "B")],
        [("a", 57, "A"), ("b", 23, "B"), others(0)],
        [("A", 57, "71.3%"), ("B", 23, "28.8%")],
    ),
    "null keys count in the total only": (
        make_deliveries({"a": 12, None: 12}),
        [("a", "A"), (None, "nobody")],
        [("a", 12, "A"), others(12)],
        [("A", 12, "50.0%"), (None, 0, "0.0%")],
    ),
    "unregistered keys share one organisation": (
        make_deliveries({"a": 12, "x": 11, "y": 2}),
        [("a", "A")],
        [("a", 12, "A"), ("x", 11, None), others(2)],
        [(None, 13, "52.0%"), ("A", 12, "48.0%")],
    ),
    "a repeated registry row takes two places": (
        make_deliveries({"a": 12, "b": 3}),
        [("a", "A"), ("a", "A"), ("b", "B")],
        [("a", 12, "A"), ("a", 12, "A"), others(-9)],
        [("A", 12, "80.0%"), ("B", 3, "20.0%")],
    ),
    "two descriptions count twice": (
        make_deliveries({"a": 11, "b": 29}),
        [("a", "alpha-2"), ("a", "alpha-1"), ("b", "B")],
        [("b", 29, "B"), ("a", 11, "alpha-1"), ("a", 11, "alpha-2"), others(-11)],
        [("B", 29, "72.5%"), ("alpha", 22, "55.0%")],
    ),
    "a whole share overflows its column": (
        make_deliveries({"a": 11}),
        [("a", "A")],
        [("a", 11, "A"), others(0)],
        [("A", 11, "##.#%")],
    ),
    "keys stand in for missing descriptions": (
        make_deliveries({"0x0123456789abcdef": 4, "abc": 3, "c": 2, "d": 1}),
        [("0x0123456789abcdef", ""), ("abc", None), ("c", " "), ("d", "ALPHA-1")],
        [others(None)],
        [
            ("0x012345..abcdef", 4, "40.0%"),
            ("abc..abc", 3, "30.0%"),
            (" ", 2, "20.0%"),
            ("ALPHA-1", 1, "10.0%"),
        ],
    ),
    "ties go by name": (
        make_deliveries(dict.fromkeys(reversed(TIED_KEYS), 11)),
        [(key, key.upper()) for key in TIED_KEYS],
        [*((key, 11, key.upper()) for key in TIED_KEYS[:20]), others(22)],
        [(key.upper(), 11, "4.5%") for key in TIED_KEYS[:10]],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_reports_return_expected_rows_in_rank_order(spark, case):
    rows, registry, leaderboard, shares = CASES[case]
    deliveries = make_df(spark, "deliveries", rows)
    builders = make_df(spark, "builders", registry)
    assert collect_rows(builder_leaderboard(deliveries, builders, END)) == leaderboard
    assert (
        collect_rows(org_share(deliveries, builders, alias_table(spark, ALIASES), END))
        == shares
    )


def test_window_ends_now_by_default(spark):
    now = datetime.now(UTC)
    hours_ago = {"old": 25, "recent": 1, "future": -1}
    rows = [delivery(key, now - hours * HOUR) for key, hours in hours_ago.items()]
    assert_rows(window_counts(make_df(spark, "deliveries", rows)), [("recent", 1, 1)])


def test_leaderboard_lookback_threshold_and_size_are_configurable(spark):
    rows = make_deliveries({"a": 3, "b": 2, "c": 2}, END - HOUR) + make_deliveries(
        {"d": 9}
    )
    end_in_tokyo = datetime(2024, 1, 21, 17, tzinfo=timezone(9 * HOUR))
    tables = make_df(spark, "deliveries", rows), make_df(spark, "builders", [])
    result_df = builder_leaderboard(
        *tables, end_in_tokyo, lookback=HOUR, threshold=1, k=2
    )
    assert collect_rows(result_df) == [("a", 3, None), ("b", 2, None), others(2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int32_overflow_fails_share_table_but_not_message(spark, monkeypatch, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    counts_df = session.sql(
        f"SELECT 'a' AS builder_pubkey, {2**31} AS blocks, {2**31} AS n_rows"
    )
    monkeypatch.setattr(
        "blocktally.plans.reports.shares.window_counts", lambda *args: counts_df
    )
    registry = make_df(session, "builders", []), alias_table(session, {})
    with pytest.raises(Exception, match="blocks exceeds 32 bits"):
        org_share(make_df(session, "deliveries", []), *registry).collect()
    assert f"| {2**31} |" in org_share_messages(counts_df, *registry).first().message


def test_balanced_shares_allocate_rounding_remainder_to_top_ranks(spark):
    rows = make_deliveries({"a": 1, "b": 1, None: 1})
    counts_df = window_counts(make_df(spark, "deliveries", rows), END)
    builders = make_df(spark, "builders", [("a", "A"), ("a", "Z"), ("b", "B")])
    assert_rows(
        compute_balanced_org_share(counts_df, builders, alias_table(spark, {})),
        [(1, "A", 1, 334), (2, "B", 1, 333), (3, None, 1, 333)],
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {19: 1, 21: 2, 22: 1}),
        ({"first_day": date(2024, 1, 22)}, {22: 1}),
        ({"last_day": date(2024, 1, 21)}, {19: 1, 21: 2}),
        ({"latest_only": True}, {22: 1}),
        ({"latest_only": True, "last_day": date(2024, 1, 21)}, {21: 2}),
        ({"latest_only": True, "last_day": date(2024, 1, 20)}, {19: 1}),
        ({"latest_only": True, "first_day": date(2024, 1, 23)}, {}),
    ],
)
def test_daily_counts_apply_date_filters(spark, options, expected):
    rows = [delivery("a", time) for time in (END - 50 * HOUR, END - HOUR, END, None)]
    assert_rows(
        daily_counts(make_df(spark, "deliveries", rows), **options),
        [(END.replace(day=day), "a", n, n) for day, n in expected.items()],
    )


def test_message_layout(spark):
    counts_df = window_counts(
        make_df(spark, "deliveries", make_deliveries({"ab": 120, "abc": 11})), END
    )
    messages_df = leaderboard_messages(
        counts_df, make_df(spark, "builders", [("ab", " 😀|x")])
    )
    assert messages_df.first().message.split("\n") == [
        "Builders submitting to the relay, past 24 hours",
        "```+---+----------------+--------+-------------+",
        "|   | builder_pubkey | blocks | description |",
        "+---+----------------+--------+-------------+",
        "| 0 |       ab       |  120   |     😀|x     |",
        "| 1 |      abc       |   11   |             |",
        "| 2 |     others     |   0    |   others    |",
        "+---+----------------+--------+-------------+```",
    ]


def test_empty_report_message_includes_header(spark):
    counts_df = window_counts(make_df(spark, "deliveries", []), END)
    messages_df = org_share_messages(
        counts_df, make_df(spark, "builders", []), alias_table(spark, {})
    )
    assert messages_df.first().message.split("\n") == [
        "Builder orgs submitting to the relay, past 24h",
        "```+--+-----+--------+-------+",
        "|  | org | blocks | share |",
        "+--+-----+--------+-------+",
        "+--+-----+--------+-------+```",
    ]

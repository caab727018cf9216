"""Test skew-resistant operators against brute force, with limits low enough to cover every path."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from blocktally.functions.times import DAY, EPOCH, HOUR, HOURS, MICROSECOND, MINUTE
from blocktally.operators.counting import (
    count_distinct_ids,
    count_window_spans,
    sliding_sums,
)
from blocktally.operators.graph import connected_components, resolve_chains
from blocktally.operators.joins import (
    fan_out_join,
    find_hot_keys,
    is_broadcastable,
    join_intervals,
    lookup,
)
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.operators.sequences import find_consecutive_runs, with_next_time
from blocktally.plans.registry import orgs
from blocktally.plans.trends.peaks import find_peak_windows
from tests.comparison import assert_rows, collect_rows
from tests.tables import END, delivery, make_df

SKEWED_ROWS = [("hot", n // 2) for n in range(40)]
SKEWED_ROWS += [("cold", 1), ("unmatched", 2), (None, 3), (None, 4)]
LABELS = [("hot", "h1"), ("hot", "h2"), ("cold", "c"), ("unused", "u"), (None, "null")]


def generate_boundary_times(rng, midpoint, step, n):
    """Return `n` timestamps within a microsecond of a step, up to ten steps from `midpoint`."""
    return [
        midpoint + rng.randint(-10, 10) * step + rng.randint(-1, 1) * MICROSECOND
        for _ in range(n)
    ]


def left_join(left, right):
    return [
        (key, left_value, right_value)
        for key, left_value in left
        for right_value in [v for k, v in right if key is not None and k == key]
        or [None]
    ]


def test_salted_joins_match_plain_left_join(large_spark):
    skewed_df = make_df(large_spark, "key string, n int", SKEWED_ROWS)
    labels_df = make_df(large_spark, "key string, label string", LABELS)
    assert_rows(find_hot_keys(skewed_df, "key"), [("hot", 14)])
    assert_rows(lookup(skewed_df, labels_df, "key"), left_join(SKEWED_ROWS, LABELS))
    assert_rows(
        fan_out_join(labels_df, skewed_df, "key"), left_join(LABELS, SKEWED_ROWS)
    )


def test_salted_joins_distribute_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS n"
    )
    labels_df = session.range(9000).selectExpr("id AS key", "string(id) AS label")
    for joined_df in (
        lookup(skewed_df, labels_df, "key"),
        fan_out_join(labels_df, skewed_df, "key"),
    ):
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count(F.concat("label", "n"))
        )
        assert max(n_rows for _, n_rows in collect_rows(counts_df)) < 1.2 * 9000 / 8


def test_registry_is_deduplicated_before_shuffled_alias_join(large_spark, monkeypatch):
    def lookup_spy(df, *args):
        input_counts.append(df.count())
        return lookup(df, *args)

    input_counts = []
    monkeypatch.setattr(orgs, "lookup", lookup_spy)
    registry = [("0xa", "alpha-1")] * 30 + [("0xb", "beta")]
    builders = make_df(
        large_spark, "builder_pubkey string, description string", registry
    )
    aliases = make_df(
        large_spark, "description string, alias_org string", [("alpha-1", "alpha")]
    )
    assert_rows(
        orgs.get_org_memberships(builders, aliases), [("0xa", "alpha"), ("0xb", "beta")]
    )
    assert_rows(
        orgs.get_primary_orgs(builders, aliases),
        [("0xa", "alpha", 1), ("0xb", "beta", 1)],
    )
    assert input_counts == [2, 2]


def test_is_broadcastable_respects_broadcast_threshold(spark, large_spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(1000).union(spark.range(10**9)).distinct())
    assert not is_broadcastable(large_spark.range(1000))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_interval_join_with_and_without_broadcast(
    large_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "blocktally.operators.joins.MAX_BROADCAST_INTERVAL_HOURS", broadcast_limit
    )
    times = generate_boundary_times(Random(5), END, HOUR / 2, n=40)
    intervals = [tuple(sorted(pair)) for pair in zip(times[:8], times[8:])]
    events_df = make_df(
        large_spark, "time timestamp", [(time,) for time in [*times, None]]
    )
    intervals_df = make_df(large_spark, "opens timestamp, closes timestamp", intervals)
    assert_rows(
        join_intervals(events_df, "time", intervals_df, "opens", "closes"),
        [
            (time, start, end)
            for time in times
            for start, end in intervals
            if start <= time <= end
        ],
    )


@pytest.mark.parametrize("k", [3, 50])
def test_top_k_ranks_are_consecutive_across_partitions(spark, k):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ranked_df = top_k(session.range(0, 20, numPartitions=7), ranking_order("id"), k)
    assert collect_rows(ranked_df) == [
        (20 - rank, rank) for rank in range(1, min(k, 20) + 1)
    ]


def test_sliding_sums_handle_pre_epoch_timestamps(spark):
    rng = Random(1)
    times = generate_boundary_times(rng, EPOCH, HOUR, n=60)
    rows = [delivery(rng.choice(["a", "b", None]), time) for time in times]
    expected = Counter(
        (key, end_hour)
        for _, key, time, *_ in rows
        for end_hour in range(-12, 16)
        if (end_hour - 3) * HOUR <= time - EPOCH <= end_hour * HOUR
    )
    spans_df = count_window_spans(make_df(spark, "deliveries", rows), HOURS, 3 * HOUR)
    assert_rows(
        sliding_sums(spans_df, "builder_pubkey", above=2),
        [(*window, n) for window, n in expected.items() if n > 2],
    )


def test_count_distinct_ids_at_bitmask_and_int64_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 63, 63, 64, 2**63 - 1, None]
    df = make_df(spark, "day int, id bigint", [(1, n) for n in ids] + [(2, None)])
    assert_rows(count_distinct_ids(df, ["day"], "id"), [(1, 8), (2, 0)])


def test_with_next_time_skips_empty_slices(spark):
    rng = Random(2)
    events = {(rng.choice("ab"), END + rng.randrange(200) * MINUTE) for _ in range(50)}
    expected = [
        (key, time, min((t for k, t in events if k == key and t > time), default=None))
        for key, time in events
    ]
    df = make_df(spark, "key string, time timestamp", list(events))
    assert_rows(with_next_time(df, "key", "time"), expected)


def test_consecutive_runs_are_merged_across_slices(spark):
    rng = Random(3)
    key_by_number = {
        n: rng.choice("aaaaaab") for n in range(-90, 90) if rng.random() < 0.95
    }
    key_by_number |= dict.fromkeys(
        [*range(-20, 20), 2**63 - 2, 2**63 - 1, -(2**63)], "a"
    )
    runs = []
    for number, key in sorted(key_by_number.items()):
        if key_by_number.get(number - 1) == key:
            runs[-1] = (key, runs[-1][1], number)
        else:
            runs.append((key, number, number))
    df = make_df(spark, "n bigint, key string", list(key_by_number.items()))
    assert_rows(
        find_consecutive_runs(df, "key", "n", min_length=3, slice_bits=(2, 4)),
        [(key, first, last) for key, first, last in runs if last - first >= 2],
    )


@pytest.mark.parametrize("rows_per_slice", [1, 14, 1000])
def test_peak_windows_are_independent_of_slice_size(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr("blocktally.operators.joins.ROWS_PER_SALT", rows_per_slice)
    rng = Random(4)
    block_counts = {"a": 80, "b": 25, "c": 1}
    times_by_key = {
        key: generate_boundary_times(rng, END, 4 * HOUR, n)
        for key, n in block_counts.items()
    }
    expected = []
    for key, times in times_by_key.items():
        counts = {
            end: sum(end - DAY <= time <= end for time in times)
            for end in sorted(times)
        }
        peak_end = max(counts, key=counts.get)
        qualified_at = next((end for end, n in counts.items() if n > 10), None)
        expected.append((key, len(times), counts[peak_end], peak_end, qualified_at))
    rows = [
        delivery(key, time) for key, times in times_by_key.items() for time in times
    ]
    assert_rows(find_peak_windows(make_df(spark, "deliveries", rows)), expected)


def test_chains_resolve_to_terminal_name_or_smallest_name_in_cycle(spark):
    edges = {f"chain{n}": f"chain{n + 1}" for n in range(33)}
    edges |= {f"a{n:02}": f"a{n + 1:02}" for n in range(20)} | {
        "a20": "loop3",
        "self": "self",
    }
    edges |= {f"loop{n}": f"loop{(n + 1) % 9}" for n in range(9)}
    expected = []
    for start in edges:
        path = [start]
        while path[-1] in edges and path[-1] not in path[:-1]:
            path.append(edges[path[-1]])
        hops = None if path[-1] in edges else len(path) - 1
        expected.append((start, min(path[path.index(path[-1]) :]), hops))
    edges_df = make_df(spark, "name string, target string", list(edges.items()))
    assert_rows(resolve_chains(edges_df), expected)


def test_connected_components_of_chain_star_and_pair(large_spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(60)]
    edges += [(f"star{n}", "star") for n in range(30)]
    edges += [
        ("pair1", "pair2"),
        ("pair2", "pair1"),
        ("alone", "alone"),
        ("alone", None),
    ]
    edges_df = make_df(large_spark, "node string, neighbour string", edges)
    members = {}
    for node, component in collect_rows(connected_components(edges_df)):
        members.setdefault(component, []).append(node.rstrip("0123456789"))
    assert sorted(members.values()) == [["chain"] * 61, ["pair"] * 2, ["star"] * 31]

"""Test that estimates match exact results within their documented error bounds."""

from collections import Counter
from datetime import date
from itertools import product

import pytest

from blocktally.plans.estimates import queries, sampling, sketches
from blocktally.sources import Folder
from blocktally.specs import statement
from tests.comparison import assert_same_table, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query_name, data_dir):
    return run_sql(statement("blocktally.plans.estimates", query_name), data_dir)


def many_keys(spark):
    """Generate 200,000 skewed deliveries over three days: 'hot' 33%, 'warm' 1%, 'cool' < 0.8%."""
    key_expr = """CASE WHEN id % 100 = 1 THEN 'warm' WHEN id % 3 = 0 THEN 'hot'
                  WHEN id % 85 = 2 THEN 'cool' ELSE string(id) END"""
    time_expr = "timestamp_seconds(1704096001 + id)"
    return spark.range(200_000).selectExpr(
        f"{key_expr} AS builder_pubkey", f"{time_expr} AS inserted_at"
    )


def test_active_builder_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected = exact("exact_active_builders", data_dir)
    assert_same_table(queries.approx_active_builders(spark, data_dir), expected)


def test_sketches_have_bounded_size_and_ignore_duplicates(spark):
    deliveries = many_keys(spark)
    daily_sketches = sketches.summarise_days(deliveries)
    sketches_with_duplicates = sketches.summarise_days(
        deliveries.union(deliveries).repartition(5)
    )
    date_range = date(2024, 1, 2), date(2024, 1, 4)
    estimate = (
        sketches.estimate_distinct_builders(daily_sketches, *date_range)
        .first()
        .builders
    )
    n_keys = deliveries.select("builder_pubkey").distinct().count()
    assert estimate == pytest.approx(n_keys, rel=0.03)
    assert (
        estimate
        == sketches.estimate_distinct_builders(sketches_with_duplicates, *date_range)
        .first()
        .builders
    )
    assert max(len(row.builders) for row in daily_sketches.collect()) < 2**17 + 100


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    block_counts = dict(collect_rows(exact("exact_builder_blocks", data_dir)))
    total = sum(block_counts.values())
    reported = collect_rows(queries.approx_heavy_builders(spark, data_dir))
    assert {key for key, n in block_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in reported
    }
    for key, estimate, reported_total in reported:
        assert block_counts[key] >= 0.008 * total
        assert abs(estimate - block_counts[key]) <= 0.002 * total
        assert reported_total == total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    estimates = {
        key: n
        for key, n, _ in collect_rows(sketches.find_heavy_hitters(many_keys(spark)))
    }
    assert estimates == pytest.approx({"hot": 66_000, "warm": 2_000}, abs=400)


def test_lag_quantiles(spark, data_dir):
    lags = dict(collect_rows(exact("sorted_lags", data_dir)))
    result = sorted(collect_rows(queries.approx_lag_quantiles(spark, data_dir)))
    assert [row[:2] for row in result] == list(
        product(sorted(lags), (500, 900, 990, 999))
    )
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for day, per_mille, n_rows, estimate in result:
        ranks = [rank for rank, lag in enumerate(lags[day], 1) if lag == estimate]
        assert n_rows == len(lags[day])
        rank_error = min(abs(rank - n_rows * per_mille / 1000) for rank in ranks)
        assert rank_error <= 0.0005 * n_rows + 1


def test_sampled_org_share(spark, data_dir):
    expected = dict(collect_rows(exact("expected_sample_blocks", data_dir)))
    result = collect_rows(queries.sampled_org_share(spark, data_dir))
    sample_counts = Counter({org: n for org, n, *_ in result})
    count_pairs = [(sample_counts[org], n) for org, n in expected.items()]
    count_pairs.append((sample_counts.total(), sum(expected.values())))
    assert sample_counts.keys() <= expected.keys()
    assert all(abs(actual - n) <= 6 * (1 + n**0.5) for actual, n in count_pairs)
    for _, n, est_blocks, est_pct in result:
        assert (est_blocks, est_pct) == (
            10 * n,
            pytest.approx(100 * n / sample_counts.total()),
        )


def test_sampling_ignores_row_order_and_keeps_ten_percent_of_duplicates(
    spark, awkward_dir
):
    deliveries = Folder(spark, awkward_dir).table("deliveries")
    sample = sampling.draw_sample(deliveries).toArrow()
    assert_same_table(
        sampling.draw_sample(deliveries.orderBy("gas_used").repartition(5)), sample
    )
    assert max(sample["copies"].to_pylist()) in (40, 41)

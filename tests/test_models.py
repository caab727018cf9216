"""Test model quality on held-out data and behaviour with insufficient training data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blocktally.functions.times import DAY, timestamp_literal
from blocktally.plans.models import attribution, forecast, queries, segments
from blocktally.plans.reports.counts import daily_counts
from blocktally.sources import Folder, alias_table
from blocktally.specs import statement
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.tables import END, NOON, make_df


def exact(query_name, data_dir):
    return run_sql(statement("blocktally.plans.models", query_name), data_dir)


def test_attribution_beats_majority_baseline_and_reloaded_model_matches(
    spark, sample_dir, tmp_path
):
    deliveries, *registry = Folder(spark, sample_dir).tables(
        "deliveries", "builders", "aliases"
    )
    result = attribution.attribute_orgs(
        deliveries, *registry, str(tmp_path / "model")
    ).toArrow()
    expected = exact("known_orgs", sample_dir)
    assert_same_table(result.select(expected.column_names), expected)

    predictions = result.to_pandas()
    labelled = predictions.dropna(subset="known_org")
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    baseline_accuracy = (held_out.known_org == training.known_org.mode()[0]).mean()
    assert (
        held_out.predicted_org == held_out.known_org
    ).mean() >= baseline_accuracy + 0.15
    assert (
        predictions.predicted_org.isin(training.known_org).all()
        and predictions.confidence.between(0, 1).all()
    )

    model = PipelineModel.load(str(tmp_path / "model"))
    columns = ["builder_pubkey", "predicted_org", "confidence"]
    rescored_df = attribution.score(model, attribution.build_key_features(deliveries))
    assert_same_table(rescored_df.select(*columns), result.select(columns))


@pytest.mark.parametrize(
    "known_key, prediction", [("a9", ("alpha", 1.0)), ("b0", (None, None))]
)
def test_attribution_with_zero_or_one_training_key(
    spark, tmp_path, known_key, prediction
):
    rows = [(1, "a9"), (2, "b0", NOON, NOON, 1, -5, 0, ""), (3, None)]
    deliveries = make_df(spark, "deliveries", rows)
    registry = make_df(spark, "builders", [(known_key, "x")]), alias_table(
        spark, {"x": "alpha"}
    )
    result = attribution.attribute_orgs(deliveries, *registry, str(tmp_path / "model"))
    assert_rows(
        result.drop("known_org"),
        [("a9", False, *prediction), ("b0", True, *prediction)],
    )


def test_forecast_is_no_worse_than_previous_day_baseline(spark, sample_dir):
    result = queries.builder_blocks_forecast(spark, sample_dir).toArrow()
    expected = exact("forecast_outcomes", sample_dir)
    assert_same_table(result.drop_columns("predicted_blocks"), expected)
    forecasts = result.to_pandas()
    assert (
        np.isfinite(forecasts.predicted_blocks).all()
        and (forecasts.predicted_blocks >= 0).all()
    )
    mae = (
        forecasts[["predicted_blocks", "prev_blocks"]]
        .sub(forecasts.blocks, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_blocks <= mae.prev_blocks


def test_forecast_fits_on_small_training_set(spark):
    # Block counts halve daily, and the last day's tenure does not appear in the training set.
    rows = [(END + (n - 3) * DAY, "a", 320 >> n, 320 >> n) for n in range(5)]
    schema = "report_end timestamp, builder_pubkey string, blocks bigint, n_rows bigint"
    (prediction,) = forecast.backtest(make_df(spark, schema, rows), END).collect()
    assert (prediction.prev_blocks, prediction.predicted_blocks) == (40, 20)


def test_forecast_has_no_target_leakage(spark, sample_dir):
    counts = daily_counts(Folder(spark, sample_dir).table("deliveries"))
    target_day = timestamp_literal(END + 2 * DAY)
    multiplier = F.when(F.col("report_end") >= target_day, 9).otherwise(1)
    original, perturbed = (
        forecast.backtest(df, END)
        .where(F.col("report_end") == target_day)
        .drop("blocks")
        .toArrow()
        for df in (counts, counts.withColumn("blocks", F.col("blocks") * multiplier))
    )
    assert original.num_rows > 0
    assert_same_table(perturbed, original)


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    result = queries.builder_segments(spark, sample_dir).toArrow()
    expected = exact("builder_profiles", sample_dir)
    assert_same_table(result.drop_columns("segment"), expected)
    profiles = result.to_pandas()
    features = profiles[["active_days", "mean_tx", "mean_gas"]].assign(
        volume=np.log(profiles.blocks)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(profiles.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()
    mean_volumes = features.volume.groupby(profiles.segment).mean()
    assert (
        list(mean_volumes.index) == [0, 1, 2, 3, 4]
        and mean_volumes.is_monotonic_increasing
    )


@pytest.mark.parametrize(
    "blocks, expected",
    [
        ({}, []),
        ({"a": 11, "b": 11}, [0, 0]),
        ({"a": 11, "b": 11, "c": 50, "d": 10}, [0, 0, 1]),
    ],
)
def test_segmentation_with_fewer_builders_than_segments(spark, blocks, expected):
    rows = [
        (0, key, NOON, NOON, 0, 5, 100) for key, n in blocks.items() for _ in range(n)
    ]
    result = segments.segment_builders(make_df(spark, "deliveries", rows))
    assert_rows(result.select("builder_pubkey", "segment"), list(zip(blocks, expected)))

"""Predefined model runs over a data directory. Models are saved to a new shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans import EXAMPLE_AS_OF
from blocktally.plans.models import attribution, forecast, segments
from blocktally.plans.reports.counts import daily_counts
from blocktally.sources import Folder
from blocktally.workspace import generate_temp_path


def org_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely organisation for each key using only its block features."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return attribution.attribute_orgs(
        *tables, generate_temp_path(spark, "attribution-model")
    )


def builder_blocks_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Forecast next-day block counts for qualifying builders on out-of-sample days."""
    counts = daily_counts(Folder(spark, data_dir).table("deliveries"))
    return forecast.backtest(counts, train_until=as_of)


def builder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster builders into five segments by volume, active days and block size."""
    return segments.segment_builders(Folder(spark, data_dir).table("deliveries"))

"""Predefined approximate queries over a data directory. Writes go to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans.estimates import sampling, sketches
from blocktally.sinks import VersionedTable
from blocktally.sources import Folder
from blocktally.workspace import generate_temp_path


def approx_active_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and all-time active builders."""
    summary_table = VersionedTable(
        spark, generate_temp_path(spark, "summaries"), sketches.SUMMARY_SCHEMA
    )
    summary_table.overwrite(
        sketches.summarise_days(Folder(spark, data_dir).table("deliveries"))
    )
    return sketches.active_builders(summary_table.read())


def approx_heavy_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find builders with at least 1% of all blocks, using bounded memory."""
    return sketches.find_heavy_hitters(Folder(spark, data_dir).table("deliveries"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival lag per date, showing how long a report would need to wait."""
    return sketches.lag_quantiles(Folder(spark, data_dir).table("deliveries"))


def sampled_org_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% sample of deliveries and use it to estimate each organisation's share."""
    deliveries, *registry_tables = Folder(spark, data_dir).tables(
        "deliveries", "builders", "aliases"
    )
    sample = sampling.draw_sample(deliveries)
    sample_table = VersionedTable(
        spark, generate_temp_path(spark, "sample"), sample.schema.toDDL()
    )
    sample_table.overwrite(sample)
    return sampling.estimate_org_share(sample_table.read(), *registry_tables)

"""Predefined profit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans.profits import measured
from blocktally.sources import Folder


def org_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's share by block revenue rather than block count."""
    tables = Folder(spark, data_dir).tables(
        "deliveries", "builders", "aliases", "block_profits"
    )
    return measured.compute_org_profit_share(*tables)


def profit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit measurement coverage of delivered blocks."""
    return measured.compute_profit_coverage(
        *Folder(spark, data_dir).tables("deliveries", "block_profits")
    )

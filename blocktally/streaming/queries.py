"""Built-in queries that run the streaming jobs over a directory of input tables.

Each processes the available input, writes to a new directory under the shared checkpoint location,
stops, and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession

from blocktally.sources import Folder
from blocktally.streaming.alerts import ThresholdAlertStream
from blocktally.streaming.closed_days import DailyCountsStream, DailyReportsStream
from blocktally.streaming.feed import FeedStream
from blocktally.streaming.live_share import LiveOrgShareStream
from blocktally.streaming.profits import ProfitMatchStream
from blocktally.streaming.registry import RegistryStream
from blocktally.workspace import generate_temp_path


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks per builder for each closed report day."""
    job = DailyCountsStream(spark, generate_temp_path(spark, "daily-counts-stream"))
    return job.catch_up(Folder(spark, data_dir).stream("deliveries"))


def stream_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both daily report messages as each day closes, rather than on a schedule."""
    source = Folder(spark, data_dir)
    registry = source.tables("builders", "aliases")
    job = DailyReportsStream(
        spark, generate_temp_path(spark, "daily-reports-stream"), *registry
    )
    return job.catch_up(source.stream("deliveries"))


def stream_live_org_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organisations by block count in the stream's latest 24 hours."""
    source = Folder(spark, data_dir)
    registry = source.tables("builders", "aliases")
    job = LiveOrgShareStream(
        spark, generate_temp_path(spark, "live-share-stream"), *registry
    )
    return job.catch_up(source.stream("deliveries"))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery feed and return its deduplicated valid notices."""
    job = FeedStream(spark, generate_temp_path(spark, "feed-stream"))
    return job.catch_up(Folder(spark, data_dir).stream("delivery_feed"))


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry change per builder key, regardless of arrival order."""
    job = RegistryStream(spark, generate_temp_path(spark, "registry-stream"))
    return job.catch_up(Folder(spark, data_dir).stream("builder_changes"))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each builder exceeded ten blocks on each day, and whether it is registered."""
    source = Folder(spark, data_dir)
    job = ThresholdAlertStream(
        spark, generate_temp_path(spark, "alert-stream"), source.table("builders")
    )
    return job.catch_up(source.stream("deliveries"))


def stream_profit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit of each delivery whose block was measured within the following hour."""
    job = ProfitMatchStream(spark, generate_temp_path(spark, "profit-stream"))
    return job.catch_up(
        *map(Folder(spark, data_dir).stream, ("deliveries", "block_profits"))
    )

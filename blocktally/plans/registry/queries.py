"""Predefined registry queries over a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans import EXAMPLE_AS_OF
from blocktally.plans.registry import changes, links, orgs, upkeep
from blocktally.plans.reports.counts import daily_counts
from blocktally.sources import Folder


def resolve_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry entry's organisation label and the source of that label."""
    return orgs.resolve_orgs(*Folder(spark, data_dir).tables("builders", "aliases"))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's descriptions with their validity intervals."""
    return changes.build_registry_history(
        *Folder(spark, data_dir).tables("builders", "builder_changes")
    )


def daily_org_blocks_historic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily blocks per organisation, using the point-in-time registry for each day."""
    source = Folder(spark, data_dir)
    registry_tables = source.tables("builders", "aliases", "builder_changes")
    return changes.count_historic_org_blocks(
        daily_counts(source.table("deliveries")), *registry_tables
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple registry rows and their impact on the share report."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return upkeep.find_registry_conflicts(*tables)


def unregistered_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that have deliveries but no registry entry, with hints about their operator."""
    return upkeep.find_unregistered_builders(
        *Folder(spark, data_dir).tables("deliveries", "builders")
    )


def idle_builders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Find registered keys with no deliveries in the week ending at `as_of`."""
    deliveries, builders = Folder(spark, data_dir).tables("deliveries", "builders")
    return upkeep.find_idle_builders(deliveries, builders, as_of)


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that look like variants of the same name and have no alias yet."""
    return upkeep.find_alias_candidates(
        *Folder(spark, data_dir).tables("builders", "aliases")
    )


def alias_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks each organisation would gain if the suggested aliases were accepted."""
    return upkeep.compute_alias_impact(
        *Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    )


def alias_chain_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively and count blocks per description and final organisation."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return links.count_blocks_by_alias_chain(*tables)


def operator_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys by operator, based on shared past or current names."""
    tables = Folder(spark, data_dir).tables(
        "deliveries", "builders", "aliases", "builder_changes"
    )
    return links.find_operator_clusters(*tables)

"""Change data capture (CDC) for the registry, using a snapshot and an out-of-order change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import REPORT_ENDS
from blocktally.operators.joins import fan_out_join, lookup
from blocktally.operators.ranking import get_latest_records
from blocktally.operators.sequences import with_next_time
from blocktally.plans.registry.orgs import registered, resolve_orgs, with_org

CHANGE_ORDER = ("changed_at", "change_id")

_VALIDATION_ERROR_SQL = """
    CASE WHEN builder_pubkey IS NULL THEN 'no_key'
         WHEN changed_at IS NULL THEN 'no_time'
         WHEN change_type IS NULL OR change_type NOT IN ('upsert', 'delete') THEN 'bad_type'
    END
"""


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes as (builder_pubkey, change_id, changed_at, deleted, description)."""
    return changes.filter(f"{_VALIDATION_ERROR_SQL} IS NULL").selectExpr(
        "builder_pubkey",
        "change_id",
        "changed_at",
        "change_type = 'delete' AS deleted",
        "if(change_type = 'delete', NULL, description) AS description",
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return deduplicated invalid changes, with the validation error in `problem`."""
    return (
        changes.withColumn("problem", F.expr(_VALIDATION_ERROR_SQL))
        .filter("problem IS NOT NULL")
        .distinct()
    )


def last_changes(valid: DataFrame) -> DataFrame:
    """Return the latest change per key from the output of `get_valid_changes`."""
    return get_latest_records(valid, ["builder_pubkey"], CHANGE_ORDER)


def apply_changes(builders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the registry, returning (builder_pubkey, description, changed_at).

    A changed key has one row after an upsert and none after a delete. Unchanged keys keep their
    distinct rows, including `changed_at` if `builders` is the output of a previous merge.
    """
    if "changed_at" not in builders.columns:
        builders = builders.selectExpr("*", "CAST(NULL AS timestamp) AS changed_at")
    columns = ("builder_pubkey", "description", "changed_at")
    latest_changes = last_changes(get_valid_changes(changes))
    snapshot = builders.filter("builder_pubkey IS NOT NULL").select(*columns).distinct()
    changed_keys = latest_changes.select("builder_pubkey", "change_id")
    unchanged = lookup(snapshot, changed_keys, "builder_pubkey")
    unchanged = unchanged.filter("change_id IS NULL").select(*columns)
    return unchanged.union(latest_changes.filter("NOT deleted").select(*columns))


def build_registry_history(builders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: (builder_pubkey, change_id, description, valid_from, valid_to).

    Snapshot rows have a null `change_id` and `valid_from`. `valid_to` is exclusive, and null for
    the current version. If a key's changes share a timestamp, only the highest `change_id` applies.
    """
    valid_changes = get_valid_changes(changes)
    effective_changes = get_latest_records(
        valid_changes, ["builder_pubkey", "changed_at"], ["change_id"]
    )
    changed_versions = (
        with_next_time(effective_changes, "builder_pubkey", "changed_at")
        .filter("NOT deleted")
        .withColumnsRenamed({"changed_at": "valid_from", "next_time": "valid_to"})
        .select("builder_pubkey", "change_id", "description", "valid_from", "valid_to")
    )
    first_changes = valid_changes.groupBy("builder_pubkey").agg(
        F.min("changed_at").alias("valid_to")
    )
    snapshot = registered(builders).distinct()
    initial_versions = lookup(snapshot, first_changes, "builder_pubkey")
    return changed_versions.unionByName(initial_versions, allowMissingColumns=True)


def count_historic_org_blocks(
    daily_counts: DataFrame, builders: DataFrame, aliases: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return (report_end, org, blocks), resolving each key's org as of `report_end`."""
    daily_changes = with_org(_get_latest_change_per_day(changes), aliases).selectExpr(
        "builder_pubkey", "report_end", "struct(if(deleted, NULL, org) AS org) AS edit"
    )
    # As-of join: union counts and changes (at most two rows per key per day), then forward-fill.
    as_of_window = Window.partitionBy("builder_pubkey").orderBy("report_end")
    counts = (
        daily_counts.unionByName(daily_changes, allowMissingColumns=True)
        .withColumn("edit", F.last("edit", ignorenulls=True).over(as_of_window))
        .filter("blocks > 0")
    )
    # Snapshot rows apply only until a key's first change, so include `unedited` in the join key.
    counts = counts.selectExpr(
        "*", "struct(builder_pubkey, edit IS NULL AS unedited) AS state"
    )
    snapshot = resolve_orgs(builders, aliases).selectExpr(
        "struct(builder_pubkey, true AS unedited) AS state", "org"
    )
    return (
        fan_out_join(counts, snapshot, "state")
        .groupBy("report_end", F.coalesce("edit.org", "org").alias("org"))
        .agg(F.sum("blocks").alias("blocks"))
    )


def _get_latest_change_per_day(changes: DataFrame) -> DataFrame:
    """Return each key's latest valid change per report day, with the first affected `report_end`."""
    effective_report_end = REPORT_ENDS.time_of(REPORT_ENDS.ceil("changed_at"))
    dated_changes = get_valid_changes(changes).withColumn(
        "report_end", effective_report_end
    )
    return get_latest_records(
        dated_changes, ["builder_pubkey", "report_end"], CHANGE_ORDER
    )

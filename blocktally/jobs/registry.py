"""Merge a batch of changes into the builder registry."""

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans.registry.changes import apply_changes, get_invalid_changes
from blocktally.sinks import VersionedTable
from blocktally.sources.schemas import to_ddl, get_column_types

REGISTRY_SCHEMA = "builder_pubkey string, description string, changed_at timestamp"
QUARANTINE_SCHEMA = f"{to_ddl(get_column_types('builder_changes'))}, problem string"


class RegistryStore:
    """Storage for the merged `registry` table and a `quarantine` table of invalid changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.registry = VersionedTable(spark, f"{folder}/registry", REGISTRY_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def merge(self, builders: DataFrame, changes: DataFrame) -> None:
        """Apply `changes` to `builders`, overwrite the registry and quarantine invalid changes.

        `builders` may be the stored registry itself. Changes are ordered only within a single
        call; `RegistryStream` orders them across batches.
        """
        new_invalid = get_invalid_changes(changes).join(
            self.quarantine.read(), "change_id", "left_anti"
        )
        self.quarantine.append(new_invalid)
        self.registry.overwrite(apply_changes(builders, changes))

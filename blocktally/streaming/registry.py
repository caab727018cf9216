"""Latest state per builder key, from a stream of registry changes that may be out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blocktally.plans.registry.changes import last_changes, get_valid_changes
from blocktally.streaming.job import StreamJob, is_batch_committed

_SCHEMA = """
    builder_pubkey string, change_id bigint, changed_at timestamp, deleted boolean,
    description string
"""


class RegistryStream(StreamJob):
    """Upserts the latest change for each builder key into `keys`.

    Each batch appends only its own latest change per key. Rows are deduplicated to the latest
    change on read and during periodic compaction. Deleted keys are kept as tombstones, so an older
    change that arrives late cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.keys = self._table("keys", _SCHEMA)

    def result(self) -> DataFrame:
        return last_changes(self.keys.read())

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        return get_valid_changes(changes).writeStream.foreachBatch(self._upsert)

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.keys, batch_id):
            self.keys.log(last_changes(changes), last_changes, batch_id=batch_id)

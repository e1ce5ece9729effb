"""Give new member numbers pseudonyms as claim files arrive; stored ids never change.

Members of a batch that the store lacks get random ids in one commit. A batch
that is taken in again finds its members stored, so a replay changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from rxclaims.plans.crosswalk_job import extend_stored_crosswalk, with_new_marked
from rxclaims.sinks.snapshots import SnapshotTable


class CrosswalkStream:
    def __init__(self, store: SnapshotTable):
        self.store = store

    def handle_batch(self, raw: DataFrame, batch_id: int) -> None:
        extend_stored_crosswalk(raw.sparkSession, raw, self.store)

    def result(self, spark: SparkSession, since: int) -> DataFrame:
        """The stored crosswalk, with is_new for members added after a snapshot."""
        return with_new_marked(spark, self.store, self.store.latest(spark), since)

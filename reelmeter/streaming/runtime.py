"""Helpers for starting streaming queries and materializing their aggregations as tables.

Each stream accepts a trigger `interval`, such as `"1 minute"`, to run indefinitely. Without one it
uses `availableNow`: it processes the existing files in as many micro-batches as needed, then stops.
"""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import Folder
from reelmeter.sources.tables import create_literal_df
from reelmeter.sources.versions import SnapshotTable, UpsertTable

# Late rows are never dropped, so state grows with key cardinality. Keep it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A plain rename is atomic on a mounted file system; Spark's default manager forks processes for it.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_SETTINGS_LOCK = threading.Lock()


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start `writer` with defaults tuned for large state. Session settings take precedence."""
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if Folder(spark, checkpoint_dir).is_mounted():
        defaults |= _MOUNTED_CHECKPOINT_SETTINGS
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_conf_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily fill in unset config keys under a lock. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class LiveTable:
    """A streaming aggregation materialized as a table under `folder`.

    With `keys`, each micro-batch upserts only the changed rows and deletes those matching
    `withdraw`. Otherwise each one writes a full snapshot, so the result must be small. Batch IDs
    serve as table versions, making writes idempotent when Spark replays a batch after a restart.
    """

    def __init__(
        self,
        aggregation: DataFrame,
        folder: str,
        keys: Sequence[str] | None = None,
        withdraw: Column | None = None,
    ):
        self._aggregation = aggregation
        self._checkpoint = f"{folder}/checkpoint"
        self._keys = keys
        self._withdraw = withdraw
        spark = aggregation.sparkSession
        path = f"{folder}/table"
        if keys:
            self.table = UpsertTable(spark, path, aggregation.schema.toDDL(), keys)
        else:
            self.table = SnapshotTable(spark, path)

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._aggregation.writeStream.outputMode(
            "update" if self._keys else "complete"
        )
        spark = self._aggregation.sparkSession
        return start_stream(
            spark, writer.foreachBatch(self._apply), self._checkpoint, interval
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        if self.table.version() < 0:
            return create_literal_df(self.table.spark, self._aggregation.schema.toDDL())
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.version():
            # Already committed to the table, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        elif self._keys:
            self.table.upsert(batch_df, batch_id, withdraw=self._withdraw)
        else:
            self.table.replace(batch_df, batch_id)

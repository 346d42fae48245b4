"""An exactly-once streaming sink for a table store, and tables that support upserts by key."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from housebook.operators.ordering import sort_skew_safe
from housebook.sources.scratch import temporary_files
from housebook.sources.store import TableStore, Transaction, Version

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Without watermarks, state outgrows the JVM heap. Tracking its row count costs a read per write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several processes per rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def start_stream(
    df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Transaction], Any],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that writes each micro-batch to the store in one transaction.

    The batch id is committed together with the tables, so replaying a batch after a restart is
    idempotent. The checkpoint lives in the store, so each store supports only one stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_files(store.spark), store.update() as txn:
            if batch_id > txn.notes.get("batch_id", -1):
                write_batch(batch_df, txn)
                txn.notes["batch_id"] = batch_id
            else:
                # Spark commits a batch's state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = _ROCKSDB_STATE_SETTINGS | (
        _CHECKPOINT_MANAGER_SETTINGS if store.root.is_mounted() else {}
    )
    with _temporary_default_settings(df.sparkSession, settings):
        return writer.option(
            "checkpointLocation", store.root.path_of("_checkpoint")
        ).start()


def append_with_compaction(
    txn: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    key: str,
) -> DataFrame:
    """Append rows and return them as written, periodically compacting recent parts with ``merge_fn``.

    Parts are sorted by ``key`` to enable data skipping for selective reads.
    """
    appended_df = txn.append(table, df.sortWithinPartitions(key))
    txn.compact(table, lambda recent_df, _: sort_skew_safe(merge_fn(recent_df), key))
    return appended_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, which keeps small updates cheap.

    Upserts and tombstones are appended, and reads return the latest entry for each key. Recent
    entries are compacted periodically.
    """

    name: str
    key: str

    def create(self, txn: Transaction, schema: StructType) -> None:
        entry_schema = (
            StructType(list(schema.fields))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        txn.create(self.name, entry_schema)

    def upsert(
        self, txn: Transaction, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert one row per key; rows matching ``deleted`` are written as tombstones."""
        is_deleted = F.lit(False) if deleted is None else deleted
        metadata_columns = {
            "_deleted": is_deleted,
            "_version": F.lit(txn.number).cast("long"),
        }
        entries = df.withColumns(metadata_columns).select(
            txn.read(self.name, []).columns
        )
        txn.append(self.name, entries)
        txn.compact(self.name, self._fold)

    def follow(
        self,
        aggregate_df: DataFrame,
        store: TableStore,
        trigger: Trigger,
        deleted: Column | None = None,
    ) -> StreamingQuery:
        """Keep the table in sync with a streaming aggregate grouped by the table's key."""
        with store.update() as txn:
            self.create(txn, aggregate_df.schema)

        def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
            self.upsert(txn, batch_df, deleted)

        return start_stream(
            aggregate_df, store, write_batch, trigger, output_mode="update"
        )

    def read(self, version: Version) -> DataFrame:
        entries = version.read(self.name)
        is_compacted = len(version.parts(self.name)) <= 1
        active_df = (
            entries.filter(~F.col("_deleted"))
            if is_compacted
            else self._fold(entries, True)
        )
        return active_df.drop("_deleted", "_version")

    def _fold(self, entries: DataFrame, is_full_table: bool) -> DataFrame:
        """Return the latest entry per key, keeping tombstones while older parts remain."""
        latest_entry = F.max_by(F.struct(*entries.columns), "_version").alias("last")
        latest_df = entries.groupBy(self.key).agg(latest_entry).select("last.*")
        return latest_df.filter(~F.col("_deleted")) if is_full_table else latest_df

"""Streaming queries over the change feed.

No stream uses a watermark, so late changes are never dropped. Results do not depend on arrival
order, micro-batch boundaries or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from housebook.operators import changes as feed
from housebook.operators import ledger
from housebook.schema import REGISTER_COLUMNS
from housebook.session import run_concurrently
from housebook.sources.scratch import materialize
from housebook.sources.store import TableStore, Transaction
from housebook.streaming.recall import with_key_history
from housebook.streaming.sink import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    append_with_compaction,
    start_stream,
)

ACCEPTED_CHANGES = "accepted_changes"
QUARANTINED_CHANGES = "quarantined_changes"
CURRENT_HOUSES = KeyedTable("current_houses", key="house_key")
HOURLY_QUALITY = KeyedTable("hourly_quality", key="hour_start")
AREA_READINGS = "area_readings"
AREA_JUMPS = KeyedTable("area_jumps", key="change_id")
DECADE_LEDGER = "decade_ledger"
DECADE_REPORT = "decade_histogram"

# Readings kept in state per building. Only a change older than all of them requires a table read.
RECENT_READINGS = 16


def clean_changes(
    changes: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate changes, parse and append the valid ones, and quarantine the rest unparsed."""
    classified = feed.classify_changes(feed.deduplicate_changes(changes))
    is_rejected = F.col("outcome").isin("invalid", "incomplete")

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = materialize(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            partial(
                txn.append,
                ACCEPTED_CHANGES,
                feed.parse_changes(new_df.filter(~is_rejected)),
            ),
            partial(txn.append, QUARANTINED_CHANGES, new_df.filter(is_rejected)),
        )
        txn.compact(ACCEPTED_CHANGES)
        txn.compact(QUARANTINED_CHANGES)

    with store.update() as txn:
        txn.create(ACCEPTED_CHANGES, feed.parse_changes(classified).schema)
        txn.create(QUARANTINED_CHANGES, classified.schema)
    return start_stream(classified, store, write_batch, trigger)


def read_clean_changes(store: TableStore) -> DataFrame:
    """Return all distinct changes, accepted or quarantined, parsed and with their outcome."""
    version = store.current()
    quarantined = feed.parse_changes(version.read(QUARANTINED_CHANGES))
    return version.read(ACCEPTED_CHANGES).unionByName(quarantined)


def track_current_houses(
    changes: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the latest record of every changed building in ``CURRENT_HOUSES``.

    The state holds each building's latest change, including deletes, so an older upsert that
    arrives after a delete does not restore the building.
    """
    latest = feed.get_latest_changes(
        feed.filter_valid_changes(changes).drop("logged_at")
    )
    return CURRENT_HOUSES.follow(latest, store, trigger, deleted=feed.is_delete())


def read_current_houses(store: TableStore) -> DataFrame:
    houses = CURRENT_HOUSES.read(store.current())
    return houses.select("house_key", "change_id", "changed_at", *REGISTER_COLUMNS)


def monitor_quality(
    changes: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``HOURLY_QUALITY``; a late change updates the row for its event-time hour."""
    return HOURLY_QUALITY.follow(feed.compute_hourly_quality(changes), store, trigger)


def alert_area_jumps(
    changes: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``AREA_JUMPS``: changes that at least double or halve a building's area.

    A late change that falls between two others retracts or updates the alert for the later one.
    The state holds only each building's latest readings, since the full history of a hot key would
    overflow it. The full history is stored in a table that is needed only for very late changes.
    """
    readings = feed.extract_area_readings(changes)

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        history = txn.read(AREA_READINGS)
        df = materialize(batch_df)
        from_state = F.col("recalled")
        recent_df, new_df = (
            df.filter(cond).drop("recalled") for cond in (from_state, ~from_state)
        )
        appended_df = append_with_compaction(
            txn, AREA_READINGS, new_df.distinct(), DataFrame.distinct, "house_id"
        )
        jumps = feed.detect_area_jumps(
            history, recent_df, txn.notes["recent_readings"], appended_df
        )
        AREA_JUMPS.upsert(txn, jumps, deleted=~F.col("is_jump"))

    with store.update() as txn:
        txn.create(AREA_READINGS, readings.schema)
        alert_schema = StructType(list(readings.schema.fields)).add(
            "previous_change_id", "long"
        )
        AREA_JUMPS.create(txn, alert_schema.add("previous_square", "double"))
        # Existing state keeps the history depth it was created with.
        depth = txn.notes.setdefault("recent_readings", RECENT_READINGS)
    return start_stream(
        with_key_history(readings, "house_id", depth), store, write_batch, trigger
    )


def track_decades(
    raw: DataFrame,
    changes: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally maintain ``DECADE_REPORT`` for ``raw`` with the changes applied.

    ``raw`` is read only once, to initialize the ledger of a new store. The first micro-batch loads
    the ledger into state; later batches read no table other than the report itself.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        df = materialize(batch_df)
        is_existing = F.col("recalled") | F.col("changed_at").isNull()
        deltas = ledger.build_correcting_entries(
            df.filter(is_existing), df.filter(~is_existing)
        )
        txn.replace(
            DECADE_REPORT,
            ledger.aggregate_entries(deltas.union(txn.read(DECADE_REPORT))),
        )

    with store.update() as txn:
        if DECADE_LEDGER not in txn:
            txn.replace(DECADE_LEDGER, ledger.build_opening_entries(raw))
            txn.replace(
                DECADE_REPORT, ledger.aggregate_entries(txn.read(DECADE_LEDGER))
            )
    (part,) = txn.parts(DECADE_LEDGER)
    reader = store.spark.readStream.schema(txn.read(DECADE_LEDGER).schema)
    opening_entries = reader.parquet(store.root.path_of(part)).filter(
        F.col("house_key") > 0
    )
    entries = opening_entries.union(ledger.build_change_entries(changes))
    return start_stream(
        with_key_history(entries, "house_key", 1), store, write_batch, trigger
    )

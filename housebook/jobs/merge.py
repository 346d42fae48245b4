"""Apply upserts and deletes to the published table without a full reload."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.jobs.publish import APPLIED_CHANGES, HOUSES, Layout, followed_by_catalog
from housebook.jobs.runlog import logged_run
from housebook.operators.changes import (
    CHANGE_ORDER,
    filter_valid_changes,
    is_upsert,
    get_latest_changes,
)
from housebook.operators.cleaning import clean
from housebook.operators.ordering import sort_skew_safe
from housebook.operators.publishing import build_publishable_rows
from housebook.session import run_concurrently
from housebook.sources.scratch import materialize, temporary_files
from housebook.sources.store import (
    TableStore,
    Transaction,
    Version,
    tombstone_table_name,
)

# Rewrite the table once the ratio of tombstones to stored rows exceeds this threshold.
REWRITE_THRESHOLD = 0.5


def _filter_unapplied_changes(latest_df: DataFrame, version: Version) -> DataFrame:
    """Return the changes newer than any applied to the same building since the last reload."""
    if APPLIED_CHANGES not in version:
        return latest_df
    applied_df = version.read(APPLIED_CHANGES).select(
        F.col("house_key").alias("applied_key"),
        F.struct(*CHANGE_ORDER).alias("applied"),
    )
    is_same_house = F.col("house_key") == F.col("applied_key")
    is_superseded = is_same_house & (F.struct(*CHANGE_ORDER) <= F.col("applied"))
    return latest_df.join(applied_df, is_superseded, "left_anti")


def _compact_if_needed(txn: Transaction) -> None:
    """Limit merge-on-read overhead. Catalog tables cannot merge on read, so always rewrite them."""
    layout = Layout.of(txn)
    stored_row_count = txn.read_files(HOUSES, txn.parts(HOUSES)).count()
    if catalog_table := layout.catalog_table:
        txn.replace_by(HOUSES, txn.read(HOUSES), catalog_table.write_files)
    elif (
        txn.read(tombstone_table_name(HOUSES)).count()
        > REWRITE_THRESHOLD * stored_row_count
    ):
        txn.replace(HOUSES, sort_skew_safe(txn.read(HOUSES), *layout.order_by))
    txn.compact(HOUSES, lambda df, _: sort_skew_safe(df, *layout.order_by))
    txn.compact(APPLIED_CHANGES)


def merge_changes(changes_df: DataFrame, store: TableStore) -> None:
    """Apply each building's latest valid change to the published table.

    A change deletes all stored rows with its id; an upsert then inserts its record if it is
    publishable. Tombstones and records are appended, so write volume is proportional to the number
    of changes, regardless of key distribution. Applied changes are tracked, so duplicate or stale
    changes are no-ops, even if they arrive in a later merge.
    """
    spark = store.spark
    with (
        logged_run(store, "merge") as log,
        temporary_files(spark),
        followed_by_catalog(store),
        store.update() as txn,
    ):
        pending_df = materialize(
            _filter_unapplied_changes(
                get_latest_changes(filter_valid_changes(changes_df)), txn
            )
        )
        if not (changed_id_count := pending_df.count()):
            return
        upserts_df = build_publishable_rows(clean(pending_df.filter(is_upsert())))
        sorted_upserts_df = sort_skew_safe(upserts_df, *Layout.of(txn).order_by)
        run_concurrently(
            spark,
            partial(
                txn.remove,
                HOUSES,
                pending_df.select(F.col("house_key").alias("house_id")),
            ),
            partial(txn.append, HOUSES, sorted_upserts_df),
            partial(
                txn.append,
                APPLIED_CHANGES,
                pending_df.select("house_key", *CHANGE_ORDER),
            ),
        )
        _compact_if_needed(txn)
        log.record(
            changed_ids=changed_id_count,
            rewritten=tombstone_table_name(HOUSES) not in txn,
        )

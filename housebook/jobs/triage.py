"""Jobs that split raw rows into usable records and rejects to be corrected at the source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.jobs.publish import CountMismatch
from housebook.jobs.runlog import logged_run
from housebook.operators.corrections import correct_register
from housebook.operators.duplicates import select_best_records, filter_unusable_ids
from housebook.operators.quality import find_unpublished_rows
from housebook.session import run_concurrently
from housebook.sources.scratch import temporary_files
from housebook.sources.store import TableStore
from housebook.sources.tally import Tally

QUARANTINE = "quarantine"
REGISTER = "register"
WITHOUT_ID = "without_id"
CORRECTED = "corrected_register"
CORRECTIONS = "corrections"
REJECTED = "set_aside"


def quarantine_invalid_rows(raw_df: DataFrame, store: TableStore) -> None:
    """Overwrite the quarantine table with the unpublished rows, partitioned by reason."""
    with store.update() as txn:
        txn.replace(QUARANTINE, find_unpublished_rows(raw_df), partition_by=["reason"])


def deduplicate(raw_df: DataFrame, store: TableStore) -> None:
    """Write the best record per id to the register, and rows with no usable id to another table."""
    with store.update() as txn:
        run_concurrently(
            store.spark,
            partial(txn.replace, REGISTER, select_best_records(raw_df)),
            partial(txn.replace, WITHOUT_ID, filter_unusable_ids(raw_df)),
        )


def apply_corrections(raw_df: DataFrame, store: TableStore) -> None:
    """Overwrite the corrected register, the corrections log and the rejected rows.

    The three tables are committed atomically, and only if their row counts reconcile with the raw
    input. Counts are collected during the writes.
    """
    spark = store.spark
    metrics = {
        CORRECTED: Tally(records=F.lit(True)).summing("source_rows"),
        CORRECTIONS: Tally(corrections=F.lit(True)),
        REJECTED: Tally(set_aside=F.lit(True)),
    }
    with logged_run(store, "correct") as log, temporary_files(
        spark
    ), store.update() as txn:

        def write_and_count(table: str, df: DataFrame) -> dict[str, int]:
            txn.replace(table, metrics[table].watch(df))
            return metrics[table].totals()

        result = correct_register(raw_df)
        register_counts, correction_counts, rejected_counts = run_concurrently(
            spark,
            partial(write_and_count, CORRECTED, result.register),
            partial(write_and_count, CORRECTIONS, result.log),
            partial(write_and_count, REJECTED, result.set_aside),
        )
        raw_count = result.raw_rows
        accounted_count = register_counts["source_rows"] + rejected_counts["set_aside"]
        log.record(
            raw_rows=raw_count,
            records=register_counts["records"],
            **correction_counts,
            **rejected_counts,
        )
        if accounted_count != raw_count:
            raise CountMismatch(
                f"read {raw_count} rows but accounted for {accounted_count}"
            )

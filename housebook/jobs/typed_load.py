"""Load a delivery of CSV files into one typed table, including columns not in the register."""

from dataclasses import replace

from housebook.jobs.runlog import logged_run
from housebook.sources.csv_tables import CsvTable, read_csv
from housebook.sources.deliveries import Delivery
from housebook.sources.scratch import temporary_files
from housebook.sources.store import TableStore

TYPED_RECORDS = "typed_records"


def load_typed(
    delivery: Delivery, store: TableStore, encoding: str = "UTF-16", sep: str = ","
) -> CsvTable:
    """Overwrite the typed table, log its schema and row count, and return the stored table."""
    spark = store.spark
    with logged_run(store, "typed_load") as log, temporary_files(
        spark
    ), store.update() as txn:
        table = read_csv(spark, delivery, encoding, sep, infer_schema=True)
        stored_df = txn.replace(TYPED_RECORDS, table.rows)
        log.record(inferred_schema=table.types, row_count=stored_df.count())
    return replace(table, rows=stored_df)

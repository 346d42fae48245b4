"""A versioned store of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so a failed load loses both.
This store writes new rows to new folders, then commits a small version file listing the folders
(parts) of each table. Readers use the latest version file and never see uncommitted data::

    <path>/houses/v000000002-<id>/part-*.parquet
    <path>/_versions/000000002.json

Deletes do not rewrite data files: deleted keys go to a tombstone table, which filters them out of
all parts written by earlier versions. Views are stored as SQL and read like tables.

A store supports one writer at a time. Earlier versions stay readable until an operator deletes the
folders listed by ``TableStore.unused_folders``.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from housebook.sources.folders import Folder, ManagedFolder
from housebook.sources.scratch import new_scratch_path

# A table's most recent parts are compacted once its part count exceeds this threshold.
MAX_PARTS = 16


def tombstone_table_name(table: str) -> str:
    """Return the name of the table recording each deleted key and the version that deleted it."""
    return f"{table}_removed"


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:09d}.json"


def _parse_part_version(part: str) -> int:
    """Return the number of the version that wrote a part."""
    return int(part.split("/")[1][1:10])


class Version:
    """A snapshot of a store's tables and the progress metadata (``notes``) recorded by jobs."""

    def __init__(
        self, root: Folder, number: int, tables: dict[str, Any], notes: dict[str, Any]
    ):
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> list[str]:
        """Return the table's data folders relative to the store root, oldest first."""
        return self.tables[table]["parts"] if table in self else []

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the table or a subset of its parts. Later versions do not affect the result."""
        if view := self.tables.get(table, {}).get("view"):
            return self.root.spark.sql(view["select"], rows=self.read(view["of"]))
        parts = self.parts(table) if parts is None else parts
        if not parts or tombstone_table_name(table) not in self:
            return self.read_files(table, parts)
        tombstones_df = self.read(tombstone_table_name(table))
        join_key = tombstones_df.columns[0]
        live_dfs = (
            self.read_files(table, list(version_parts)).join(
                tombstones_df.filter(F.col("removed_in") > part_version),
                join_key,
                "left_anti",
            )
            for part_version, version_parts in groupby(parts, _parse_part_version)
        )
        return reduce(DataFrame.union, live_dfs).select(
            self.read_files(table, []).columns
        )

    def read_files(self, table: str, parts: Sequence[str]) -> DataFrame:
        """Read all rows in the given parts without applying tombstones."""
        if table not in self:
            raise LookupError(f"{self.root.path} holds no table {table!r}")
        schema = StructType.fromJson(self.tables[table]["schema"])
        return self.root.spark.read.schema(schema).parquet(
            *map(self.root.path_of, parts)
        )


class Transaction(Version):
    """The next, uncommitted version. Its writes are visible only within the transaction."""

    def __init__(self, base: Version):
        super().__init__(
            base.root, base.number + 1, dict(base.tables), dict(base.notes)
        )
        self._base = base
        self._written: list[ManagedFolder] = []

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(table, {"schema": schema.jsonValue(), "parts": []})

    def define(self, view: str, query: str, table: str) -> None:
        """Create or replace ``view`` from a query in which ``{rows}`` refers to ``table``."""
        self.tables[view] = {"view": {"select": query, "of": table}, "parts": []}

    def drop(self, *tables: str) -> None:
        for table in tables:
            self.tables.pop(table, None)
            self.tables.pop(tombstone_table_name(table), None)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        self.drop(tombstone_table_name(table))
        return self.write(table, rows, keep=[], partition_by=partition_by)

    def replace_by(
        self, table: str, rows: DataFrame, write_fn: Callable[..., None]
    ) -> DataFrame:
        """Like ``replace``, but write the Parquet files with ``write_fn(rows, path)``."""
        self.drop(table)
        part = self._save_folder(table, partial(write_fn, rows))
        self.tables[table] = {"schema": rows.schema.jsonValue(), "parts": [part]}
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self.write(table, rows, keep=self.parts(table))

    def write(
        self,
        table: str,
        rows: DataFrame,
        keep: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace all parts except those in ``keep`` with ``rows`` and return the written rows."""
        part = self._write_folder(table, rows, partition_by)
        self.tables[table] = {"schema": rows.schema.jsonValue(), "parts": [*keep, part]}
        return self.read_files(table, [part])

    def remove(self, table: str, keys_df: DataFrame) -> None:
        """Tombstone rows from earlier versions that match the single-column ``keys_df``."""
        removed_in = F.lit(self.number).cast("long")
        self.append(
            tombstone_table_name(table), keys_df.withColumn("removed_in", removed_in)
        )
        self.compact(tombstone_table_name(table))

    def compact(
        self, table: str, merge_fn: Callable[[DataFrame, bool], DataFrame] | None = None
    ) -> None:
        """Compact the table's most recent parts into one if it has more than ``MAX_PARTS``.

        Compaction is size-tiered: an older part is included only once the parts after it total at
        least its size. Each row is therefore rewritten about log2(n) times. ``merge_fn`` may reduce
        the rows; its second argument indicates whether they make up the whole table.
        """
        parts = self.parts(table)
        if len(parts) <= MAX_PARTS:
            return
        sizes = [self.root.size(part) for part in parts]
        eligible_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = min(next(eligible_indexes, len(parts)), len(parts) - 2)
        rows = self.read(table, parts[start:])
        self.write(
            table, merge_fn(rows, start == 0) if merge_fn else rows, keep=parts[:start]
        )

    def route(
        self, rows: DataFrame, routing_column: str, tables: Sequence[str]
    ) -> list[DataFrame]:
        """Append each row to the table named in its ``routing_column``, in a single pass.

        Returns the rows written to each table.
        """
        folder = self._write_folder(tables[0], rows, [routing_column])
        schema = rows.drop(routing_column).schema.jsonValue()
        written_dfs = []
        for table in tables:
            parts = [
                f"{folder}/{name}"
                for name in self.root.names(f"{folder}/{routing_column}={table}")
            ]
            self.tables[table] = {
                "schema": schema,
                "parts": [*self.parts(table), *parts],
            }
            written_dfs.append(self.read_files(table, parts))
        return written_dfs

    def _write_folder(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> str:
        return self._save_folder(table, rows.write.partitionBy(*partition_by).parquet)

    def _save_folder(self, table: str, write_fn: Callable[[str], None]) -> str:
        folder = ManagedFolder(
            self.root.spark, self.root.path_of(table), f"v{self.number:09d}"
        )
        self._written.append(folder)
        write_fn(folder.path)
        return f"{table}/{folder.name}"

    def commit(self) -> None:
        """Commit this transaction as the current version. This is a no-op if nothing changed."""
        if (self.tables, self.notes) == (self._base.tables, self._base.notes):
            return
        manifest = json.dumps({"tables": self.tables, "notes": self.notes})
        self.root.create_text(_version_file_path(self.number), manifest)

    def abandon(self) -> None:
        for folder in self._written:
            folder.remove()


class TableStore:
    """Named tables under a root path, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path or new_scratch_path(spark, "store"))
        self._last_seen = 0

    def current(self) -> Version:
        """Return the latest version. The first call lists files; later calls probe for new ones."""
        if not self._last_seen:
            name = self.root.last_name("_versions/*.json")
            self._last_seen = int(name.removesuffix(".json")) if name else 0
        while self.root.holds(_version_file_path(self._last_seen + 1)):
            self._last_seen += 1
        if not (number := self._last_seen):
            return Version(self.root, 0, {}, {})
        return Version(
            self.root,
            number,
            **json.loads(self.root.read_text(_version_file_path(number))),
        )

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the current tables registered as temporary views."""
        version = self.current()
        for table in version.tables:
            version.read(table).createOrReplaceTempView(table)
        return self.spark.sql(statement)

    def expose(self, table: str, view: str) -> None:
        """Create or replace a catalog view over the current snapshot of an unpartitioned table.

        Anyone who shares the catalog can then read it by name, without this library.
        """
        query = self._select(self.current(), table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS {query}", {"view": view}
        )

    def _select(self, version: Version, table: str) -> str:
        """Build a query that reads the table directly from its Parquet files."""

        def format_parquet_source(parts: Sequence[str]) -> str:
            pattern = self.root.path_of(
                parts[0] if len(parts) == 1 else f"{{{','.join(parts)}}}"
            )
            return f"parquet.`{pattern.replace('`', '``')}`"

        if view := version.tables.get(table, {}).get("view"):
            return view["select"].format(rows=f"({self._select(version, view['of'])})")
        parts = version.parts(table)
        tombstone_parts = version.parts(tombstone_table_name(table))
        if parts and tombstone_parts:
            join_key = version.read(tombstone_table_name(table)).columns[0]
            return " UNION ALL ".join(
                f"SELECT * FROM {format_parquet_source([part])} t ANTI JOIN {format_parquet_source(tombstone_parts)} r "
                f"ON t.`{join_key}` = r.`{join_key}` AND r.removed_in > {_parse_part_version(part)}"
                for part in parts
            )
        if parts:
            return f"SELECT * FROM {format_parquet_source(parts)}"
        row_type = version.read(table).schema.simpleString()
        return f"SELECT inline(CAST(array() AS array<{row_type}>))"

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit. If the block raises, roll back its writes."""
        txn = Transaction(self.current())
        try:
            yield txn
        except BaseException:
            txn.abandon()
            raise
        txn.commit()

    def unused_folders(self) -> list[str]:
        """List folders from earlier versions or killed runs that no current table references."""
        version = self.current()
        referenced = {
            part.split("/")[1]
            for table in version.tables
            for part in version.parts(table)
        }
        return [
            self.root.path_of(f"{table}/{name}")
            for table in self.root.names("[a-z]*")
            for name in self.root.names(f"{table}/v[0-9]*-*")
            if name not in referenced and int(name[1:].split("-")[0]) <= version.number
        ]

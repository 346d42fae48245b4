"""JDBC database configuration, SQL dialects and driver-side connections."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from housebook.sources.folders import ManagedFolder
from housebook.sources.scratch import is_local_mode, get_shared_folder

URL_CONFIG_KEY = "spark.housebook.database.url"

# Derby reads these at startup. They disable the log file, disk syncs and the lock wait timeout.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific types, capabilities and SQL templates. ``{new}`` is the staging table."""

    integer: str = "INTEGER"
    double: str = "DOUBLE PRECISION"
    text: str = "TEXT"
    long_text: str = "TEXT"
    # If set, the maximum length of ``text`` in UTF-16 code units. Longer values fail the load.
    text_limit: int | None = None
    # If infinity is unsupported, the largest finite double is used as a sentinel. An actual value
    # equal to the sentinel fails the load, since it would be indistinguishable from infinity.
    has_infinity: bool = True
    has_transactions: bool = True
    table_options: str = ""
    first_rows: str = "FETCH FIRST {n} ROWS ONLY"
    # If set, an expression that sorts a long text column by code point.
    by_code_point: str | None = "{column} COLLATE ucs_basic"
    after_load: Sequence[str] = ("CREATE INDEX {new}_by_id ON {new} (house_id)",)
    rename: str = "ALTER TABLE {new} RENAME TO {table}"
    # If set, swaps the staging table in for an existing table; otherwise that is dropped first.
    take_over: Sequence[str] = ()


DIALECTS = {
    "derby": Dialect(
        text="VARCHAR(32672)",
        long_text="CLOB",
        text_limit=32672,
        has_infinity=False,
        by_code_point=None,
        rename="RENAME TABLE {new} TO {table}",
    ),
    "clickhouse": Dialect(
        integer="UInt32",
        double="Float64",
        text="String",
        long_text="String",
        has_transactions=False,
        table_options="ENGINE = MergeTree ORDER BY house_id",
        first_rows="LIMIT {n}",
        by_code_point="{column}",
        after_load=(),
        rename="RENAME TABLE {new} TO {table}",
        take_over=(
            "RENAME TABLE {table} TO {new}_old, {new} TO {table}",
            "DROP TABLE {new}_old",
        ),
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its properties (``user``, ``password``, etc.) and a per-job connection limit.

    ``slice_rows`` is the approximate maximum number of rows a load commits per transaction.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    is_temporary: bool = False
    slice_rows: int = 1_000_000

    @property
    def dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())


class Connection:
    """A driver-side connection for statements that Spark's JDBC source cannot execute."""

    def __init__(self, handle, dialect: Dialect):
        self._handle = handle
        self._dialect = dialect

    def execute(self, *statements: str) -> None:
        with closing(self._handle.createStatement()) as cursor:
            for statement in statements:
                cursor.execute(statement)

    def execute_together(self, *statements: str) -> None:
        """Execute the statements in a single transaction, if the database supports transactions."""
        if not self._dialect.has_transactions:
            self.execute(*statements)
            return
        self._handle.setAutoCommit(False)
        try:
            self.execute(*statements)
            self._handle.commit()
        except BaseException:
            self._handle.rollback()
            raise
        finally:
            self._handle.setAutoCommit(True)

    def count_by(self, table: str, column: str) -> dict[int, int]:
        """Return row counts grouped by a low-cardinality integer column."""
        counts = {}
        with closing(self._handle.createStatement()) as cursor:
            result_set = cursor.executeQuery(
                f"SELECT {column}, COUNT(*) FROM {table} GROUP BY {column}"
            )
            while result_set.next():
                counts[result_set.getLong(1)] = result_set.getLong(2)
        return counts

    def column_labels(self, statement: str) -> list[str]:
        """Return a statement's column labels. The database validates it without executing it."""
        with closing(self._handle.prepareStatement(statement)) as prepared:
            metadata = prepared.getMetaData()
            column_count = 0 if metadata is None else metadata.getColumnCount()
            return [metadata.getColumnLabel(i) for i in range(1, column_count + 1)]

    def tables_like(self, pattern: str) -> list[str]:
        """List tables in the current schema matching a LIKE pattern of unquoted identifiers."""
        metadata, names = self._handle.getMetaData(), []
        if metadata.storesUpperCaseIdentifiers():
            pattern = pattern.upper()
        elif metadata.storesLowerCaseIdentifiers():
            pattern = pattern.lower()
        namespace = self._handle.getCatalog(), self._handle.getSchema()
        with closing(metadata.getTables(*namespace, pattern, None)) as result_set:
            while result_set.next():
                names.append(result_set.getString("TABLE_NAME"))
        return names

    def has_table(self, table: str) -> bool:
        return table.lower() in map(str.lower, self.tables_like(table))


@contextmanager
def connect(spark: SparkSession, database: Database) -> Iterator[Connection]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    handle = spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    with closing(handle):
        yield Connection(handle, database.dialect)


def _send_derby_command(spark: SparkSession, url: str, action: str) -> None:
    """Create, shut down or drop a Derby database by connecting with that URL attribute."""
    system = spark._jvm.java.lang.System
    for name, value in _DERBY_SETTINGS.items():
        system.setProperty(name, value)
    try:
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};{action}=true").close()
    finally:
        for name in _DERBY_SETTINGS:
            system.clearProperty(name)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a Derby database in a local session's JVM, then shut it down and delete it on exit."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {URL_CONFIG_KEY}"
        )
    folder = ManagedFolder(spark, get_shared_folder(spark), "derby")
    on_disk = folder.is_mounted()
    location = (
        unquote(urlparse(folder.uri()).path)
        if on_disk
        else f"memory:{uuid.uuid4().hex}"
    )
    url = f"jdbc:derby:{location}"
    try:
        _send_derby_command(spark, url, "create")
        yield Database(url, is_temporary=True)
    finally:
        # Derby signals a successful shutdown by raising a connection error.
        with suppress(Py4JJavaError):
            _send_derby_command(spark, url, "shutdown" if on_disk else "drop")
        folder.remove()


@contextmanager
def opened_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield ``database``, falling back to the session's configured URL, then to embedded Derby."""
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if database or url:
        yield database or Database(url)
    else:
        with embedded_database(spark) as embedded:
            yield embedded

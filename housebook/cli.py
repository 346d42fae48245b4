"""Command-line interface. See ``python -m housebook --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame

from housebook.catalog import QUERIES
from housebook.jobs.joint_commit import finish_interrupted
from housebook.jobs.publish import HOUSES, Layout, update_catalog
from housebook.jobs.refresh import SOURCE_FORMATS, refresh
from housebook.jobs.typed_load import load_typed
from housebook.session import build_session
from housebook.sources.csv_bytes import CsvFormat
from housebook.sources.database import query_database, staging_tables
from housebook.sources.jdbc import Database
from housebook.sources.store import TableStore


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=80)


def _build_database(arguments: argparse.Namespace) -> Database | None:
    properties_path = arguments.jdbc_properties
    properties = json.loads(properties_path.read_text()) if properties_path else {}
    limits = {
        "connections": arguments.jdbc_connections,
        "slice_rows": arguments.jdbc_slice_rows,
    }
    return (
        Database(arguments.jdbc_url, properties, **limits)
        if arguments.jdbc_url
        else None
    )


def _run_refresh(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session(arguments.master), arguments.target)
    overrides = {
        f.name: value for f in fields(Layout) if (value := getattr(arguments, f.name))
    }
    audit = refresh(
        store.spark,
        arguments.source,
        arguments.target,
        arguments.format,
        _build_database(arguments),
        arguments.jdbc_table,
        CsvFormat(arguments.encoding, arguments.sep),
        replace(Layout.of(store.current()), **overrides) if overrides else None,
    )
    if arguments.view:
        store.expose(HOUSES, arguments.view)
    print(audit)


def _run_load_typed(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session(arguments.master), arguments.target)
    load_typed(
        arguments.source, store, arguments.encoding, arguments.sep
    ).rows.printSchema()


def _run_database_query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    database = _build_database(arguments)
    _output_result(
        query_database(spark, database, arguments.statement, arguments.split_by),
        arguments,
    )


def _run_recover(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session(arguments.master), arguments.target)
    if database := _build_database(arguments):
        recovered = finish_interrupted(store, database)
        print(
            "the database has caught up"
            if recovered
            else "nothing was left in the database"
        )
    if catalog_name := Layout.of(store.current()).catalog_name:
        update_catalog(store)
        print(f"the catalog table {catalog_name} shows the published rows")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.query} keeps no tables; use --save to store its result"
        )
    _output_result(
        query(build_session(arguments.master), arguments.data_dir, **options), arguments
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session(arguments.master), arguments.target)
    _output_result(store.sql(arguments.statement), arguments)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _list_unused(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    database = _build_database(arguments)
    tables = staging_tables(spark, database, arguments.jdbc_table) if database else []
    for name in [*TableStore(spark, arguments.target).unused_folders(), *tables]:
        print(name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="housebook")
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--rows", type=int, default=20, help="rows to show")
    output_options.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    file_options = argparse.ArgumentParser(add_help=False)
    file_options.add_argument("source", help="path or glob pattern of the export")
    file_options.add_argument("target", help="folder of the stored tables")
    file_options.add_argument("--encoding", default=CsvFormat.encoding)
    file_options.add_argument(
        "--sep", default=CsvFormat.sep, help="the character between fields"
    )
    jdbc_options = argparse.ArgumentParser(add_help=False)
    jdbc_options.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password, …"
    )
    jdbc_options.add_argument(
        "--jdbc-connections", type=int, default=Database.connections
    )
    jdbc_options.add_argument(
        "--jdbc-slice-rows",
        type=int,
        default=Database.slice_rows,
        help="rows to a transaction",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[file_options, jdbc_options], help="run the daily job"
    )
    format_help = "; ".join(
        f"{name}: {description}" for name, description in SOURCE_FORMATS.items()
    )
    refresh_parser.add_argument(
        "--format", choices=SOURCE_FORMATS, default="files", help=format_help
    )
    refresh_parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="the table's sort key"
    )
    refresh_parser.add_argument(
        "--catalog-name", help="keep a bucketed table of this name in the catalog"
    )
    refresh_parser.add_argument("--buckets", type=int, help="the buckets of that table")
    refresh_parser.add_argument(
        "--view", help="also point this view in Spark's catalog at the table"
    )
    refresh_parser.add_argument(
        "--jdbc-url", help="also load the published table into this database"
    )
    refresh_parser.add_argument("--jdbc-table", default=HOUSES)
    refresh_parser.set_defaults(command=_run_refresh)

    load_parser = subparsers.add_parser(
        "load", parents=[file_options], help="store CSV files as one typed table"
    )
    load_parser.set_defaults(command=_run_load_typed)

    ask_parser = subparsers.add_parser(
        "ask", parents=[jdbc_options, output_options], help="put a SELECT to a database"
    )
    ask_parser.add_argument("jdbc_url")
    ask_parser.add_argument("statement")
    ask_parser.add_argument(
        "--split-by", metavar="COLUMN", help="read ranges of this column side by side"
    )
    ask_parser.set_defaults(command=_run_database_query)

    recover_parser = subparsers.add_parser(
        "recover", parents=[jdbc_options], help="finish a killed run's commit"
    )
    recover_parser.add_argument("target")
    recover_parser.add_argument(
        "jdbc_url", nargs="?", help="the database that the run loaded, if any"
    )
    recover_parser.set_defaults(command=_run_recover)

    run_parser = subparsers.add_parser(
        "run", parents=[output_options], help="run a named query on a data folder"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where the query keeps its tables between runs"
    )
    run_parser.set_defaults(command=_run_query)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_options], help="run SQL on the tables of a target"
    )
    sql_parser.add_argument("target")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )

    unused_parser = subparsers.add_parser(
        "unused", parents=[jdbc_options], help="list what earlier runs left"
    )
    unused_parser.add_argument("target")
    unused_parser.add_argument(
        "--jdbc-url", help="also list the staging tables in this database"
    )
    unused_parser.add_argument("--jdbc-table", default=HOUSES)
    unused_parser.set_defaults(command=_list_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("housebook").setLevel(logging.INFO)
    arguments.command(arguments)

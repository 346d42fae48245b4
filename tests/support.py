"""Test helpers for building small tables, running SQL specifications and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from housebook.sources.datasets import SCHEMAS, table_path


def make_house(**overrides: str | None) -> dict[str, str | None]:
    """Build a complete, publishable synthetic raw record with optional field overrides."""
    return {
        "house_id": "1",
        "latitude": "55.0",
        "longitude": "37.0",
        "maintenance_year": "1985",
        "square": "100.0",
        "population": "4",
        "region": "Север",
        "locality_name": "Альфа",
        "address": "ул. Мира, д. 1",
        "full_address": "Север, г. Альфа, ул. Мира, д. 1",
        "communal_service_id": "101.0",
        "description": "Жилой дом",
        **overrides,
    }


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "houses_raw"
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet part file in the table's directory."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_nan(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in floats], floats


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in order, replacing NaN with 'NaN' so it compares equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        tuple(map(_normalize_nan, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for rounding in floating-point sums."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, left, right)), f"{left} instead of {right}"


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, statement: str
) -> None:
    """Assert that column names, types and rows match the SQL statement's result on `data_dir`."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, reflecting any action already run on the DataFrame."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()

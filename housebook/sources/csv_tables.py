"""Read a delivery of CSV files into one table with a merged schema and optional type inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housebook.functions.inference import cast_to_inferred_type, infer_column_type
from housebook.operators.joins import join_lookup
from housebook.schema import REGISTER_COLUMNS, make_names_unique
from housebook.sources.csv_bytes import CsvFormat
from housebook.sources.deliveries import (
    Delivery,
    field_at,
    index_in_header,
    is_readable,
    parse_once,
)

# Every task holds the full schema, so deliveries with more distinct column names are rejected.
MAX_COLUMNS = 10_000

_RECORD_KEYS = ("file_id", "record_no")
_VALUE_COLUMNS = {
    "int_value": ("bigint", "int"),
    "double_value": ("double",),
    "text_value": ("string",),
}


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV data. ``rows`` has ``file_id``, ``record_no`` and one column per ``header`` name.

    Empty or duplicate names (ignoring case) are suffixed with '_' to form unique column names.
    """

    rows: DataFrame
    header: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(
            zip(
                self.header,
                (dtype for _, dtype in self.rows.dtypes[len(_RECORD_KEYS) :]),
            )
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per non-null value, with its record key, column name and data type."""
        aliases = [f"c{i}" for i in range(len(self.header))]
        columns = list(zip(map(F.col, aliases), self.types.items())) or [
            (F.lit(None), ("", ""))
        ]
        cell_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                *(
                    (value if dtype in dtypes else F.lit(None))
                    .cast(dtypes[0])
                    .alias(value_column)
                    for value_column, dtypes in _VALUE_COLUMNS.items()
                ),
            )
            for value, (name, dtype) in columns
        ]
        cells_df = self.rows.toDF(*_RECORD_KEYS, *aliases).select(
            *_RECORD_KEYS, F.inline(F.array(*cell_structs))
        )
        return cells_df.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS)
        )


def explode_cells(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks to one row per cell. A chunk with no records yields one null per column."""
    records_df = chunks_df.withColumn("fields", F.explode_outer("records"))
    cells_df = records_df.select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    value = field_at("fields", F.col("index")).alias("value")
    return cells_df.select("file_id", "index", "column_name", value)


def _resolve_column_types(chunks_df: DataFrame, infer_schema: bool) -> dict[str, str]:
    """Map each header name to its type: register columns in schema order, then the rest by name."""
    if infer_schema:
        types_df = (
            explode_cells(chunks_df)
            .groupBy("column_name")
            .agg(infer_column_type(F.col("value")))
        )
    else:
        types_df = chunks_df.select(F.explode("header"), F.lit("string")).distinct()
    types = dict(types_df.take(MAX_COLUMNS + 1))
    if len(types) > MAX_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_COLUMNS} different column names"
        )
    known_columns = [name for name in REGISTER_COLUMNS if name in types]
    return {
        name: types[name]
        for name in [*known_columns, *sorted(types.keys() - set(known_columns))]
    }


def _with_record_offsets(chunks_df: DataFrame) -> DataFrame:
    """Add ``before``, each chunk's record offset within its file. Only chunk sizes are shuffled."""
    offset = F.sum("size").over(Window.partitionBy("file_id").orderBy("piece")) - F.col(
        "size"
    )
    offsets_df = chunks_df.select("file_id", "piece", offset.alias("before")).filter(
        F.col("before") > 0
    )
    return join_lookup(chunks_df, offsets_df, ["file_id", "piece"], "left").fillna(
        {"before": 0}
    )


def read_csv(
    spark: SparkSession,
    delivery: Delivery,
    encoding: str = "UTF-16",
    sep: str = ",",
    infer_schema: bool = False,
) -> CsvTable:
    """Return one row per record in the readable files, numbered from 1 within each file.

    Columns are matched by exact name and are null for files that lack them. With ``infer_schema``,
    each column gets the narrowest of int, bigint, double and string that losslessly represents its
    values across all files. A single '1985.0' then widens all years to double, which is why the
    daily job reads strings. Files are parsed once, regardless of size.
    """

    def filter_and_count_records(chunks_df: DataFrame) -> DataFrame:
        return chunks_df.filter(is_readable()).withColumn("size", F.size("records"))

    files = (
        delivery if isinstance(delivery, str) else delivery.select("file_id", "content")
    )
    chunks_df = parse_once(
        spark, files, filter_and_count_records, CsvFormat(encoding, sep)
    )
    types = _resolve_column_types(chunks_df, infer_schema)
    indexes = {f"index{i}": index_in_header(name) for i, name in enumerate(types)}
    indexed_df = _with_record_offsets(chunks_df).withColumns(indexes)
    records_df = indexed_df.select(
        "*", F.posexplode("records").alias("number", "fields")
    )
    values = (
        cast_to_inferred_type(field_at("fields", F.col(c)), dtype)
        for c, dtype in zip(indexes, types.values())
    )
    df = records_df.select("file_id", F.col("before") + F.col("number") + 1, *values)
    return CsvTable(df.toDF(*make_names_unique([*_RECORD_KEYS, *types])), tuple(types))

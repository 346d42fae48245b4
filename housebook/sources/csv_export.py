"""Write CSV exports and read CSV files with backslash-escaped quotes.

Backslash-escaped files use Spark's built-in reader: they must share a header, each file is read by
one task, and a quoted CRLF is normalized to LF. ``csv_tables.read_csv`` reads all other files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.schema import REGISTER_COLUMNS


def read_escaped_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-16",
    sep: str = ",",
    escape: str = "\\",
    infer_schema: bool = False,
) -> DataFrame:
    """Read all columns of the CSV files at a path or glob pattern, failing on a header mismatch.

    Little-endian files without a byte-order mark need ``encoding="UTF-16LE"``. Jobs read strings
    because schema inference costs a second scan and a single '1985.0' widens all years to double.
    """
    return spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=True,
        encoding=encoding,
        sep=sep,
        escape=escape,
        inferSchema=infer_schema,
    )


def select_register_columns(df: DataFrame) -> DataFrame:
    """Select the twelve register columns by name as strings, filling missing columns with null."""
    missing_columns = {
        name: F.lit(None) for name in REGISTER_COLUMNS if name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        *(F.col(c).cast("string") for c in REGISTER_COLUMNS)
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-16") -> None:
    """Write ``df`` to a new folder in the delivery CSV format, preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

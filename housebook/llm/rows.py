"""Shared DataFrame helpers for the corpus operators: row keys, sampling and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.operators.joins import join_lookup, join_materialized, unique_column_name
from housebook.sources.scratch import materialize

ROW_KEY = ("id_key", "text_key")

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def is_held_out(num_folds: int, column: str = "doc_id") -> Column:
    """Return whether a row is in the holdout fold (1 of ``num_folds``). False for null IDs."""
    return F.coalesce(
        F.crc32(F.col(column).cast("string")) % num_folds == 0, F.lit(False)
    )


def row_key() -> list[Column]:
    """Return a composite hash key that distinguishes documents with null or duplicate IDs."""
    id_key, text_key = ROW_KEY
    return [F.xxhash64("doc_id").alias(id_key), F.xxhash64("text").alias(text_key)]


def join_on_row_key(
    documents: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a materialized DataFrame that has at most one row per ``row_key``."""
    aliases = {key: unique_column_name(documents, key) for key in ROW_KEY}
    keyed_df = documents.withColumns(dict(zip(aliases.values(), row_key())))
    keyed_df = keyed_df.drop(
        *(name for name in results_df.columns if name not in ROW_KEY)
    )
    joined_df = join_materialized(
        keyed_df, results_df.withColumnsRenamed(aliases), list(aliases.values()), how
    )
    return joined_df.drop(*aliases.values())


def keep_first_of_each_group(documents: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Deduplicate documents to one row per ``group``.

    ``groups_df`` holds the row key, ``doc_id`` and ``group`` of every row. The row with the
    smallest ID is kept, with nulls last and ties broken by text hash. Among rows with the same ID
    and text, an arbitrary one is kept.
    """
    count_col = unique_column_name(documents, "_copies")
    counts_df = groups_df.groupBy("doc_id", *ROW_KEY).agg(
        F.min("group").alias("group"), F.count("*").alias(count_col)
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY, count_col)
    first_df = counts_df.groupBy("group").agg(F.min(sort_key).alias("first"))
    keys_df = materialize(
        first_df.select(*(f"first.{name}" for name in (*ROW_KEY, count_col)))
    )
    selected_df = join_on_row_key(documents, keys_df)
    is_duplicate = F.col(count_col) > 1
    if keys_df.filter(is_duplicate).isEmpty():
        return selected_df.drop(count_col)
    deduplicated_df = selected_df.filter(is_duplicate).dropDuplicates(
        ["doc_id", "text"]
    )
    return selected_df.filter(~is_duplicate).union(deduplicated_df).drop(count_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return a materialized sample of at most ``max_rows`` rows, deduplicated on ``key_cols``.

    The hash of ``key_cols`` is added as ``draw``. Rows with the lowest hashes are selected, so the
    sample is independent of row order and partitioning, and duplicates count once. Only the hashes
    are sorted; the full rows stay distributed.
    """
    hashed_df = df.withColumn("draw", F.xxhash64(*key_cols))
    hashes_df = materialize(hashed_df.select("draw").distinct())
    num_hashes = hashes_df.count()
    if num_hashes > max_rows:
        # Hashes are uniformly distributed, so this cutoff keeps about twice the sample size.
        cutoff = min(2**63 - 1, -(2**63) + 2**64 * (2 * max_rows + 100) // num_hashes)
        lowest_df = (
            hashes_df.filter(F.col("draw") <= cutoff).orderBy("draw").limit(max_rows)
        )
        hashed_df = hashed_df.filter(
            F.col("draw") <= lowest_df.agg(F.max("draw")).first()[0]
        )
    deduplicated_df = hashed_df.groupBy("draw").agg(
        F.min(F.struct(*df.columns)).alias("row")
    )
    return materialize(deduplicated_df.select("draw", "row.*"))


def with_row_numbers(
    df: DataFrame, sort_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers ordered by ``sort_cols``. Ties are numbered in arbitrary order.

    Range partitions are sorted in parallel, and each is offset by the row count of the preceding
    ones. The input partition ID is a tiebreaker, so a heavily skewed sort key can span several
    range partitions.
    """
    ranged_df = df.withColumn(output_col, F.spark_partition_id()).repartitionByRange(
        *sort_cols, output_col
    )
    sorted_df = ranged_df.sortWithinPartitions(*sort_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    partition_col = unique_column_name(sorted_df, "_range")
    offset_col = unique_column_name(sorted_df, "_shift")
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    materialized_df = materialize(sorted_df).withColumn(
        partition_col, F.shiftright(output_col, _ROW_BITS)
    )
    preceding_rows = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets_df = materialized_df.groupBy(partition_col).count()
    offsets_df = offsets_df.select(
        partition_col,
        (preceding_rows - F.shiftleft(partition_col, _ROW_BITS)).alias(offset_col),
    )
    numbered_df = join_lookup(materialized_df, offsets_df, [partition_col]).withColumn(
        output_col, F.col(output_col) + F.col(offset_col)
    )
    return numbered_df.drop(partition_col, offset_col)

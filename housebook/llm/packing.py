"""Build training batches using length buckets that minimize padding.

Every sequence is padded to the upper boundary of its bucket. The boundaries come from dynamic
programming over the length histogram of the whole corpus, which has at most one row per possible
length. Within a bucket, sequences are shuffled and assigned to batches that fill a token budget.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.llm.batches import per_row
from housebook.llm.rows import text_or_empty
from housebook.llm.tokenizer import Tokenizer
from housebook.operators.joins import join_lookup, unique_column_name
from housebook.sources.scratch import materialize

MAX_LENGTH = 2048
BUCKETS = 16
TOKEN_BUDGET = 65_536

# Each bucket's sequences are sorted in hash ranges of about this many tokens.
_RANGE_TOKENS = 2**20


@dataclass(frozen=True)
class Bucket:
    padded_length: int
    sequences: int


def compute_optimal_buckets(histogram: dict[int, int], buckets: int) -> list[Bucket]:
    """Return at most ``buckets`` buckets that minimize padding; ties favor lower boundaries."""
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths[1:])], dtype=np.int64
    )
    # cost[end] is the minimum padded token count for all sequences of length up to lengths[end].
    cost = lengths * cumulative_counts
    backpointers = [np.zeros(len(lengths), int)]
    for _ in range(min(buckets, len(histogram)) - 1):
        next_cost = cost.copy()
        best_split = np.zeros(len(lengths), int)
        for end in range(1, len(lengths)):
            split_costs = cost[:end] + lengths[end] * (
                cumulative_counts[end] - cumulative_counts[:end]
            )
            best_split[end] = split_costs.argmin()
            next_cost[end] = split_costs[best_split[end]]
        cost = next_cost
        backpointers.append(best_split)

    optimal_buckets, end = [], len(histogram)
    while end:
        start = backpointers.pop()[end]
        optimal_buckets.append(
            Bucket(
                int(lengths[end]),
                int(cumulative_counts[end] - cumulative_counts[start]),
            )
        )
        end = start
    return optimal_buckets[::-1]


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(tokenizer.end_id).newbyteorder("<")


def _split_into_binary_sequences(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Like ``split_into_sequences``, with ids as bytes, which are faster to store and shuffle."""

    def tokenize_and_split(text: str) -> list[tuple]:
        ids = np.append(tokenizer.encode(text), tokenizer.end_id).astype(
            _token_id_dtype(tokenizer)
        )
        parts = [
            (offset, ids[offset : offset + max_length])
            for offset in range(0, len(ids), max_length)
        ]
        return [(start, len(part), part.tobytes()) for start, part in parts]

    return_type = "array<struct<token_start: long, n_tokens: int, input_ids: binary>>"
    exploded = F.posexplode_outer(
        per_row(tokenize_and_split, return_type, text_or_empty())
    ).alias("part", "cut")
    return documents.select("doc_id", exploded).select("doc_id", "part", "cut.*")


def _with_id_arrays(sequences: DataFrame, id_dtype: np.dtype) -> DataFrame:
    def deserialize_ids(ids: bytes) -> np.ndarray:
        return np.frombuffer(ids, id_dtype).astype(np.int32)

    return sequences.withColumn(
        "input_ids", per_row(deserialize_ids, "array<int>", F.col("input_ids"))
    )


def split_into_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append an end token and split into sequences up to ``max_length``.

    Returns ``doc_id``, ``part``, ``token_start``, ``n_tokens`` and, with ``keep_ids``,
    ``input_ids``. Nothing is truncated: a long text yields several parts, and a null or empty text
    yields only the end token. Null ids and duplicate rows get no special handling.
    """
    sequences = _split_into_binary_sequences(documents, tokenizer, max_length)
    return (
        _with_id_arrays(sequences, _token_id_dtype(tokenizer))
        if keep_ids
        else sequences.drop("input_ids")
    )


def _shuffle_within_buckets(
    bucketed: DataFrame, num_ranges: Column, seed: int, rank_col: str
) -> DataFrame:
    """Rank the sequences of each bucket from 0, ordered by a seeded hash.

    The hash is uniform, so range partitioning needs no sampling. Range sizes are counted from the
    narrow columns only, so the sequences themselves are shuffled once.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "part")
    range_col = unique_column_name(bucketed, "_range")
    with_range = bucketed.withColumn(
        range_col, F.floor(sort_hash / 2.0**64 * num_ranges)
    )
    offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy(range_col)
    ) - F.col("count")
    offsets = (
        with_range.groupBy("bucket", range_col)
        .count()
        .select("bucket", range_col, offset.alias(rank_col))
    )
    window = Window.partitionBy("bucket", range_col).orderBy(
        sort_hash, "doc_id", "part", "n_tokens"
    )
    with_offset = join_lookup(with_range, offsets, ["bucket", range_col])
    return with_offset.withColumn(
        rank_col, F.col(rank_col) + F.row_number().over(window) - 1
    ).drop(range_col)


def pack_sequences(
    sequences: DataFrame,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence (``doc_id``, ``part``, ``n_tokens``) to a batch and slot.

    Adds ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Batch size times padded length
    never exceeds ``token_budget``, and only the last batch of a bucket can be partial. Batches and
    slots are numbered consecutively from 0, regardless of partitioning; duplicate rows get adjacent
    slots. Sequences with a null or zero length are dropped, and empty input gives empty output.
    Raises ``ValueError`` if a sequence is longer than the budget.
    """
    length = F.col("n_tokens")
    non_empty = materialize(sequences.filter(length > 0))
    # Clamp all lengths over the budget to one value to bound the size of the histogram.
    histogram = dict(
        non_empty.groupBy(F.least(length, F.lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )
    optimal_buckets = compute_optimal_buckets(histogram, buckets) or [Bucket(1, 0)]
    batch_sizes = [token_budget // bucket.padded_length for bucket in optimal_buckets]
    batch_counts = [
        -(-bucket.sequences // size)
        for bucket, size in zip(optimal_buckets, batch_sizes)
    ]

    def lookup_by_bucket(values) -> Column:
        return F.lit(list(values))[F.col("bucket")]

    boundaries = F.lit([bucket.padded_length for bucket in optimal_buckets])
    bucketed = non_empty.withColumn(
        "bucket", F.size(F.filter(boundaries, lambda boundary: boundary < length))
    )
    num_ranges = lookup_by_bucket(
        -(-b.sequences * b.padded_length // _RANGE_TOKENS) for b in optimal_buckets
    )
    rank_col = unique_column_name(bucketed, "_number")
    rank = F.col(rank_col)
    batch_index = F.call_function("div", rank, lookup_by_bucket(batch_sizes))
    batch_cols = {
        "padded_length": boundaries[F.col("bucket")],
        "batch_id": lookup_by_bucket(accumulate(batch_counts, initial=0)) + batch_index,
        "slot": (rank % lookup_by_bucket(batch_sizes)).cast("int"),
    }
    return (
        _shuffle_within_buckets(bucketed, num_ranges, seed, rank_col)
        .withColumns(batch_cols)
        .drop(rank_col)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into training batches, returning one row per slot with its ``input_ids``.

    Texts are split as in ``split_into_sequences`` and batched as in ``pack_sequences``. Use
    ``collate`` to pad the result.
    """
    packed = pack_sequences(
        _split_into_binary_sequences(documents, tokenizer, max_length),
        buckets,
        token_budget,
        seed,
    )
    batch_cols = "bucket", "padded_length", "batch_id", "slot"
    rows = packed.select(
        "doc_id", "part", "token_start", "n_tokens", *batch_cols, "input_ids"
    )
    return _with_id_arrays(rows, _token_id_dtype(tokenizer))


def collate(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch, with a padded ``input_ids`` matrix and the unpadded ``lengths``.

    The input must include ``input_ids``. The token budget bounds the size of each collected group.
    """
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    row = F.struct("slot", "n_tokens", F.concat("input_ids", padding).alias("ids"))
    batches = packed.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(row)).alias("rows")
    )
    matrix = F.col("rows.ids").alias("input_ids")
    lengths = F.col("rows.n_tokens").alias("lengths")
    return batches.select("batch_id", matrix, lengths)

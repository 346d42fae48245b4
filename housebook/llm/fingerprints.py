"""Weighted SimHash document fingerprints and near-duplicate search using permuted block tables.

Each table permutes the fingerprint so that its key blocks come first, then indexes it by that
prefix. Two fingerprints within the Hamming radius share a prefix in at least one table, so the
search has no false negatives (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007).
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import per_row
from housebook.llm.rows import text_or_empty
from housebook.llm.simhash import (
    BITS,
    SLICE_ROWS,
    TileBatch,
    block_value,
    hamming_distance,
    choose_key_blocks,
    mask_of,
    search_cells,
    hash_terms,
    compute_simhash,
)
from housebook.operators.joins import join_lookup, unique_column_name
from housebook.sources.scratch import materialize

DEFAULT_RADIUS = 3

_FULL_WEIGHT_BYTES = 12
_WEIGHT_STEPS = 8

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def weighted_simhash(text: Column) -> Column:
    """Compute the SimHash of a text's lowercased words as a long, or 0 if it is null or has none.

    A word's weight is 1 + ln(term frequency), multiplied by its length capped at 12 bytes. Length
    is a proxy for rarity: it stops function words from dominating the bits and, unlike a corpus
    statistic, keeps fingerprints stable across corpora. Weights are integers, so the sums are exact.
    """

    def fingerprint(value: str | None) -> int:
        terms = Counter((value or "").lower().encode().split())
        term_freqs = np.fromiter(terms.values(), float, len(terms))
        lengths = np.minimum(
            np.fromiter(map(len, terms), float, len(terms)), _FULL_WEIGHT_BYTES
        )
        weights = np.rint(_WEIGHT_STEPS * (1 + np.log(term_freqs))) * lengths
        return compute_simhash(hash_terms(terms), weights)

    return per_row(fingerprint, "long", text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for equal fingerprints, about 0.5 if unrelated."""
    return 1 - hamming_distance(left, right) / BITS


def _permuted_prefix(fingerprint: Column, key_blocks: Sequence[range]) -> Column:
    prefix = F.lit(0).cast("long")
    for block in key_blocks:
        prefix = F.shiftleft(prefix, len(block)).bitwiseOR(
            block_value(fingerprint, block)
        )
    return prefix


def _search_pairs(
    distinct_df: DataFrame,
    radius: int,
    build_batch: Callable[[TileBatch, PairBatches], pa.RecordBatch],
    schema: str,
    slice_rows: int,
) -> DataFrame:
    """Pass each pair within ``radius`` to ``build_batch`` exactly once.

    A pair is emitted by the first table in which both fingerprints have the same prefix.
    """
    tables = choose_key_blocks(radius, distinct_df.count())

    def iter_similar_pairs(tiles: TileBatch) -> PairBatches:
        fingerprints = tiles.column("fingerprint").view(np.uint64)
        for left, right in tiles.pairs():
            within_radius = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            left = left[within_radius]
            right = right[within_radius]
            is_first_match = tiles.answers_for(left, right)
            yield left[is_first_match], right[is_first_match]

    def search(tiles: TileBatch) -> pa.RecordBatch:
        return build_batch(tiles, iter_similar_pairs(tiles))

    prefixes = F.array(
        *(_permuted_prefix(F.col("fingerprint"), key_blocks) for key_blocks in tables)
    )
    entries = distinct_df.select("*", F.posexplode(prefixes).alias("table", "cell"))
    return search_cells(
        entries, list(map(mask_of, tables)), radius, search, schema, slice_rows
    )


def find_similar_fingerprints(
    df: DataFrame, radius: int = DEFAULT_RADIUS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return every pair ``a`` < ``b`` of distinct ``fingerprint`` values within ``radius``.

    Fingerprints are deduplicated and nulls are dropped before the search.
    """

    def build_pair_batch(tiles: TileBatch, pairs: PairBatches) -> pa.RecordBatch:
        sorted_pairs = np.sort(
            tiles.column("fingerprint")[np.hstack(list(pairs))], axis=0
        )
        return pa.record_batch({"a": sorted_pairs[0], "b": sorted_pairs[1]})

    distinct_df = materialize(df.select("fingerprint").dropna().distinct())
    pairs_df = _search_pairs(
        distinct_df, radius, build_pair_batch, "a long, b long", slice_rows
    )
    return pairs_df.withColumn("distance", hamming_distance(F.col("a"), F.col("b")))


def with_neighbour_stats(
    df: DataFrame, radius: int = DEFAULT_RADIUS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add neighbour statistics for each row's ``fingerprint`` without materializing the pairs.

    ``neighbours`` counts the other rows within ``radius``, including identical fingerprints and
    duplicate rows. ``lowest_neighbour`` is the minimum ``doc_id`` within the radius, including the
    row's own; null ids are counted but excluded from the minimum. Both columns are null for a null
    fingerprint. The input is scanned twice.
    """
    null_id_sentinel = np.iinfo(np.int64).max

    def build_stats_batch(tiles: TileBatch, pairs: PairBatches) -> pa.RecordBatch:
        row_counts = tiles.column("copies")
        ids = tiles.column("lowest")
        n_neighbours = np.zeros_like(row_counts)
        min_ids = ids.copy()
        for pair in pairs:
            for left, right in (pair, pair[::-1]):
                n_neighbours[left] += row_counts[right]
                min_ids[left] = np.minimum(min_ids[left], ids[right])
        columns = {
            "fingerprint": tiles.column("fingerprint"),
            "copies": n_neighbours,
            "lowest": min_ids,
        }
        return pa.record_batch(columns).filter(pa.array(n_neighbours > 0))

    min_id = F.coalesce(F.min("doc_id").cast("long"), F.lit(null_id_sentinel))
    grouped = df.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    distinct_df = materialize(
        grouped.agg(F.count("*").alias("copies"), min_id.alias("lowest"))
    )
    partial_stats = _search_pairs(
        distinct_df, radius, build_stats_batch, distinct_df.schema.toDDL(), slice_rows
    )
    join_key = unique_column_name(df, "_fingerprint")
    stats = distinct_df.union(partial_stats).groupBy(
        F.col("fingerprint").alias(join_key)
    )
    stats = stats.agg(
        (F.sum("copies") - 1).alias("neighbours"),
        F.nullif(F.min("lowest"), F.lit(null_id_sentinel)).alias("lowest_neighbour"),
    )
    keyed = df.drop("neighbours", "lowest_neighbour").withColumn(
        join_key, F.col("fingerprint")
    )
    return join_lookup(keyed, stats, [join_key], "left").drop(join_key)


def compare_revisions(revisions: DataFrame, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Fingerprint each ``text`` and its ``edited`` version, and compare them with other documents.

    ``near_edited`` is the Hamming similarity of the two versions. ``near_next`` is the similarity of
    the text to the document referenced by ``next_id``, or null if there is none. If that id is
    duplicated, the lowest fingerprint is used. Null text is treated as empty. Every row is returned
    once, with the columns added by ``with_neighbour_stats``.
    """
    text = text_or_empty()
    edited = text_or_empty("edited")
    fingerprint = F.col("fingerprint")
    fingerprints = materialize(
        revisions.select(
            "doc_id",
            "next_id",
            F.length(text).cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            weighted_simhash(text).alias("fingerprint"),
            weighted_simhash(edited).alias("edited_fingerprint"),
        )
    )
    next_docs = fingerprints.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min(fingerprint).alias("next")
    )
    return join_lookup(
        with_neighbour_stats(fingerprints, radius), next_docs, ["next_id"], "left"
    ).select(
        *fingerprints.drop("next_id").columns,
        hamming_similarity(fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        hamming_similarity(fingerprint, F.col("next")).alias("near_next"),
        "neighbours",
        "lowest_neighbour",
    )

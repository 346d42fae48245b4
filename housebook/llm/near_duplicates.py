"""Near-duplicate detection by SimHash, using a pivot distance table for the search.

A pivot is a fixed reference fingerprint. By the triangle inequality, if two fingerprints are within
the radius, their distances to any pivot differ by at most the radius. Pairs are therefore pruned on
the largest difference between their two rows of the distance table, and the exact Hamming distance
is computed only for the remaining candidates.

Pruning alone would still scan all pairs, so the pivots are also used to partition the rows. Pivots
come in families whose members differ only on that family's key blocks. If two fingerprints match on
those blocks, their distances to the family's pivots differ by a constant, so their distances
relative to the first pivot are equal. These relative distances form the bucket key (``cell``), and
every pair within the radius shares a bucket in at least one family.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import per_row
from housebook.llm.rows import keep_first_of_each_group, row_key, text_or_empty
from housebook.llm.simhash import (
    BITS,
    SLICE_ROWS,
    TileBatch,
    hamming_distance,
    choose_key_blocks,
    mask_of,
    search_cells,
    to_signed_long,
    hash_terms,
    compute_simhash,
)
from housebook.llm.words import word_shingles
from housebook.operators.components import connected_components
from housebook.operators.joins import join_lookup, join_materialized
from housebook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Edges are contracted across the cluster until at most this many remain for a single task.
_REMAINING_EDGES_THRESHOLD = 10_000


def shingle_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text's word shingles, including repeated ones, as a long.

    A-Z is lowercased and words are split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        hashes = hash_terms(word_shingles(data, shingle_words))
        return compute_simhash(hashes, np.ones(len(hashes), np.float32))

    return per_row(compute_fingerprint, "long", text.cast("binary"))


def build_pivot_families(masks: list[int]) -> list[list[int]]:
    """Build one pivot family per table, with members random on key blocks and equal elsewhere."""
    random_bits = random.Random(0).getrandbits
    # Each distance carries about two bits of information, so this many pivots capture nearly all
    # of the information in the key blocks.
    family_size = max(mask.bit_count() for mask in masks) // 2 + 2
    bases = [random_bits(BITS) for _ in masks]
    return [
        [to_signed_long(base ^ (random_bits(BITS) & mask)) for _ in range(family_size)]
        for base, mask in zip(bases, masks)
    ]


def _label_components(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the smallest node in its component."""
    root = np.arange(num_nodes)
    while len(pairs := pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]):
        np.minimum.at(root, root[pairs].max(axis=1), root[pairs].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return root


def find_pivot_edges(
    fingerprints: DataFrame, radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values within ``radius``.

    Each matching pair belongs to one tile, and each task merges its pairs locally. The edges give
    the same connected components as the full set of matching pairs, but each fingerprint emits at
    most one edge per tile it appears in.
    """
    key_masks = [
        mask_of(blocks) for blocks in choose_key_blocks(radius, fingerprints.count())
    ]
    families = build_pivot_families(key_masks)
    # The first pivots of the different families are far apart, so prune with those first.
    pivots = np.array(families, np.int64).T.ravel().view(np.uint64)
    stages = slice(len(families)), slice(len(families), None)

    def find_edges(tiles: TileBatch) -> pa.RecordBatch:
        nodes, row_to_node = np.unique(tiles.column("fingerprint"), return_inverse=True)
        bits = nodes.view(np.uint64)
        distances = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
        matches = []
        for left, right in tiles.pairs():
            for stage in stages:
                diffs = np.abs(
                    distances[row_to_node[left], stage]
                    - distances[row_to_node[right], stage]
                )
                is_candidate = diffs.max(axis=1) <= radius
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = (
                np.bitwise_count(bits[row_to_node[left]] ^ bits[row_to_node[right]])
                <= radius
            )
            matches.append(np.column_stack([left[is_match], right[is_match]]))
        pairs = np.concatenate(matches)
        roots = nodes[
            _label_components(
                row_to_node[pairs[tiles.answers_for(*pairs.T)]], len(nodes)
            )
        ]
        return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    distances = F.transform(
        "pivots", lambda pivot: hamming_distance(F.col("fingerprint"), pivot)
    )
    relative_distances = F.transform(
        "distances", lambda distance: distance - F.col("distances")[0]
    )
    entries = (
        fingerprints.select(
            "fingerprint", F.posexplode(F.lit(families)).alias("table", "pivots")
        )
        .select("table", "fingerprint", distances.alias("distances"))
        .select("table", F.xxhash64(relative_distances).alias("cell"), "fingerprint")
    )
    return search_cells(
        materialize(entries),
        key_masks,
        radius,
        find_edges,
        "a long, b long",
        slice_rows,
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and numeric ``group`` id."""
    fingerprint = shingle_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(*row_key(), "doc_id", fingerprint))
    edges = find_pivot_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges, _REMAINING_EDGES_THRESHOLD)
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    joined = join_materialized(fingerprints, component_lookup, ["fingerprint"], "left")
    return joined.withColumn("group", F.coalesce("component", "fingerprint")).drop(
        "component"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints match at a Hamming distance of at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    matched like any other. Rows with a null id are grouped normally but never supply the
    ``component_id``, so it is null for a group with only null ids. Duplicate rows are all returned,
    other columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id, nulls last, breaking ties by text hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    return keep_first_of_each_group(
        documents, _assign_groups(documents, shingle_words, max_distance)
    )

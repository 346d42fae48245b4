"""Near-duplicate detection by Jaccard similarity of word shingles, using HyperMinHash LSH.

1. Sketch each text once. Texts with identical shingle sets collapse into one *node*.
2. Nodes that match on a band of registers share an LSH bucket (``cell``). Most nodes share no
   bucket and need no further work.
3. Boilerplate creates hot buckets of dissimilar texts. Their nodes are re-bucketed by prefix
   filtering: each is indexed by its rarest shingles, one of which any similar set must contain
   (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). This
   step loses no pairs.
4. First pass: compare each node with its *leader*, the most representative node it shares a bucket
   with, in blocks of bounded size. A near-duplicate cluster of any size is therefore connected with
   one block assignment per text.
5. Final pass: if a bucket still spans several components, compare the nodes outside the leader's
   component with all of the bucket's blocks.

Candidate pairs exist only within a task. The sketch estimate prunes most of them, the rest are
verified on the full shingle sets, and already connected pairs are skipped. Only step 5 can be
quadratic, in the number of texts that are very close to a large cluster but not connected to it.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched, count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.llm.batches import iter_rows, per_row
from housebook.llm.hyperminhash import (
    REGISTER_DTYPE,
    LshBanding,
    estimate_jaccard,
    sketch,
)
from housebook.llm.rows import ROW_KEY, keep_first_of_each_group, row_key, text_or_empty
from housebook.llm.simhash import hash_terms
from housebook.llm.words import word_shingles
from housebook.operators.components import connected_components
from housebook.operators.joins import join_lookup, join_materialized
from housebook.sources.scratch import materialize, materialize_with_cleanup

# An LSH bucket with more nodes than this is hot and falls back to prefix filtering.
CROWD = 64
# Target number of nodes per block; blocks hold fewer if the nodes have more shingles than typical.
BLOCK_NODES = 256

_TYPICAL_SHINGLES = 1024
_REMAINING_EDGES_THRESHOLD = 10_000
_EDGES_PER_BATCH = 10_000
_UNBOUNDED_SIZE = 2**62


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and minimum Jaccard similarity, in percent, for texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"no link is defined by {self}")

    @cached_property
    def banding(self) -> LshBanding:
        return LshBanding(self.percent / 100)

    def shingles(self, data: bytes) -> set[bytes]:
        return set(word_shingles(data, self.shingle_words))

    def hashes(self, data: bytes) -> np.ndarray:
        return np.sort(hash_terms(self.shingles(data)))


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("data")


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``doc_id``, ``row`` id, ``node``, ``size``, ``sketch``, ``bands``."""

    def sketch_text(data: bytes) -> tuple:
        hashes = similarity.hashes(data)
        registers = sketch(hashes)
        content_hash = xxhash.xxh3_128_digest(hashes.tobytes())
        return (
            content_hash,
            len(hashes),
            registers.tobytes(),
            similarity.banding.keys(registers),
        )

    return_type = (
        "struct<content: binary, size: long, sketch: binary, bands: array<long>>"
    )
    sketch_struct = per_row(sketch_text, return_type, _text_bytes()).alias("described")
    rows = documents.select(*row_key(), "doc_id", sketch_struct)
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(rows.select(*ROW_KEY, "doc_id", row_id, "described.*"))
    content_groups = rows.filter(F.col("size") > 0).groupBy("content")
    content_groups = content_groups.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        rows, content_groups.filter(F.col("copies") > 1), ["content"], "left"
    )
    return joined.withColumn("node", F.coalesce("node", "row"))


def _build_prefix_filter_entries(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build prefix-filter entries so that similar nodes collide on their rarest shared shingle.

    If a shingle is the rarest one shared, no rarer shingle is in the overlap, which bounds the size
    of a matching set. ``reach`` is that bound. ``oddness`` is low for nodes of common shingles.
    """

    def shingle_hashes(data: bytes) -> np.ndarray:
        return similarity.hashes(data).view(np.int64)

    cell = F.explode(per_row(shingle_hashes, "array<long>", F.col("data"))).alias(
        "cell"
    )
    node_shingles = materialize(nodes.select("node", "size", cell))
    shared_shingles = node_shingles.groupBy("cell").count().filter(F.col("count") > 1)
    size = F.col("size")
    percent = similarity.percent
    node_window = Window.partitionBy("node")
    remaining = (
        F.row_number().over(node_window.orderBy(F.desc("count"), "cell")).cast("long")
    )
    ranked = join_lookup(node_shingles, shared_shingles, ["cell"]).withColumns(
        {"remaining": remaining, "oddness": -F.sum("count").over(node_window) / size}
    )
    max_match_size = (
        F.call_function("div", F.col("remaining") * (100 + percent), F.lit(percent))
        - size
    )
    prefixes = ranked.filter(100 * F.col("remaining") >= percent * size)
    return prefixes.select(
        "cell", "node", "size", max_match_size.alias("reach"), "oddness"
    )


def _find_candidates(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that share an LSH band, with their texts, and bucket entries to search."""
    distinct_nodes = sketches.filter(F.col("node") == F.col("row"))
    band_entries = distinct_nodes.select(
        "node", "size", F.explode("bands").alias("cell")
    )
    shared_buckets = band_entries.groupBy("cell").count().filter(F.col("count") > 1)
    collisions = materialize(join_lookup(band_entries, shared_buckets, ["cell"]))

    is_hot = F.col("count") > CROWD
    max_bucket_sizes = collisions.groupBy("node").agg(F.max("count").alias("count"))
    candidates = join_lookup(
        distinct_nodes.select(*ROW_KEY, "node", "size", "sketch"),
        max_bucket_sizes,
        ["node"],
    )
    candidates = materialize(candidates)
    keyed_texts = documents.select(*row_key(), _text_bytes())
    texts = join_materialized(
        keyed_texts, candidates.select(*ROW_KEY, "node"), ROW_KEY
    ).dropDuplicates(["node"])
    nodes = materialize(
        texts.select("node", "data").join(candidates.hint("merge"), "node")
    )

    default_cols = F.lit(_UNBOUNDED_SIZE).alias("reach"), F.lit(0.0).alias("oddness")
    lsh_entries = collisions.filter(~is_hot).select(
        "cell", "node", "size", *default_cols
    )
    entries = materialize(
        lsh_entries.union(
            _build_prefix_filter_entries(nodes.filter(is_hot), similarity)
        )
    )
    buckets = entries.groupBy("cell").agg(
        F.min(F.struct("oddness", "node")).alias("first"),
        F.min("size").alias("smallest"),
        F.count("*").alias("count"),
    )
    leader_cols = F.col("first.node").alias("leader"), F.col("first.oddness").alias(
        "oddness"
    )
    buckets = buckets.filter(F.col("count") > 1).select(
        "cell", "smallest", *leader_cols
    )
    with_leader = join_lookup(entries.drop("oddness"), buckets, ["cell"])
    return nodes, materialize(
        with_leader.filter(F.col("reach") >= F.col("smallest")).drop("smallest")
    )


def _assign_blocks(nodes: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition the nodes of each key group into blocks of bounded size."""
    weighted_count = F.sum(F.greatest(F.col("size") / _TYPICAL_SHINGLES, F.lit(1)))
    block_counts = nodes.groupBy(*keys).agg(
        F.ceil(weighted_count / BLOCK_NODES).alias("blocks")
    )
    with_counts = join_lookup(
        nodes, block_counts.filter(F.col("blocks") > 1), keys, "left"
    )
    block = F.xxhash64(*keys, F.pmod(F.xxhash64("node"), "blocks"))
    return with_counts.withColumn("block", block).drop("blocks")


def _find_edges_in_block(
    rows: list[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge the components of similar rows on opposite sides of a comparison.

    Rows on side 0 are all compared with each other. Already merged components yield no edge.
    """
    _, sides, components, sizes, sketches, texts = zip(*rows)
    sides, components, sizes = np.array(sides), np.array(components), np.array(sizes)
    registers = np.frombuffer(b"".join(sketches), REGISTER_DTYPE).reshape(
        len(sizes), -1
    )
    shingle_to_id = defaultdict(count().__next__)

    @cache
    def get_shingle_ids(index: int) -> np.ndarray:
        return np.fromiter(
            map(shingle_to_id.__getitem__, similarity.shingles(texts[index])), np.int32
        )

    for probe in range(len(sizes) - 1):
        candidates = np.arange(probe + 1, len(sizes))
        candidates = candidates[
            (sides[candidates] == -sides[probe])
            & (components[candidates] != components[probe])
        ]
        if len(candidates):
            estimates = estimate_jaccard(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= similarity.banding.lowest_estimate]
        if not len(candidates):
            continue
        probe_shingles, *candidate_shingles = map(
            get_shingle_ids, [probe, *candidates.tolist()]
        )
        in_probe = np.zeros(len(shingle_to_id), bool)
        in_probe[probe_shingles] = True
        offsets = sizes[candidates].cumsum() - sizes[candidates]
        overlap = np.add.reduceat(
            in_probe[np.concatenate(candidate_shingles)], offsets, dtype=np.int64
        )
        is_similar = 100 * overlap >= similarity.percent * (
            sizes[probe] + sizes[candidates] - overlap
        )
        matched_components = np.unique(components[candidates[is_similar]])
        yield from (
            (int(components[probe]), other) for other in matched_components.tolist()
        )
        components[np.isin(components, matched_components)] = components[probe]


def _links(
    visits: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join texts to their assignments (``meeting``, ``side``, ``component``) and find the edges.

    ``meeting`` identifies a comparison group, whose rows are compared in ``turn`` order.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), lambda row: row[0])
        edges = (
            pair
            for _, group in groups
            for pair in _find_edges_in_block(list(group), similarity)
        )
        for pairs in batched(edges, _EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(pairs, np.int64).T), names=["a", "b"])

    texts = nodes.select("node", "size", "sketch", "data")
    partitioned = join_lookup(texts, visits, ["node"]).repartition("meeting")
    ordered = partitioned.sortWithinPartitions("meeting", "turn", "node")
    comparison_rows = ordered.select(
        "meeting", "side", "component", "size", "sketch", "data"
    )
    return materialize(comparison_rows.mapInArrow(find_edges, "a long, b long"))


def _build_first_pass_assignments(node_blocks: DataFrame) -> DataFrame:
    """Assign nodes to their blocks and replicate leaders, sorted first, to their followers'."""
    node = F.explode(F.array("node", "family")).alias("node")
    return (
        node_blocks.select("block", "family", node)
        .distinct()
        .select(
            "node",
            F.col("block").alias("meeting"),
            F.lit(0).alias("side"),
            F.col("node").alias("component"),
            (F.col("node") != F.col("family")).alias("turn"),
        )
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    joined = join_materialized(rows, components.toDF(node, name), [node], "left")
    return joined.withColumn(name, F.coalesce(name, node))


def _filter_unresolved_entries(
    entries: DataFrame, node_blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries of buckets that span both multiple blocks and multiple components."""
    assigned = join_materialized(
        entries, node_blocks.select("node", "family", "block"), ["node"]
    )
    assigned = _with_component(assigned, components, "node", "component")
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("component") < F.max("component")
    )
    buckets = (
        assigned.groupBy("cell")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("cell")
    )
    unresolved = join_lookup(assigned.drop("block"), buckets, ["cell"])
    with_leader_component = _with_component(unresolved, components, "leader", "main")
    return materialize(
        with_leader_component.withColumn("outside", F.col("component") != F.col("main"))
    )


def _build_final_pass_assignments(entries: DataFrame) -> DataFrame:
    """Assign each node outside a bucket's main component to groups with all its possible matches.

    These outliers get separate blocks, so the many connected nodes are replicated only to those few.
    """
    nodes = entries.groupBy("node", "family", "size").agg(
        F.max("outside").alias("apart")
    )
    blocks = _assign_blocks(materialize(nodes), "family", "apart").select(
        "node", "block"
    )
    all_entries = join_lookup(entries, blocks, ["node"])
    outliers = all_entries.filter("outside")

    def join_candidate_blocks(probes: DataFrame, targets: DataFrame) -> DataFrame:
        block_bounds = targets.groupBy("cell", F.col("block").alias("host")).agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
        may_match = (F.col("smallest") <= F.col("reach")) & (
            F.col("size") <= F.col("farthest")
        )
        return join_lookup(probes, block_bounds, ["cell"]).filter(may_match)

    block = F.col("block")
    target_block = F.col("host")
    side = (block < target_block).cast("int") - (block > target_block).cast("int")
    assignments = join_candidate_blocks(all_entries, outliers).union(
        join_candidate_blocks(outliers, all_entries)
    )
    return assignments.select(
        "node",
        F.xxhash64(F.least(block, target_block), F.greatest(block, target_block)).alias(
            "meeting"
        ),
        side.alias("side"),
        "component",
        side.alias("turn"),
    ).distinct()


def _find_components(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge."""
    nodes, entries = _find_candidates(documents, sketches, similarity)
    best_leader = F.min(F.struct("oddness", "leader"))["leader"].alias("family")
    node_leaders = materialize(entries.groupBy("node", "size").agg(best_leader))
    node_blocks = materialize(_assign_blocks(node_leaders, "family"))
    edges = _links(_build_first_pass_assignments(node_blocks), nodes, similarity)
    components = connected_components(edges, _REMAINING_EDGES_THRESHOLD)

    unresolved = _filter_unresolved_entries(entries, node_blocks, components)
    if unresolved.isEmpty():
        return components
    additional_edges = _links(
        _build_final_pass_assignments(unresolved), nodes, similarity
    )
    if additional_edges.isEmpty():
        return components
    return connected_components(
        additional_edges.union(components), _REMAINING_EDGES_THRESHOLD
    )


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and numeric ``group`` id."""

    def compute_groups() -> DataFrame:
        sketches = _compute_sketches(documents, similarity)
        components = _find_components(documents, sketches, similarity)
        grouped = _with_component(sketches, components, "node", "group")
        return grouped.select(
            *ROW_KEY, "doc_id", F.col("size").alias("n_shingles"), "group"
        )

    return materialize_with_cleanup(documents.sparkSession, compute_groups)


def find_similar_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    marked ``kept``. Every edge is verified on the full shingle sets. LSH banding misses about one
    in 100,000 pairs exactly at the threshold, and far fewer above it.

    Null, empty and whitespace-only texts have no shingles and match nothing. Rows with a null id
    are grouped normally but never supply the ``component_id``, so a group with only null ids has a
    null ``component_id`` and is kept. Duplicate rows are all returned, other columns are ignored,
    and empty input gives empty output.
    """
    grouped = _assign_groups(documents, similarity)
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("rows")
    )
    joined = join_lookup(
        grouped, group_stats.filter(F.col("rows") > 1), ["group"], "left"
    )
    component_id = F.coalesce("name", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_similar(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_similar_groups`` group, preserving all columns.

    Keeps the row with the smallest id, nulls last. Rows with the same id and text are kept once.
    """
    return keep_first_of_each_group(documents, _assign_groups(documents, similarity))

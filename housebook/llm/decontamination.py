"""Detect benchmark items in documents using sliding-window SimHash, entirely in Spark SQL.

Each text is a sequence of word shingles, weighted by occurrence count. A document window matches
an item of the same size if their SimHash fingerprints are within a Hamming radius and their
weighted Jaccard similarity meets a threshold.

1. Fingerprinting windows of every item size at every offset is too expensive. However, a window
   that meets the threshold must contain one of a few *anchor* shingles of its item (prefix
   filtering), so only the regions around anchors are scanned. Any choice of anchors finds every
   match. The rarest in the corpus produce the fewest regions, even when many items and documents
   share an instruction.
2. Running sums of the bit votes give the fingerprint of each window in a region.
3. Fingerprints are split into blocks. Two fingerprints within the radius differ by at most
   radius // blocks bits in some block, and the index contains all such variants of each item's
   blocks, so an equi-join finds every item within the radius (Norouzi, Punjani and Fleet, "Fast
   search in Hamming space with multi-index hashing", 2012).
4. Running sums also give the exact weighted overlap of each candidate with its item, so the cost
   is linear rather than quadratic in the item's length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.llm.rows import ROW_KEY, join_on_row_key, row_key, text_or_empty
from housebook.llm.simhash import (
    BITS,
    bit_blocks,
    block_value,
    hamming_distance,
    to_signed_long,
)
from housebook.operators.joins import join_lookup, join_materialized
from housebook.sources.scratch import materialize

# The shape of an item and its windows: words per shingle (width) and number of shingles (size).
_SHAPE_COLUMNS = ("width", "size")
_REGION_KEY = (*ROW_KEY, *_SHAPE_COLUMNS, "offset")

# Scripts that are written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]++)++|[\p{{L}}\p{{N}}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching document windows to benchmark items.

    Changing one word alters up to ``shingle_words`` shingles, so with the defaults an item of 29 or
    more words still matches after one substitution. At a similarity of 0.8, fingerprints differ by
    10 bits on average and by at most 14 bits 95% of the time; exact copies have distance 0.
    ``blocks`` trades index size against candidate count and does not affect the results.
    """

    shingle_words: int = 3
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"no match is defined by {self}")


def _tokenize_words() -> Column:
    """Tokenize text into lowercase alphanumeric words, ignoring punctuation and whitespace.

    In scripts written without spaces, each character is a word.
    """
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _shingle_starts() -> Column:
    last_start = F.size("words") - F.col("width")
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _shingle_hash_at(start: Column, config: MatchConfig) -> Column:
    """Hash ``width`` words from ``start``. Unused positions are null, which xxhash64 skips."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(F.when(F.col("width") > n, F.col("words")[start + n]) for n in offsets)
    )


def _shingle_hashes(config: MatchConfig) -> Column:
    return F.transform(
        _shingle_starts(), lambda pos: _shingle_hash_at(pos, config)
    ).alias("shingles")


def _majority_fingerprint(set_counts: Sequence[Column], n_votes: Column) -> Column:
    """Build a fingerprint from the bits that are set in more than half of the votes."""
    majority_bits = F.array(
        *((2 * count > n_votes).cast("long") for count in reversed(set_counts))
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        majority_bits, zero, lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit)
    )


def _prepare_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct ``item`` that has words, with its ``item_id``, ``shingles`` and shape."""
    item_key = F.xxhash64("item_id", "text").alias("item")
    tokenized = benchmark.select(item_key, "item_id", _tokenize_words()).dropDuplicates(
        ["item"]
    )
    tokenized = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(config.shingle_words))
    )
    items = tokenized.filter("width > 0").select(
        "item", "item_id", "width", _shingle_hashes(config)
    )
    return materialize(items.withColumn("size", F.size("shingles")))


def _find_shingle_occurrences(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each ``position`` at which a document contains a ``shingle`` from any item."""
    widths = F.lit([width for (width,) in items.select("width").distinct().collect()])
    doc_shingles = (
        documents.select(*row_key(), _tokenize_words())
        .withColumn("width", F.explode(widths.cast("array<int>")))
        .withColumn("position", F.explode(_shingle_starts()))
        .select(
            *ROW_KEY,
            "position",
            _shingle_hash_at(F.col("position"), config).alias("shingle"),
        )
    )
    item_shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    return materialize(join_lookup(doc_shingles, item_shingles, ["shingle"]))


def _select_anchor_shingles(
    items: DataFrame, occurrences: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each item's rarest shingles (one more than a match may omit), deduplicated by shape."""
    exploded = items.select(
        "item", *_SHAPE_COLUMNS, F.explode("shingles").alias("shingle")
    )
    counted = join_lookup(
        exploded, occurrences.groupBy("shingle").count(), ["shingle"], "left"
    )
    by_rarity = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    max_missing = F.floor(F.col("size") * (1 - config.min_similarity) + 1e-9)
    ranked = counted.withColumn(
        "is_anchor", F.row_number().over(by_rarity) <= max_missing + 1
    )
    return ranked.filter("is_anchor").select("shingle", *_SHAPE_COLUMNS).distinct()


def _find_anchored_regions(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return slices of ``shingles`` that together cover every window containing an anchor.

    A region covers the windows of one shape that start between ``offset`` (inclusive) and the next
    multiple of their size (exclusive).
    """
    size, position = F.col("size"), F.col("position")
    occurrences = _find_shingle_occurrences(documents, items, config)
    hits = join_lookup(
        occurrences, _select_anchor_shingles(items, occurrences, config), ["shingle"]
    )
    starts = F.array(position, F.greatest(position - size + 1, F.lit(0)))
    offsets = F.explode(F.transform(starts, lambda start: start - start % size)).alias(
        "offset"
    )
    regions = F.collect_set(F.struct("size", "offset")).alias("regions")
    doc_regions = (
        hits.select(*ROW_KEY, *_SHAPE_COLUMNS, offsets)
        .groupBy(*ROW_KEY, "width")
        .agg(regions)
    )
    doc_regions = materialize(doc_regions)

    keyed = documents.select(*row_key(), "doc_id", "text")
    candidate_docs = join_materialized(keyed, doc_regions.drop("regions"), ROW_KEY)
    id_cols = (*ROW_KEY, "width", "doc_id")
    shingled = candidate_docs.select(*id_cols, _tokenize_words()).select(
        *id_cols, _shingle_hashes(config)
    )
    region_rows = shingled.join(doc_regions, [*ROW_KEY, "width"])
    region_rows = region_rows.select(*id_cols, "shingles", F.inline("regions"))
    # A document shorter than the item is treated as a single window.
    has_window = (F.col("offset") == 0) | (F.col("offset") + size <= F.size("shingles"))
    region_shingles = F.slice("shingles", F.col("offset") + 1, 2 * size - 1)
    sliced = region_rows.filter(has_window).withColumn("shingles", region_shingles)
    return materialize(sliced.dropDuplicates(_REGION_KEY))


def _compute_window_fingerprints(regions: DataFrame) -> DataFrame:
    """Compute each window's ``start``, ``fingerprint`` and shingle count (``votes``) per region."""
    last_pos, n_votes = F.col("last"), F.col("votes")
    exploded = regions.select(
        "*", F.posexplode("shingles").alias("last", "entering")
    ).select(
        *_REGION_KEY,
        "doc_id",
        "last",
        "entering",
        F.coalesce(F.get("shingles", last_pos - F.col("size")), F.lit(0)).alias(
            "leaving"
        ),
        F.least("size", F.size("shingles")).alias("votes"),
    )
    cumulative = (
        Window.partitionBy(*_REGION_KEY)
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    deltas = (
        F.getbit("entering", F.lit(b)) - F.getbit("leaving", F.lit(b))
        for b in range(BITS)
    )
    fingerprint = _majority_fingerprint(
        [F.sum(delta).over(cumulative) for delta in deltas], n_votes
    )
    windows = exploded.withColumns(
        {"start": last_pos - n_votes + 1, "fingerprint": fingerprint}
    )
    full_windows = windows.filter(F.col("start") >= 0)
    return full_windows.select(*_REGION_KEY, "doc_id", "start", "votes", "fingerprint")


def _explode_block_values(fingerprint_col: str, blocks: Sequence[range]) -> Column:
    values = F.array(*(block_value(F.col(fingerprint_col), block) for block in blocks))
    return F.posexplode(values).alias("block", "value")


def _build_multi_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Index items by ``block`` value variants, so any fingerprint within the radius matches one."""
    blocks = bit_blocks(config.blocks)
    bit_positions = range(max(map(len, blocks)))
    flip_masks = [
        to_signed_long(sum(1 << bit for bit in flipped_bits))
        for n_flips in range(config.radius // config.blocks + 1)
        for flipped_bits in combinations(bit_positions, n_flips)
    ]
    set_counts = [F.sum(F.getbit("shingle", F.lit(bit))) for bit in range(BITS)]
    shingles = items.select(
        "item", "item_id", *_SHAPE_COLUMNS, F.explode("shingles").alias("shingle")
    )
    item_fingerprint = _majority_fingerprint(set_counts, F.col("size")).alias(
        "item_print"
    )
    fingerprints = shingles.groupBy("item", "item_id", *_SHAPE_COLUMNS).agg(
        item_fingerprint
    )
    variants = F.transform(
        F.lit(flip_masks), lambda mask: F.col("value").bitwiseXOR(mask)
    )
    item_blocks = fingerprints.select("*", _explode_block_values("item_print", blocks))
    return item_blocks.withColumn("value", F.explode(variants))


def _with_overlap_weight(
    candidates: DataFrame, regions: DataFrame, items: DataFrame
) -> DataFrame:
    """Add ``shared``, the size of the multiset intersection of the window's and item's shingles.

    If the item contains a shingle k times, only the first k occurrences in a window count. Each
    occurrence therefore counts for a contiguous range of window starts: those whose window contains
    it but not the k-th preceding occurrence.
    """
    pair_key = [*_REGION_KEY, "item"]
    weights = items.select("item", F.explode("shingles").alias("shingle"))
    weights = weights.groupBy("item", "shingle").agg(
        F.count("*").cast("int").alias("weight")
    )
    candidate_regions = (
        candidates.select(pair_key).distinct().join(regions, list(_REGION_KEY))
    )
    occurrences = candidate_regions.select(
        *pair_key, F.posexplode("shingles").alias("place", "shingle")
    )
    common_shingles = (
        join_lookup(occurrences, weights, ["item", "shingle"])
        .groupBy(*pair_key, "shingle", "weight")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .select("*", F.posexplode("places").alias("repeat", "place"))
    )
    position = F.col("place")
    kth_previous = F.get("places", F.col("repeat") - F.col("weight"))
    bounds = (F.greatest(position - F.col("size"), kth_previous), 1), (position, -1)
    events = (
        F.struct((pos + 1).alias("start"), F.lit(delta).alias("change"))
        for pos, delta in bounds
    )
    deltas = common_shingles.select(*pair_key, F.inline(F.array(*events)))
    probes = candidates.withColumn("change", F.lit(0))
    combined = probes.unionByName(deltas, allowMissingColumns=True)
    overlap = F.sum("change").over(Window.partitionBy(*pair_key).orderBy("start"))
    return (
        combined.withColumn("shared", overlap)
        .filter(F.col("change") == 0)
        .drop("change")
    )


def _find_best_windows(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = _prepare_items(benchmark, config)
    regions = _find_anchored_regions(documents, items, config)
    windows = _compute_window_fingerprints(regions)
    probes = windows.select(
        "*", _explode_block_values("fingerprint", bit_blocks(config.blocks))
    )
    candidates = materialize(
        join_lookup(
            probes,
            _build_multi_index(items, config),
            [*_SHAPE_COLUMNS, "block", "value"],
        )
        .withColumn(
            "distance", hamming_distance(F.col("fingerprint"), F.col("item_print"))
        )
        .filter(F.col("distance") <= config.radius)
        .select(*_REGION_KEY, "doc_id", "start", "votes", "item", "item_id", "distance")
        .distinct()
    )
    scored = _with_overlap_weight(candidates, regions, items)
    overlap = F.col("shared")
    window_size = F.col("votes")
    sort_key = F.struct(
        (overlap / (window_size + F.col("size") - overlap)).alias("similarity"),
        (-F.col("offset") - F.col("start")).alias("earliness"),
        (window_size + F.col("width") - 1).alias("n_words"),
        "distance",
    )
    best_windows = scored.groupBy(*ROW_KEY, "doc_id", "item", "item_id").agg(
        F.max(sort_key).alias("best")
    )
    return best_windows.filter(
        F.col("best.similarity") >= config.min_similarity
    ).select(
        *ROW_KEY,
        "doc_id",
        "item_id",
        (-F.col("best.earliness")).alias("first_word"),
        "best.n_words",
        "best.distance",
        "best.similarity",
    )


def find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's best window for each item (``item_id``, ``text``) that it matches.

    The result has ``doc_id``, ``item_id``, the window's zero-based ``first_word`` and ``n_words``,
    the Hamming ``distance`` and the ``similarity``. Ties are broken by the earliest window.
    An item shorter than a shingle is treated as one shingle and matches wherever its words appear.
    Texts without words, including null and empty ones, match nothing. Null ids are preserved, and
    rows with the same id and text are deduplicated. Documents and items are never truncated.
    """
    return _find_best_windows(documents, benchmark, config).drop(*ROW_KEY)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``matched_items``, and the best match's ``item_id`` and ``similarity``.

    Every row is returned and matched on its own text, as in ``find_matches``. Ties are broken by
    the lowest item id. If the benchmark is empty, no document is flagged.
    """
    best_match = F.min(F.struct((-F.col("similarity")).alias("rank"), "item_id"))
    match_stats = (
        _find_best_windows(documents, benchmark, config)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("matched_items"),
            best_match["item_id"].alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    match_count = F.coalesce("matched_items", F.lit(0))
    flagged = join_on_row_key(documents, materialize(match_stats), "left")
    return flagged.withColumns(
        {"matched_items": match_count, "contaminated": match_count > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, keeping the input schema."""
    contaminated_keys = (
        _find_best_windows(documents, benchmark, config).select(*ROW_KEY).distinct()
    )
    return join_on_row_key(documents, materialize(contaminated_keys), "left_anti")

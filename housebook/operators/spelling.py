"""Detect and standardise spelling variants in names and addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.functions import addresses
from housebook.functions.aggregates import weighted_mode
from housebook.functions.text import (
    address_key,
    extract_digit_sequences,
    normalize_name,
    mask_numbers,
)
from housebook.operators.cleaning import is_complete
from housebook.operators.joins import join_lookup
from housebook.operators.quality import value_counts
from housebook.schema import REQUIRED_COLUMNS
from housebook.session import get_shuffle_partitions
from housebook.sources.scratch import materialize

# A street name is a typo if a name one edit away is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 4

# Skew threshold: a single task handles at most this many texts with the same block and numbers.
CROWDED_BLOCK = 10_000


def count_spellings(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a materialized table of the ``row_count`` per column and spelling, including nulls."""
    return materialize(
        value_counts(raw, *columns).select(
            "column_name",
            F.col("value").alias("spelling"),
            normalize_name(F.col("value")).alias("normal_form"),
            F.col("count").alias("row_count"),
        )
    )


def find_name_variants(
    raw: DataFrame,
    columns: Sequence[str] = ("region", "locality_name"),
    spelling_counts: DataFrame | None = None,
) -> DataFrame:
    """Return spellings that share a normalised form, each with its most frequent variant.

    Pass the output of ``count_spellings`` as ``spelling_counts`` to avoid rescanning ``raw``.
    """
    if spelling_counts is None:
        spelling_counts = count_spellings(raw, columns)
    spellings = spelling_counts.filter(F.col("normal_form") != "")
    preferred = weighted_mode(F.col("spelling"), F.col("row_count"))
    forms = spellings.groupBy("column_name", "normal_form").agg(
        preferred.alias("preferred_spelling"), F.count("*").alias("spellings")
    )
    forms_with_variants = forms.filter(F.col("spellings") > 1)
    variants = join_lookup(
        spellings, forms_with_variants, ["column_name", "normal_form"]
    )
    return variants.select(*spellings.columns, "preferred_spelling")


def _normalise_text(text: Column) -> Column:
    return F.lower(F.trim(text))


def leading_address_name() -> Column:
    """Return the first part of ``full_address``, normalised as the region lookup's ``name`` key."""
    return _normalise_text(F.substring_index("full_address", ",", 1))


def build_region_lookup(
    raw: DataFrame, region_counts: DataFrame | None = None
) -> DataFrame:
    """Map each lower-case region ``name`` to its most frequent spelling, ``recovered_region``.

    Pass ``region_counts`` (columns ``region`` and ``count``) to avoid rescanning ``raw``.
    """
    if region_counts is None:
        region_counts = raw.groupBy("region").count()
    return (
        region_counts.groupBy(_normalise_text(F.col("region")).alias("name"))
        .agg(weighted_mode(F.col("region"), F.col("count")).alias("recovered_region"))
        .filter(F.col("name") != "")
    )


def recover_regions(raw: DataFrame) -> DataFrame:
    """For rows missing only their region, look it up from the first part of the full address."""
    other_required = tuple(name for name in REQUIRED_COLUMNS if name != "region")
    missing_region = raw.filter(
        F.col("region").isNull() & is_complete(other_required)
    ).select(
        F.col("house_id").alias("raw_house_id"),
        "full_address",
        leading_address_name().alias("name"),
    )
    return join_lookup(missing_region, build_region_lookup(raw), ["name"], "left").drop(
        "name"
    )


def _explode_blocking_keys(masked_texts: DataFrame) -> DataFrame:
    """Emit each blocking key (``_half``) that a masked text may share with a text one edit away.

    A single edit leaves either the prefix or the suffix unchanged, so the deletion positions from
    ``_first`` to ``_last`` lie in the other half. Each text is also emitted as the shorter side of
    a pair, with position 0, which means no deletion.
    """
    masked = F.col("_wording")
    is_shorter = F.col("is_shorter")
    is_prefix = F.col("is_head")
    flag_values = F.explode(F.lit([True, False]))
    exploded = masked_texts.withColumn("is_shorter", flag_values).withColumn(
        "is_head", flag_values
    )
    longer_len = F.length(masked) + is_shorter.cast("int")
    half_len = (longer_len / 2).cast("int")
    unchanged_half = F.when(is_prefix, F.left(masked, half_len)).otherwise(
        F.right(masked, half_len)
    )
    return exploded.filter(longer_len > 0).select(
        "_block",
        masked,
        F.xxhash64("_block", longer_len, is_prefix, unchanged_half).alias("_half"),
        F.when(is_shorter, 0)
        .when(is_prefix, half_len + 1)
        .otherwise(1)
        .alias("_first"),
        F.when(is_shorter, 0)
        .when(is_prefix, longer_len)
        .otherwise(longer_len - half_len)
        .alias("_last"),
    )


def _find_matching_deletions(keyed_texts: DataFrame, partition_col: str) -> DataFrame:
    """Return the single-character deletions that indicate a match within one edit.

    ``keyed_texts`` is already partitioned by ``partition_col``, so no further shuffle is needed.
    """
    position = F.col("_cut")
    masked = F.col("_wording")
    count = F.count("*")
    key_count = count.over(Window.partitionBy("_half", "_block"))
    candidates = keyed_texts.withColumn("sharing", key_count).filter("sharing > 1")
    exploded = candidates.withColumn("_form", F.xxhash64("_block", masked)).withColumn(
        "_cut", F.explode(F.sequence("_first", "_last"))
    )
    variant = F.when(position == 0, masked).otherwise(
        F.overlay(masked, F.lit(""), position, 1)
    )
    variant_hash = F.xxhash64("_half", variant).alias("_remainder")
    deletions = exploded.select(partition_col, "_form", position, variant_hash)

    # A deletion variant is shared by at most one text per position and letter of the alphabet.
    variant_window = Window.partitionBy("_remainder", partition_col).orderBy(position)
    full_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shared = deletions.withColumn("sharing", count.over(full_window)).filter(
        "sharing > 1"
    )
    # Doubled and transposed letters also produce equal variants, but at different positions.
    is_one_edit = (F.min(position).over(full_window) == 0) | (
        count.over(variant_window.rangeBetween(0, 0)) > 1
    )
    return (
        shared.withColumn("is_slip", is_one_edit)
        .filter("is_slip")
        .select("_form", position, "_remainder")
    )


def _find_shared_deletions(masked_texts: DataFrame) -> DataFrame:
    """Return the deletion position (``_cut``) and variant (``_remainder``) of each candidate match.

    Only the masked texts are shuffled; deletions are generated and compared within partitions.
    Each block goes to one task, except skewed blocks, which are repartitioned by ``_half``. Blocks,
    texts and variants are passed downstream as hashes.
    """
    block_size = F.col("count")
    skewed_blocks = (
        masked_texts.groupBy("_block").count().filter(block_size > CROWDED_BLOCK)
    )
    with_size = join_lookup(masked_texts, skewed_blocks, ["_block"], "left")
    # Each text explodes into four blocking keys and their deletions, so it needs more partitions
    # than the input size suggests. Spark does not coalesce partitions when their count is explicit.
    num_partitions = 4 * get_shuffle_partitions(masked_texts.sparkSession)
    unskewed = _explode_blocking_keys(
        with_size.filter(block_size.isNull()).repartition(num_partitions, "_block")
    )
    skewed = _explode_blocking_keys(
        with_size.filter(block_size.isNotNull())
    ).repartition(num_partitions, "_half")
    return _find_matching_deletions(unskewed, "_block").unionByName(
        _find_matching_deletions(skewed, "_half")
    )


def find_single_edit_pairs(
    texts: DataFrame, block_cols: Sequence[str], text: str
) -> DataFrame:
    """Return row pairs ``a`` and ``b`` within a block with the same numbers and edit distance 1.

    ``texts`` must have one row per block and text, with no nulls in either; the text of ``a`` sorts
    first. Two texts are one substitution apart if deleting the same position makes them equal, and
    one insertion apart if a deletion from one gives the other. Blocks are subdivided by the numbers
    in their texts, and deletions are generated with those numbers masked. The join therefore pairs
    only matching rows, regardless of block size.
    """
    with_numbers = texts.withColumn("_numbers", extract_digit_sequences(F.col(text)))
    keys = {
        "_block": F.xxhash64(*block_cols, "_numbers"),
        "_wording": mask_numbers(F.col(text)),
    }
    rows = materialize(with_numbers.withColumns(keys)).withColumn(
        "_form", F.xxhash64(*keys)
    )
    shared_deletions = _find_shared_deletions(rows.select(*keys))
    candidates = join_lookup(rows, shared_deletions, ["_form"]).select(
        "_remainder",
        "_numbers",
        *block_cols,
        "_cut",
        F.struct(*texts.drop(*block_cols).columns),
    )
    join_keys = ["_remainder", "_numbers", *block_cols]
    left, right = (
        candidates.toDF(*join_keys, f"{side}_cut", side) for side in ("left", "right")
    )
    left_row = F.col("left")
    right_row = F.col("right")
    in_order = left_row[text] < right_row[text]
    is_substitution = (F.col("left_cut") == F.col("right_cut")) & in_order
    is_insertion = (F.col("left_cut") == 0) & (F.col("right_cut") > 0)
    # Equal hashes only identify candidates, so verify the edit distance on the original texts.
    is_one_edit = F.levenshtein(left_row[text], right_row[text], 1) == 1
    pairs = left.join(right.hint("merge"), join_keys).filter(
        (is_substitution | is_insertion) & is_one_edit
    )
    return pairs.select(
        *block_cols,
        F.when(in_order, left_row).otherwise(right_row).alias("a"),
        F.when(in_order, right_row).otherwise(left_row).alias("b"),
    ).distinct()


def similar_addresses(houses: DataFrame) -> DataFrame:
    """Return address pairs within a locality that have the same numbers and are one edit apart."""
    locality_cols = ["region", "locality_name"]
    with_address = houses.dropna(subset=[*locality_cols, "address"])
    key_counts = with_address.groupBy(
        *locality_cols, address_key(F.col("address")).alias("key")
    ).count()
    pairs = find_single_edit_pairs(key_counts, locality_cols, "key").filter(
        F.col("a.key") != ""
    )
    return pairs.select(
        *locality_cols,
        F.col("a.key").alias("key_a"),
        F.col("b.key").alias("key_b"),
        F.col("a.count").alias("rows_a"),
        F.col("b.count").alias("rows_b"),
    )


def split_addresses(raw: DataFrame) -> DataFrame:
    """Parse each raw row's address into standardised components.

    Uses ``full_address``, falling back to ``address`` when it has no house number. A region or
    locality missing from the text is taken from the corresponding column.
    """
    full_address = F.col("full_address")
    # Dashes are placeholders for region and locality, so the street is not parsed as either.
    padded_address = F.concat(F.lit("-, -, "), "address")
    text = F.coalesce(
        F.when(full_address.rlike("[0-9]"), full_address), padded_address, full_address
    )
    normalised = raw.withColumn("text", addresses.normalize_address_text(text))
    tokenised = normalised.withColumn(
        "pieces", addresses.split(addresses.replace_homoglyphs(F.col("text")))
    )
    parts = addresses.standardize_address_parts(F.col("pieces"))
    standardisers = {
        "region": addresses.region_name,
        "locality_name": addresses.proper_name,
    }
    for name, standardise in standardisers.items():
        fallback = addresses.replace_homoglyphs(
            addresses.normalize_address_text(F.col(name))
        )
        parts[name] = F.coalesce(parts[name], standardise(fallback))
    part_cols = (part.alias(name) for name, part in parts.items())
    return tokenised.select(
        F.col("house_id").alias("raw_house_id"), full_address, *part_cols
    )


def find_street_corrections(
    streets: DataFrame, min_ratio: int = TYPO_FREQUENCY_RATIO
) -> DataFrame:
    """Map each rare ``street`` to a much more frequent name one edit away in the same ``place``."""
    counts = streets.dropna(subset="street").groupBy("place", "street").count()
    pairs = find_single_edit_pairs(counts, ["place"], "street")
    a_is_rare = F.col("a.count") < F.col("b.count")
    ordered_pairs = pairs.select(
        "place",
        F.when(a_is_rare, F.col("a")).otherwise(F.col("b")).alias("rare"),
        F.when(a_is_rare, F.col("b")).otherwise(F.col("a")).alias("common"),
    )
    typos = ordered_pairs.filter(
        F.col("rare.count") * min_ratio <= F.col("common.count")
    )
    correction = weighted_mode(F.col("common.street"), F.col("common.count"))
    return typos.groupBy("place", "rare.street").agg(correction.alias("intended"))


def _concat_or_null(separator: str, *cols: Column | str) -> Column:
    return F.nullif(F.concat_ws(separator, *cols), F.lit(""))


def canonical_addresses(raw: DataFrame) -> DataFrame:
    """Return each raw row's address components and canonical address, with street typos corrected.

    Unrecognised text, such as a flat number or a remark, is kept in both ``unparsed`` and
    ``canonical_address``.
    """
    parts = materialize(split_addresses(raw))
    streets = parts.withColumn(
        "place", F.concat_ws(",", "region", "locality_name", "street_type")
    )
    with_corrections = join_lookup(
        streets, find_street_corrections(streets), ["place", "street"], "left"
    )
    corrected = with_corrections.withColumn("street", F.coalesce("intended", "street"))
    address_line = _concat_or_null(
        ", ",
        "region",
        F.concat("district", F.lit(" район")),
        _concat_or_null(" ", "locality_type", "locality_name"),
        _concat_or_null(" ", "street_type", "street"),
        _concat_or_null(" ", F.concat(F.lit("д. "), "house"), "wing"),
        "unparsed",
    )
    is_corrected = F.col("intended").isNotNull().alias("street_mended")
    return corrected.select(
        *parts.columns, address_line.alias("canonical_address"), is_corrected
    )

"""Match user-entered addresses to buildings in the register.

Both sides are parsed into standardized parts, and the input addresses are deduplicated before the
lookup, so a frequently requested address is a single row. Typos are matched against each town's
distinct street names using symmetric deletion, which avoids pairwise comparison: two names one edit
apart become equal after deleting at most one character from each. Each address is then looked up
with its original street and all similar streets in a single join with the buildings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions import addresses
from housebook.operators.cleaning import parsed
from housebook.operators.joins import join_lookup, shuffle_join
from housebook.sources.scratch import materialize

_ADDRESS_KEYS = ("place", "street", "house")


def _with_address_keys(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``full_address`` into join keys and return them with the passthrough columns.

    ``place`` combines the region, town and street type. ``house`` includes any wings. At least one
    key is null if the address is incomplete.
    """
    normalized = rows.withColumn(
        "text", addresses.normalize_address_text(F.col("full_address"))
    )
    tokenized = normalized.withColumn(
        "pieces", addresses.split(addresses.replace_homoglyphs(F.col("text")))
    )
    parts = addresses.standardize_address_parts(F.col("pieces"))
    comma = F.lit(",")
    place = F.concat(
        parts["region"], comma, parts["locality_name"], comma, parts["street_type"]
    )
    street = F.lower(parts["street"])
    house = F.concat(parts["house"], comma, F.coalesce(parts["wing"], F.lit("")))
    join_keys = place.alias("place"), street.alias("street"), house.alias("house")
    return materialize(tokenized.select(*passthrough_cols, *join_keys))


def _with_remainders(located: DataFrame) -> DataFrame:
    """Explode each distinct street into hashes of its full name and its single-character deletions."""
    streets = located.select(
        F.xxhash64("place").alias("place_hash"), "street"
    ).distinct()
    street_name = F.col("street")

    def hash_deletion(index: Column) -> Column:
        return F.xxhash64(
            "place_hash",
            F.concat(F.left(street_name, index), F.substr(street_name, index + 2)),
        )

    deletion_hashes = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(street_name)), hash_deletion)
    )
    return streets.withColumn("remainder", F.explode(deletion_hashes))


def _expand_street_candidates(queries: DataFrame, buildings: DataFrame) -> DataFrame:
    """Expand each address to its ``typed`` street and every known street at edit distance 1.

    A hash collision between places is harmless: it only adds a candidate that will not match.
    """
    known_streets = _with_remainders(buildings).drop("place_hash")
    similar_streets = (
        _with_remainders(queries)
        .withColumnRenamed("street", "typed")
        .join(known_streets.hint("merge"), "remainder")
        .filter(F.levenshtein("typed", "street", 1) == 1)
        .drop("remainder")
        .distinct()
    )
    exact_candidates = queries.withColumn("typed", F.col("street"))
    hashed_queries = exact_candidates.drop("street").withColumn(
        "place_hash", F.xxhash64("place")
    )
    fuzzy_candidates = join_lookup(
        hashed_queries, similar_streets, ["place_hash", "typed"]
    ).drop("place_hash")
    return exact_candidates.unionByName(fuzzy_candidates)


def _aggregate_candidates(matches: DataFrame) -> DataFrame:
    """Aggregate the matching ids per input address, using fuzzy matches only if none is exact."""
    matched_ids = matches.groupBy("place", "typed", "house", "house_id").agg(
        F.bool_or(F.col("typed") == F.col("street")).alias("is_exact")
    )
    any_exact = F.bool_or("is_exact")
    exact_id = F.when(F.col("is_exact"), F.col("house_id"))
    return matched_ids.groupBy("place", F.col("typed").alias("street"), "house").agg(
        F.when(any_exact, "exact").otherwise("slip").alias("outcome"),
        F.when(any_exact, F.count(exact_id))
        .otherwise(F.count("*"))
        .alias("candidate_count"),
        F.coalesce(F.min(exact_id), F.min("house_id")).alias("house_id"),
    )


def match_addresses(input_addresses: DataFrame, raw: DataFrame) -> DataFrame:
    """Match each input ``full_address`` against the register and report its ``outcome``.

    The outcome is 'incomplete' if the region, town, street type, street or house is missing;
    'exact' if a building with a positive id has the same parts and wings; 'slip' if one matches
    after a single edit to the street name; and 'unknown' otherwise. ``candidate_count`` is the
    number of matching ids and ``house_id`` is the lowest. Districts and remarks are ignored.
    """
    keyed_inputs = _with_address_keys(input_addresses, "address_id", "full_address")
    register_addresses = raw.select(
        parsed("house_id").alias("house_id"), "full_address"
    )
    buildings = _with_address_keys(
        register_addresses.filter(F.col("house_id") > 0), "house_id"
    ).dropna()
    queries = materialize(keyed_inputs.select(*_ADDRESS_KEYS).dropna().distinct())

    # Both sides of these joins grow with the input, so neither is broadcast.
    matches = shuffle_join(
        buildings, _expand_street_candidates(queries, buildings), _ADDRESS_KEYS
    )
    results = shuffle_join(
        keyed_inputs, materialize(_aggregate_candidates(matches)), _ADDRESS_KEYS, "left"
    )
    is_complete = F.concat(*_ADDRESS_KEYS).isNotNull()
    unmatched_outcome = F.when(is_complete, "unknown").otherwise("incomplete")
    return results.select(
        "address_id",
        "full_address",
        F.coalesce("outcome", unmatched_outcome).alias("outcome"),
        F.coalesce("candidate_count", F.lit(0)).alias("candidate_count"),
        "house_id",
    )

"""Detect and deduplicate buildings that appear more than once, under the same or different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.parsing import is_positive
from housebook.functions.text import address_key
from housebook.operators.cleaning import drop_incomplete, known_year, parsed
from housebook.operators.components import connected_components
from housebook.operators.joins import join_lookup
from housebook.schema import REGISTER_COLUMNS
from housebook.sources.scratch import materialize


def has_usable_id() -> Column:
    """Check whether a raw row's ``house_id`` parses as a positive integer. Never returns null."""
    return F.coalesce(parsed("house_id"), F.lit(0)) > 0


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return ids with multiple complete rows, with their row, version, address and region counts.

    An unparseable id is treated as 0, as in the published table. Duplicate ids are found from the
    id column first, so only their rows need to be compared on all columns.
    """
    published_id = F.coalesce(parsed("house_id"), F.lit(0))
    complete_rows = drop_incomplete(raw).withColumn("id", published_id)
    duplicate_ids = (
        complete_rows.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    versions = (
        join_lookup(complete_rows, duplicate_ids, ["id"], "left_semi")
        .groupBy(*REGISTER_COLUMNS)
        .count()
    )
    return versions.groupBy(published_id.alias("house_id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.count_distinct("full_address").alias("address_count"),
        F.count_distinct("region").alias("region_count"),
    )


def record_sort_key(year: Column, area: Column) -> Column:
    """Build a struct that contains a raw row's values and sorts the best record first.

    Priority order: known year, usable area, fewest nulls, then string values ascending, nulls last.
    """
    null_flags = [F.col(name).isNull() for name in REGISTER_COLUMNS]
    return F.struct(
        year.isNull(),
        ~F.coalesce(is_positive(area), F.lit(False)),
        sum(is_null.cast("int") for is_null in null_flags),
        *(
            field
            for is_null, name in zip(null_flags, REGISTER_COLUMNS)
            for field in (is_null, F.col(name))
        ),
    )


def select_best_records(raw: DataFrame) -> DataFrame:
    """Deduplicate complete raw rows, keeping the best record for each positive id.

    ``source_rows`` is the number of candidate rows for the id. The record is selected with an
    aggregate, so duplicates are combined within each partition before the shuffle.
    """
    sort_key = record_sort_key(known_year(), parsed("square"))
    candidates = drop_incomplete(raw).filter(has_usable_id())
    best_records = candidates.groupBy(parsed("house_id").alias("house_key")).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("source_rows")
    )
    return best_records.select(
        "house_key", *(f"best.{name}" for name in REGISTER_COLUMNS), "source_rows"
    )


def filter_unusable_ids(raw: DataFrame) -> DataFrame:
    """Return the complete raw rows that ``select_best_records`` skips for lack of a usable id."""
    return drop_incomplete(raw).filter(~has_usable_id())


def group_ids_by_shared_address(houses: DataFrame) -> DataFrame:
    """Assign each positive id to a group of ids connected transitively by shared addresses.

    Addresses without a digit are ignored because they do not identify a single building. Each id is
    linked to the minimum id at its address, which takes one edge per id rather than one per pair.
    """
    normalized_address = address_key(F.col("full_address"))
    id_addresses = materialize(
        houses.filter(F.col("house_id") > 0).select(
            "house_id", normalized_address.alias("key")
        )
    )
    shared_addresses = (
        id_addresses.groupBy("key")
        .agg(F.min("house_id").alias("a"), F.max("house_id").alias("highest"))
        .filter((F.col("a") < F.col("highest")) & F.col("key").rlike(r"\p{Nd}"))
    )
    edges = join_lookup(id_addresses, shared_addresses, ["key"]).select(
        "a", F.col("house_id").alias("b")
    )
    members = connected_components(edges).select(
        F.col("node").cast("int").alias("house_id"),
        F.col("component").cast("int").alias("group_id"),
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    grouped_ids = join_lookup(members, group_sizes, ["group_id"])
    return (
        id_addresses.select("house_id")
        .distinct()
        .join(grouped_ids, "house_id", "left")
        .select(
            "house_id",
            F.coalesce("group_id", "house_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )

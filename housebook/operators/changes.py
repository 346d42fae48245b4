"""Validate, deduplicate, classify and summarise events from the change feed.

The feed has at-least-once delivery and events may arrive out of order. A building's changes are
ordered by ``changed_at``, then ``change_id``; ``logged_at`` does not affect the order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.parsing import is_positive
from housebook.operators.cleaning import counted_year, is_complete, known_year, parsed
from housebook.operators.duplicates import has_usable_id
from housebook.operators.joins import (
    join_lookup,
    join_materialized,
    filter_by_key_ranges,
)
from housebook.operators.ordering import with_previous_row
from housebook.operators.publishing import raw_has_negative_value, raw_year_is_published
from housebook.sources.scratch import materialize

CHANGE_ORDER = ("changed_at", "change_id")

_SECONDS_PER_HOUR = 3600


def is_upsert() -> Column:
    return F.col("change_kind").eqNullSafe("upsert")


def is_delete() -> Column:
    return F.col("change_kind").eqNullSafe("delete")


def is_valid_change() -> Column:
    """Return whether a change has a known kind, a timestamp and a positive id; never null."""
    return (
        (is_upsert() | is_delete()) & F.col("changed_at").isNotNull() & has_usable_id()
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep valid changes and add the parsed building id as ``house_key``."""
    return changes.filter(is_valid_change()).withColumn("house_key", parsed("house_id"))


def get_latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change per ``house_key``, using partial aggregation before the shuffle."""
    value_columns = [name for name in valid_changes.columns if name != "house_key"]
    latest = F.max_by(F.struct(*value_columns), F.struct(*CHANGE_ORDER))
    latest_per_house = valid_changes.groupBy("house_key").agg(latest.alias("latest"))
    return latest_per_house.select("house_key", "latest.*")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep one row per ``change_id``, within a batch or over the lifetime of a stream.

    Streaming deduplication shuffles every row first. Each Arrow batch is therefore deduplicated
    before the shuffle, so that a frequently redelivered change cannot skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["change_id"], return_index=True)
            yield batch.take(first_indices)

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        ["change_id"]
    )


def classify_changes(changes: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each change: invalid, delete, incomplete, publish or withheld."""
    outcome = (
        F.when(~is_valid_change(), "invalid")
        .when(is_delete(), "delete")
        .when(~is_complete(), "incomplete")
        .when(raw_year_is_published() & ~raw_has_negative_value(), "publish")
        .otherwise("withheld")
    )
    return changes.withColumn("outcome", outcome)


def parse_changes(classified: DataFrame) -> DataFrame:
    """Select the main fields of each classified change and parse the numeric ones."""
    return classified.select(
        "change_id",
        "changed_at",
        "outcome",
        parsed("house_id").alias("house_id"),
        counted_year().alias("year_built"),
        parsed("square").alias("square"),
        parsed("population").alias("population"),
        "region",
    )


def compute_hourly_quality(changes: DataFrame) -> DataFrame:
    """Count distinct changes, in total and per quality flag, for each UTC hour of ``changed_at``."""
    changed_micros = F.unix_micros("changed_at")
    logged_micros = F.unix_micros("logged_at")
    hour_start_micros = changed_micros - F.pmod(
        changed_micros, F.lit(_SECONDS_PER_HOUR * 10**6)
    )
    quality_flags = {
        "delete_count": is_delete(),
        "incomplete_count": is_upsert() & ~is_complete(),
        "bad_year_count": is_upsert() & is_complete() & known_year().isNull(),
        "late_count": logged_micros - changed_micros > _SECONDS_PER_HOUR * 10**6,
    }
    flagged = changes.filter(F.col("changed_at").isNotNull()).select(
        "change_id",
        F.timestamp_micros(hour_start_micros).alias("hour_start"),
        *(flag.alias(name) for name, flag in quality_flags.items()),
    )
    by_hour = deduplicate_changes(flagged).groupBy("hour_start")
    counts = (F.count_if(name).alias(name) for name in quality_flags)
    return by_hour.agg(F.count("*").alias("change_count"), *counts)


def extract_area_readings(changes: DataFrame) -> DataFrame:
    """Extract area readings from valid upserts that have a usable area."""
    upserts = changes.filter(is_valid_change() & is_upsert())
    readings = upserts.select(
        "change_id",
        parsed("house_id").alias("house_id"),
        "changed_at",
        parsed("square").alias("square"),
    )
    return readings.filter(is_positive(F.col("square")))


def _select_readings_to_compare(
    history: DataFrame, recent: DataFrame, max_recent: int, new_readings: DataFrame
) -> DataFrame:
    """Return each building's readings from its earliest new one onward, plus the preceding one."""
    order_key = F.struct(*CHANGE_ORDER)
    earliest_new = new_readings.groupBy("house_id").agg(F.min(order_key).alias("since"))
    cutoffs = earliest_new.select("house_id", "since.*").toDF(
        "house_id", "since_at", "since_id"
    )
    cutoff = F.struct(
        F.col("since_at").alias("changed_at"), F.col("since_id").alias("change_id")
    )
    existing = join_lookup(recent, cutoffs, ["house_id"])
    needs_history = (
        existing.filter(order_key >= cutoff).groupBy(cutoffs.columns).count()
    )
    needs_history = materialize(
        needs_history.filter(F.col("count") == max_recent).drop("count")
    )
    if not needs_history.isEmpty():
        historical = join_materialized(
            filter_by_key_ranges(history, needs_history, "house_id"),
            needs_history,
            ["house_id"],
        )
        existing = existing.unionByName(historical)
    predecessors = (
        existing.filter(order_key < cutoff)
        .groupBy("house_id")
        .agg(F.max(F.struct(*CHANGE_ORDER, "square")).alias("anchor"))
        .select("house_id", "anchor.*")
    )
    since_cutoff = existing.filter(order_key >= cutoff).select(history.columns)
    return since_cutoff.unionByName(new_readings).distinct().unionByName(predecessors)


def detect_area_jumps(
    history: DataFrame,
    recent: DataFrame,
    max_recent: int,
    new_readings: DataFrame,
    factor: float = 2,
) -> DataFrame:
    """Detect area jumps in new readings and in any existing readings that follow them.

    Readings come from ``extract_area_readings``. Each is returned with its predecessor, and
    ``is_jump`` is true if the area grew or shrank by at least ``factor`` times. A building's first
    reading is omitted. ``recent`` holds up to ``max_recent`` latest readings per affected building;
    ``history`` is read only for buildings with a new reading older than all ``max_recent`` of them.
    """
    readings = materialize(
        _select_readings_to_compare(history, recent, max_recent, new_readings)
    )
    with_previous = with_previous_row(readings, ["house_id"], CHANGE_ORDER, ["square"])
    square = F.col("square")
    previous_square = F.col("previous.square")
    return with_previous.filter(F.col("previous").isNotNull()).select(
        *history.columns,
        F.col("previous.change_id").alias("previous_change_id"),
        previous_square.alias("previous_square"),
        (
            (square >= previous_square * factor) | (square * factor <= previous_square)
        ).alias("is_jump"),
    )

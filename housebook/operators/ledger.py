"""Maintain the decade report incrementally with a ledger of each building id's contribution.

An entry has a ``house_key``, a ``decade``, a signed ``building_count``, and the timestamp and id of
the change that produced it. The report is the sum of all entries, so it can be updated by
aggregating only the new ones. Correcting an id requires only its current entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.parsing import floor_to_decade
from housebook.operators.changes import (
    CHANGE_ORDER,
    filter_valid_changes,
    is_upsert,
    get_latest_changes,
)
from housebook.operators.cleaning import (
    counted_year,
    drop_incomplete,
    is_complete,
    parsed,
)
from housebook.operators.reports import count_by


def _decade() -> Column:
    return floor_to_decade(counted_year())


def build_opening_entries(raw: DataFrame) -> DataFrame:
    """Build the initial entries from a full export. Their timestamp is null, so any change is newer."""
    return count_by(
        drop_incomplete(raw),
        parsed("house_id").alias("house_key"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(0).cast("long").alias("change_id"),
        _decade().alias("decade"),
    )


def build_change_entries(changes: DataFrame) -> DataFrame:
    """Build one entry per valid change, with a count of 1 for a complete upsert and 0 otherwise."""
    building_count = (is_upsert() & is_complete()).cast("long").alias("building_count")
    entry_cols = _decade().alias("decade"), building_count
    return filter_valid_changes(changes).select("house_key", *CHANGE_ORDER, *entry_cols)


def build_correcting_entries(
    current_entries: DataFrame, incoming_entries: DataFrame
) -> DataFrame:
    """Return each id's latest incoming entry along with reversals of its current entries.

    An id is skipped if its latest incoming entry is not newer than its current entries.
    """
    reversal = F.struct("decade", (-F.col("building_count")).alias("building_count"))
    # The list stays small: an id has at most one current entry per decade, whatever its row count.
    current_state = current_entries.groupBy("house_key").agg(
        F.collect_list(reversal).alias("reversals"),
        F.max(F.struct(*CHANGE_ORDER)).alias("last_posted"),
    )
    is_newer = F.coalesce(F.struct(*CHANGE_ORDER) > F.col("last_posted"), F.lit(True))
    new_entry = F.array(F.struct("decade", "building_count"))
    updates = (
        get_latest_changes(incoming_entries)
        .join(current_state, "house_key", "left")
        .filter(is_newer)
    )
    return updates.select(
        F.inline(F.coalesce(F.concat("reversals", new_entry), new_entry))
    )


def aggregate_entries(entries: DataFrame) -> DataFrame:
    """Sum entries into the decade report. A previous report can be used in place of its entries."""
    totals = entries.groupBy("decade").agg(
        F.sum("building_count").alias("building_count")
    )
    return totals.filter(F.col("decade").isNotNull() & (F.col("building_count") > 0))

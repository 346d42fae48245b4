"""Compare each daily export with the previous one, that is, the most recent earlier export.

Most rows do not change from day to day. Instead of joining exports pairwise, a single shuffle
aggregates all occurrences of a row into a bitmask with one bit per export, and the bitmasks are
compared.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.functions.parsing import floor_to_decade
from housebook.operators.cleaning import (
    counted_year,
    drop_incomplete,
    known_year,
    parsed,
)
from housebook.operators.joins import join_lookup
from housebook.schema import REGISTER_COLUMNS
from housebook.sources.scratch import materialize

# Number of new exports per batch. The batch plus the previous export must fit in a 63-bit mask.
EXPORTS_PER_PASS = 31


def list_export_dates(exports: DataFrame) -> list[date]:
    """Return the distinct export dates in ascending order, at most one per calendar day."""
    return sorted(
        row.export_date for row in exports.select("export_date").distinct().collect()
    )


def batch_dates(
    dates: Sequence[date], batch_size: int = EXPORTS_PER_PASS
) -> Iterator[Sequence[date]]:
    """Yield the dates after the first in batches, each prefixed with the preceding date."""
    for start in range(0, max(len(dates) - 1, 1), batch_size):
        yield dates[start : start + batch_size + 1]


def _date_array(dates: Sequence[date | None]) -> Column:
    return F.array(*map(F.lit, dates)).cast("array<date>")


def _filter_by_dates(exports: DataFrame, dates: Sequence[date | None]) -> DataFrame:
    """Filter exports to ``dates`` and add ``day``, the zero-based index of each row's date."""
    date_index = F.array_position(_date_array(dates), F.col("export_date")) - 1
    filtered = exports.filter(
        F.col("export_date").isin([export_date for export_date in dates if export_date])
    )
    return filtered.withColumn("day", date_index.cast("int"))


def _day_bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col("day"))


def _has_bit(mask_col: str, position: Column) -> Column:
    return F.getbit(mask_col, position) == 1


def _changed_bits(mask_col: str) -> Column:
    """Return a bitmask of the exports whose bit differs from that of the previous export."""
    return F.col(mask_col).bitwiseXOR(F.shiftleft(mask_col, 1))


def _diff_batch(exports: DataFrame, dates: Sequence[date]) -> DataFrame:
    versions = (
        _filter_by_dates(exports, dates)
        .groupBy(*REGISTER_COLUMNS)
        .agg(F.bit_or(_day_bit()).alias("listed"))
    )
    keyed_versions = materialize(
        versions.withColumn("id", parsed("house_id")).filter(F.col("id") > 0)
    )
    # Most ids are identical in every export, so only the changed ids are unpivoted by column.
    changed_ids = (
        keyed_versions.filter(F.col("listed") != 2 ** len(dates) - 1)
        .select("id")
        .distinct()
    )
    keyed_versions = join_lookup(keyed_versions, changed_ids, ["id"])
    column_names = sorted(REGISTER_COLUMNS)
    value_masks = (
        keyed_versions.select(
            "id",
            "listed",
            F.posexplode(F.array(*column_names)).alias("column", "value"),
        )
        .groupBy("id", "column", "value")
        .agg(
            F.bit_or("listed").alias("listed"),
            F.bit_or(_changed_bits("listed")).alias("row_flips"),
        )
    )
    id_masks = value_masks.groupBy("id").agg(
        F.bit_or("listed").alias("listed"),
        F.bit_or("row_flips").alias("row_flips"),
        *(
            F.bit_or(F.when(F.col("column") == index, _changed_bits("listed"))).alias(
                f"{name}_flips"
            )
            for index, name in enumerate(column_names)
        ),
    )
    date_index = F.col("day")
    events = id_masks.select(
        "*", F.posexplode(_date_array(dates)).alias("day", "export_date")
    )
    events = events.filter((date_index > 0) & _has_bit("row_flips", date_index))
    change_type = (
        F.when(~_has_bit("listed", date_index - 1), "added")
        .when(~_has_bit("listed", date_index), "removed")
        .otherwise("changed")
    )
    changed_columns = F.concat_ws(
        ",",
        *(F.when(_has_bit(f"{name}_flips", date_index), name) for name in column_names),
    )
    return events.select(
        "export_date",
        F.col("id").alias("house_id"),
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def diff_exports(
    exports: DataFrame, exports_per_pass: int = EXPORTS_PER_PASS
) -> DataFrame:
    """Return the positive ids added, removed or changed in each export, with the changed columns.

    An id's state is the set of its distinct rows. A column has changed if its set of values has.
    """
    batches = batch_dates(list_export_dates(exports), exports_per_pass)
    return reduce(
        DataFrame.unionByName, (_diff_batch(exports, dates) for dates in batches)
    )


def export_drift(exports: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compare each export's row count and invalid-year share with the previous export, by region.

    ``volume_alert`` is set if the row count fell below 80% of the previous count, and
    ``year_alert`` if the share of invalid years rose by more than 0.25. Both require ``min_rows``
    and use integer arithmetic to avoid rounding errors.
    """
    dates = list_export_dates(exports)
    is_bad_year = known_year().isNull()
    counts = (
        _filter_by_dates(exports.filter(F.col("region").isNotNull()), dates)
        .groupBy("day", "region")
        .agg(F.count("*").alias("rows"), F.count_if(is_bad_year).alias("bad"))
    )
    # Emit each export's counts twice: as its own values and as the baseline for the next export.
    lagged_counts = counts.withColumn("age", F.explode(F.lit([0, 1]))).withColumn(
        "day", F.col("day") + F.col("age")
    )
    paired_counts = (
        lagged_counts.filter(F.col("day").between(1, len(dates) - 1))
        .groupBy("day", "region")
        .agg(
            *(
                F.sum(F.when(F.col("age") == lag, F.col(metric)).otherwise(0)).alias(
                    name
                )
                for lag, output_names in enumerate(
                    [("row_count", "bad"), ("previous_count", "previous_bad")]
                )
                for metric, name in zip(("rows", "bad"), output_names)
            )
        )
    )
    row_count, bad_count, prev_row_count, prev_bad_count = (
        F.col(name).cast("decimal(17,0)")
        for name in ("row_count", "bad", "previous_count", "previous_bad")
    )
    bad_share_spiked = (
        4 * (bad_count * prev_row_count - prev_bad_count * row_count)
        > row_count * prev_row_count
    )
    return paired_counts.select(
        F.get(_date_array(dates), F.col("day")).alias("export_date"),
        "region",
        "row_count",
        "previous_count",
        F.try_divide("bad", "row_count").alias("bad_year_share"),
        F.try_divide("previous_bad", "previous_count").alias("previous_bad_share"),
        ((prev_row_count >= min_rows) & (5 * row_count < 4 * prev_row_count)).alias(
            "volume_alert"
        ),
        (
            (row_count >= min_rows) & (prev_row_count >= min_rows) & bad_share_spiked
        ).alias("year_alert"),
    )


def extend_versions(
    open_versions: DataFrame, exports: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Extend the open versions of an SCD Type 2 history with the exports of later dates.

    Returns one row per version and run of consecutive exports containing it, with ``valid_from``
    and an exclusive ``valid_to``, which is null if the version is present on the last date.
    """
    timeline = [None, *dates]
    baseline = open_versions.select(
        *REGISTER_COLUMNS, "valid_from", F.lit(0).alias("day")
    )
    occurrences = _filter_by_dates(exports, timeline).unionByName(
        baseline, allowMissingColumns=True
    )
    versions = occurrences.groupBy(*REGISTER_COLUMNS).agg(
        F.bit_or(_day_bit()).alias("listed"), F.min("valid_from").alias("valid_from")
    )
    date_index = F.col("day")
    run_starts = (
        versions.withColumn(
            "starts", _changed_bits("listed").bitwiseAND(F.col("listed"))
        )
        .withColumn("day", F.explode(F.lit(list(range(len(timeline))))))
        .filter(_has_bit("starts", date_index))
    )
    shifted_mask = F.call_function("shiftright", F.col("listed"), date_index)
    run_length = F.bit_count(shifted_mask.bitwiseAND(F.bitwise_not(shifted_mask + 1)))
    return run_starts.select(
        *REGISTER_COLUMNS,
        F.coalesce(F.get(_date_array(timeline), date_index), "valid_from").alias(
            "valid_from"
        ),
        F.get(_date_array(timeline), date_index + run_length).alias("valid_to"),
    )


def compute_decade_flows(exports: DataFrame, dates: Sequence[date | None]) -> DataFrame:
    """Count the complete rows added to and removed from each decade on every date after the first.

    A first date of None represents an empty export. Duplicate rows are counted, and an updated row
    counts as both a removal and an addition.
    """
    daily_counts = [F.col(f"listed_{index}") for index in range(len(dates))]
    versions = (
        _filter_by_dates(drop_incomplete(exports), dates)
        .groupBy(*REGISTER_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("day") == index).alias(f"listed_{index}")
                for index in range(len(dates))
            )
        )
    )
    flows = [
        F.struct(
            F.lit(export_date).alias("export_date"),
            F.sum(current).alias("building_count"),
            F.sum(F.greatest(current - previous, F.lit(0))).alias("rows_in"),
            F.sum(F.greatest(previous - current, F.lit(0))).alias("rows_out"),
        )
        for export_date, previous, current in zip(
            dates[1:], daily_counts, daily_counts[1:]
        )
    ]
    decade = floor_to_decade(counted_year()).alias("decade")
    report = (
        versions.groupBy(decade)
        .agg(F.array(*flows).alias("flows"))
        .select("decade", F.inline("flows"))
    )
    non_empty = report.filter(F.col("building_count") + F.col("rows_out") > 0)
    return non_empty.select(
        "export_date", "decade", "building_count", "rows_in", "rows_out"
    )


def sketch_addresses(exports: DataFrame, lg_buckets: int = 16) -> DataFrame:
    """Compute each export's ``row_count`` and a HyperLogLog ``sketch`` of its full addresses.

    With the default precision, a sketch uses at most 64 kB and has a standard error of 0.4%.
    """
    # Hash the addresses first because the sketch ignores empty strings.
    address_hash = F.when(F.col("full_address").isNotNull(), F.xxhash64("full_address"))
    return exports.groupBy("export_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(address_hash, lg_buckets).alias("sketch"),
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate per-export and cumulative distinct address counts from HyperLogLog sketches."""

    def estimate_cardinality(sketch: Column) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    # An unpartitioned window is safe because there is at most one row per calendar day.
    cumulative_window = Window.orderBy("export_date")
    return sketches.select(
        "export_date",
        "row_count",
        estimate_cardinality(F.col("sketch")).alias("day_addresses"),
        estimate_cardinality(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "seen_addresses"
        ),
    )

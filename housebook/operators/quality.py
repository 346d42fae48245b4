"""Data quality profiling of a raw export: missing values, invalid values and unpublished rows."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.aggregates import weighted_mode
from housebook.functions.parsing import valid_year
from housebook.functions.repairs import repaired_number, repaired_year
from housebook.functions.text import is_blank
from housebook.operators.cleaning import PARSERS, drop_incomplete, known_year
from housebook.operators.publishing import raw_has_negative_value, raw_year_is_published

_PARSERS_WITH_YEAR = {**PARSERS, "maintenance_year": valid_year}

# No repairs are suggested for identifiers, because a wrong guess could merge distinct entities.
_ID_COLUMNS = ("house_id", "communal_service_id")

_MISSING_REASONS = {
    "maintenance_year": "missing_year",
    "square": "missing_square",
    "region": "missing_region",
    "full_address": "missing_full_address",
}


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``count`` of each ``value`` per ``column_name``, in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").count()


def profile_columns(raw_df: DataFrame, columns_per_task: int = 3) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum length and mode.

    A task holds every distinct value it reads, so each task processes only a few columns.
    With Parquet, each column is still read only once. A row-oriented source is scanned once per
    column group, so materialize it first or increase ``columns_per_task``.
    """
    value, count = F.col("value"), F.col("count")
    zero_counts = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(raw_df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    # Adjacent columns tend to be similar, so assign them round-robin to spread the expensive ones.
    num_groups = math.ceil(len(raw_df.columns) / columns_per_task)
    group_counts = (
        value_counts(raw_df, *raw_df.columns[offset::num_groups])
        for offset in range(num_groups)
    )
    counts = reduce(DataFrame.union, group_counts).unionByName(
        zero_counts, allowMissingColumns=True
    )

    def count_when(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    # With collect_set, Spark keeps one aggregation buffer per column. With a plain max, it would
    # first sort all of a task's distinct values to find the mode. There are few distinct lengths.
    lengths = F.collect_set(F.length(value))
    return counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(count_when(value.isNull())).alias("null_count"),
        F.sum(count_when(is_blank(value))).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.array_max(lengths).alias("max_length"),
        weighted_mode(value, count).alias("top_value"),
        F.max(count_when(value.isNotNull())).alias("top_count"),
    )


def count_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and parsed values in complete rows, per region and parsed column."""
    column_metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("missing_count"),
            (F.count(name) - F.count(parse(F.col(name)))).alias("lost_count"),
            F.count(parse(F.col(name))).alias("kept_count"),
        )
        for name, parse in _PARSERS_WITH_YEAR.items()
    ]
    region_metrics = (
        drop_incomplete(raw_df)
        .groupBy("region")
        .agg(F.array(*column_metrics).alias("columns"))
    )
    lost_count = F.col("lost_count")
    kept_count = F.col("kept_count")
    losses = region_metrics.select("region", F.inline("columns"))
    return losses.withColumn(
        "lost_share", F.try_divide(lost_count, lost_count + kept_count)
    )


def find_repairable_values(raw_df: DataFrame) -> DataFrame:
    """Find values in complete rows that fail parsing but have an unambiguous ``suggested_value``.

    Only unparseable values are counted, and the repair then runs once per distinct value.
    """
    unparseable_cols = {
        column_name: F.when(parse(F.col(column_name)).isNull(), F.col(column_name))
        for column_name, parse in _PARSERS_WITH_YEAR.items()
        if column_name not in _ID_COLUMNS
    }
    column_name = F.col("column_name")
    raw_text = F.col("value")
    unparseable_counts = value_counts(
        drop_incomplete(raw_df).withColumns(unparseable_cols), *unparseable_cols
    ).filter(raw_text.isNotNull())
    number = repaired_number(raw_text)
    suggested_value = (
        F.when(
            column_name == "maintenance_year", repaired_year(raw_text).cast("double")
        )
        .when((column_name != "population") | (F.abs(number) < 2**31), number)
        .alias("suggested_value")
    )
    suggestions = unparseable_counts.select(
        column_name,
        raw_text.alias("raw_text"),
        suggested_value,
        F.col("count").alias("row_count"),
    )
    return suggestions.dropna(subset="suggested_value")


def find_unpublished_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from publishing, unchanged, with the first matching ``reason``."""
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), label)
            for name, label in _MISSING_REASONS.items()
        ),
        F.when(
            raw_year_is_published(), F.when(raw_has_negative_value(), "negative_value")
        )
        .when(known_year().isNull(), "invalid_year")
        .otherwise("before_1970"),
    )
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def describe_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type and null count of every column in each stage."""

    def describe_stage(stage: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName, (describe_stage(*stage) for stage in stages.items())
    )

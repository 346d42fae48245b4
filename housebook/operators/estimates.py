"""Impute missing years and resident counts with regression models.

Rows with no target value get the role 'missing'. Of the rest, those whose id is a positive multiple
of five are held out as 'test' to measure prediction error; the others form the training set.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.parsing import DEFAULT_YEAR, is_positive
from housebook.functions.text import address_key
from housebook.operators.cleaning import known_year, filter_usable_area
from housebook.operators.joins import join_lookup
from housebook.sources.scratch import materialize

HOLDOUT_MODULUS = 5

# Target encoding smooths each category's mean as if it had this many extra rows at the global mean.
_SMOOTHING_WEIGHT = 1.0
_RIDGE_REG_PARAM = 1e-3


def _assign_split(target: Column) -> Column:
    house_id = F.col("house_id")
    is_held_out = (house_id > 0) & (house_id % HOLDOUT_MODULUS == 0)
    return (
        F.when(target.isNull(), "missing").when(is_held_out, "test").otherwise("train")
    )


def _extract_from_description(label: str, pattern: str) -> Column:
    """Extract the value after a label such as 'этажей:' in the free-text description."""
    return F.regexp_extract("description", rf"{label}: ({pattern})", 1)


def _log_floors() -> Column:
    return F.log(
        F.nullif(_extract_from_description("этажей", "[0-9]{1,3}"), F.lit("")).cast(
            "int"
        )
    )


def _town_key() -> Column:
    return F.xxhash64("region", "locality_name")


def _street_key() -> Column:
    street_name = address_key(F.regexp_extract("address", r"\A(\P{Nd}*+)", 1))
    return F.xxhash64("region", "locality_name", street_name)


def _with_target_encoding(
    df: DataFrame, categorical_cols: Sequence[str], global_mean: float
) -> DataFrame:
    """Replace each category with its training labels' smoothed mean deviation from the global mean.

    Training rows use leave-one-out encoding to prevent target leakage, which would make the model
    overfit to the encoded feature.
    """
    residual = F.col("label") - global_mean
    loo_sum = F.coalesce("excess", F.lit(0.0)) - F.coalesce(residual, F.lit(0.0))
    loo_count = F.coalesce("size", F.lit(0)) - residual.isNotNull().cast("int")
    training_rows = df.filter(F.col("label").isNotNull())
    for col_name in categorical_cols:
        category_stats = training_rows.groupBy(col_name).agg(
            F.sum(residual).alias("excess"), F.count("*").alias("size")
        )
        joined = join_lookup(df, category_stats, [col_name], "left")
        df = joined.withColumn(
            col_name, loo_sum / (loo_count + _SMOOTHING_WEIGHT)
        ).drop("excess", "size")
    return df


def _fit_predict(
    houses: DataFrame,
    target: Column,
    label: Column,
    numeric_features: Mapping[str, Column],
    categorical_features: Mapping[str, Column],
    fallback: float,
) -> DataFrame:
    """Fit a ridge regression and return the non-training rows with a ``prediction`` column.

    Categorical features are target-encoded. Only training rows get a label, so held-out values
    cannot leak into the model. Predictions are clipped to the range of the training labels, or set
    to ``fallback`` if there are none.
    """
    role = _assign_split(target)
    dataset = materialize(
        houses.select(
            "house_id",
            "full_address",
            role.alias("role"),
            target.alias("known"),
            F.when(role == "train", label).alias("label"),
            *(
                column.alias(name)
                for name, column in {**numeric_features, **categorical_features}.items()
            ),
        )
    )
    mean_label, min_label, max_label = dataset.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    needs_prediction = F.col("role") != "train"
    if min_label == max_label:
        constant = fallback if mean_label is None else min_label
        return dataset.filter(needs_prediction).withColumn(
            "prediction", F.lit(constant)
        )

    zero_filled = {
        f"{name}_or_0": F.coalesce(name, F.lit(0.0)) for name in numeric_features
    }
    null_flags = {
        f"{name}_is_absent": F.col(name).isNull().cast("double")
        for name in numeric_features
    }
    encoded = _with_target_encoding(
        dataset, list(categorical_features), mean_label
    ).withColumns({**zero_filled, **null_flags})
    assembler = VectorAssembler(
        inputCols=[*zero_filled, *null_flags, *categorical_features],
        outputCol="features",
    )
    assembled = assembler.transform(materialize(encoded))
    model = LinearRegression(solver="normal", regParam=_RIDGE_REG_PARAM).fit(
        assembled.filter(~needs_prediction)
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(assembled.filter(needs_prediction)).withColumn(
        "prediction", clipped
    )


def estimate_years(houses: DataFrame) -> DataFrame:
    """Predict the year of each missing or test row from its wall material, size, town and street."""
    year, area = known_year(), F.col("square")
    numeric_features = {
        "log_area": F.when(is_positive(area), F.log(area)),
        "log_floors": _log_floors(),
    }
    wall_material = F.xxhash64(_extract_from_description("стены", "[^.,]*+"))
    categorical_features = {
        "walls": wall_material,
        "town": _town_key(),
        "street": _street_key(),
    }
    predictions = _fit_predict(
        houses,
        year,
        year.cast("double"),
        numeric_features,
        categorical_features,
        DEFAULT_YEAR,
    )
    return predictions.select(
        "house_id",
        "full_address",
        "role",
        F.col("known").alias("known_year"),
        F.round("prediction").cast("int").alias("predicted_year"),
    )


def estimate_populations(houses: DataFrame) -> DataFrame:
    """Predict resident counts from size, year and town for missing or test rows with a usable area."""
    population = F.when(F.col("population") > 0, F.col("population"))
    numeric_features = {
        "log_area": F.log("square"),
        "log_floors": _log_floors(),
        "year": known_year().cast("double"),
    }
    categorical_features = {"town": _town_key()}
    predictions = _fit_predict(
        filter_usable_area(houses),
        population,
        F.log(population),
        numeric_features,
        categorical_features,
        0.0,
    )
    return predictions.select(
        "house_id",
        "full_address",
        "role",
        F.col("known").alias("known_population"),
        F.round(F.exp("prediction"), 2).alias("predicted_population"),
    )

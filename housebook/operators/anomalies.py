"""Anomaly scoring, used to prioritise the likeliest data errors for manual review."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from housebook.functions.geo import has_valid_coordinates
from housebook.functions.parsing import (
    FIRST_VALID_YEAR,
    LAST_VALID_YEAR,
    is_positive,
    to_double,
)
from housebook.operators.cleaning import known_year, parse_numbers
from housebook.operators.geography import (
    TOWN_KEYS,
    distance_from_centre_km,
    compute_town_centres,
)
from housebook.operators.joins import join_lookup
from housebook.operators.ordering import with_cumulative_counts
from housebook.sources.scratch import materialize

# The z-score assigned to impossible values, such as a negative area.
MAX_PLAUSIBLE_Z_SCORE = 6.0

# Maps each feature to the predictor it is regressed on, if any.
_FEATURE_PREDICTORS = {
    "year": None,
    "area": "year",
    "residents": "area",
    "position": None,
}


def _build_features(houses: DataFrame) -> DataFrame:
    """Add feature columns, transformed so that typical values are roughly normally distributed."""
    square = F.col("square")
    population = F.col("population")
    has_position = has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    return join_lookup(houses, compute_town_centres(houses), TOWN_KEYS, "left").select(
        *houses.columns,
        F.col("year_built").cast("double").alias("year"),
        F.when(is_positive(square), F.log(square)).alias("area"),
        F.when(population > 0, F.log(population)).alias("residents"),
        F.when(has_position, F.log1p(distance_from_centre_km())).alias("position"),
    )


def _compute_feature_stats(features: DataFrame) -> Row:
    """Compute each feature's mean, standard deviation and linear regression on its predictor."""

    def build_stats(name: str, predictor: str | None) -> Column:
        aggregates = [F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")]
        if predictor:
            aggregates += [
                F.regr_slope(name, predictor).alias("slope"),
                F.regr_intercept(name, predictor).alias("intercept"),
                F.regr_r2(name, predictor).alias("explained"),
            ]
        return F.struct(*aggregates).alias(name)

    return features.agg(
        *(
            build_stats(name, predictor)
            for name, predictor in _FEATURE_PREDICTORS.items()
        )
    ).first()


def _z_score(name: str, stats: Row) -> Column:
    """Return a feature's z-score relative to its expected value, or null if it is undefined."""
    value = F.col(name)
    predictor = _FEATURE_PREDICTORS[name]
    if not stats.spread:
        return F.lit(None).cast("double")
    marginal_z = (value - stats.mean) / stats.spread
    if not predictor or stats.slope is None or stats.explained >= 1:
        return marginal_z
    residual = value - stats.intercept - stats.slope * F.col(predictor)
    return F.coalesce(
        residual / (stats.spread * (1 - stats.explained) ** 0.5), marginal_z
    )


def score_anomalies(raw: DataFrame) -> DataFrame:
    """Return each raw row with an anomaly ``score``, 1-based ``suspicion_rank`` and ``main_reason``.

    The score is the Euclidean norm of four z-scores: year, area given year, residents given area,
    and distance from the town centre. For example, a large house with many residents is typical,
    while the same house with two is anomalous. A year outside the valid range is treated as
    impossible, like a negative area. Missing values contribute zero, and tied scores share a
    rank.
    """
    year_built = known_year().alias("year_built")
    houses = parse_numbers(raw).select(
        "house_id",
        *TOWN_KEYS,
        "full_address",
        "maintenance_year",
        year_built,
        "square",
        "population",
        "latitude",
        "longitude",
    )
    features = materialize(_build_features(materialize(houses)))
    stats = _compute_feature_stats(features)
    z_scores = {name: _z_score(name, stats[name]) for name in _FEATURE_PREDICTORS}
    z_scores["position"] = F.greatest(z_scores["position"], F.lit(0.0))
    latitude, longitude = (
        F.abs(F.nanvl(axis, F.lit(0))) for axis in ("latitude", "longitude")
    )
    reported_year = F.nanvl(to_double(F.col("maintenance_year")), F.lit(None))
    is_impossible = {
        "year": (reported_year < FIRST_VALID_YEAR)
        | (reported_year >= LAST_VALID_YEAR + 1),
        "area": ~is_positive(F.col("square")),
        "residents": F.col("population") < 0,
        "position": (latitude > 90) | (longitude > 180),
    }
    feature_scores = features.withColumns(
        {
            name: F.when(is_impossible[name], MAX_PLAUSIBLE_Z_SCORE).otherwise(
                F.coalesce(F.abs(z_score), F.lit(0.0))
            )
            for name, z_score in z_scores.items()
        }
    )
    score = F.round(F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)), 3)
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in z_scores
        )
    )
    scored = feature_scores.select(
        *houses.columns,
        score.alias("score"),
        F.when(score > 0, top_feature["name"]).alias("main_reason"),
    )
    cumulative_counts = with_cumulative_counts(
        scored.groupBy("score").count(), [], "score"
    )
    ranks = cumulative_counts.select(
        "score",
        (F.col("group_count") - F.col("count_up_to") + 1).alias("suspicion_rank"),
    )
    return join_lookup(scored, ranks, ["score"]).select(
        "suspicion_rank", "score", "main_reason", *houses.columns
    )

"""Select the documents most similar to a target corpus by importance resampling.

Both corpora are modelled as bags of hashed n-grams. A document's weight is the mean log ratio of
its features' probabilities under the two models. Adding Gumbel noise and taking the top scores
samples without replacement, in proportion to the exponential of the weight (Xie, Santurkar, Ma and
Liang, "Data selection for language models via importance resampling", 2023).

Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent. Each
text is scanned once; its hashed features are materialized and reused for counting and weighting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import slice_batches, per_row
from housebook.llm.hashed_ngrams import STRETCH_BYTES, HashedNgrams
from housebook.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    text_or_empty,
    with_row_numbers,
)
from housebook.sources.scratch import materialize, materialize_with_cleanup

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError(f"cannot draw {self.percent} percent")


def _featurize(
    texts: DataFrame, ngrams: HashedNgrams, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_words``, ``n_features`` and ``features`` (packed buckets)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", STRETCH_BYTES):
            word_counts, buckets = zip(*ngrams.of_texts(batch["data"].to_pylist()))
            yield (
                batch.drop_columns("data")
                .append_column("n_words", pa.array(word_counts))
                .append_column("n_features", pa.array(map(len, buckets)))
                .append_column(
                    "features",
                    pa.array([bucket_ids.tobytes() for bucket_ids in buckets]),
                )
            )

    rows = texts.select(*passthrough_cols, text_or_empty().cast("binary").alias("data"))
    feature_fields = "n_words long, n_features long, features binary"
    passthrough_fields = [f"{name} {dtype}" for name, dtype in rows.drop("data").dtypes]
    return rows.mapInArrow(featurize, ", ".join([*passthrough_fields, feature_fields]))


def _count_features_by_bucket(featurized: DataFrame, ngrams: HashedNgrams) -> list[int]:
    """Count the features in each bucket. Each task emits one histogram regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in slice_batches(batches, "features", STRETCH_BYTES):
            buckets = np.frombuffer(
                b"".join(batch["features"].to_pylist()), ngrams.dtype
            )
            counts += np.bincount(buckets, minlength=ngrams.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = featurized.select("features").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(ngrams.buckets)]


def compute_log_ratios(source: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's log ratio of target to source probability, with add-one smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target)
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id``, so task retries are deterministic."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _score_by_importance(
    documents: DataFrame, target: DataFrame, ngrams: HashedNgrams, seed: int
) -> DataFrame:
    featurized = materialize(_featurize(documents, ngrams, *row_key(), "doc_id"))
    counts = (
        _count_features_by_bucket(df, ngrams)
        for df in (featurized, _featurize(target, ngrams))
    )
    log_ratios = compute_log_ratios(*counts)

    def mean_log_ratio(features: bytes) -> int:
        buckets = np.frombuffer(features, ngrams.dtype)
        return int(log_ratios[buckets].sum()) // max(len(buckets), 1)

    weighted = featurized.withColumn(
        "weight", per_row(mean_log_ratio, "long", F.col("features"))
    )
    return weighted.drop("features").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )


def _rank_documents(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig,
    ngrams: HashedNgrams,
) -> DataFrame:
    spark = documents.sparkSession
    scored = materialize_with_cleanup(
        spark, lambda: _score_by_importance(documents, target, ngrams, config.seed)
    )
    is_eligible = F.col("n_words") >= config.min_words
    one_based_rank = F.col("rank") + 1
    sample_size = scored.filter(is_eligible).count() * config.percent // 100
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.col(ROW_KEY[1])]
    numbered = with_row_numbers(scored.filter(is_eligible), sort_order, "rank")
    ranked = numbered.withColumn(
        "rank", F.when(one_based_rank <= sample_size, one_based_rank)
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``, ``n_words``.

    ``weight`` is the features' mean log ratio of target to source probability, rounded down, where
    the target model is fitted on the ``text`` of ``target``. ``score`` adds Gumbel noise. ``rank``
    numbers the sampled rows from 1, by descending score then ascending id, and is null otherwise.

    A null or empty text has no features and weight 0, and an empty target gives a uniform model.
    Null ids share the same noise and sort last in ties. Duplicate rows are each counted and get
    consecutive ranks. Texts are not truncated, other columns are ignored, and empty input gives
    empty output.
    """
    ranked = _rank_documents(documents, target, config, ngrams)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all their columns and ``rank``.

    Rows with the same id and text are selected together and share their best rank.
    """
    sampled = _rank_documents(documents, target, config, ngrams).filter(
        F.col("rank").isNotNull()
    )
    return join_on_row_key(
        documents,
        materialize(sampled.groupBy(*ROW_KEY).agg(F.min("rank").alias("rank"))),
    )

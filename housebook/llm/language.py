"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed n-grams. Weights are trained with follow-the-
regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., "Ad click prediction: a view from
the trenches", 2013). In each epoch, shards of the sample are trained in parallel from the same
state, and Spark averages their updates. Probabilities are calibrated by temperature scaling on
held-out examples.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import iter_rows, per_row
from housebook.llm.calibration import fit_temperature, log_softmax
from housebook.llm.rows import bounded_sample, with_struct_fields
from housebook.sources.scratch import temporary_files

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
MIN_CONFIDENCE = 0.5

_NUM_SHARDS = 8
_CALIBRATION_INTERVAL = 10
# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio mixes the input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Lower-cased character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 18

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of the full text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(2, self.longest + 1):
            hashes.append(
                (hashes[-1][:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            )
        return np.unique(np.concatenate(hashes) >> (32 - self.bits), return_counts=True)

    def vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features, counts = self.count(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        return features, values / np.linalg.norm(values)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: learning rate alpha / (beta + sqrt(n)), elastic-net penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which are exactly 0 wherever ``abs(z) <= l1``."""
        thresholded = z - z.clip(-self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (z and n, indexed by feature and language) in place from one example."""
        z = state[0].take(features, axis=0)
        n = state[1].take(features, axis=0)
        weights = self.weights(z, n)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``weights`` has a zero row, then a row per feature not pruned by L1."""

    languages: tuple[str, ...]
    ngrams: NGrams
    idf: np.ndarray
    row_of_feature: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        features, values = self.ngrams.vector(text, self.idf)
        return (
            values @ self.weights.take(self.row_of_feature[features], axis=0)
        ).astype(float)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = np.exp(log_softmax(self.logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def _compute_idf(texts: DataFrame, ngrams: NGrams) -> np.ndarray:
    """Compute each feature's smoothed IDF over all texts, pre-aggregating counts per partition."""
    num_features = 2**ngrams.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total number of texts.
        counts = np.zeros(num_features + 1, np.int64)
        for (text,) in iter_rows(batches):
            counts[ngrams.count(text)[0]] += 1
            counts[num_features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "feature long, texts long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(num_features + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))
    ).astype(np.float32)


@contextmanager
def _shard_examples(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield ``shard``, ``text`` and ``lang`` in training order, persisted for reuse across epochs."""
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), F.lit(_NUM_SHARDS))
    )
    # Range partitioning gives each shard its own task; hash partitioning so few keys would collide.
    ordered = sharded.repartitionByRange(_NUM_SHARDS, "shard").sortWithinPartitions(
        "shard", "draw"
    )
    train_df = ordered.select("shard", "text", "lang").persist()
    try:
        yield train_df
    finally:
        train_df.unpersist()


def _train_epoch(
    train_df: DataFrame, model: LanguageIdentifier, ftrl: FtrlConfig, state: np.ndarray
) -> np.ndarray:
    """Train each shard for one epoch and return the state with their averaged updates applied."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(iter_rows(batches), key=itemgetter(0)):
            local_state = state.copy()
            for _, text, language in shard_rows:
                vector = model.ngrams.vector(text, model.idf)
                ftrl.learn(local_state, *vector, model.languages.index(language))
            deltas = (local_state - state).reshape(2, -1)
            cells = np.flatnonzero(deltas.any(axis=0))
            yield pa.record_batch(
                {"cell": cells, "z": deltas[0, cells], "n": deltas[1, cells]}
            )

    deltas = train_df.mapInArrow(train_partition, "cell long, z float, n float")
    means = (
        deltas.groupBy("cell")
        .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
        .toArrow()
    )
    new_state = state.reshape(2, -1).copy()
    new_state[:, means["cell"].to_numpy()] += [
        means["z"].to_numpy(),
        means["n"].to_numpy(),
    ]
    return new_state.reshape(state.shape)


def _calibrate(model: LanguageIdentifier, examples: DataFrame) -> LanguageIdentifier:
    logits = per_row(lambda text: model.logits(text), "array<double>", F.col("text"))
    scored_rows = examples.select(logits, "lang").collect()
    labels = np.array(
        [model.languages.index(language) for _, language in scored_rows], int
    )
    temperature = fit_temperature(np.array([row[0] for row in scored_rows]), labels)
    return replace(model, temperature=temperature)


def train_identifier(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ngrams: NGrams = NGrams(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows with no letters or a null language.

    Document frequencies are computed over all valid rows. Weights are fitted on the full texts of
    a deduplicated sample of at most ``max_examples`` rows, a tenth of which is held out for
    calibration. With no valid rows, the model has no languages and always predicts ``und``. During
    training, each task holds two copies of the state, each 8 bytes per feature and language.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    num_features = 2**ngrams.bits
    with temporary_files(labelled_df.sparkSession):
        sample = bounded_sample(
            valid_df.select("text", "lang"), ["text", "lang"], max_examples
        )
        min_draw_by_lang = dict(sample.groupBy("lang").agg(F.min("draw")).collect())
        languages = tuple(sorted(min_draw_by_lang))
        idf = _compute_idf(valid_df.select("text"), ngrams)
        zero_row = np.zeros((1, len(languages)), np.float32)
        model = LanguageIdentifier(
            languages, ngrams, idf, np.zeros(num_features, np.int32), zero_row
        )
        if not languages:
            return model

        # Keep at least one example of each language in the training set.
        is_first = F.col("draw").isin(*min_draw_by_lang.values())
        is_holdout = (F.col("draw") % _CALIBRATION_INTERVAL == 0) & ~is_first
        state = np.zeros((2, num_features, len(languages)), np.float32)
        with _shard_examples(sample.filter(~is_holdout)) as train_df:
            for _ in range(ftrl.epochs):
                state = _train_epoch(train_df, model, ftrl, state)
        weights = ftrl.weights(*state)
        is_active = weights.any(axis=1)
        row_indices = (np.cumsum(is_active) * is_active).astype(np.int32)
        model = replace(
            model,
            row_of_feature=row_indices,
            weights=np.vstack([zero_row, weights[is_active]]),
        )
        return _calibrate(model, sample.filter(is_holdout))


def identify_language(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, using only the full ``text``.

    Text that is null or has no letters gets ``und`` with a score of 0. Ties between languages are
    broken alphabetically. No shuffle is required, and empty input produces empty output.
    """
    prediction = per_row(
        model.predict, "struct<lang_pred: string, score: double>", F.col("text")
    )
    return with_struct_fields(documents, prediction)


def drop_unidentified(
    documents: DataFrame,
    model: LanguageIdentifier,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Filter to rows predicted as a known language with probability at least ``min_confidence``."""

    def is_identified(text: str | None) -> bool:
        language, probability = model.predict(text)
        return language != UNDETERMINED and probability >= min_confidence

    return documents.filter(per_row(is_identified, "boolean", F.col("text")))

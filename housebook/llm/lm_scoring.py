"""Score document likelihood under a subword lattice model and a word-frequency baseline.

The model uses a fixed set of pieces from an existing vocabulary. Their scores are initialized from
that vocabulary and can be adapted to the training corpus by expectation-maximisation (EM) over its
word counts. Pieces do not span whitespace, so a document's marginal probability is the product of
its words' marginals and the probabilities of continuing or ending the document.

A-Z is lower-cased, words are split on ASCII whitespace, and each document has one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import slice_batches
from housebook.llm.lattice import Lattice
from housebook.llm.rows import text_or_empty
from housebook.operators.joins import join_materialized
from housebook.sources.scratch import materialize

ADAPTATION_PASSES = 2
# Additive smoothing constant for the baseline's counts.
SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 1_000_000

_FREQUENT_WORD_BYTES = 64
_TEXT_SLICE_BYTES = 8 * 1024**2
_WORD_SLICE_BYTES = 256 * 1024

_PARTIAL_SCORES_SCHEMA = """doc_id long, text_key long, word string, n_tokens long,
    copies long, n_known long, log_counts double, log_lattice double"""


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. ``word_counts`` is a materialized table of each ``word`` and its ``count``."""

    lattice: Lattice
    word_counts: DataFrame
    words: int
    distinct_words: int
    documents: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lower-cased words and return (source text indices, words)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


def count_words(documents: DataFrame) -> DataFrame:
    """Return each ``word`` and its ``count``, pre-aggregating within tasks to avoid hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            counts = pc.value_counts(_split_words(batch["text"])[1])
            yield pa.record_batch(counts.flatten(), names=["word", "count"])

    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _compute_expected_piece_counts(
    word_counts: DataFrame, lattice: Lattice
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lattice.pieces))
        for batch in slice_batches(batches, "word", _WORD_SLICE_BYTES):
            counts += lattice.expected_counts(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.mapInArrow(count_partition, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(lattice.pieces)
    )


def train_language_model(
    documents: DataFrame, vocabulary: Lattice, num_iterations: int = ADAPTATION_PASSES
) -> LanguageModel:
    """Count all words and adapt the vocabulary's scores with ``num_iterations`` rounds of EM.

    With zero iterations or no words, the vocabulary's scores are unchanged. Null text is treated
    as an empty document, and duplicate rows are each counted.
    """
    word_counts = materialize(count_words(documents))
    num_words, num_distinct_words = word_counts.agg(
        F.sum("count"), F.count("*")
    ).first()
    lattice = vocabulary
    for _ in range(num_iterations):
        lattice = lattice.reweighted(
            _compute_expected_piece_counts(word_counts, lattice), vocabulary
        )
    return LanguageModel(
        lattice, word_counts, num_words or 0, num_distinct_words, documents.count()
    )


def _compute_partial_scores(
    documents: DataFrame, model: LanguageModel, max_frequent_words: int
) -> DataFrame:
    """Return one row of map-side sums per document, plus one row per rare ``word`` in it.

    Frequent word counts are shipped in the task closure, which keeps those words out of the join.
    A frequent word makes up at least ``1 / max_frequent_words`` of the corpus, so there are at most
    ``max_frequent_words`` of them.
    """
    is_frequent = F.col("count") >= max(model.words / max_frequent_words, 2)
    is_short = F.octet_length("word") <= _FREQUENT_WORD_BYTES
    frequent_words = model.word_counts.filter(is_frequent & is_short).toArrow()
    lattice = model.lattice

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(frequent_words["count"].to_numpy() + SMOOTHING), 0
        )
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            doc_indices, words = _split_words(batch["text"])
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            distinct_words = encoded.dictionary
            lookup_indices = (
                pc.index_in(distinct_words, frequent_words["word"])
                .fill_null(-1)
                .to_numpy()[word_ids]
            )
            in_lookup = lookup_indices >= 0

            def sum_by_document(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc_indices, values, len(batch)).astype(float)

            n_known = sum_by_document(in_lookup).astype(np.int64)
            sums = {
                "word": pa.nulls(len(batch), pa.string()),
                "n_tokens": n_known,
                "copies": np.ones(len(batch), np.int64),
                "n_known": n_known,
                "log_counts": sum_by_document(log_counts[lookup_indices]),
                "log_lattice": sum_by_document(
                    lattice.log_probabilities(distinct_words)[word_ids]
                )
                / log(10),
            }
            keys = {name: batch[name] for name in ("doc_id", "text_key")}
            doc_batch = pa.record_batch(keys | sums)
            yield doc_batch

            pairs, pair_counts = np.unique(
                doc_indices[~in_lookup] << 32 | word_ids[~in_lookup], return_counts=True
            )
            rare_columns = {
                name: column.take(pairs >> 32) for name, column in keys.items()
            }
            rare_columns |= {
                "word": distinct_words.take(pairs & 0xFFFFFFFF),
                "n_tokens": pair_counts,
            }
            null_columns = {
                f.name: pa.nulls(len(pairs), f.type) for f in doc_batch.schema
            }
            yield pa.record_batch(null_columns | rare_columns)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return one row per document with the log10 probabilities of its full text.

    ``score`` is the marginal probability under the lattice model and ``perplexity`` is its inverse
    per token. ``base_score`` is the probability under smoothed word counts. ``n_tokens`` counts the
    words plus the end token, and ``n_known`` counts the tokens seen in training.

    Null or empty text is scored as just the end token. Texts and words are never truncated. Null
    IDs and duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output. ``max_frequent_words`` affects only the query plan, not the results.
    """
    partial_scores = _compute_partial_scores(documents, model, max_frequent_words)
    # Salt the null join keys to avoid skew. The leading space ensures they never match a real word.
    salt_key = F.concat(F.lit(" "), F.xxhash64("doc_id", "text_key").cast("string"))
    salted_df = partial_scores.withColumn("word", F.coalesce("word", salt_key))
    joined_df = join_materialized(salted_df, model.word_counts, ["word"], "left")

    n_tokens = F.col("n_tokens")
    count = F.coalesce("count", F.lit(0))
    n_copies = F.sum("copies")
    n_known = F.coalesce("n_known", F.when(count > 0, n_tokens))
    log_counts = F.coalesce("log_counts", n_tokens * F.log10(count + SMOOTHING))
    totals = joined_df.groupBy("doc_id", "text_key").agg(
        n_copies.cast("int").alias("copies"),
        (F.sum(n_tokens) / n_copies).cast("long").alias("words"),
        (F.sum(n_known) / n_copies).cast("long").alias("known"),
        (F.sum(log_counts) / n_copies).alias("log_counts"),
        (F.sum("log_lattice") / n_copies).alias("log_lattice"),
    )

    n_words = F.col("words")
    end_is_known = int(model.documents > 0)
    smoothed_total = model.tokens + SMOOTHING * (
        model.distinct_words + end_is_known + 1
    )
    base_score = (
        F.col("log_counts")
        + log10(model.documents + SMOOTHING)
        - (n_words + 1) * log10(smoothed_total)
    )
    end_prob = (model.documents + 1) / (model.tokens + 2)
    score = F.col("log_lattice") + n_words * log10(1 - end_prob) + log10(end_prob)
    return totals.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(
        "doc_id",
        (n_words + 1).alias("n_tokens"),
        (F.col("known") + end_is_known).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / (n_words + 1)).alias("perplexity"),
    )

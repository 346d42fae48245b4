"""A k-nearest-neighbour toxicity classifier that returns the matching examples as evidence.

Each text is a TF-IDF vector over all words and prefix stems in the labelled examples. Abuse is
often a few words in an otherwise ordinary text, so plain cosine similarity would find neighbours by
topic. Each term is therefore also weighted by its association with the toxic label; no weight is
zero. Exact cosine neighbours are retrieved from a block-max index of the examples, each votes with
its squared cosine, and a sigmoid fitted on leave-one-out votes converts the per-class totals into
a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import SharedModel, iter_rows, apply_batch_udf, per_row
from housebook.llm.block_max import BlockMaxIndex, SparseVector
from housebook.llm.calibration import fit_sigmoid, sigmoid
from housebook.llm.rows import bounded_sample, text_or_empty, with_struct_fields
from housebook.llm.terms import Terms
from housebook.operators.joins import join_lookup
from housebook.sources.scratch import temporary_files

MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 32 * 1024**2
NEIGHBOURS = 10
THRESHOLD = 0.5

# Weight of a term with no label association. A strong association adds up to 1.
_BASE_WEIGHT = 0.01
# Toxic-to-clean odds ratio at which a term is considered a toxicity marker.
_MARKER_ODDS_THRESHOLD = 8
# Vote of a single neighbour with cosine 0.5. Much weaker matches have negligible effect.
_UNIT_VOTE = 0.25
# Prior for the sigmoid's clean and toxic vote slopes.
_EXPECTED_SLOPES = (-2.0, 2.0)


def _unit_vector(
    term_ids: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> SparseVector:
    values = (1 + np.log(counts)) * weights[term_ids]
    return term_ids, values / (np.sqrt(values @ values) or 1)


def compute_label_association(
    doc_freqs: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Score each term's association with toxicity from 0 to 1, given per-label document frequencies.

    The likelihood ratio of the term's 2x2 contingency table is corrected for multiple comparisons
    across the vocabulary, and the score is discounted as the odds ratio falls short of
    ``_MARKER_ODDS_THRESHOLD``.
    """
    observed = np.array([doc_freqs, label_counts[:, None] - doc_freqs], float)
    expected = (
        observed.sum(axis=1, keepdims=True)
        * label_counts[:, None]
        / max(label_counts.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    confidence = sigmoid(
        (observed * np.log(ratios)).sum(axis=(0, 1)) - np.log1p(doc_freqs.shape[1])
    )
    clean_odds, toxic_odds = (observed[0] + 0.5) / (observed[1] + 0.5)
    return confidence / (1 + (_MARKER_ODDS_THRESHOLD * clean_odds / toxic_odds) ** 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbour toxicity model.

    ``weights`` and ``is_marker`` are aligned with the term hashes in ``vocabulary``.
    ``example_ids`` and ``labels`` are aligned with the rows of ``index``. ``calibration`` holds the
    sigmoid's intercept and its slopes for clean and toxic votes.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    is_marker: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log-scaled clean and toxic vote totals, which are 0 without neighbours."""
        return np.log1p(np.bincount(self.labels[rows], cosines**2, 2) / _UNIT_VOTE)

    def nearest(
        self, texts: list[str], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
        """Yield the index rows and cosines of each text's nearest examples, and its marker terms."""
        vectors, markers = [], []
        for terms in map(Terms.of, texts):
            term_ids, hash_indices = terms.found_in(self.vocabulary)
            vectors.append(
                _unit_vector(term_ids, terms.counts[hash_indices], self.weights)
            )
            markers.append(
                sorted(map(terms.name, hash_indices[self.is_marker[term_ids]]))
            )
        return (
            (*hits, text_markers)
            for hits, text_markers in zip(self.index.search(vectors, k), markers)
        )

    def votes_of_others(self, ids: list[int], texts: list[str]) -> Iterator[np.ndarray]:
        for doc_id, (rows, cosines, _) in zip(
            ids, self.nearest(texts, self.neighbours + 1)
        ):
            other_indices = np.flatnonzero(self.example_ids[rows] != doc_id)[
                : self.neighbours
            ]
            yield self.votes(rows[other_indices], cosines[other_indices])

    def judge(
        self, texts: list[str]
    ) -> Iterator[tuple[float, int, list[str], list[tuple]]]:
        for rows, cosines, markers in self.nearest(texts, self.neighbours):
            score = float(
                sigmoid(self.calibration @ np.append(1, self.votes(rows, cosines)))
            )
            evidence_cols = (
                c.tolist() for c in (self.example_ids[rows], cosines, self.labels[rows])
            )
            yield score, int(score >= THRESHOLD), markers, list(zip(*evidence_cols))


def index_examples(
    ids: np.ndarray,
    labels: np.ndarray,
    hashed_terms: Sequence[tuple[np.ndarray, np.ndarray]],
    vocabulary: np.ndarray,
    idf: np.ndarray,
    num_neighbours: int,
) -> ToxicityModel:
    """Build an uncalibrated model from each example's term hashes and counts."""
    term_counts = [
        (vocabulary.searchsorted(hashes).astype(np.int32), n)
        for hashes, n in hashed_terms
    ]
    doc_freqs = np.zeros((2, len(vocabulary)), np.int32)
    for label, (term_ids, _) in zip(labels, term_counts):
        doc_freqs[label, term_ids] += 1
    association = compute_label_association(doc_freqs, np.bincount(labels, minlength=2))
    weights = idf * (_BASE_WEIGHT + association)
    # Cluster examples by label and most frequent term to reduce overlap between index blocks.
    top_terms = [
        term_ids[counts.argmax()] if len(term_ids) else -1
        for term_ids, counts in term_counts
    ]
    order = np.lexsort((ids, top_terms, labels))
    index = BlockMaxIndex(
        [_unit_vector(*term_counts[row], weights) for row in order], len(vocabulary)
    )
    model_args = ids[order], labels[order], num_neighbours, np.zeros(3)
    return ToxicityModel(vocabulary, weights, association >= 0.5, index, *model_args)


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    sample_df = bounded_sample(labelled_df, ["text", "toxic"], max_examples)
    excluded_hashes = []
    for row_hash, num_bytes in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if num_bytes > max_bytes:
            excluded_hashes.append(row_hash)
        else:
            max_bytes -= num_bytes
    return sample_df.filter(~F.col("draw").isin(excluded_hashes))


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents, pre-aggregating counts per partition."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for (text,) in iter_rows(batches):
            counts[Terms.of(text).found_in(vocabulary)[0]] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_df = documents.select(text_or_empty()).mapInArrow(
        count_doc_freqs, "term long, texts long"
    )
    totals = partial_df.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + documents.count()) / (1 + doc_freqs))


def _fit(
    documents: DataFrame, examples_df: DataFrame, num_neighbours: int
) -> ToxicityModel:
    def hash_terms(text: str) -> tuple[bytes, bytes]:
        terms = Terms.of(text)
        return terms.hashes.tobytes(), terms.counts.astype(np.int32).tobytes()

    terms_col = per_row(
        hash_terms, "struct<hashes: binary, counts: binary>", F.col("text")
    )
    rows = sorted(examples_df.select("doc_id", "toxic", terms_col).collect())
    ids, labels = (
        np.array([row[name] for row in rows], np.int64) for name in ("doc_id", "toxic")
    )
    hashed_terms = [
        (np.frombuffer(h, np.int64), np.frombuffer(n, np.int32))
        for _, _, (h, n) in rows
    ]
    vocabulary = np.unique(
        np.concatenate([ids[:0], *(hashes for hashes, _ in hashed_terms)])
    )
    idf = _compute_idf(documents, vocabulary)
    return index_examples(ids, labels, hashed_terms, vocabulary, idf, num_neighbours)


def _calibrate(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit the calibration sigmoid on the examples' leave-one-out votes."""
    num_clean, num_toxic = np.bincount(model.labels, minlength=2)
    if not num_clean or not num_toxic:
        return replace(
            model,
            calibration=np.array([np.log((num_toxic + 0.5) / (num_clean + 1)), 0, 0]),
        )
    shared_model = SharedModel(examples_df.sparkSession, model)

    def leave_one_out_votes(ids: list[int], texts: list[str]) -> Iterator[np.ndarray]:
        return shared_model.model.votes_of_others(ids, texts)

    votes_col = apply_batch_udf(
        leave_one_out_votes, "array<double>", F.col("doc_id"), F.col("text")
    )
    scores, labels = map(
        np.array, zip(*sorted(examples_df.select(votes_col, "toxic").collect()))
    )
    return replace(model, calibration=fit_sigmoid(scores, labels, _EXPECTED_SLOPES))


def train_toxicity(
    documents: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    num_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    The examples are a deduplicated sample of at most ``max_examples`` untruncated texts, totalling
    at most ``max_example_bytes``. The vocabulary contains all their terms, and document frequencies
    are computed over all documents. Null labels and IDs are ignored, and an ID with both labels is
    treated as toxic. If either class has no examples, every text is scored with the smoothed
    fraction of toxic examples, which is 1/3 when there are no examples at all.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    label = F.col("toxic").cast("int")
    valid_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(F.max(label).alias("toxic"))
    )
    with temporary_files(documents.sparkSession):
        texts_df = documents.select(doc_id, text_or_empty().alias("text"))
        labelled_df = join_lookup(texts_df, valid_labels_df, ["doc_id"])
        examples_df = _sample_examples(labelled_df, max_examples, max_example_bytes)
        return _calibrate(_fit(documents, examples_df, num_neighbours), examples_df)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted``, ``markers`` and ``evidence``, computed from ``text`` alone.

    ``evidence`` lists the nearest examples with their cosines and labels, with ties broken by index
    order. ``markers`` lists the text's terms most strongly associated with toxicity. Evidence is
    empty only for a text that shares no term with any example, such as a null or empty one; it gets
    the zero-vote baseline score. Texts are never truncated, no shuffle is needed, and empty input
    produces empty output.
    """
    prediction_schema = """struct<score: double, predicted: int, markers: array<string>,
        evidence: array<struct<example_id: long, cosine: double, toxic: int>>>"""
    shared_model = SharedModel(documents.sparkSession, model)

    def predict(texts: list[str]) -> Iterator[tuple]:
        return shared_model.model.judge(texts)

    return with_struct_fields(
        documents, apply_batch_udf(predict, prediction_schema, text_or_empty())
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, without adding columns."""
    shared_model = SharedModel(documents.sparkSession, model)

    def predict_scores(texts: list[str]) -> Iterator[float]:
        return (prediction[0] for prediction in shared_model.model.judge(texts))

    return documents.filter(
        apply_batch_udf(predict_scores, "double", text_or_empty()) < threshold
    )

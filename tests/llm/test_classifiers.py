"""Test the language and toxicity models on held-out texts, and block-max search against brute force."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from housebook.llm import calibration, language, toxicity
from housebook.llm.block_max import BlockMaxIndex
from housebook.llm.rows import bounded_sample
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    insulting,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def make_multilingual_rows(ids: range, num_words: int) -> list[tuple]:
    languages = list(SYLLABLES)
    return [(n, prose(n, num_words, languages[n % 3]), languages[n % 3]) for n in ids]


def make_mixed_toxicity_rows(ids: range) -> list[tuple]:
    return [(n, (prose if n % 5 else insulting)(n, 60)) for n in ids]


@pytest.fixture(scope="module")
def identifier(spark):
    labelled = table(
        spark, [*make_multilingual_rows(range(300), 20), *make_edge_case_rows()]
    )
    return language.train_identifier(labelled, max_examples=200)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (None, 1), (9001, 0), (9002, None)]
    documents = table(
        spark, [*make_mixed_toxicity_rows(range(300)), *make_edge_case_rows()]
    )
    return toxicity.train_toxicity(
        documents, table(spark, labels, LABEL_SCHEMA), max_examples=250
    )


def test_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    documents = table(spark, [*((n, str(n)) for n in range(500)), *[(7, "7")] * 500])
    first, second = (
        bounded_sample(documents.repartition(n), ["text"], 40).collect() for n in (1, 4)
    )
    assert (
        to_sorted_tuples(first) == to_sorted_tuples(second)
        and len({row.text for row in first}) == len(first) == 40
    )


def test_identifies_language_of_held_out_texts(spark, identifier):
    documents = corpus.with_conflicting_columns(
        table(spark, make_multilingual_rows(range(1000, 1090), 6))
    )
    actual = language.identify_language(documents, identifier).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in actual)
    corpus.assert_conflicting_columns_preserved(actual, "score")
    assert 1 < len(identifier.weights) < (identifier.idf < identifier.idf.max()).sum()


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    documents = table(spark, make_edge_case_rows())
    actual = language.identify_language(documents, identifier).collect()
    undetermined = to_sorted_tuples(
        (row.doc_id, row.score) for row in actual if row.lang_pred == "und"
    )
    assert undetermined == [(doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, None)]
    identified = language.drop_unidentified(documents, identifier).collect()
    assert to_sorted_tuples(identified) == to_sorted_tuples(
        row[:3] for row in actual if row.score >= 0.5
    )
    assert language.identify_language(table(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0)), ([(1, "word", "aa")], ("aa", 1))]
)
def test_identifier_trains_on_zero_or_one_language(spark, rows, answer):
    assert language.train_identifier(table(spark, rows)).predict("text") == answer


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert calibration.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
    outcomes = (rng.random(5000) < calibration.sigmoid(-1 + logits[:, 0])).astype(int)
    assert calibration.fit_sigmoid(logits[:, :2], outcomes) == pytest.approx(
        [-1, 1, 0], abs=0.15
    )


@pytest.mark.parametrize("k, block_rows", [(1, 4), (10, 16), (500, 64)])
def test_block_max_search_matches_brute_force(k, block_rows):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 30, block_rows)
    for actual, row in zip(index.search(vectors[:60], k), dense[:60], strict=True):
        scores = dense @ row
        top_k = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n] > 0]
        assert [array.tolist() for array in actual] == [top_k, scores[top_k].tolist()]


def test_flags_toxic_held_out_texts_with_evidence(spark, toxicity_model):
    toxic_suffix_row = (2000, f"{prose(1, 30_000)} GRUMBAG, snivelwort!")
    rows = [*make_mixed_toxicity_rows(range(1000, 1100)), toxic_suffix_row]
    documents = corpus.with_conflicting_columns(table(spark, rows))
    actual = toxicity.score_toxicity(documents, toxicity_model).collect()
    for row in actual:
        assert row.predicted == (row.score >= 0.5) == (row.doc_id % 5 == 0)
        assert len(row.evidence) == toxicity.NEIGHBOURS
        assert all(
            e.toxic == (e.example_id % 5 == 0) == row.predicted for e in row.evidence
        )
        assert all(0 < e.cosine <= 1 for e in row.evidence)
    assert {"grumbag", "snive*"} < {
        m for row in actual if row.doc_id == 2000 for m in row.markers
    }
    corpus.assert_conflicting_columns_preserved(actual, "score")


def test_edge_case_texts_are_not_toxic(spark, toxicity_model):
    documents = table(spark, [*make_edge_case_rows(), (None, insulting(1, 5), None)])
    assert to_sorted_tuples(
        toxicity.drop_toxic(documents, toxicity_model).collect()
    ) == to_sorted_tuples(make_edge_case_rows())
    assert toxicity.score_toxicity(table(spark, []), toxicity_model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 1 / 3), ([(1, 1), (2, 1)], 2.5 / 3.5)])
def test_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    documents = table(spark, make_mixed_toxicity_rows(range(3)))
    model = toxicity.train_toxicity(documents, table(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in toxicity.score_toxicity(documents, model).collect()
    ] == [pytest.approx(score)] * 3


def test_neighbours_and_scores_match_dense_reference(spark):
    rows = [
        *make_mixed_toxicity_rows(range(160)),
        (160, "unheard of"),
        (161, "KA!"),
        (162, None),
    ]
    labels = np.array([int(n % 5 == 0) for n in range(120)])
    documents = table(spark, rows)
    model = toxicity.train_toxicity(
        documents, table(spark, enumerate(labels), LABEL_SCHEMA)
    )

    tokenized = [re.findall(r"\w+", (text or "").lower()) for _, text in rows]
    bags = [
        Counter(words + [word[:5] + "*" for word in words if len(word) > 4])
        for words in tokenized
    ]
    terms = sorted(set().union(*bags[:120]))
    counts = np.array([[bag[term] for term in terms] for bag in bags])
    doc_freqs = np.array(
        [(counts[:120][labels == label] > 0).sum(axis=0) for label in (0, 1)]
    )
    association = toxicity.compute_label_association(doc_freqs, np.bincount(labels))
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(counts.clip(1))) * idf * (0.01 + association)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)

    assert len(model.vocabulary) == len(terms)
    for row in toxicity.score_toxicity(documents, model).collect():
        cosines = vectors[:120] @ vectors[row.doc_id]
        nearest = [n for n in np.argsort(-cosines)[:10] if cosines[n] > 0]
        assert [e.example_id for e in row.evidence] == nearest
        assert [e.cosine for e in row.evidence] == pytest.approx(list(cosines[nearest]))
        votes = [
            sum(cosines[n] ** 2 for n in nearest if labels[n] == label)
            for label in (0, 1)
        ]
        logit = model.calibration @ [1, *(math.log(1 + 4 * vote) for vote in votes)]
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_full_term_weight_requires_strong_and_significant_toxic_association():
    clean = [1, 0, 450, 300, 200]
    toxic = [40, 1, 50, 0, 60]
    association = toxicity.compute_label_association(
        np.tile([clean, toxic], 2000), np.array([900, 100])
    )
    assert association[:5] == pytest.approx([1, 0, 0, 0, 0.3], abs=0.01)


def test_training_sample_respects_byte_limit(spark):
    labelled = table(spark, [(n, str(n) * 100) for n in range(10)] + [(10, "x" * 5000)])
    sample = toxicity._sample_examples(labelled.selectExpr("*", "0 AS toxic"), 100, 450)
    assert [len(row.text) for row in sample.collect()] == [100] * 4


def reference_features(text: str) -> Counter:
    padded, features = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 4]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            features[ngram_hash >> 14] += 1
    return features


def test_language_vectors_match_reference_tf_idf(identifier):
    rows = [*make_multilingual_rows(range(300), 20), *make_edge_case_rows()]
    texts = [text for _, text, lang in rows if lang and any(map(str.isalpha, text))]
    doc_freqs = Counter(
        feature for text in texts for feature in reference_features(text)
    )
    idf = {
        feature: 1 + math.log((1 + len(texts)) / (1 + n))
        for feature, n in doc_freqs.items()
    }
    expected = {
        f: (1 + math.log(n)) * idf[f] for f, n in reference_features(texts[2]).items()
    }
    norm = math.hypot(*expected.values())
    actual = dict(zip(*identifier.ngrams.vector(texts[2], identifier.idf)))
    assert actual == pytest.approx(
        {f: value / norm for f, value in expected.items()}, rel=1e-5
    )


def test_ftrl_matches_per_coordinate_reference():
    ftrl = language.FtrlConfig(l1=0.3)
    rng = np.random.default_rng(0)
    z = defaultdict(float)
    n = defaultdict(float)
    state = np.zeros((2, 20, 3))

    def get_weight(*coord: int) -> float:
        if abs(z[coord]) <= ftrl.l1:
            return 0
        learning_rate = ftrl.alpha / (ftrl.beta + math.sqrt(n[coord]))
        return (math.copysign(ftrl.l1, z[coord]) - z[coord]) / (
            1 / learning_rate + ftrl.l2
        )

    for label in rng.integers(3, size=40):
        features = rng.choice(20, 4, replace=False)
        values = rng.random(4)
        ftrl.learn(state, features, values, label)
        example = list(zip(features, values))
        exp_logits = [
            math.exp(sum(x * get_weight(f, lang) for f, x in example))
            for lang in range(3)
        ]
        for feature, value in example:
            for lang in range(3):
                coord, gradient = (feature, lang), (
                    exp_logits[lang] / sum(exp_logits) - (lang == label)
                ) * value
                sigma = (
                    math.sqrt(n[coord] + gradient**2) - math.sqrt(n[coord])
                ) / ftrl.alpha
                z[coord] += gradient - sigma * get_weight(*coord)
                n[coord] += gradient**2
    expected = np.array(
        [[get_weight(feature, lang) for lang in range(3)] for feature in range(20)]
    )
    assert ftrl.weights(*state) == pytest.approx(expected) and (expected == 0).any()


def test_ties_resolve_to_first_language(identifier):
    zero_weight_model = replace(identifier, weights=0 * identifier.weights)
    assert zero_weight_model.predict("жура") == ("aa", pytest.approx(1 / 3))

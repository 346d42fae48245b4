"""Test the source divergence audit against a dense reference that uses Python integers."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from housebook.llm import divergence, queries
from housebook.llm.divergence import audit_sources
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

SOURCE_DOCUMENT_SCHEMA = pa.schema(
    {"text": pa.string(), "lang": pa.string(), "source": pa.string()}
)


def reference_divergence_audit(rows, min_documents, top_terms) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    documents = [
        (lang or "", source or "", tokenize(text)) for text, lang, source in rows
    ]
    audit_rows = []
    for lang in {lang for lang, _, _ in documents}:
        lang_docs = [
            (source, words) for doc_lang, source, words in documents if doc_lang == lang
        ]
        doc_frequencies = Counter(term for _, words in lang_docs for term in set(words))
        vocabulary = [
            term for term, count in doc_frequencies.items() if count >= min_documents
        ]

        def smoothed_proportions(counts):
            total = sum(counts[term] + 2 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
            }

        counts = {
            s: Counter(
                t for doc_source, words in lang_docs if doc_source == s for t in words
            )
            for s, _ in lang_docs
        }
        lang_dist = smoothed_proportions(sum(counts.values(), Counter()))
        for source, p in (
            (source, smoothed_proportions(counts[source])) for source in counts
        ):
            other_dists = {
                other: smoothed_proportions(counts[other])
                for other in counts
                if other != source
            }
            pair_scores = {
                o: sum(term_divergence(p[t], q[t]) for t in vocabulary)
                for o, q in other_dists.items()
            }
            overrepresented = [
                t for t in vocabulary if counts[source][t] and p[t] > lang_dist[t]
            ]
            term_scores = {
                term: term_divergence(p[term], lang_dist[term])
                for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                audit_rows += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(audit_rows)


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot", "hot", "hot", "Zed", "é", "🏠", "！", None]
    langs = rng.choices(["aa", "cc"], k=150)
    rows = [
        (prose(n, 40, lang), lang, rng.choice(sources)) for n, lang in enumerate(langs)
    ]
    rows += [(text, lang, "odd") for _, text, lang in make_edge_case_rows()]
    rows += [("KA_ka9Ka É é", "aa", "cased"), ("12 !", "aa", "silent"), ("", "", "")]
    return rows + [
        ("too few", "zz", "one"),
        ("to keep", "zz", "two"),
        ("alone", "yy", "one"),
    ]


@pytest.mark.parametrize("min_documents, top_terms", [(10, 10), (2, 3)])
def test_audit_matches_dense_reference(
    spark, many_partitions, min_documents, top_terms
):
    documents_df = with_conflicting_columns(
        table(spark, make_mixed_rows(), SOURCE_DOCUMENT_SCHEMA)
    )
    actual = audit_sources(documents_df, min_documents, top_terms).collect()
    assert sorted(map(tuple, actual)) == reference_divergence_audit(
        make_mixed_rows(), min_documents, top_terms
    )


def test_large_corpus_query_plans_match_reference(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 50)
    actual = audit_sources(
        table(spark, make_mixed_rows(), SOURCE_DOCUMENT_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == reference_divergence_audit(
        make_mixed_rows(), 10, 10
    )


def test_ties_at_rank_cutoff_are_broken_in_utf8_order(spark):
    # The emoji sorts last in UTF-8; by UTF-16 code unit it would sort before U+FF01.
    rows = [("top top 🏠 ！ é z", "aa", "one"), ("other " * 50, "aa", "two")]
    terms_df = audit_sources(table(spark, rows, SOURCE_DOCUMENT_SCHEMA), 1, 4).filter(
        "part = 'term'"
    )
    ranked = terms_df.filter("source = 'one'").orderBy("rank").collect()
    assert [row.item for row in ranked] == ["top", "z", "é", "！"]


def test_terms_from_tied_cells_are_ranked_together(spark):
    cells = [
        ("", "", count, 0, n_terms, 2, 10**10) for count, n_terms in ((1, 2), (2, 1))
    ]
    cells = spark.createDataFrame(
        cells, [*divergence._CELL_KEY, "terms", "p", "lang_total"]
    )
    counts = [
        ("", "", count, 0, term) for count, term in ((1, b"a"), (2, b"b"), (1, b"c"))
    ]
    counts = spark.createDataFrame(counts, [*divergence._CELL_KEY, "term"])
    actual = (
        divergence._rank_distinctive_terms(counts, cells, 2)
        .select("rank", "item", "value")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(1, "a", 0), (2, "b", 0)]


def test_smoothed_proportion_is_exact_for_trillions_of_words(spark):
    count, total = 7 * 10**12 + 1, 21 * 10**12 + 10
    proportion = (
        spark.range(1)
        .select(divergence._smoothed_proportion(F.lit(count), F.lit(total)))
        .first()[0]
    )
    assert proportion == 1 + 10**9 * (count + 2) // total


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, register_dir):
    result_df = queries.source_divergence(spark, register_dir)
    assert_matches_sql(
        result_df, register_dir, queries.get_reference_sql("source_divergence")
    )

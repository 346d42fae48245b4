"""Test importance resampling against a reference that builds and hashes each n-gram separately."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housebook.llm import hashed_ngrams, queries
from housebook.llm.hashed_ngrams import HashedNgrams, crc32_combine
from housebook.llm.resampling import SamplingConfig, rank_by_importance, resample
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    lower_ascii,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def spelled_out(text, ngrams=HashedNgrams()) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    widths = range(1, ngrams.max_words + 1)
    word_ngrams = (
        words[start : start + n] for n in widths for start in range(len(words) - n + 1)
    )
    return len(words), [
        zlib.crc32(" ".join(ngram).encode()) % ngrams.buckets for ngram in word_ngrams
    ]


def extract_ngram_features(texts, ngrams=HashedNgrams()) -> list[tuple[int, list[int]]]:
    features = ngrams.of_texts([text.encode() for text in texts])
    return [(n_words, buckets.tolist()) for n_words, buckets in features]


def reference_ranking(rows, target_texts, config=SamplingConfig()) -> list[tuple]:
    features = [spelled_out(text) for _, text, *_ in rows]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in spelled_out(text)[1]
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for (doc_id, *_), (n_words, buckets) in zip(rows, features):
        weight = sum(map(log_ratios.get, buckets)) // len(buckets) if buckets else 0
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(buckets), weight, weight + gumbel_noise, None, n_words]
        )
    eligible = [row for row in scored if row[5] >= config.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[4] = rank
    return to_sorted_tuples(scored)


@settings(max_examples=200, deadline=None, database=None)
@given(parts=st.lists(st.tuples(st.binary(), st.binary(max_size=300))))
def test_crc32_combine_matches_checksum_of_concatenation(parts):
    left, right = (
        np.array([zlib.crc32(p[side]) for p in parts], np.uint32) for side in (0, 1)
    )
    lengths = np.array([len(suffix) for _, suffix in parts], int)
    assert crc32_combine(left, right, lengths).tolist() == [
        zlib.crc32(a + b) for a, b in parts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(st.text("aAb0 _\n\x00\x85\xa0É🏠", max_size=25), max_size=5),
    ngrams=st.builds(
        HashedNgrams, st.integers(1, 4), st.sampled_from([1, 256, 10_000, 2**20])
    ),
)
def test_hashed_ngram_buckets_match_reference(texts, ngrams):
    assert extract_ngram_features(texts, ngrams) == [
        spelled_out(text, ngrams) for text in texts
    ]


def test_buckets_are_unaffected_by_chunk_size_or_very_long_words(monkeypatch):
    texts = [
        prose(1, 500),
        f"a {'x' * 1024} {'x' * 1025} {'я' * 2_000_000} b",
        "y" * 5000,
    ]
    expected = list(map(spelled_out, texts))
    assert extract_ngram_features(texts) == expected
    monkeypatch.setattr(hashed_ngrams, "STRETCH_BYTES", 7)
    assert extract_ngram_features(texts) == expected


def make_mixed_rows() -> list[tuple]:
    rows = [
        (n - 5, prose(n, 15 + n % 30, ["aa", "bb", "cc"][n % 3])) for n in range(150)
    ]
    return rows + make_edge_case_rows()


TARGET_TEXTS = [prose(-n, 400, "bb") for n in range(1, 30)] + [None, ""]


@pytest.mark.parametrize(
    "draw", [SamplingConfig(), SamplingConfig(percent=100, min_words=0, seed=1)]
)
def test_ranking_matches_reference(spark, many_partitions, no_broadcasts, draw):
    documents_df = with_conflicting_columns(table(spark, make_mixed_rows()))
    ranked_df = rank_by_importance(
        documents_df, table(spark, enumerate(TARGET_TEXTS)), draw
    )
    assert to_sorted_tuples(ranked_df.collect()) == reference_ranking(
        make_mixed_rows(), TARGET_TEXTS, draw
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(n, "same") for n in range(400)]
    config = SamplingConfig(percent=100, min_words=1)
    ranked = rank_by_importance(table(spark, rows), table(spark, []), config).collect()
    assert len({row.score for row in ranked}) < len(rows)
    assert to_sorted_tuples(ranked) == reference_ranking(rows, [], config)


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    rows = [
        (n, prose(n, 200, lang), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 80)
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    sampled = resample(documents_df, table(spark, enumerate(TARGET_TEXTS))).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 61))
    assert sum(row.lang == "bb" for row in sampled) > 35
    assert_conflicting_columns_preserved(sampled)


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(table(spark, []), table(spark, enumerate(TARGET_TEXTS))).collect()
        == []
    )


def test_query_matches_reference_ranking_and_sql(spark, register_dir):
    documents = pq.read_table(f"{register_dir}/documents.parquet").to_pydict()
    items = pq.read_table(f"{register_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.benchmark_like_draw(spark, register_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    rows = list(zip(documents["doc_id"], documents["text"]))
    assert to_sorted_tuples(result_df.collect()) == reference_ranking(rows, items)
    assert_matches_sql(
        result_df, register_dir, queries.get_reference_sql("benchmark_like_draw")
    )

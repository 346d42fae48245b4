"""Test token counts against a per-token reference and packing against a brute-force boundary search."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from housebook.llm import packing, token_counts
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_rows, to_sorted_tuples, prose, table


def reference_token_spans(tokenizer, text: str) -> list[tuple[int, int]]:
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    spans, offset = [], 0
    for token in tokenizer.encode(text):
        n_bytes = len(tokenizer.tokens[token])
        spans.append((byte_to_char[offset], byte_to_char[offset + n_bytes - 1] + 1))
        offset += n_bytes
    return spans


@given(st.text())
def test_character_spans_match_token_byte_offsets(tokenizer, text):
    assert list(zip(*tokenizer.character_spans(text))) == reference_token_spans(
        tokenizer, text
    )


def test_very_long_character_runs_are_encoded_losslessly(tokenizer):
    text = " " * 1_100_000 + "a" * 100_000
    assert (
        b"".join(tokenizer.tokens[token] for token in tokenizer.encode(text))
        == text.encode()
    )


@pytest.fixture(scope="module")
def plainly_split(tokenizer):
    """Return the tokenizer with the upstream pre-tokenization regex, which backtracks on long runs."""
    word_pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    return replace(tokenizer, pattern=rf"{word_pattern}|\s+(?!\S)|\s+")


@settings(deadline=None)
@given(text=st.text("a1.'s \n\t\xa0"))
@example(text="a " + "\n" * 70_001 + "b")
def test_whitespace_of_any_length_matches_upstream_tokenization(
    tokenizer, plainly_split, text
):
    assert tokenizer.encode(text).tolist() == plainly_split.encode(text).tolist()


@pytest.mark.parametrize("rule, expected", [("first", 2), ("majority", 2), ("last", 1)])
def test_token_crossing_section_boundary_is_assigned_by_rule(
    spark, tokenizer, rule, expected
):
    # Tokens are "Hello", " world", "!"; the boundary at offset 8 splits the second in half.
    sections = F.expr("array(struct('head', 0, 8), struct('tail', 8, null))")
    documents_df = table(spark, [(1, "Hello world!")])
    counts_df = token_counts.count_tokens(documents_df, tokenizer, sections, rule)
    assert [tuple(section) for section in counts_df.first().sections] == [
        ("head", 0, 8, expected, 1.5, 1),
        ("tail", 8, 12, 3 - expected, 1.5, 1),
    ]


CHAR_INDEX_BY_RULE = {
    "first": lambda start, end: start,
    "majority": lambda start, end: (start + end - 1) // 2,
    "last": lambda start, end: end - 1,
}


@pytest.mark.parametrize("rule", CHAR_INDEX_BY_RULE)
def test_sections_partitioning_text_account_for_all_tokens(spark, tokenizer, rule):
    rows = [
        (1, "Первая строка.\n\nSecond line 🏠\nthird"),
        (2, prose(2, 60, "bb")),
        *make_edge_case_rows(),
    ]
    documents_df = corpus.with_conflicting_columns(table(spark, rows))
    counts_df = token_counts.count_tokens(
        documents_df, tokenizer, re.compile(r"(?s).{7}"), rule
    )
    assert corpus.get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    actual = counts_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        spans = reference_token_spans(tokenizer, row.text or "")
        expected_counts = Counter(
            CHAR_INDEX_BY_RULE[rule](*span) // 7 for span in spans
        )
        assert row.n_tokens == len(spans)
        assert [s.n_tokens for s in row.sections] == [
            expected_counts[n] for n in range(len(row.sections))
        ]
        assert sum(s.token_share for s in row.sections) == pytest.approx(len(spans))
    corpus.assert_conflicting_columns_preserved(actual, "n_tokens")


def test_counts_tokens_for_concatenated_fields_and_edge_case_sections(spark, tokenizer):
    documents_df = table(spark, [(1, "Hello world", None)])
    text, field_sections = token_counts.concat_fields(["lang", "text"])
    edge_case_sections = F.expr(
        "array(struct('far', -5, 99), struct('back', 9, 2), null, struct('in', 2, 4))"
    )
    sections = F.concat(
        field_sections, edge_case_sections.cast(token_counts.SECTIONS_SCHEMA)
    )
    concatenated_df = documents_df.select(
        text.alias("text"), sections.alias("sections")
    )
    row = token_counts.count_tokens(
        concatenated_df, tokenizer, F.col("sections")
    ).first()
    assert row.n_tokens == 3
    assert [
        (s.name, s.start, s.end, s.n_tokens, s.n_crossing) for s in row.sections
    ] == [
        ("lang", 0, 0, 0, 0),
        ("text", 1, 12, 2, 0),
        ("far", 0, 12, 3, 0),
        ("back", 9, 9, 0, 1),
        ("in", 2, 4, 1, 1),
    ]
    assert (
        token_counts.count_tokens(table(spark, []), tokenizer, F.lit(None)).collect()
        == []
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=8),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    def count_padded_tokens(bounds) -> int:
        return sum(
            n * min(bound for bound in bounds if bound >= length)
            for length, n in histogram.items()
        )

    optimal_buckets = packing.compute_optimal_buckets(histogram, buckets)
    candidate_bounds = (
        bounds for n in range(buckets) for bounds in combinations(histogram, n)
    )
    min_padded_tokens = min(
        count_padded_tokens([*bounds, max(histogram, default=0)])
        for bounds in candidate_bounds
    )
    assert (
        sum(bucket.padded_length * bucket.sequences for bucket in optimal_buckets)
        == min_padded_tokens
    )
    assert len(optimal_buckets) <= buckets
    assert sum(bucket.sequences for bucket in optimal_buckets) == sum(
        histogram.values()
    )


def test_batches_preserve_all_tokens_and_respect_token_budget(
    spark, tokenizer, many_partitions, monkeypatch
):
    monkeypatch.setattr(packing, "_RANGE_TOKENS", 2000)
    rows = [*((n, prose(n, 1 + n % 50)) for n in range(150)), *make_edge_case_rows()]
    sequences_df = packing.split_into_sequences(
        table(spark, rows), tokenizer, 128, keep_ids=True
    )
    conflicting_df = corpus.with_conflicting_columns(sequences_df).drop("n_tokens")
    packed_df = packing.pack_sequences(
        conflicting_df.withColumn("n_tokens", F.size("input_ids")), 4, token_budget=1000
    )
    packed_rows = packed_df.collect()
    batches = defaultdict(list)
    corpus.assert_conflicting_columns_preserved(packed_rows, "n_tokens", "bucket")
    for row in sorted(packed_rows, key=lambda row: row.slot):
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert [row.slot for row in batch] == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= padded_length <= 1000 // len(batch)
        partial_batch_counts[padded_length] += len(batch) < 1000 // padded_length
    assert len(partial_batch_counts) == 4 and max(partial_batch_counts.values()) <= 1

    encoded = [
        [*tokenizer.encode(row[1] or "").tolist(), tokenizer.end_id] for row in rows
    ]
    expected = [
        ids[start : start + 128] for ids in encoded for start in range(0, len(ids), 128)
    ]
    collated = packing.collate(packed_df, pad_id=-1).collect()
    assert all(len({len(ids) for ids in batch.input_ids}) == 1 for batch in collated)
    unpadded = [
        ids[:n] for batch in collated for ids, n in zip(batch.input_ids, batch.lengths)
    ]
    assert sorted(unpadded) == sorted(expected)


def test_packing_does_not_depend_on_partitioning(spark, tokenizer):
    documents_df = table(spark, ((n, "a " * (n % 7)) for n in range(80)))
    sequences_df = packing.split_into_sequences(documents_df, tokenizer)
    baseline, repartitioned = (
        packing.pack_sequences(sequences_df.repartition(n), 2, 40).collect()
        for n in (1, 5)
    )
    assert to_sorted_tuples(baseline) == to_sorted_tuples(repartitioned)
    assert packing.pack_sequences(sequences_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="longer than the budget"):
        packing.pack_sequences(sequences_df, token_budget=3)


def test_drops_sequences_with_null_or_zero_length(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 5)]
    sequences_df = spark.createDataFrame(rows, "doc_id long, part int, n_tokens int")
    assert [row.doc_id for row in packing.pack_sequences(sequences_df).collect()] == [3]


def test_packed_batches_decode_to_original_texts(spark, tokenizer, no_broadcasts):
    rows = list(enumerate(text for _, text, _ in make_edge_case_rows()))
    packed_df = packing.pack_documents(table(spark, rows), tokenizer)
    assert corpus.decode_documents(packed_df.collect(), tokenizer) == {
        n: text or "" for n, text in rows
    }

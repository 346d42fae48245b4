"""Test the corpus queries on the sample data, including under repeated shuffle output loss."""

import zlib

import pyarrow.parquet as pq
import pytest

from housebook.llm import queries


@pytest.fixture(scope="module")
def documents(register_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{register_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, register_dir, documents
):
    predictions = queries.document_languages(spark, register_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    is_correct = [row.lang_pred == documents[row.doc_id]["lang"] for row in held_out]
    accuracy = sum(is_correct) / len(is_correct)
    assert accuracy > 0.97
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.03
    )


def test_detects_held_out_toxic_documents(spark, register_dir):
    data_dir = register_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_detects_toxic_documents_with_few_labels(spark, register_dir):
    data_dir = register_dir.replace("sf0.01", "sf0.001")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_flags_documents_containing_full_benchmark_item(spark, register_dir, documents):
    items = pq.read_table(f"{register_dir}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        i for i, row in documents.items() if any(item in row["text"] for item in items)
    }
    actual = queries.benchmark_leaks(spark, register_dir).collect()
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert (
        len(actual) == len(documents)
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 1.1 * len(contaminated_ids)
    )


def test_line_token_counts_sum_to_document_totals(
    spark, register_dir, documents, tokenizer
):
    lines_df = queries.line_token_counts(spark, register_dir)
    totals = lines_df.groupBy("doc_id", "document_tokens").sum("n_tokens").collect()
    expected_counts = {
        doc_id: len(tokenizer.encode(row["text"])) for doc_id, row in documents.items()
    }
    assert sorted(totals) == [
        (doc_id, n, n) for doc_id, n in sorted(expected_counts.items())
    ]


def fingerprint_reversed_revisions(spark, data_dir):
    documents_df = queries.read_corpus_table(spark, data_dir)
    revisions_df = documents_df.selectExpr(
        "*", "reverse(text) AS edited", "doc_id + 1 AS next_id"
    )
    return queries.revision_fingerprints(revisions_df)

"""Test that each pipeline stage removes exactly the bad documents it targets."""

import pytest

import corpus_pipeline
from housebook.llm.batches import BATCH_SIZE_CONF, with_arrow_batch_size
from housebook.sources.scratch import SHARED_FOLDER_CONFIG_KEY, get_shared_folder
from tests.llm import corpus
from tests.llm.corpus import insulting, prose, table
from tests.llm.test_classifiers import LABEL_SCHEMA
from tests.llm.test_decontamination import BENCHMARK_ITEM_SCHEMA

LEAKED_TEXT = prose(5000, 30)
CLEAN_DOCUMENTS = [
    (n, prose(n, 60, lang), lang) for n in range(150) for lang in [("aa", "bb")[n % 2]]
]
CLEAN_DOCUMENTS += [(150, prose(150, 20_000), None), (None, prose(151, 60), "aa")]
BAD_DOCUMENTS_BY_STAGE = {
    "language_id": [(200, None, "aa"), (201, "", None), (202, "123 ...", "aa")],
    "toxicity": [(n, insulting(n, 60), "aa") for n in range(300, 340)],
    "near_dedup": [
        CLEAN_DOCUMENTS[0],
        (400, CLEAN_DOCUMENTS[2][1].upper(), "aa"),
        (401, CLEAN_DOCUMENTS[150][1] + " ka", "aa"),
    ],
    "decontamination": [
        (500, f"{prose(500, 40)} {LEAKED_TEXT}. {prose(501, 40)}", "aa")
    ],
}


def write_data_dir(spark, data_dir, documents) -> str:
    labels = (
        [(n, int(n >= 300)) for n in (*range(150), *range(300, 330))]
        if documents
        else []
    )
    tables = {
        "documents": corpus.with_conflicting_columns(table(spark, documents)),
        "labels": table(spark, labels, LABEL_SCHEMA),
        "benchmark": table(spark, [(1, LEAKED_TEXT)], BENCHMARK_ITEM_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_its_bad_documents(spark, tmp_path, tokenizer):
    remaining = [
        *CLEAN_DOCUMENTS,
        *(row for rows in BAD_DOCUMENTS_BY_STAGE.values() for row in rows),
    ]
    data_dir = write_data_dir(spark, tmp_path, remaining)
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, documents_df, data_dir)
        assert filtered_df.schema == documents_df.schema
        for row in BAD_DOCUMENTS_BY_STAGE[name]:
            remaining.remove(row)
        actual, documents_df = filtered_df.collect(), filtered_df
        assert corpus.to_sorted_tuples(
            row[:3] for row in actual
        ) == corpus.to_sorted_tuples(remaining), name
        corpus.assert_conflicting_columns_preserved(actual)
    packed = corpus_pipeline.pack_batches(spark, documents_df, data_dir).collect()
    assert corpus.decode_documents(packed, tokenizer) == {
        doc_id: text for doc_id, text, _ in CLEAN_DOCUMENTS
    }


@pytest.mark.parametrize(
    "documents, kept", [([], set()), ([*CLEAN_DOCUMENTS[2:8:2], (9, None)], {2, 4, 6})]
)
def test_pipeline_end_to_end(spark, tmp_path, documents, kept):
    batches_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, documents))
    assert {row.doc_id for row in batches_df.collect()} == kept
    assert batches_df.sparkSession is spark and BATCH_SIZE_CONF not in spark.conf.getAll


def test_corpus_without_language_labels_is_kept_with_warning(spark, caplog):
    unlabelled_df = table(spark, [row[:2] for row in CLEAN_DOCUMENTS[:5]])
    assert (
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, "").count() == 5
    )
    assert "no document has a language" in caplog.text


def test_arrow_batch_size_leaves_caller_session_and_cache_unchanged(spark):
    documents_df = table(spark, CLEAN_DOCUMENTS[:5]).cache()
    original_conf = spark.conf.getAll
    small_batch_df = with_arrow_batch_size(documents_df)
    assert corpus.to_sorted_tuples(small_batch_df.collect()) == corpus.to_sorted_tuples(
        CLEAN_DOCUMENTS[:5]
    )
    assert small_batch_df.sparkSession.conf.getAll == {
        **original_conf,
        BATCH_SIZE_CONF: "4m",
    }
    assert (
        spark.conf.getAll == original_conf
        and spark.active().conf.getAll == original_conf
    )
    assert (
        documents_df.storageLevel.useMemory
        and with_arrow_batch_size(small_batch_df) is small_batch_df
    )
    documents_df.unpersist()


def test_arrow_batch_size_inherits_shared_folder_set_at_runtime(spark, tmp_path):
    original_folder = get_shared_folder(spark)
    try:
        spark.builder.config(SHARED_FOLDER_CONFIG_KEY, str(tmp_path)).getOrCreate()
        derived_session = with_arrow_batch_size(
            table(spark, CLEAN_DOCUMENTS[:5])
        ).sparkSession
        assert get_shared_folder(derived_session) == str(tmp_path)
        assert derived_session.conf.getAll == {
            **spark.conf.getAll,
            BATCH_SIZE_CONF: "4m",
        }
    finally:
        spark.builder.config(SHARED_FOLDER_CONFIG_KEY, original_folder).getOrCreate()

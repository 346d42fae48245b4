"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and leave retained rows unchanged. Empty input produces
empty output. No stage modifies the caller's session configuration.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from housebook.llm import decontamination, language, near_duplicates, packing, toxicity
from housebook.llm.batches import with_arrow_batch_size
from housebook.llm.queries import (
    CLASSIFIER_FOLDS,
    load_default_tokenizer,
    read_corpus_table,
)
from housebook.llm.rows import is_held_out
from housebook.session import build_session
from housebook.sources.scratch import materialize, materialize_with_cleanup

logger = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with probability above 0.5.

    The model is trained on the documents' ``lang`` column; rows with a null ``lang`` are still
    classified. If there are no labeled training rows, all rows are kept and a warning is logged.
    """
    docs = with_arrow_batch_size(docs)
    model = language.train_identifier(docs.filter(~is_held_out(CLASSIFIER_FOLDS)))
    if not model.languages:
        logger.warning(
            "no document has a language to learn from, so none is judged by language"
        )
        return docs
    return language.drop_unidentified(docs, model)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts match no training example and are kept. Without labels, all rows are kept.
    """
    docs = with_arrow_batch_size(docs)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate cluster, keeping the smallest id.

    Null and empty texts form a single cluster.
    """
    docs = with_arrow_batch_size(docs)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into batches. Long texts are split; empty ones yield only an EOS token."""
    return packing.pack_documents(with_arrow_batch_size(docs), load_default_tokenizer())


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Intermediate tables are deleted after the run; the final one is kept until the application ends.
    """

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the table of batches")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)

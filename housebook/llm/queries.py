"""Queries that run the corpus operators on a data directory with production settings.

Each query takes ``(spark, data_dir)``. The directory holds the Parquet tables ``documents``
(``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.llm import (
    decontamination,
    divergence,
    fingerprints,
    language,
    lm_scoring,
    minhash_dedup,
    near_duplicates,
    packing,
    resampling,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from housebook.llm.lattice import PIECE_FILE, Lattice
from housebook.llm.rows import is_held_out, text_or_empty
from housebook.llm.simhash import to_hex
from housebook.llm.tokenizer import RANK_FILE, Tokenizer, vocabulary_path
from housebook.sources.datasets import table_path
from housebook.sources.scratch import new_scratch_path

# One in this many documents is held out from training for evaluation.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def get_reference_sql(query_name: str) -> str:
    """Return the brute-force DuckDB SQL that tests use as the reference for a query's result."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    return Tokenizer.from_rank_file(vocabulary_path(RANK_FILE, tokenizer_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir)
    )
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def packed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token id sequences with their length bucket, batch and slot."""
    documents = read_corpus_table(spark, data_dir)
    return packing.pack_documents(documents, load_default_tokenizer(tokenizer_dir))


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document line; an empty document gets one row with a null line."""
    documents = read_corpus_table(spark, data_dir)
    counts = token_counts.count_tokens(documents, load_default_tokenizer(tokenizer_dir))
    document_tokens = F.col("n_tokens").alias("document_tokens")
    per_line = counts.select("doc_id", document_tokens, F.inline_outer("sections"))
    return per_line.withColumnRenamed("name", "line")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    documents, items = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(documents, items)
    return flagged.select(
        "doc_id", "contaminated", "matched_items", "item_id", "similarity"
    )


def revision_fingerprints(revisions: DataFrame) -> DataFrame:
    """Return document fingerprints before and after an edit, with similarities and neighbours.

    The data directory has no revisions table, so this query takes a DataFrame instead.
    """
    compared = fingerprints.compare_revisions(revisions)
    return compared.withColumns(
        {name: to_hex(name) for name in ("fingerprint", "edited_fingerprint")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its markers and nearest examples."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = is_held_out(CLASSIFIER_FOLDS)
    model = toxicity.train_toxicity(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "markers",
        "evidence",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the lattice model and a unigram baseline."""
    documents = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    vocabulary = Lattice.from_sentencepiece(vocabulary_path(PIECE_FILE, tokenizer_dir))
    model = lm_scoring.train_language_model(documents.filter(~held_out), vocabulary)
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its calibrated probability."""
    documents = read_corpus_table(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    model = language.train_identifier(documents.filter(~held_out))
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, in ``output_dir`` if given, and read the records back."""
    path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verifying the shards.

    ``law`` is the balancing guarantee: ``rows`` means shard sizes differ by at most one row.
    Changing the shard count reassigns all rows, so ``grown_shard`` is null.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata, order_by=["doc_id", "text_crc32"]).select(
        *metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "position",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top ten distinctive terms."""
    return divergence.audit_sources(read_corpus_table(spark, data_dir))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 25% sample."""
    documents, items = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return resampling.rank_by_importance(documents, items)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% four-word shingle Jaccard similarity, labelled by smallest id."""
    similarity = minhash_dedup.SimilarityConfig(shingle_words=4, percent=80)
    return minhash_dedup.find_similar_groups(
        read_corpus_table(spark, data_dir), similarity
    )

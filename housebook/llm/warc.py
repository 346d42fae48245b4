"""Write web pages to dictionary-compressed WARC archives and read them back.

Records are compressed individually to allow random access. This prevents compression of content
shared between pages, such as headers and site templates, so a dictionary trained on a sample of
the records is used to compensate.

Each task streams its partition to its own archives, so writing does not shuffle payloads. An
archive is visible only once it is listed in the adjacent ``index`` table, which Spark commits
atomically. Files left by failed or duplicate task attempts are therefore never read.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import accumulate, chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from housebook.llm.batches import iter_rows
from housebook.llm.rows import bounded_sample, text_or_empty
from housebook.llm.warc_format import (
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_records,
    create_record_compressor,
    sha1_base32,
)
from housebook.operators.joins import join_lookup
from housebook.session import get_shuffle_partitions
from housebook.sources.folders import Folder
from housebook.sources.scratch import temporary_files

ARCHIVE_BYTES = 1024**3
DICTIONARY_BYTES = 110 * 1024
DICTIONARY_RECORDS = 2_000
SAMPLE_BYTES = 16 * 1024**2
COMPRESSION_LEVEL = 6

_INDEX_SCHEMA = "page_id long, archive string, offset long, length long"
_RECORDS_SCHEMA = """page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, archive string"""

# The trainer evaluates dictionaries on blocks of this size, so longer records are split first.
_BLOCK_BYTES = 128 * 1024
_MIN_SAMPLES = 20
_BATCH_BYTES = 8 * 1024**2


def _to_arrow_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size."""
    buffer, buffer_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (row is None or buffer_bytes >= _BATCH_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffer_bytes = [], 0
        if row is not None:
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, bytes | str) else 32 for value in row
            )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, unless it is the page's own.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    meets_min_size = F.octet_length("payload") >= min_revisit_bytes
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = hashed.where(meets_min_size).groupBy("content")
    hash_stats = by_hash.agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")
    )
    duplicates = hash_stats.where(F.col("pages") > 1).drop("pages")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias(
        "refers_to"
    )
    return join_lookup(hashed, duplicates, ["content"], "left").select(
        *pages.columns, refers_to
    )


def _sample_records(records: DataFrame, max_records: int, max_bytes: int) -> list[Row]:
    """Sample records of any size in deterministic hash order until either limit is reached.

    Sizes are collected first. A record is truncated only if it exceeds ``max_bytes`` on its own.
    """
    keyed = records.withColumn("key", F.xxhash64(*records.columns))
    size = F.octet_length("payload") + F.octet_length(text_or_empty("url"))
    sizes = bounded_sample(
        keyed.select("key", size.alias("size")), ["key"], max_records
    )
    candidates = sorted(sizes.collect())
    offsets = accumulate((row.size for row in candidates), initial=0)
    keys = [row.key for row, offset in zip(candidates, offsets) if offset < max_bytes]
    if not keys:
        return []
    sampled = keyed.where(f"key IN ({', '.join(f'{key}L' for key in keys)})")
    truncated = sampled.withColumns(
        {name: F.substring(name, 1, max_bytes) for name in ("url", "payload")}
    )
    return sorted(truncated.dropDuplicates(["key"]).collect(), key=lambda row: row.key)


def _train_dictionary(sample_rows: list[Row], date: str, size: int) -> bytes:
    """Train a compression dictionary on the sampled records; return empty bytes if there are none."""
    serialised = (build_page_record(*row[:-1], date) for row in sample_rows)
    samples = [
        r[i : i + _BLOCK_BYTES]
        for r in serialised
        for i in range(0, len(r), _BLOCK_BYTES)
    ]
    if not samples:
        return b""
    # Training fails with too few samples, so repeat them to reach the minimum.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(size, samples, k=1024, d=8).as_bytes()


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    dictionary_records: int = DICTIONARY_RECORDS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Write a WARC record for each page (``page_id``, ``url``, ``html``) to a new folder.

    Returns the index: each record's ``page_id``, ``archive``, ``offset`` and ``length``. The folder
    must be writable by Arrow from every executor: HDFS, S3, GCS or a shared mount. The dictionary
    is trained on at most ``dictionary_records`` records of any size; sampling stops early once it
    reaches ``sample_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisits. A null html becomes an empty
    payload, a null or empty url becomes ``about:blank``, and characters not allowed in a URI are
    percent-encoded. A page with a null id is always a response. Duplicate rows produce identical
    records, other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder_uri = folder.uri()
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        compressor = create_record_compressor(dictionary, COMPRESSION_LEVEL)
        while first := list(islice(rows, 1)):
            name = f"{uuid.uuid4().hex}.warc.zst"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/{name}", None, _BATCH_BYTES
            ) as archive:
                archive.write(build_dictionary_frame(dictionary))
                archive.write(compressor.compress(build_warcinfo_record(name, date)))
                for row in chain(first, rows):
                    offset = archive.tell()
                    archive.write(compressor.compress(build_page_record(*row, date)))
                    yield row[0], name, offset, archive.tell() - offset
                    if archive.tell() >= archive_bytes:
                        break

    with temporary_files(spark):
        payload = text_or_empty("html").cast("binary").alias("payload")
        records = _with_revisits(
            pages.select("page_id", "url", payload), min_revisit_bytes
        )
        sample_rows = _sample_records(records, dictionary_records, sample_bytes)
        dictionary = _train_dictionary(sample_rows, date, dictionary_bytes)
        index = records.mapInArrow(
            lambda batches: _to_arrow_batches(
                write_partition(iter_rows(batches)), schema
            ),
            _INDEX_SCHEMA,
        )
        index.write.parquet(folder.path_of("index"))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        Folder(spark, path).path_of("index")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records from the indexed archives, streaming one record at a time.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for revisits, whose
    ``payload`` is null. The read fails if a payload does not match its digest or an archive's
    record count differs from the index.
    """
    folder_uri = Folder(spark, path).uri()
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(archives: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for name, remaining_records in archives:
            with filesystem.open_input_file(f"{root}/{name}") as archive:
                for record in read_records(archive):
                    if (record_type := record.fields["warc-type"]) == "warcinfo":
                        continue
                    headers, payload = record.http()
                    digest = record.fields["warc-payload-digest"].removeprefix("sha1:")
                    if record_type == "response" and sha1_base32(payload) != digest:
                        raise ValueError(
                            f"a payload in {name} does not match its digest"
                        )
                    remaining_records -= 1
                    yield (
                        record.number("page-id"),
                        record.fields["warc-target-uri"],
                        record_type,
                        record.number("refers-to-page-id"),
                        int(headers["content-length"]),
                        digest,
                        payload if record_type == "response" else None,
                        name,
                    )
            if remaining_records:
                raise ValueError(
                    f"{name} does not hold the records that the index lists"
                )

    # The archive list is tiny, but each row represents a whole file, so repartition it round-robin.
    archives = read_index(spark, path).groupBy("archive").count()
    repartitioned = archives.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        lambda batches: _to_arrow_batches(read_partition(iter_rows(batches)), schema),
        _RECORDS_SCHEMA,
    )

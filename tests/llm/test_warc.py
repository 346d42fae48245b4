"""Tests for page round trips and conformance to the WARC-Zstandard format."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from housebook.llm import warc
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples, prose, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HTML_TEMPLATE = f"<html><nav>{prose(0, 150)}</nav><p>{{}}</p></html>"
PAGES = [
    (n, f"http://example.com/{n}", HTML_TEMPLATE.format(prose(n % 70, 20)))
    for n in range(10, 110)
]
PAGES += [
    (1, None, None),
    (2, "http://example.com/a b\r\nX: é", ""),
    (3, "http://example.com/", "WARC/1.1\r\n\r\n\x00🏠" * 200_000),
    (None, "http://example.com/", PAGES[0][2]),
    PAGES[0],
    PAGES[99],
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "two words"
    pages_df = corpus.with_conflicting_columns(
        table(spark, PAGES, PAGE_SCHEMA)
    ).selectExpr("*", "1 payload")
    return (
        archive_dir,
        warc.write_archives(pages_df, str(archive_dir), archive_bytes=6_000).collect(),
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, written):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id in (first_id, None) else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                *type_and_ref,
                len(payload),
                digest,
                None if type_and_ref[1] else payload,
            )
        )
    records_df = warc.read_archives(spark, str(written[0]))
    assert to_sorted_tuples(
        records_df.drop("url", "archive").collect()
    ) == to_sorted_tuples(expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[1], urls[2]) == (
        "about:blank",
        "http://example.com/a%20b%0D%0AX:%20%C3%A9",
    )


def test_archives_are_read_into_multiple_partitions(spark, written):
    records_df = warc.read_archives(spark, str(written[0]))
    assert records_df.select(F.spark_partition_id()).distinct().count() > 1


def test_each_record_is_a_frame_compressed_with_the_archive_dictionary(written):
    archive_dir, index = written
    assert len({entry.archive for entry in index}) > 3
    bytes_without_dict = bytes_with_dict = 0
    for entry in index:
        data = (archive_dir / entry.archive).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert entry.page_id is None or b"\r\nPage-ID: %d\r\n" % entry.page_id in record
        bytes_without_dict += len(zstandard.compress(record, warc.COMPRESSION_LEVEL))
        bytes_with_dict += len(frame)
    assert bytes_with_dict < bytes_without_dict / 2


def test_small_payloads_can_skip_deduplication_and_unindexed_files_are_ignored(
    spark, tmp_path
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    entry, *_ = warc.write_archives(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path), 3
    ).collect()
    data = (tmp_path / entry.archive).read_bytes()
    (tmp_path / "left-by-a-lost-task.warc.zst").write_bytes(data)
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .select("page_id", "refers_to")
        .collect()
    )
    assert dict(actual) == {1: None, 2: None, 3: None, 4: 3} and len(actual) == 4

    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path))
    # Truncate the archive to simulate corruption.
    (tmp_path / entry.archive).write_bytes(data[: entry.offset])
    with pytest.raises(Exception, match="does not hold the records"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", [[], [(1, None, None)], [(1, "u", "x" * 100_000)]])
def test_round_trip_with_insufficient_dictionary_training_data(spark, tmp_path, pages):
    warc.write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == len(pages)


@pytest.mark.parametrize("sample_bytes", [warc.SAMPLE_BYTES, 90_000])
def test_archive_of_only_large_pages_starts_with_dictionary_frame(
    spark, tmp_path, sample_bytes
):
    template = random.Random(0).randbytes(50_000).hex()
    pages_df = table(
        spark, [(n, "u", template + prose(n, 50)) for n in range(1, 40)], PAGE_SCHEMA
    )
    index = warc.write_archives(
        pages_df, str(tmp_path), sample_bytes=sample_bytes
    ).collect()
    magic_bytes = {(tmp_path / entry.archive).read_bytes()[:4] for entry in index}
    assert magic_bytes == {struct.pack("<I", 0x184D2A5D)}
    assert (
        max(entry.length for entry in index)
        < len(zstandard.compress(template.encode())) / 2
    )

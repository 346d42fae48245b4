"""Test benchmark matching against a brute-force search that fingerprints every window."""

import random
import re
import struct
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from housebook.llm import decontamination
from housebook.llm.decontamination import MatchConfig
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_rows, to_sorted_tuples, prose, table

BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
BENCHMARK_ITEMS = [
    (n, prose(100 + n, n_words)) for n, n_words in enumerate((5, 14, 30, 30, 61))
]
BENCHMARK_ITEMS += [
    (5, "la la la la la la la la di da"),
    (6, "too short"),
    (7, None),
    (None, prose(99, 20)),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "edit" if n in positions else word for n, word in enumerate(text.split())
    )


DOCUMENTS = [
    (1, f"{prose(1, 50)} {BENCHMARK_ITEMS[2][1]} {prose(2, 50)}"),
    (2, BENCHMARK_ITEMS[4][1].upper().replace(" ", ",\n") + prose(3, 9).join("  ")),
    (3, f"{prose(4, 70)} {replace_words(BENCHMARK_ITEMS[4][1], 30)}"),
    (
        4,
        f"{prose(5, 20)} {replace_words(BENCHMARK_ITEMS[2][1], 5, 12, 20)} {prose(6, 20)}",
    ),
    (5, " ".join(BENCHMARK_ITEMS[3][1].split()[1:-1])),
    (
        6,
        f"{BENCHMARK_ITEMS[0][1]} {prose(7, 9)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[8][1]}",
    ),
    (7, "la " * 40 + "di da too short"),
    (8, " ".join(BENCHMARK_ITEMS[4][1].split()[:30])),
    (None, BENCHMARK_ITEMS[1][1]),
    (1, prose(8, 100)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@cache
def shingles(text: str | None, width: int) -> list[int]:
    """Hash each word shingle as Spark does, using each word's hash to seed the next."""
    words, hashes = split_words(text), []
    for start in range(len(words) - width + 1 if width else 0):
        hash_value = 42
        for word in words[start : start + width]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        hashes.append(hash_value)
    return hashes


def bits(hashes: list[int]) -> np.ndarray:
    hash_bytes = np.frombuffer(struct.pack(f"<{len(hashes)}Q", *hashes), np.uint8)
    return 2 * np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0) > len(hashes)


def brute_force_window_matches(
    config: MatchConfig, documents=DOCUMENTS, items=BENCHMARK_ITEMS
) -> list[tuple]:
    best_matches = []
    for doc_id, text in documents:
        for item_id, item_text in items:
            width = min(len(split_words(item_text)), config.shingle_words)
            doc_shingles = shingles(text, width)
            item_shingles = shingles(item_text, width)
            matches = []
            for start in range(
                max(len(doc_shingles) - len(item_shingles) + 1, 1)
                if item_shingles
                else 0
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                window_counts = Counter(window)
                item_counts = Counter(item_shingles)
                similarity = (window_counts & item_counts).total() / (
                    window_counts | item_counts
                ).total()
                distance = int((bits(window) != bits(item_shingles)).sum())
                if similarity >= config.min_similarity and distance <= config.radius:
                    n_words = len(window) + width - 1
                    matches.append(
                        (doc_id, item_id, start, n_words, distance, similarity)
                    )
            best_matches += (
                [max(matches, key=lambda match: match[-1])] if matches else []
            )
    return best_matches


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(5, min_similarity=0.25, radius=23, blocks=8)],
)
def test_find_matches_agrees_with_brute_force(spark, matching):
    documents_df = table(spark, DOCUMENTS)
    items_df = table(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[2]], BENCHMARK_ITEM_SCHEMA
    )
    matches = decontamination.find_matches(documents_df, items_df, matching).collect()
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        brute_force_window_matches(matching)
    )
    assert {row.doc_id for row in matches} >= {1, 2, 3, 5, 6, 7, None}


def test_repeated_shingles_use_multiset_similarity(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["la", "di"], [4, 1], k=rng.randint(8, 90)))
        for _ in range(26)
    ]
    documents = list(enumerate(texts[:20]))
    items = list(enumerate(texts[20:]))
    config = MatchConfig(min_similarity=0.3)
    matches = decontamination.find_matches(
        table(spark, documents), table(spark, items, BENCHMARK_ITEM_SCHEMA), config
    ).collect()
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        brute_force_window_matches(config, documents, items)
    )
    assert len(matches) > 20


def test_very_long_item_is_not_truncated(spark):
    item = prose(1, 20_000)
    documents = [
        (1, f"{prose(2, 7_000)} {replace_words(item, 19_000)} {prose(3, 7_000)}"),
        (2, item[:99]),
    ]
    matches_df = decontamination.find_matches(
        table(spark, documents), table(spark, [(1, item)], BENCHMARK_ITEM_SCHEMA)
    )
    [match] = matches_df.collect()
    assert (match.doc_id, match.first_word, match.n_words) == (1, 7_000, 20_000)
    assert match.similarity == (19_998 - 3) / (19_998 + 3)


def test_rows_are_flagged_by_text_regardless_of_doc_id(spark, no_broadcasts):
    rows = [*DOCUMENTS, DOCUMENTS[0], *make_edge_case_rows()]
    documents_df = corpus.with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'x' item_id"
    )
    actual = decontamination.flag_contaminated(
        documents_df, table(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        row[:2] for row in rows
    )
    flagged = to_sorted_tuples(
        (r.doc_id, r.matched_items, r.item_id) for r in actual if r.contaminated
    )
    expected = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 1, 4),
        (3, 1, 4),
        (5, 1, 3),
        (6, 3, None),
        (7, 2, 5),
    ]
    assert flagged == [*expected, (None, 1, 1)]
    corpus.assert_conflicting_columns_preserved(actual)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    documents_df = table(spark, DOCUMENTS)
    items_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA)
    clean_df = decontamination.drop_contaminated(
        documents_df, table(spark, [], BENCHMARK_ITEM_SCHEMA)
    )
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(
        documents_df.collect()
    )
    assert decontamination.flag_contaminated(table(spark, []), items_df).count() == 0


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who wrote Blue Rivers?",
        "Quorble zint",
        "谁写了这本书？它是哪一年出版的？",
        "?!",
    ]
    texts = [
        f"{prose(n, 30)} 他问{item}然后 {prose(n + 9, 30)}"
        for n, item in enumerate(items)
    ]
    texts += ["Who wrote it? Quorble. 谁写了那封信？"]
    documents_df = table(spark, enumerate(texts))
    items_df = table(spark, enumerate(items), BENCHMARK_ITEM_SCHEMA)
    matches = decontamination.find_matches(documents_df, items_df).collect()
    assert sorted(row[:4] for row in matches) == [
        (0, 0, 32, 4),
        (1, 1, 32, 2),
        (2, 2, 32, 14),
    ]


def test_shared_instruction_prefix_creates_no_candidate_regions(spark):
    instruction, config = prose(0, 19), MatchConfig()
    items = [(n, f"{instruction} {prose(n, 25, 'bb')}") for n in range(1, 200)]
    documents = [
        (n, f"{instruction} {prose(n, 100)}") for n in range(1000, 1500)
    ] + items[:1]
    prepared_items = decontamination._prepare_items(
        table(spark, items, BENCHMARK_ITEM_SCHEMA), config
    )
    regions_df = decontamination._find_anchored_regions(
        table(spark, documents), prepared_items, config
    )
    assert [row.doc_id for row in regions_df.collect()] == [1]


def test_default_radius_has_high_recall_near_similarity_threshold(spark):
    items = [(n, prose(n, 29 + n % 4, "bb")) for n in range(300)]
    documents = [
        (n, f"{prose(n, 9)} {replace_words(item, 14)} {prose(n, 9)}")
        for n, item in items
    ]
    max_radius_config = MatchConfig(radius=64)
    assert all(
        brute_force_window_matches(max_radius_config, [row], [item])
        for row, item in zip(documents, items)
    )
    clean_documents = [(n, prose(n, 50, "bb")) for n in range(1000, 1300)]
    matches_df = decontamination.find_matches(
        table(spark, documents + clean_documents),
        table(spark, items, BENCHMARK_ITEM_SCHEMA),
    )
    pairs = matches_df.select("doc_id", "item_id").collect()
    assert all(doc_id == item_id for doc_id, item_id in pairs) and len(
        pairs
    ) >= 0.9 * len(items)

"""Test HyperMinHash against its definition and deduplication against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from housebook.llm import minhash_dedup, queries
from housebook.llm.hyperminhash import (
    LshBanding,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from housebook.llm.minhash_dedup import (
    SimilarityConfig,
    drop_similar,
    find_similar_groups,
)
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

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)


def generate_random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_register_encodes_leading_zeros_and_next_ten_bits():
    hashes = generate_random_hashes(0, 400)
    expected = [0] * 256
    for bits in sorted(
        (f"{value:064b}" for value in hashes), key=lambda b: b[11:], reverse=True
    ):
        leading_zeros = bits[11:].index("1")
        expected[int(bits[:8], 2)] = (leading_zeros + 1) << 10 | int(
            bits[12 + leading_zeros :][:10], 2
        )
    assert sketch(hashes).tolist() == expected


@pytest.mark.parametrize("left, right", [(100, 100), (3000, 3000), (500, 6000)])
def test_disjoint_sets_collide_at_expected_rate(left, right):
    left_sketches = np.array(
        [sketch(generate_random_hashes(n, left)) for n in range(400)]
    )
    right_sketches = np.array(
        [sketch(generate_random_hashes(400 + n, right)) for n in range(400)]
    )
    mean_collisions = np.mean(
        [
            ((registers == right_sketches) & (registers > 0)).sum(axis=1)
            for registers in left_sketches
        ]
    )
    assert mean_collisions == pytest.approx(
        expected_collisions(left, np.array([right]))[0], rel=0.1
    )
    estimates = [
        estimate_jaccard(registers, left, right_sketches, np.full(400, right))
        for registers in left_sketches
    ]
    assert abs(np.mean(estimates)) < mean_collisions / 256 / 5


@pytest.mark.parametrize("union", [5, 20, 100, 500, 3000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(union):
    banding = LshBanding(0.8)
    intersection_size = union * 4 // 5
    estimates = []
    for seed in range(1000):
        hashes = generate_random_hashes(seed, union)
        hash_sets = (
            hashes[: (union + intersection_size) // 2],
            hashes[(union - intersection_size) // 2 :],
        )
        left, right = map(sketch, hash_sets)
        assert (banding.keys(left) == banding.keys(right)).any()
        estimates += [
            *estimate_jaccard(
                left, len(hash_sets[0]), right[None], np.array([len(hash_sets[1])])
            )
        ]
    assert min(estimates) > banding.lowest_estimate
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_small_disjoint_sets_share_no_lsh_band():
    band_keys = [
        LshBanding(0.8).keys(sketch(generate_random_hashes(seed, 3)))
        for seed in range(100)
    ]
    assert len(np.unique(band_keys)) == np.size(band_keys)


def brute_force_dedup(rows, config=FOUR_WORD_SIMILARITY) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
        width = config.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text, *_ in rows]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= config.percent * (len(a) + len(b) - overlap):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    doc_ids = [row[0] for row in rows]
    id_group_pairs = sorted(
        ((i, group) for i, group in zip(doc_ids, groups) if i is not None), reverse=True
    )
    component_ids = {group: doc_id for doc_id, group in id_group_pairs}
    return to_sorted_tuples(
        (
            doc_id,
            len(shingles),
            component_ids.get(group),
            doc_id == component_ids.get(group),
        )
        for doc_id, shingles, group in zip(doc_ids, shingle_sets, groups)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_mixed_rows() -> list[tuple]:
    texts = [
        apply_random_edits(prose(n % 6, 40 + 30 * (n % 6)), n, n % 7)
        for n in range(180)
    ]
    texts += [f"{prose(50, 60)} {prose(100 + n, n)}" for n in range(60)]
    texts += [" ".join(prose(51, 400).split()[5 * n :][:60]) for n in range(40)]
    texts += ["two words", "Two\tWORDS ", "É", "é"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -3)) + make_edge_case_rows()


@pytest.mark.parametrize(
    "similarity",
    [FOUR_WORD_SIMILARITY, SimilarityConfig(2, 60), SimilarityConfig(5, 100)],
)
def test_groups_match_brute_force(spark, similarity):
    groups_df = find_similar_groups(
        with_conflicting_columns(table(spark, make_mixed_rows())), similarity
    )
    assert to_sorted_tuples(groups_df.collect()) == brute_force_dedup(
        make_mixed_rows(), similarity
    )


@pytest.mark.parametrize("crowd", [1, 6, 1000])
def test_hot_buckets_and_small_blocks_preserve_groups(
    spark, no_broadcasts, monkeypatch, crowd
):
    monkeypatch.setattr(minhash_dedup, "CROWD", crowd)
    monkeypatch.setattr(minhash_dedup, "BLOCK_NODES", 3)
    groups_df = find_similar_groups(
        table(spark, make_mixed_rows()), FOUR_WORD_SIMILARITY
    )
    assert to_sorted_tuples(groups_df.collect()) == brute_force_dedup(make_mixed_rows())


def test_similarity_threshold_is_exact(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "CROWD", 1)
    shingle_counts = [("a", 100), ("a", 80), ("b", 100), ("b", 79), ("c", 5), ("c", 4)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count + 3))
        for prefix, count in shingle_counts
    ]
    groups_df = find_similar_groups(
        table(spark, enumerate(texts)), FOUR_WORD_SIMILARITY
    ).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [0, 0, 2, 3, 4, 4]


def test_hot_buckets_plan_fewer_comparison_rows_than_documents(spark, monkeypatch):
    near_duplicates = [
        apply_random_edits(prose(-1, 300), n, n % 4) for n in range(3000)
    ]
    shared_passage_texts = [
        f"{prose(0, 100, 'bb')} {prose(n + 2, 35)}" for n in range(3000)
    ]
    templated_texts = [
        prose(0, 100, "cc") + "".join(f" {n}.{i}" for i in range(15))
        for n in range(3000)
    ]
    original_links = minhash_dedup._links
    planned_counts = []

    def spy_links(planned_df, *args):
        planned_counts.append(planned_df.count())
        return original_links(planned_df, *args)

    monkeypatch.setattr(minhash_dedup, "_links", spy_links)
    texts = near_duplicates + shared_passage_texts + templated_texts
    groups_df = find_similar_groups(
        table(spark, enumerate(texts)), FOUR_WORD_SIMILARITY
    )
    assert groups_df.filter("kept").count() == 1 + 3000 + 3000
    assert sum(planned_counts) < len(texts)


def test_drop_similar_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1, 200)),
        (2, apply_random_edits(prose(1, 200), 0, 2)),
        (None, prose(1, 200)),
    ]
    rows += [(4, prose(2, 50))] * 2 + [
        (5, None),
        (5, None),
        (6, ""),
        (None, prose(3, 50)),
    ]
    deduplicated = drop_similar(with_conflicting_columns(table(spark, rows))).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [2, 4, 5, 6, None]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, register_dir):
    result_df = queries.similar_document_groups(spark, register_dir)
    assert_matches_sql(
        result_df, register_dir, queries.get_reference_sql("similar_document_groups")
    )

"""Test that the Feistel shuffle is a deterministic permutation and runs without Python UDFs."""

import math
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from housebook.llm import sharding
from housebook.llm.simhash import to_signed_long
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_rows, to_sorted_tuples, table


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 64, 65, 1001])
def test_permute_index_is_bijective(spark, total):
    positions_df = spark.range(total).select(
        sharding.permute_index(F.col("id"), total, seed=total)
    )
    assert sorted(position for (position,) in positions_df.collect()) == list(
        range(total)
    )


def reference_feistel(index: int, total: int, seed: int) -> int:
    """Apply eight Feistel rounds on the smallest near-square grid covering `total`, with cycle walking."""
    height = math.ceil(math.sqrt(total))
    moduli = height, math.ceil(total / height)
    while True:
        halves = list(divmod(index, moduli[1]))
        for round_id in range(2, 10):
            side, round_hash = round_id % 2, 42
            for field in ("<i", seed), ("<i", round_id), ("<q", halves[1 - side]):
                round_hash = xxhash.xxh64_intdigest(struct.pack(*field), round_hash)
            halves[side] = (halves[side] + to_signed_long(round_hash)) % moduli[side]
        if (index := halves[0] * moduli[1] + halves[1]) < total:
            return index


@pytest.mark.parametrize("total, seed", [(10, 0), (101, 3), (993, 7)])
def test_permute_index_matches_reference_feistel(spark, total, seed):
    positions = (
        spark.range(total)
        .select(sharding.permute_index(F.col("id"), total, seed))
        .collect()
    )
    assert [position for (position,) in positions] == [
        reference_feistel(n, total, seed) for n in range(total)
    ]


def test_large_range_is_shuffled_without_overflow(spark):
    total = 10**15 + 7
    indices_df = spark.range(total - 2000, total)
    positions = [
        position
        for (position,) in indices_df.select(
            sharding.permute_index(F.col("id"), total)
        ).collect()
    ]
    assert len(set(positions)) == 2000 and all(
        0 <= position < total for position in positions
    )
    assert abs(np.corrcoef(positions, range(2000))[0, 1]) < 0.1


def test_shards_are_balanced_and_slots_are_contiguous(
    spark, many_partitions, no_broadcasts
):
    rows = [
        *((n * n, "text") for n in range(60)),
        *[(5, "copy")] * 40,
        *make_edge_case_rows(),
    ]
    sharded_df = sharding.assign_shards(
        corpus.with_conflicting_columns(table(spark, rows)), shards=7
    )
    actual = sharded_df.collect()
    assert sorted((r.slot, r.shard) for r in actual) == [
        divmod(n, 7) for n in range(len(rows))
    ]
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        row[:2] for row in rows
    )
    corpus.assert_conflicting_columns_preserved(actual, "shard")
    assert not any(
        keyword in corpus.get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_shuffle_depends_on_seed_but_not_partitioning(spark, many_partitions):
    documents_df = table(spark, ((n, None) for n in range(200)))
    partitions_and_seeds = [(1, 0), (6, 0), (6, 1)]
    baseline, repartitioned, reseeded = (
        to_sorted_tuples(
            sharding.assign_shards(documents_df.repartition(n), seed=s).collect()
        )
        for n, s in partitions_and_seeds
    )
    assert baseline == repartitioned != reseeded


def test_written_shards_are_sorted_by_slot(spark, tmp_path, many_partitions):
    sharded_df = sharding.assign_shards(
        table(spark, ((n, "t") for n in range(50))), shards=2
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(25))
    assert sharding.assign_shards(table(spark, [])).collect() == []

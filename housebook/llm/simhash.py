"""SimHash fingerprinting and skew-aware near-duplicate search within hash buckets ("cells").

Fingerprints are 64 bits stored in a signed long. If two differ in at most ``radius`` bits and the
bits are split into ``radius + k`` blocks, they match on at least ``k`` blocks. The search therefore
builds one hash table per combination of ``k`` key blocks and compares only within each cell.

Near duplicates of one text hash to the same cells and cause skew. The same pigeonhole argument
holds for the bits outside a table's key, so skewed cells are split recursively by child tables over
those bits for as long as that saves comparisons. Cells that remain large are compared in tiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.operators.joins import join_materialized
from housebook.sources.scratch import materialize

BITS = 64
# Matches the seed of Spark's built-in xxhash64, so hashes can be reproduced in SQL.
HASH_SEED = 42
SLICE_ROWS = 512

_VOTE_BATCH_SIZE = 8192
# A cell is considered skewed if it fills more than this many slices.
_SKEW_THRESHOLD_SLICES = 2
_CELL_KEY = ["table", "cell"]
_TILE_KEY = ("table", "cell", "low", "high")


def to_signed_long(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return value - (value >> (BITS - 1) << BITS)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def hamming_distance(left: Column, right: Column | int) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hash_terms(terms: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms, repeat(HASH_SEED)), "<u8")


def compute_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute the SimHash fingerprint of term hashes with integer weights.

    Each hash adds its weight to the sums of its set bits and subtracts it from the others. A
    fingerprint bit is 1 if its sum is positive; ties and empty input give 0.
    """
    set_bit_weights = np.zeros(BITS)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(start, start + _VOTE_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        set_bit_weights += weights[batch] @ bits
    majority_bits = np.packbits(2 * set_bit_weights > weights.sum(), bitorder="little")
    return int(majority_bits.view("<i8")[0])


def bit_blocks(count: int) -> list[range]:
    """Split the 64 bit positions into ``count`` contiguous blocks of nearly equal width."""
    if not 1 <= count <= BITS:
        raise ValueError(f"a fingerprint cannot be cut into {count} blocks")
    return [range(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def block_value(fingerprint: Column, block: range) -> Column:
    return F.shiftrightunsigned(fingerprint, block.start).bitwiseAND(
        to_signed_long(2 ** len(block) - 1)
    )


def mask_of(blocks: Iterable[range]) -> int:
    return sum(1 << bit for block in blocks for bit in block)


def choose_key_blocks(radius: int, num_fingerprints: int) -> list[tuple[range, ...]]:
    """Choose each table's key blocks, using enough that unrelated fingerprints rarely collide.

    ``num_fingerprints`` affects the number of tables but never the search results.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    num_key_blocks = 2
    while 2 ** (BITS * num_key_blocks / (radius + num_key_blocks)) < num_fingerprints:
        num_key_blocks += 1
    return list(combinations(bit_blocks(radius + num_key_blocks), num_key_blocks))


@dataclass(frozen=True)
class Table:
    """A hash table that owns the pairs matching on the ``key`` mask but on no ``earlier`` mask."""

    key: int = 0
    earlier: tuple[int, ...] = ()

    def extended(self, masks: Sequence[int]) -> list["Table"]:
        """Return one child table per mask of additional key bits. No two own the same pair."""
        return [
            Table(self.key | m, (*self.earlier, *masks[:i]))
            for i, m in enumerate(masks)
        ]

    def cut(self, radius: int) -> list["Table"]:
        """Split into child tables that partition this table's pairs within the radius."""
        unused_bits = [1 << bit for bit in range(BITS) if not self.key >> bit & 1]
        block_masks = [
            sum(unused_bits[offset :: radius + 2]) for offset in range(radius + 2)
        ]
        return self.extended(
            [left | right for left, right in combinations(block_masks, 2)]
        )


@dataclass
class TileBatch:
    """A sorted batch of complete tiles. A tile is one slice of a cell or a pair of its slices."""

    rows: pa.Table
    number: np.ndarray
    tables: Sequence[Table]

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs, at most one pair per left row at a time."""
        side = self.column("side")
        left, offset = np.arange(len(side)), 1
        while len(left := left[left + offset < len(side)]):
            left = left[self.number[left] == self.number[left + offset]]
            candidates = left[side[left] + side[left + offset] == 0]
            yield candidates, candidates + offset
            offset += 1

    def answers_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs owned by their tile's table, so each is reported only once."""
        fingerprints = self.column("fingerprint").view(np.uint64)
        table_ids = self.column("table")[left]
        diff_bits = fingerprints[left] ^ fingerprints[right]
        is_owned = np.zeros(len(left), bool)
        for table_id in np.unique(table_ids):
            table = self.tables[table_id]
            in_table = table_ids == table_id
            matches = (
                diff_bits[in_table, None]
                & np.array([*table.earlier, table.key], np.uint64)
                == 0
            )
            is_owned[in_table] = matches[:, -1] & ~matches[:, :-1].any(axis=1)
        return is_owned


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], tables: Sequence[Table]
) -> Iterator[TileBatch]:
    """Regroup sorted record batches so that no tile spans a batch boundary."""
    pending_tile = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if pending_tile is not None:
            rows = pa.concat_tables([pending_tile, rows]).combine_chunks()
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
        tile_ids = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield TileBatch(
            rows.slice(0, last_tile_start), tile_ids[:last_tile_start], tables
        )
        pending_tile = rows.slice(last_tile_start)
    if pending_tile is not None:
        yield TileBatch(pending_tile, np.zeros(len(pending_tile), int), tables)


def _compute_cell_sizes(entries_df: DataFrame) -> DataFrame:
    return materialize(entries_df.groupBy(_CELL_KEY).count().filter(F.col("count") > 1))


def _count_candidate_pairs(sizes_df: DataFrame) -> float:
    return (
        sizes_df.agg(F.sum(F.col("count") / 2 * (F.col("count") - 1))).first()[0] or 0
    )


def split_skewed_cells(
    entries_df: DataFrame, tables: Sequence[Table], radius: int, skew_threshold: int
) -> tuple[DataFrame, list[Table]]:
    """Split cells larger than ``skew_threshold`` while doing so at least halves their pair count.

    Return the entries that share a cell, with the cell size in ``count``, and all hash tables.
    """
    tables = list(tables)
    sizes_df = _compute_cell_sizes(entries_df)
    unskewed_dfs = []
    is_skewed = F.col("count") > skew_threshold
    while num_pairs := _count_candidate_pairs(sizes_df.filter(is_skewed)):
        splits = []
        for (table_id,) in sorted(
            sizes_df.filter(is_skewed).select("table").distinct().collect()
        ):
            for child in tables[table_id].cut(radius):
                splits.append(
                    {
                        "table": table_id,
                        "finer": len(tables),
                        "key": to_signed_long(child.key),
                    }
                )
                tables.append(child)
        splits = entries_df.sparkSession.createDataFrame(pa.Table.from_pylist(splits))
        splits = splits.withColumns(
            {name: F.col(name).cast("int") for name in ("table", "finer")}
        )
        skewed_df = join_materialized(entries_df, sizes_df.filter(is_skewed), _CELL_KEY)
        child_key_cols = {
            "table": F.col("finer"),
            "cell": F.col("key").bitwiseAND(F.col("fingerprint")),
        }
        rebucketed_df = join_materialized(skewed_df, splits, ["table"]).withColumns(
            child_key_cols
        )
        rebucketed_df = materialize(rebucketed_df.select(entries_df.columns))
        child_sizes_df = _compute_cell_sizes(rebucketed_df)
        if _count_candidate_pairs(child_sizes_df) > num_pairs / 2:
            break
        unskewed_dfs.append(
            join_materialized(entries_df, sizes_df.filter(~is_skewed), _CELL_KEY)
        )
        entries_df = rebucketed_df
        sizes_df = child_sizes_df
    return (
        reduce(
            DataFrame.unionByName,
            unskewed_dfs,
            join_materialized(entries_df, sizes_df, _CELL_KEY),
        ),
        tables,
    )


def search_cells(
    entries_df: DataFrame,
    key_masks: Sequence[int],
    radius: int,
    search_fn: Callable[[TileBatch], pa.RecordBatch],
    output_schema: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``search_fn`` to the entries (``table``, ``cell``, ``fingerprint``) that share a cell.

    ``key_masks`` holds the key bitmask of each table. A cell that remains large is split into
    slices of about ``slice_rows`` rows, and each pair of slices forms a tile that can be processed
    independently. Every pair of fingerprints within the radius is owned by exactly one tile.
    """
    skew_threshold = _SKEW_THRESHOLD_SLICES * slice_rows
    candidates_df, tables = split_skewed_cells(
        entries_df, Table().extended(key_masks), radius, skew_threshold
    )
    own_slice = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slice = F.col("other")
    tiled_df = (
        candidates_df.withColumn("slices", F.ceil(F.col("count") / slice_rows))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {
                "low": F.least(own_slice, other_slice),
                "high": F.greatest(own_slice, other_slice),
                "side": F.signum(other_slice - own_slice).cast("int"),
            }
        )
        .drop("count", "slices", "other")
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search_fn(tiles)
            for tiles in _iter_complete_tiles(batches, tables)
            if len(tiles.rows)
        )

    return (
        tiled_df.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(search_tiles, output_schema)
    )

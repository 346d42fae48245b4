"""HyperMinHash sketches: MinHash in floating-point form (Yu and Weber, "HyperMinHash", 2017).

The leading bits of a hash select one of 256 buckets. Each bucket's 16-bit register stores only the
leading-zero count of its minimum hash and the ten bits after the leading one; 0 means empty. The
fraction of matching registers approximates the Jaccard similarity of two sets. Different hashes can
also round to the same register value, so the estimate subtracts the expected number of collisions.
"""

import math
import random
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BUCKETS = 256
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_BUCKET_BITS = 8
# Number of hash bits compared within a bucket; a double represents this many exactly.
_RANKED_BITS = 53
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_NUM_STD_DEVS = 5


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a set of unsigned 64-bit hashes."""
    minima = np.ones(BUCKETS)
    fractions = np.maximum(hashes & np.uint64(2**_RANKED_BITS - 1), 1) / 2**_RANKED_BITS
    np.minimum.at(
        minima, (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp), fractions
    )
    significand, exponent = np.frexp(minima)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(int)
    # The leading-zero count is -exponent. It is stored plus 1, so an empty bucket encodes as 0.
    return ((1 - exponent) << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between a set and disjoint sets of ``other_sizes``.

    For each leading-zero count, this is the width of a register's interval times the integral
    of the two minima's joint density, which has a closed form.
    """
    unique_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    edges = 0.5 ** np.arange(_RANKED_BITS + 1)
    draws = size + unique_sizes - 1.0
    survival_probs = np.exp(draws[:, None] * np.log1p(-edges / BUCKETS))
    return (size / draws * unique_sizes * (np.diff(survival_probs) @ edges[1:]))[
        inverse
    ] / 2**MANTISSA_BITS


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to other sets from their sketches and sizes."""
    non_empty = (registers | other_registers) > 0
    num_matches = np.count_nonzero((registers == other_registers) & non_empty, axis=1)
    return (num_matches - expected_collisions(size, other_sizes)) / np.count_nonzero(
        non_empty, axis=1
    )


@dataclass(frozen=True)
class LshBanding:
    """LSH banding in which two sets of the given ``similarity`` very likely share a band."""

    similarity: float
    miss_rate: float = 1e-5

    @cached_property
    def rows(self) -> int:
        """The maximum registers per band that keeps the false-negative rate within ``miss_rate``."""
        miss_rates = {
            n: (1 - self.similarity**n) ** (BUCKETS // n) for n in range(1, BUCKETS + 1)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.miss_rate), default=1
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified."""
        std_dev = math.sqrt(self.similarity * (1 - self.similarity) / BUCKETS)
        return self.similarity - _NUM_STD_DEVS * std_dev - _NUM_STD_DEVS / BUCKETS

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit key for each band, or an empty array for the empty set.

        The sketch is densified first: each empty bucket copies the first non-empty bucket in its
        own random probe order. Otherwise all short texts would match on their empty buckets
        (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
        """
        non_empty = np.flatnonzero(registers)
        empty = np.flatnonzero(registers == 0)
        if not len(non_empty):
            return np.zeros(0, np.int64)
        probe_ranks, multipliers = self._random_tables
        source_buckets = np.arange(BUCKETS)
        source_buckets[empty] = non_empty[
            probe_ranks[empty][:, non_empty].argmin(axis=1)
        ]
        values = (source_buckets << 16 | registers[source_buckets]).astype(
            np.uint64
        ) * multipliers
        bands = values[: BUCKETS - BUCKETS % self.rows].reshape(-1, self.rows)
        return bands.sum(axis=1).view(np.int64)

    @cached_property
    def _random_tables(self) -> tuple[np.ndarray, np.ndarray]:
        random_bytes = random.Random(0).randbytes
        probe_ranks = np.frombuffer(random_bytes(2 * BUCKETS**2), "<u2").reshape(
            BUCKETS, BUCKETS
        )
        return probe_ranks, np.frombuffer(random_bytes(8 * BUCKETS), "<u8") | np.uint64(
            1
        )

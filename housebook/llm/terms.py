"""Term extraction: the lowercased words and prefix stems of a text, as 64-bit hashes."""

import sys
from dataclasses import dataclass

import numpy as np

# A prefix of this length serves as the stem, so inflected forms of a word share a term.
STEM_LENGTH = 5

# Odd multipliers from the SplitMix64 generator, used to mix the input across all bits.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_IS_WORD_CHAR = np.strings.isalnum(
    np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
)


@dataclass(frozen=True)
class Terms:
    """A text's distinct term ``hashes`` in ascending order, with their ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    _text: str
    _occurring: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Terms":
        """Extract the terms of a text, treating each run of letters and digits as a word.

        Each character is hashed with its offset in its word, and a term's hash is the sum of its
        character hashes. One cumulative sum therefore yields all terms without building substrings.
        """
        text = f" {text.lower()} "
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        in_word = _IS_WORD_CHAR.take(code_points)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_start = np.zeros(len(code_points), int)
        word_start[starts] = starts
        offsets = np.arange(len(code_points)) - np.maximum.accumulate(word_start)
        char_hashes = (offsets << 21 | code_points).view(np.uint64)
        for multiplier in _HASH_MULTIPLIERS:
            char_hashes *= multiplier
            char_hashes ^= char_hashes >> np.uint64(31)
        prefix_sums = char_hashes.cumsum().view(np.int64)

        stem_starts = starts[ends - starts >= STEM_LENGTH]
        stem_hashes = ~(
            prefix_sums[stem_starts + STEM_LENGTH - 1] - prefix_sums[stem_starts - 1]
        )
        all_hashes = np.concatenate(
            [prefix_sums[ends - 1] - prefix_sums[starts - 1], stem_hashes]
        )
        hashes, counts = np.unique(all_hashes, return_counts=True)
        return cls(
            hashes,
            counts,
            text,
            all_hashes,
            np.concatenate([starts, stem_starts]),
            ends,
        )

    def name(self, index: int) -> str:
        """Return the text of the term at ``hashes[index]``. Stems are suffixed with '*'."""
        first_match = (self._occurring == self.hashes[index]).argmax()
        start = self._starts[first_match]
        if first_match < len(self._ends):
            return self._text[start : self._ends[first_match]]
        return f"{self._text[start : start + STEM_LENGTH]}*"

    def found_in(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching terms in the sorted ``vocabulary`` and in ``hashes``."""
        vocab_indices = vocabulary.searchsorted(self.hashes)
        vocab_indices = vocab_indices[vocab_indices < len(vocabulary)]
        hash_indices = np.flatnonzero(
            vocabulary[vocab_indices] == self.hashes[: len(vocab_indices)]
        )
        return vocab_indices[hash_indices], hash_indices

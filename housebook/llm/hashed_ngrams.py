"""Hash word n-grams into CRC-32 buckets without materializing the n-gram strings.

The distinct words of each text chunk are added to an Aho-Corasick automaton, surrounded by
delimiters and with their CRC and length as the payload. A single scan then emits the payloads in
word order. CRCs are linear: the CRC of a concatenation can be computed from the CRCs of both parts
and the length of the second. Adjacent payloads can therefore be combined into each n-gram's CRC.

Automata are built per chunk, so they do not grow with the corpus or need to be broadcast.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from string import digits

import ahocorasick
import numpy as np

from housebook.llm.words import build_translation_table

STRETCH_BYTES = 512 * 1024

_ALNUM_TRANSLATION_TABLE = build_translation_table(digits)
_CRC_BITS = 32
# Cap the key length because the automaton allocates one node per byte and frees them recursively.
_MAX_KEY_BYTES = 1024
_LONG_WORD_PATTERN = re.compile(rb" ([^ ]{%d,})" % (_MAX_KEY_BYTES + 1))


def _shift_crcs(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map to CRCs, using one lookup table row for each of the four bytes."""
    low = table[0][crcs & 0xFF] ^ table[1][crcs >> 8 & 0xFF]
    return low ^ table[2][crcs >> 16 & 0xFF] ^ table[3][crcs >> 24]


def _build_crc_shift_tables() -> list[np.ndarray]:
    """Build lookup tables in which table k shifts a CRC by 2**k bytes."""
    seeds = [
        [value << shift for value in range(256)] for shift in range(0, _CRC_BITS, 8)
    ]
    base_table = np.array(
        [[zlib.crc32(b"\0", crc) for crc in row] for row in seeds], np.uint32
    )
    base_table ^= np.uint32(zlib.crc32(b"\0"))
    return list(
        accumulate(range(_CRC_BITS), lambda t, _: _shift_crcs(t, t), initial=base_table)
    )


_CRC_SHIFT_TABLES = _build_crc_shift_tables()


def crc32_combine(
    left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each concatenation from the CRCs of its parts."""
    crcs = left.astype(np.uint32)
    for bit in range(int(right_lengths.max(initial=0)).bit_length()):
        to_shift = np.flatnonzero(right_lengths >> bit & 1)
        crcs[to_shift] = _shift_crcs(_CRC_SHIFT_TABLES[bit], crcs[to_shift])
    return crcs ^ right


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << _CRC_BITS | zlib.crc32(word)


def _scan_words(chunk: bytes) -> np.ndarray:
    """Return an (end offset, payload) row per word. ``chunk`` must start and end with a space."""
    words = set(chunk.split())
    automaton = ahocorasick.Automaton()
    for word in words:
        if len(word) <= _MAX_KEY_BYTES:
            automaton.add_word(
                f" {word.decode('latin-1')} ", _pack_length_and_crc(word)
            )
    automaton.make_automaton()
    matches = automaton.iter(chunk.decode("latin-1")) if len(automaton) else ()
    if len(automaton) < len(words):
        long_matches = (
            (match.end(), _pack_length_and_crc(match[1]))
            for match in _LONG_WORD_PATTERN.finditer(chunk)
        )
        matches = sorted(chain(matches, long_matches))
    return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)


def _scan_words_chunked(padded_text: bytes) -> Iterator[np.ndarray]:
    """Run ``_scan_words`` on text of any length, splitting it into chunks at word boundaries."""
    start, last = 0, len(padded_text) - 1
    while start < last:
        end = padded_text.index(b" ", min(start + STRETCH_BYTES, last))
        yield _scan_words(padded_text[start : end + 1]) + [start, 0]
        start = end


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes space-joined n-grams of 1 to ``max_words`` words into ``buckets``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.buckets < 1:
            raise ValueError(f"no features are defined by {self}")

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of_texts(self, texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the word count and n-gram bucket indices of each UTF-8 text."""
        padded_text = b" ".join([b"", *texts, b""]).translate(_ALNUM_TRANSLATION_TABLE)
        ends, payloads = np.concatenate(
            [np.zeros((0, 2), int), *_scan_words_chunked(padded_text)]
        ).T
        crcs = payloads.astype(np.uint32)
        lengths = payloads >> _CRC_BITS
        prefixed_crcs = crc32_combine(
            np.full_like(crcs, zlib.crc32(b" ")), crcs, lengths
        )
        hashes = [crcs]
        for offset in range(1, self.max_words):
            hashes.append(
                crc32_combine(
                    hashes[-1][:-1], prefixed_crcs[offset:], lengths[offset:] + 1
                )
            )
        hashes = [(h % self.buckets).astype(self.dtype) for h in hashes]

        boundaries = list(accumulate((len(text) + 1 for text in texts), initial=0))
        for start, stop in pairwise(
            np.searchsorted(ends, boundaries, side="right").tolist()
        ):
            features = [
                h[start : max(start, stop - offset)] for offset, h in enumerate(hashes)
            ]
            yield stop - start, np.concatenate(features)

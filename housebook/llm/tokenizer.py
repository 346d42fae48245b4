"""A pretrained byte-level BPE tokenizer whose vocabulary is loaded once and serialized to tasks."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

# GPT-2 style pre-tokenization pattern, applied before BPE merges. The last character of a
# whitespace run is left for the next match. Quantifiers are possessive and nested to keep the
# backtracking stack small on arbitrarily long runs.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|\s++$|(?:(?:\s(?=\s)){1,4096}+)++|\s"
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. ``tokens`` maps IDs to bytes; ID ``len(tokens)`` marks end of document."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tiktoken file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in lines
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
        return cls(tuple(token for _, token in ranked_tokens), pattern)

    def __reduce__(self):
        """Pickle only the vocabulary and pattern, excluding cached properties."""
        return type(self), (self.tokens, self.pattern)

    @property
    def end_id(self) -> int:
        return len(self.tokens)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token IDs, treating special token strings as ordinary text."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offset of each token, in code points.

        A token that contains only part of a multibyte character spans that whole character.
        """
        ids = self.encode(text)
        char_counts, starts_mid_char = self._characters
        ends = np.cumsum(char_counts[ids])
        return ends - char_counts[ids] - starts_mid_char[ids], ends

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        return tiktoken.Encoding(
            "byte_bpe", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token, the number of characters starting in it and whether it starts mid-character."""
        is_lead_byte = np.frombuffer(b"".join(self.tokens), np.uint8) >> 6 != 0b10
        offsets = np.cumsum([0, *map(len, self.tokens[:-1])])
        return (
            np.add.reduceat(is_lead_byte.astype(np.int64), offsets),
            ~is_lead_byte[offsets],
        )

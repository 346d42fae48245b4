"""Byte-level tokenisation of UTF-8 text. Only A-Z is lowercased, so it is locale-independent."""

from collections.abc import Iterator
from string import ascii_letters


def build_translation_table(extra_word_chars: str = "") -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and replaces separators with spaces.

    Word characters are ASCII letters, ``extra_word_chars`` and all non-ASCII characters.
    """
    word_bytes = (ascii_letters + extra_word_chars).encode()
    return bytes(
        byte if byte > 0x7F or byte in word_bytes else 0x20 for byte in range(256)
    ).lower()


def word_shingles(data: bytes, width: int) -> Iterator[bytes]:
    """Return space-joined shingles of ``width`` consecutive words, split on ASCII whitespace.

    Text with fewer than ``width`` words yields a single shingle; text with no words yields none.
    """
    words = data.lower().split()
    return map(
        b" ".join, zip(*(words[start:] for start in range(min(width, len(words)))))
    )

"""Token counts per document field or section, computed from a single encoding of the full text.

Encoding sections separately changes the tokens at their boundaries, so the counts would not add up
to what a model sees. Instead, the text is encoded once and the token character spans are joined to
the section spans. Both are sorted and belong to one document, so the interval join is a binary
search within the task and needs no shuffle.

A token that crosses a boundary is assigned to one side according to a rule:

- ``first``: the side containing its first character;
- ``last``: the side containing its last character;
- ``majority``: the side containing more of its characters, or the earlier side on a tie.

Under every rule, the counts of sections that partition a text sum to the text's total count.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.llm.batches import per_row
from housebook.llm.rows import text_or_empty, with_struct_fields
from housebook.llm.tokenizer import Tokenizer

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
LINE_SEPARATOR = re.compile(r"\n+")

# Whether to assign a crossing token before the boundary, given the fraction of it on that side.
BOUNDARY_RULES = {
    "first": lambda fraction: fraction > 0,
    "last": lambda fraction: fraction >= 1,
    "majority": lambda fraction: fraction >= 0.5,
}

_COUNTS_SCHEMA = """struct<n_tokens: long, sections: array<struct<
    name: string, start: long, end: long, n_tokens: long, token_share: double, n_crossing: int>>>"""


def _split_sections(text: str, separator: re.Pattern) -> list[dict]:
    boundaries = sorted(
        {0, len(text), *(match.end() for match in separator.finditer(text))}
    )
    return [
        {"name": str(i), "start": a, "end": b}
        for i, (a, b) in enumerate(pairwise(boundaries))
    ]


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the combined text and one section per column.

    Null fields are treated as empty. Separators are not part of any section.
    """
    start, sections = F.lit(0), []
    for field in fields:
        end = start + F.length(text_or_empty(field))
        sections.append(F.struct(F.lit(field), start, end))
        start = end + len(separator)
    return F.concat_ws(separator, *map(text_or_empty, fields)), F.array(*sections).cast(
        SECTIONS_SCHEMA
    )


def _locate_boundaries(starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray):
    """Return the number of full tokens, and the fraction of the next, before each boundary."""
    full_counts = np.searchsorted(ends, boundaries, side="right")
    sentinel = boundaries.max(initial=0)
    start = np.append(starts, sentinel)[full_counts]
    end = np.append(ends, sentinel + 1)[full_counts]
    return full_counts, np.maximum(boundaries - start, 0) / (end - start)


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | re.Pattern = LINE_SEPARATOR,
    rule: str = "majority",
) -> DataFrame:
    """Add ``n_tokens`` for the full text and ``sections`` with per-section token counts.

    The ``sections`` argument is either an array column of (name, start, end), in zero-based code
    points with an exclusive end, or a pattern that splits the text after each match into sections
    named "0", "1", and so on. Each output section has ``n_tokens`` (crossing tokens assigned by
    ``rule``), ``token_share`` (crossing tokens prorated by character count) and ``n_crossing``
    (the number of tokens that cross its boundaries).

    Sections may nest, overlap, repeat or leave gaps; each is counted independently. A null start or
    end defaults to that of the text, spans are clipped to the text, and a reversed span is empty.
    Null sections are skipped. Null text has zero tokens, and text is never truncated. Empty input
    produces empty output.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"the rule must be one of {', '.join(BOUNDARY_RULES)}")
    is_assigned_before = BOUNDARY_RULES[rule]

    def count_by_section(
        text: str, doc_sections: list[dict | None] | None
    ) -> tuple[int, list[tuple]]:
        starts, ends = tokenizer.character_spans(text)
        doc_sections = [section for section in doc_sections or () if section]
        spans = [
            (s["start"] or 0, len(text) if s["end"] is None else s["end"])
            for s in doc_sections
        ]
        boundaries = np.array(spans, np.int64).reshape(-1, 2).clip(0, len(text)).T
        boundaries[1] = boundaries.max(axis=0)
        full_counts, fraction = _locate_boundaries(starts, ends, boundaries)
        assigned = full_counts + is_assigned_before(fraction)
        prorated = full_counts + fraction
        is_split = fraction > 0
        n_crossing = is_split.sum(axis=0) - (
            is_split.all(axis=0) & (full_counts[0] == full_counts[1])
        )
        metrics = (
            *boundaries,
            assigned[1] - assigned[0],
            prorated[1] - prorated[0],
            n_crossing,
        )
        names = [section["name"] for section in doc_sections]
        return len(starts), list(zip(names, *(metric.tolist() for metric in metrics)))

    def split_and_count(text: str) -> tuple[int, list[tuple]]:
        return count_by_section(text, _split_sections(text, sections))

    if isinstance(sections, re.Pattern):
        return with_struct_fields(
            documents, per_row(split_and_count, _COUNTS_SCHEMA, text_or_empty())
        )
    return with_struct_fields(
        documents,
        per_row(
            count_by_section,
            _COUNTS_SCHEMA,
            text_or_empty(),
            sections.cast(SECTIONS_SCHEMA),
        ),
    )

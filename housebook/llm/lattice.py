"""Segmentation lattice for words over a fixed subword vocabulary.

Pieces are independent draws from one distribution, so a word's probability is the sum over its
segmentations of the product of their pieces' probabilities (Kudo, "Subword regularization", 2018).
The forward algorithm computes that sum in log space, vectorized over a batch of words. The few
longest words in a batch, such as texts without spaces, are finished one edge at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import exp, log1p
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

PIECE_FILE = "piece_bpe_32k.model"

# With this many words or fewer remaining, a vectorized step is slower than looping over the edges.
_SMALL_BATCH_WORDS = 128
_CHUNK_NODES = 65_536

# An array with rows (start node, end node, piece ID), and a flag that is set when the edges must be
# processed sequentially because one may start where an earlier one ends.
Edges = tuple[np.ndarray, bool]


def _propagate_log_probs(
    log_probs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    sequential: bool,
) -> None:
    """Add each source's probability times the edge's to its target, in place and in log space."""
    if not sequential:
        log_probs[targets] = np.logaddexp(
            log_probs[targets], log_probs[sources] + scores
        )
        return
    buffer = log_probs.data
    for source, target, score in zip(
        sources.tolist(), targets.tolist(), scores.tolist()
    ):
        old, new = buffer[target], buffer[source] + score
        buffer[target] = max(old, new) + log1p(exp(-abs(old - new)))


@dataclass(frozen=True)
class Lattice:
    """Byte pieces and their natural log-probabilities. A leading space marks the start of a word.

    Every single byte is a piece, so every word has a segmentation.
    """

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Lattice":
        """Build a lattice by normalising piece weights. Missing single bytes get the minimum."""
        min_weight = min(weights.values(), default=1.0)
        valid_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        all_weights = {bytes([byte]): min_weight for byte in range(256)} | valid_weights
        values = np.array(list(all_weights.values()))
        return cls(tuple(all_weights), np.log(values / values.sum()))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Lattice":
        """Load the pieces and scores from a SentencePiece model.

        A unigram model's scores are log-probabilities. A BPE model's are negated merge ranks, which
        are detected by their integer values and converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        is_bpe = (scores == scores.round()).all()
        weights = 1 / (1 + np.minimum(-scores, len(ids))) if is_bpe else np.exp(scores)
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls.from_weights(dict(zip(pieces, weights)))

    def __reduce__(self):
        """Pickle the vocabulary without the cached trie."""
        return type(self), (self.pieces, self.scores)

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        text, first_nodes, last_nodes = self._nodes(words)
        return self._forward(
            self._edges(text, first_nodes, last_nodes), first_nodes, len(text)
        )[last_nodes]

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count in ``words`` with the forward-backward algorithm."""
        text, first_nodes, last_nodes = self._nodes(words)
        edges = list(self._edges(text, first_nodes, last_nodes))
        forward = self._forward(edges, first_nodes, len(text))
        backward = np.full(len(text), -np.inf)
        counts = np.zeros(len(self.pieces))
        backward[last_nodes] = np.log(word_counts) - forward[last_nodes]
        for matches, sequential in reversed(edges):
            starts, ends, piece_ids = matches[:, ::-1]
            scores = self.scores[piece_ids]
            _propagate_log_probs(backward, ends, starts, scores, sequential)
            np.add.at(
                counts, piece_ids, np.exp(forward[starts] + scores + backward[ends])
            )
        return counts

    def reweighted(self, counts: np.ndarray, prior: "Lattice") -> "Lattice":
        """Refit scores to expected counts, smoothed by ``prior`` with a total of one per piece."""
        smoothed = counts + len(self.pieces) * np.exp(prior.scores)
        return replace(self, scores=np.log(smoothed / smoothed.sum()))

    @staticmethod
    def _nodes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the space-padded words as one byte array, and each word's first and last node."""
        padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        sizes = pc.binary_length(padded).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        text = np.frombuffer(padded.buffers()[2] or b"", np.uint8, sizes.sum())
        return text, ends - sizes, ends - 1

    def _matches(self, text: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (start, end, piece ID) for the pieces beginning at ``starts``, grouped by length."""
        transitions, state_to_piece = self._trie
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            # No piece contains an inner space, so a word's trailing space ends the trie traversal.
            states = transitions.get_indexer(states << 8 | text[starts + length]) + 1
            starts = starts[states > 0]
            states = states[states > 0]
            length = length + 1
            piece_ids = state_to_piece[states]
            match_starts = starts[piece_ids >= 0]
            yield np.stack(
                [match_starts, match_starts + length, piece_ids[piece_ids >= 0]]
            )

    def _edges(
        self, text: np.ndarray, starts: np.ndarray, last_nodes: np.ndarray
    ) -> Iterator[Edges]:
        """Yield the edges for all matching pieces, ordered by start position within the word."""
        while len(starts) > _SMALL_BATCH_WORDS:
            yield from ((matches, False) for matches in self._matches(text, starts))
            unfinished = starts + 1 < last_nodes
            starts, last_nodes = starts[unfinished] + 1, last_nodes[unfinished]
        remaining = np.concatenate(
            [np.zeros(0, np.int64), *map(np.arange, starts, last_nodes)]
        )
        for offset in range(0, len(remaining), _CHUNK_NODES):
            matches = np.hstack(
                list(self._matches(text, remaining[offset : offset + _CHUNK_NODES]))
            )
            yield matches[:, np.argsort(matches[0], kind="stable")], True

    def _forward(
        self, edges: Iterable[Edges], first_nodes: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        forward = np.full(num_nodes, -np.inf)
        forward[first_nodes] = 0
        for (starts, ends, piece_ids), sequential in edges:
            _propagate_log_probs(
                forward, starts, ends, self.scores[piece_ids], sequential
            )
        return forward

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie keyed by state * 256 + byte. Transition n leads to state n + 1; 0 is the root."""
        transitions, final_states = {}, []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        state_to_piece = np.full(len(transitions) + 1, -1, np.int32)
        state_to_piece[final_states] = np.arange(len(self.pieces))
        return pd.Index(list(transitions)), state_to_piece

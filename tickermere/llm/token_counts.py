"""Linear-time WordPiece token counting using a trie with failure links (Song et al., 2021).

Naive greedy matching takes the longest piece and restarts after it, rereading characters. Here each node stores how
many pieces to emit on a mismatch and where to resume. Each character is read once, and no pieces are materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tickermere.llm.arrays import sizes_to_offsets
from tickermere.llm.stretches import SLICE_BYTES, SegmentMapper
from tickermere.llm.tasks import share, text_bytes, with_arrow_columns

CONTINUATION_PREFIX = "##"
# Unicode punctuation and ASCII symbols, each of which counts as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")
_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


def load_word_pieces(sentencepiece_path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters can both start and continue a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        stripped = piece.lstrip("▁")
        if (
            not stripped
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if stripped != piece or len(stripped) == 1:
            pieces.add(stripped)
        if stripped == piece or len(stripped) == 1:
            pieces.add(CONTINUATION_PREFIX + stripped)
    return sorted(pieces)


class PieceCounter:
    """Counts tokens by greedy longest match against a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self.failure[node], num_pieces = self._read(
                        self.failure[parent], character
                    )
                    self.popped[node] = self.popped[parent] + num_pieces

    def _insert(self, piece: str) -> int:
        node = (
            _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _read(self, node: int | None, characters: str) -> tuple[int | None, int]:
        """Consume ``characters`` and return the node reached (None if unmatched) and the number of pieces emitted."""
        num_pieces = 0
        for character in characters:
            while node is not None and character not in self.children[node]:
                node, num_pieces = self.failure[node], num_pieces + self.popped[node]
            if node is None:
                break
            node = self.children[node][character]
        return node, num_pieces

    def pieces(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching fails."""
        node, num_pieces = self._read(_WORD_ROOT, word)
        while node not in (None, _WORD_ROOT, _CONTINUATION_ROOT):
            node, num_pieces = self.failure[node], num_pieces + self.popped[node]
        return None if node is None else num_pieces

    def totals(self, text: str) -> tuple[int, int, int]:
        """Count a text's words, tokens and unknown words."""
        counts = list(map(self.pieces, WORD_PATTERN.findall(text)))
        return len(counts), sum(count or 1 for count in counts), counts.count(None)


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle. All are 0 for a null or blank text.

    Words are split on whitespace and punctuation, are case-sensitive, and have no length limit. A word that cannot be
    tokenized with the vocabulary counts as one unknown token.
    """
    counter = share(
        documents.sparkSession,
        SegmentMapper(partial(map, PieceCounter(vocabulary).totals)),
    )

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        values, offsets = counter.value(texts)
        return [
            np.diff(sizes_to_offsets(column)[offsets // 3])
            for column in values.reshape(-1, 3).T
        ]

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_arrow_columns(
        documents, [text_bytes()], compute_counts, schema, SLICE_BYTES
    )

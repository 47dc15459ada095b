"""Tokenize texts by segment (or "stretch"): a word with its leading whitespace, or the punctuation after a word.

Words repeat throughout a corpus, so each worker keeps a bounded cache of per-segment results.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickermere.llm.arrays import GOLDEN, to_binary_array, flatten, mix
from tickermere.llm.words import byte_class

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SLICE_BYTES = 6 << 20
REMEMBERED_STRETCHES = 650_000
MAX_CACHED_SEGMENT_BYTES = 48
SEGMENTS_PER_CALL = 2048
SLOT_BITS = 21
SLOTS_PER_SEGMENT = 3

_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LETTERS = byte_class(rb"[A-Za-z]")
# Punctuation that does not appear in contractions or common special tokens.
_PUNCTUATION = byte_class(rb"[!#$%&()*,.:;?]")
# One whitespace character, then letters. Excludes U+0130, whose lowercase ends in a combining mark that splits words.
_PLAIN_WORD = r"^[ \n][^\PLİ]+$"
# Synthetic text that combines each kind of word with each kind of separator.
_PROBE_SEPARATORS = (" ", "  ", "\n", " \n\n ", "\xa0 ", *string.punctuation)
_PROBE_TEXT = "".join(
    word + sep for word in ("ab", "7", "!", "é", "'s") for sep in _PROBE_SEPARATORS
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation, padding and post-processing disabled.

    Raise ``ValueError`` if its tokens depend on adjacent segments.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    probe = _PROBE_TEXT + "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    segmented_ids, _ = make_library_encoder(tokenizer)(pa.array([probe]))
    if segmented_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"The tokens of {path} reach across the ends of words")
    return tokenizer


def make_library_encoder(tokenizer: Tokenizer) -> SegmentMapper:
    """Create a segment encoder that uses the tokenizers library and adds no special tokens."""
    return _LibraryEncoder(tokenizer)


def segment_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split texts into segments.

    Texts are split before a whitespace run that starts with a space or line feed, and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter, is_punct = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_LETTERS, _PUNCTUATION)
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def stretch_hashes(segments: pa.Array) -> np.ndarray:
    """Hash each segment eight bytes at a time, up to the maximum cached length. The high bits are the best mixed."""
    data, offsets = flatten(segments)
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    sizes = np.diff(offsets)
    hashes = chunks[offsets[:-1]] & _PREFIX_MASKS.take(sizes, mode="clip")
    active = np.flatnonzero(sizes > 8)
    for pos in range(8, MAX_CACHED_SEGMENT_BYTES, 8):
        remaining = sizes[active] - pos
        hashes[active] = mix(hashes[active]) ^ (
            chunks[offsets[active] + pos] & _PREFIX_MASKS.take(remaining, mode="clip")
        )
        active = active[remaining > 8]
    hashes *= GOLDEN
    return hashes


class _SegmentCache:
    """An array-backed hash table of segments and their results, with batched lookups and a few dozen bytes per entry.

    Lookups compare the stored segment to rule out hash collisions. Entry 0 is empty and represents a cache miss.
    """

    def __init__(self) -> None:
        self.stretches = self.results = pa.array([b""], pa.large_binary())
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)

    def __len__(self) -> int:
        return len(self.stretches) - 1

    def __reduce__(self) -> tuple:
        return type(self), ()

    def find(self, segments: pa.Array) -> np.ndarray:
        """Return the entry index of each segment, or 0 for a cache miss."""
        return self._find(segments, stretch_hashes(segments), SLOTS_PER_SEGMENT)

    def _find(
        self, segments: pa.Array, hashes: np.ndarray, max_probes: int
    ) -> np.ndarray:
        entries = self.slots.take((hashes >> (64 - SLOT_BITS)).view(np.int64))
        is_mismatch = pc.not_equal(self.stretches.take(entries), segments).to_numpy(
            zero_copy_only=False
        )
        collisions = np.flatnonzero(is_mismatch & (entries > 0))
        entries[collisions] = (
            self._find(
                segments.take(collisions), mix(hashes[collisions]), max_probes - 1
            )
            if max_probes > 1
            else 0
        )
        return entries

    def add(self, segments: pa.Array, results: pa.Array) -> None:
        """Append segments and their results. A segment whose slots are all occupied will miss on later lookups."""
        entries = len(self.stretches) + np.arange(len(segments))
        hashes = stretch_hashes(segments)
        self.stretches = pa.concat_arrays([self.stretches, segments])
        self.results = pa.concat_arrays([self.results, results])
        for _ in range(SLOTS_PER_SEGMENT):
            slots = hashes >> (64 - SLOT_BITS)
            is_free = self.slots[slots] == 0
            self.slots[slots[is_free]] = entries[is_free]
            is_pending = self.slots[slots] != entries
            entries = entries[is_pending]
            hashes = mix(hashes[is_pending])

    def keep_first(self, count: int) -> None:
        """Evict all but the first ``count`` entries."""
        if count < len(self):
            self.slots[self.slots > count] = 0
            self.stretches, self.results = (
                self.stretches[: count + 1],
                self.results[: count + 1],
            )


class SegmentMapper:
    """Maps segments to integers with ``function``, caching the results and concatenating them per text in a batch."""

    def __init__(
        self, function: Callable[[list[str]], Iterable[Iterable[int]]]
    ) -> None:
        self.function = function
        self.remembered = _SegmentCache()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        boundaries = segment_offsets(data, offsets)
        values, value_offsets = flatten(
            self._results(to_binary_array(data, boundaries)), np.int32
        )
        return values, value_offsets[np.searchsorted(boundaries, offsets)]

    def _results(self, segments: pa.Array) -> pa.Array:
        entries = self.remembered.find(segments)
        misses = np.flatnonzero(entries == 0)
        uncached = segments.take(misses).dictionary_encode()
        # Add oversized segments last so they can be evicted after this batch.
        is_oversized = (
            pc.binary_length(uncached.dictionary).to_numpy() > MAX_CACHED_SEGMENT_BYTES
        )
        order = np.argsort(is_oversized, kind="stable")
        entries[misses] = (
            len(self.remembered)
            + 1
            + np.argsort(order, kind="stable")[uncached.indices.to_numpy()]
        )
        new_segments = uncached.dictionary.take(order)
        self.remembered.add(new_segments, self._computed(new_segments))
        results = self.remembered.results.take(entries)
        num_cacheable = len(self.remembered) - np.count_nonzero(is_oversized)
        # Frequent words tend to be cached early, so evict the newest entries.
        self.remembered.keep_first(
            num_cacheable
            if num_cacheable <= REMEMBERED_STRETCHES
            else REMEMBERED_STRETCHES * 3 // 4
        )
        return results

    def _computed(self, segments: pa.Array) -> pa.Array:
        return _compute_in_batches(self._each, segments)

    def _each(self, segments: pa.Array) -> pa.Array:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        values, offsets = [], [0]
        for segment_values in self.function(texts):
            values.extend(segment_values)
            offsets.append(len(values))
        return to_binary_array(np.array(values, np.int32), np.array(offsets))


def _compute_in_batches(
    compute: Callable[[pa.Array], pa.Array], segments: pa.Array
) -> pa.Array:
    batches = (
        segments.slice(start, SEGMENTS_PER_CALL)
        for start in range(0, len(segments), SEGMENTS_PER_CALL)
    )
    return pa.chunked_array(map(compute, batches), pa.large_binary()).combine_chunks()


def _ids_without_offsets(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    # Each task gets one core, and the library's idle threads would busy-wait on the other cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )


class _LibraryEncoder(SegmentMapper):
    """Encodes plain words as one text and splits the ids by word, to amortize the library's per-text overhead."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(partial(_ids_without_offsets, tokenizer))
        self.tokenizer = tokenizer
        self.word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab() if self.word_end else {}
        ids = list(vocabulary.values())
        self.sizes = np.zeros(max(ids, default=0) + 1, np.int32)
        self.sizes[ids] = [
            len(token.removesuffix(self.word_end)) for token in vocabulary
        ]
        self.closes = np.zeros(len(self.sizes), bool)
        self.closes[ids] = [token.endswith(self.word_end) for token in vocabulary]

    def _computed(self, segments: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            segments.view(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        parts = [
            _compute_in_batches(self._joined, segments.filter(is_plain)),
            _compute_in_batches(self._each, segments.filter(~is_plain)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_plain, kind="stable"), kind="stable")
        )

    def _joined(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        text = data.tobytes().decode()
        # Token offsets are expensive, so skip them when the end-of-word suffixes align with the word boundaries.
        if self.word_end:
            ids = np.fromiter(next(self.function([text])), np.int32)
            end_token_indices = np.flatnonzero(self.closes[ids])
            if np.array_equal(
                np.cumsum(self.sizes[ids])[end_token_indices],
                np.cumsum(np.diff(offsets) - 1),
            ):
                return to_binary_array(ids, np.append(0, end_token_indices + 1))
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word_ends = np.cumsum(pc.utf8_length(words.view(pa.large_string())).to_numpy())
        bounds = np.searchsorted(
            [end for _, end in encoding.offsets], word_ends, "right"
        )
        return to_binary_array(np.array(encoding.ids, np.int32), np.append(0, bounds))

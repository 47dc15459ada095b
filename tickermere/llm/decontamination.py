"""Detects and removes benchmark text in a corpus using a broadcast hash index of the benchmark's word n-grams.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Every hash match is verified
word by word, so results are exact. The corpus is scanned in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import (
    range_coverage_mask,
    flatten,
    to_list_array,
    sizes_to_offsets,
    row_indices_at,
    expand_ranges,
    sorted_distinct,
    find_true_runs,
)
from tickermere.llm.spans import (
    SPANS_TYPE,
    nest_other_columns,
    unnest_other_columns,
    unnest_without_spans,
    ranges_to_spans,
    spans_to_ranges,
)
from tickermere.llm.tasks import (
    join_document_attributes,
    share,
    text_bytes,
    with_arrow_columns,
)
from tickermere.llm.words import Words, byte_class, window_hashes

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# The hash prefilter has at least 2 ** SPARE_BITS buckets per n-gram, capped at 2 ** MAX_SIEVE_BITS in total.
SPARE_BITS, MAX_SIEVE_BITS = 6, 23
_VERSION = "_text_version"
_NEW_ITEMS = "_new_item_ids"


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if matching n-grams of ``width`` words cover at least ``percent`` of its words.

    ``block_bytes`` is the approximate limit on benchmark text per broadcast. A larger benchmark requires one corpus
    scan per block and produces the same result.
    """

    width: int = 13
    percent: int = 5
    block_bytes: int = 12 << 20


@dataclass(frozen=True)
class _NgramTable:
    """Distinct n-grams of a single width, sorted by hash, with the benchmark items that contain them.

    N-grams overlap, so each is stored as a start offset into ``codes``, the encoded words of the whole block.
    """

    width: int
    sieve: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(
        cls, words: Words, hashes: np.ndarray, rows: np.ndarray, width: int
    ) -> _NgramTable:
        starts = expand_ranges(words.offsets[rows], words.offsets[rows + 1] - width + 1)
        codes = np.lib.stride_tricks.sliding_window_view(words.codes, width)[starts]
        _, unique_idx, inverse = np.unique(
            codes.view(f"V{4 * width}").ravel(), return_index=True, return_inverse=True
        )
        hashes = window_hashes(hashes, width)[starts[unique_idx]]
        order = np.argsort(hashes)
        postings = sorted_distinct(
            np.argsort(order)[inverse] << 32 | row_indices_at(words.offsets, starts)
        )
        prefilter = np.zeros(
            1 << min(len(order).bit_length() + SPARE_BITS, MAX_SIEVE_BITS), bool
        )
        prefilter[_hash_buckets(hashes, prefilter)] = True
        item_offsets = np.searchsorted(postings >> 32, np.arange(len(order) + 1))
        index_arrays = (
            values.astype(np.int32)
            for values in (starts[unique_idx[order]], postings, item_offsets)
        )
        return cls(width, prefilter, hashes[order], words.codes, *index_arrays)

    def occurrences(
        self, words: Words, hashes: np.ndarray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram index of each match. Matches never cross text boundaries."""
        hashes = window_hashes(hashes, self.width)
        starts = np.flatnonzero(self.sieve[_hash_buckets(hashes, self.sieve)])
        starts = starts[
            starts + self.width
            <= words.offsets[row_indices_at(words.offsets, starts) + 1]
        ]
        lower, upper = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_ids = np.repeat(starts, upper - lower), expand_ranges(
            lower, upper
        )
        for position in range(self.width):
            actual = words.spellings.take(words.codes[starts + position])
            expected = vocabulary.take(self.codes[self.starts[ngram_ids] + position])
            is_match = pc.equal(actual, expected).to_numpy(zero_copy_only=False)
            starts, ngram_ids = starts[is_match], ngram_ids[is_match]
        return starts, ngram_ids


def _hash_buckets(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(prefilter) - 1)


class BenchmarkNgramIndex:
    """N-gram index for a block of benchmark items. A non-empty item shorter than ``width`` words is a single n-gram."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = Words.of(items["text"], WORD_BYTES)
        hashes = words.hashes()
        widths = np.diff(words.offsets).clip(max=width)
        self.item_ids = items["item_id"].combine_chunks()
        self.spellings = words.spellings
        self.by_width = {
            width: _NgramTable.of(words, hashes, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0]).tolist()
        }

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> tuple:
        """Return each text's word count, matched word count, spans and item IDs, merging spans from earlier blocks."""
        words, (_, offsets) = Words.of(texts, WORD_BYTES), flatten(texts)
        hashes = words.hashes()
        match_mask = range_coverage_mask(
            *np.searchsorted(words.starts, spans_to_ranges(previous_spans, offsets)),
            len(hashes),
        )
        doc_items = [np.zeros(0, np.int64)]
        for width, table in self.by_width.items():
            starts, ngram_ids = table.occurrences(words, hashes, self.spellings)
            match_mask |= range_coverage_mask(starts, starts + width, len(hashes))
            matches = sorted_distinct(
                row_indices_at(words.offsets, starts) << 32 | ngram_ids
            )
            lower = table.item_offsets[matches & 0xFFFFFFFF]
            upper = table.item_offsets[(matches & 0xFFFFFFFF) + 1]
            doc_items.append(
                np.repeat(matches >> 32, upper - lower) << 32
                | table.items[expand_ranges(lower, upper)]
            )
        doc_items = sorted_distinct(np.concatenate(doc_items))
        item_offsets = np.searchsorted(doc_items >> 32, np.arange(len(texts) + 1))
        item_ids = to_list_array(
            self.item_ids.take(doc_items & 0xFFFFFFFF), item_offsets
        )
        lower, upper = find_true_runs(match_mask, words.offsets)
        spans = ranges_to_spans(words.starts[lower], words.ends[upper - 1], offsets)
        return (
            np.diff(words.offsets),
            np.diff(sizes_to_offsets(match_mask)[words.offsets]),
            spans,
            item_ids,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the deduplicated benchmark to the driver, one hash partition of about ``block_bytes`` at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(length(text) + coalesce(octet_length(item_id), 0) + 8), 0)"
    ).first()[0]
    n_blocks = total_bytes // block_bytes + 1
    for block_id in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _scan_for_ngrams(df: DataFrame, index: Broadcast) -> DataFrame:
    schema = (
        f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, {_NEW_ITEMS} array<string>"
    )
    scanned = with_arrow_columns(
        df,
        [text_bytes(), F.col("spans")],
        lambda *batch: index.value.scan(*batch),
        schema,
    )
    item_ids_expr = f"sort_array(array_compact(array_union(coalesce(item_ids, array()), {_NEW_ITEMS})))"
    return scanned.withColumn("item_ids", F.expr(item_ids_expr)).drop(_NEW_ITEMS)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` columns to ``documents``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by a benchmark n-gram,
    and ``spans`` holds the byte range of each run of those words. ``item_ids`` lists the distinct matching items as
    sorted strings. Items with a null ID still match but are not listed. Null text in either input has no words, and
    an empty benchmark matches nothing.
    """
    documents = documents.drop("spans", "item_ids").withColumn(
        _VERSION, F.xxhash64(text_bytes())
    )
    df = documents.withColumns(
        {
            "spans": F.lit(None).cast(SPANS_TYPE),
            "item_ids": F.lit(None).cast("array<string>"),
        }
    )
    index = None
    for items in _iter_benchmark_blocks(benchmark, config.block_bytes):
        if index is not None:
            matches = (
                df.where("n_hit > 0")
                .select("doc_id", _VERSION, "spans", "item_ids")
                .distinct()
            )
            row_size_expr = "96 + 32L * size(spans) + 16L * size(item_ids) + octet_length(array_join(item_ids, ''))"
            df = join_document_attributes(
                documents, matches, ["doc_id", _VERSION], "left", row_size_expr
            )
            index.unpersist()
        index = share(documents.sparkSession, BenchmarkNgramIndex(items, config.width))
        df = _scan_for_ngrams(df, index)
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {config.percent} * n_words")
    return df.withColumn("contaminated", is_contaminated).drop(_VERSION)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated documents, leaving the rest unchanged."""
    return unnest_other_columns(
        find_contamination(nest_other_columns(documents), benchmark, config).where(
            "NOT contaminated"
        ),
        documents.columns,
    )


def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove all spans that match the benchmark, dropping documents whose text is removed entirely."""
    return unnest_without_spans(
        find_contamination(nest_other_columns(documents), benchmark, config),
        documents.columns,
    )

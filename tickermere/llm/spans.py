"""Utilities for representing byte spans and removing them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted
from tickermere.llm.arrays import (
    to_binary_array,
    range_coverage_mask,
    flatten,
    to_list_array,
    sizes_to_offsets,
    row_indices_at,
    find_true_runs,
)
from tickermere.llm.tasks import text_bytes, with_arrow_columns

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def ranges_to_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted, batch-relative byte ranges into a list of spans per text."""
    text_starts = offsets[row_indices_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def spans_to_ranges(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans into batch-relative byte ranges. A null list is treated as empty."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = spans.flatten().flatten()
    return starts.to_numpy() + text_starts, ends.to_numpy() + text_starts


def remove_spans(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add ``kept``, the bytes of each text outside its ``spans``, and merge overlapping or adjacent spans.

    With ``whole_characters``, spans are expanded to character boundaries so that ``kept`` is valid UTF-8.
    """

    def remove_batch_spans(
        texts: pa.Array, spans: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        data, offsets = flatten(texts)
        starts, ends = spans_to_ranges(spans, offsets)
        if whole_characters:
            boundaries = np.union1d(
                offsets, _character_starts_near(data, np.append(starts, ends))
            )
            starts = boundaries[row_indices_at(boundaries, starts)]
            ends = boundaries[np.searchsorted(boundaries, ends)]
        is_removed = range_coverage_mask(starts, ends, len(data))
        starts, ends = find_true_runs(is_removed, offsets)
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        return ranges_to_spans(starts, ends, offsets), to_binary_array(
            data[~is_removed], offsets - removed_before
        )

    return with_arrow_columns(
        documents,
        [text_bytes(), F.col("spans")],
        remove_batch_spans,
        f"spans {SPANS_TYPE}, kept binary",
    )


def _character_starts_near(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    candidates = (positions[:, None] + np.arange(-3, 4)).clip(0, len(data) - 1).ravel()
    return candidates[data[candidates] & 0xC0 != 0x80]


def nest_other_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns except ``doc_id`` and ``text`` in an ``others`` struct so new columns cannot overwrite them."""
    other_columns = [
        quoted(name) for name in documents.columns if name not in ("doc_id", "text")
    ]
    return documents.select("doc_id", "text", F.struct(*other_columns).alias("others"))


def unnest_other_columns(nested_docs: DataFrame, columns: list[str]) -> DataFrame:
    """Reverse ``nest_other_columns`` and drop any columns added since."""
    return nested_docs.select("doc_id", "text", "others.*").select(
        *map(quoted, columns)
    )


def unnest_without_spans(nested_docs: DataFrame, columns: list[str]) -> DataFrame:
    """Remove ``spans`` from the texts, update ``n_chars`` if present, and reverse ``nest_other_columns``.

    Documents emptied by the removal are dropped. Those without spans are unchanged, even if the text is null or empty.
    """
    has_spans = F.size("spans") > 0
    remaining = remove_spans(nested_docs, whole_characters=True).where(
        ~has_spans | (F.length("kept") > 0)
    )
    updated = remaining.withColumn(
        "text", F.when(has_spans, F.col("kept").cast("string")).otherwise(F.col("text"))
    )
    if "n_chars" in columns:
        length = F.when(has_spans, F.length("text")).otherwise(
            F.col("others.n_chars").try_cast("long")
        )
        updated = updated.withColumn(
            "others", F.col("others").withField("n_chars", length)
        )
    return unnest_other_columns(updated, columns)

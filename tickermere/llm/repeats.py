"""Exact substring deduplication (Lee et al., 2022) using run-length indexes.

Identical documents are detected by digest. The remaining documents are split into excerpts and partitioned so that
equal windows land in the same shard. Each shard builds a run-length index, streams its matching statistics, and marks
long matches that first occur in an earlier document. Passages too frequent for one shard are grouped by window instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import (
    range_coverage_mask,
    flatten,
    row_indices_at,
    find_true_runs,
)
from tickermere.llm.excerpts import HOT_ANCHOR_ROUTE, shared_excerpts
from tickermere.llm.run_index import RunLengthIndex, concatenate_texts
from tickermere.llm.spans import remove_spans, nest_other_columns, unnest_without_spans
from tickermere.llm.tasks import join_document_attributes, num_hash_groups, text_bytes
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize, stored

SHARD_BYTES = 1 << 18
MAX_COPIES = 1 << 14
_ROW_KEY = ["doc_id", "version"]
_VERSION_COL = "_text_version"
_MATCHES_SCHEMA = "doc_id long, version long, start long, end long"


def find_repeats(
    documents: DataFrame, length: int = 50, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add ``spans``, the maximal ranges of duplicate bytes in each text, and ``kept``, the remaining bytes.

    A byte is a duplicate if it is part of a ``length``-byte substring that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross document boundaries. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. ``max_copies`` limits how many
    copies of a passage an index holds and does not affect the result.
    """
    return remove_spans(_with_matches(documents, length, max_copies))


def remove_repeats(
    documents: DataFrame, length: int = 50, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, expanded to whole characters, and drop documents emptied by this."""
    return unnest_without_spans(
        _with_matches(nest_other_columns(documents), length, max_copies),
        documents.columns,
    )


def _with_matches(documents: DataFrame, length: int, max_copies: int) -> DataFrame:
    """Add ``spans``, the possibly overlapping ranges of duplicate bytes, or null if there are none."""
    if length < 1:
        raise ValueError("A repeated string must have at least one byte")
    version = F.xxhash64(text_bytes())
    texts = documents.select(
        F.col("doc_id").cast("long"),
        version.alias("version"),
        text_bytes().alias("text"),
    )
    texts = texts.where(f"doc_id IS NOT NULL AND length(text) >= {length}")
    row_digests = texts.selectExpr(
        *_ROW_KEY, "unhex(sha2(text, 256)) AS digest", "length(text) AS end"
    )
    digests = materialize(row_digests.groupBy(*row_digests.columns).count())
    copies = materialize(
        _keep_later_occurrences(digests, "digest").selectExpr(
            *_ROW_KEY, "0L AS start", "end"
        )
    )
    unique_texts = _deduplicate_texts(
        texts, copies.select(*_ROW_KEY), digests.where("count > 1").select(*_ROW_KEY)
    )

    total_bytes = digests.agg(F.sum("end")).first()[0] or 0
    excerpts = stored(shared_excerpts(unique_texts, total_bytes, length, max_copies))
    is_hot = F.col("route") == HOT_ANCHOR_ROUTE
    matches = _match_in_shards(excerpts.where(~is_hot), length)
    matches = matches.unionByName(
        _match_by_window(excerpts.where(is_hot), length)
    ).unionByName(copies)
    spans = matches.groupBy("doc_id", F.col("version").alias(_VERSION_COL))
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    versioned_docs = documents.drop("spans").withColumn(_VERSION_COL, version)
    return null_safe_join(
        versioned_docs, materialize(spans), ["doc_id", _VERSION_COL], "left"
    ).drop(_VERSION_COL)


def _deduplicate_texts(
    texts: DataFrame, copies: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Exclude ``copies`` and keep one row per id and text.

    Rows matching ``duplicate_keys`` are deduplicated to avoid skew, as identical rows would all go to one task.
    """
    unique_rows = join_document_attributes(
        texts, copies.union(duplicate_keys), _ROW_KEY, "left_anti"
    )
    if duplicate_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        join_document_attributes(
            texts, duplicate_keys.subtract(copies), _ROW_KEY, "left_semi"
        ).dropDuplicates(_ROW_KEY)
    )


def _keep_later_occurrences(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key also occurs with a smaller ``doc_id``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return null_safe_join(rows, id_ranges.where("first_id < last_id"), [key]).where(
        "doc_id > first_id"
    )


def _match_in_shards(excerpts: DataFrame, length: int) -> DataFrame:
    num_shards = num_hash_groups(
        excerpts.sparkSession,
        excerpts.agg(F.sum(F.length("text"))).first()[0],
        SHARD_BYTES,
    )
    shards = excerpts.withColumn(
        "route", F.pmod(F.xxhash64("route"), F.lit(num_shards))
    ).groupBy("route")
    return shards.applyInArrow(
        lambda shard: find_long_matches(shard, length), _MATCHES_SCHEMA
    )


def find_long_matches(shard: pa.Table, length: int) -> pa.Table:
    """Index a shard's excerpts in id order and return the spans of windows that also occur in an earlier document."""
    shard = shard.sort_by("doc_id")
    data, offsets = flatten(shard["text"])
    text = concatenate_texts(data, offsets)
    bounds = offsets + np.arange(len(offsets))
    first_positions = RunLengthIndex.of(text).first_occurrences(text, length)[:-1]
    doc_ids = shard["doc_id"].to_numpy()
    document_starts = np.repeat(
        bounds[np.searchsorted(doc_ids, doc_ids)], np.diff(bounds)
    )
    is_full_window = range_coverage_mask(
        bounds[:-1], bounds[1:] - length, len(first_positions)
    )
    starts, ends = find_true_runs(
        is_full_window & (first_positions < document_starts), bounds
    )
    rows = row_indices_at(bounds, starts)
    shift = shard["start"].to_numpy()[rows] - bounds[rows]
    columns = [
        doc_ids[rows],
        shard["version"].take(rows),
        starts + shift,
        ends + shift + length - 1,
    ]
    return pa.table(columns, ["doc_id", "version", "start", "end"])


def _match_by_window(excerpts: DataFrame, length: int) -> DataFrame:
    """Match high-frequency passages by grouping their windows, which allows partial aggregation before the shuffle."""
    positions = excerpts.selectExpr(
        "*", f"explode(sequence(0, length(text) - {length})) AS place"
    )
    window_expr = f"substr(text, place + 1, {length}) AS bytes"
    windows = positions.selectExpr(
        "doc_id", "version", "start + place AS at", window_expr
    )
    # Windows that start less than one window length apart overlap, so they can be merged into a single span.
    blocks = _keep_later_occurrences(windows, "bytes").groupBy(
        "doc_id", "version", F.expr(f"at div {length} AS block")
    )
    return blocks.agg(
        F.min("at").alias("start"), (F.max("at") + length).alias("end")
    ).drop("block")

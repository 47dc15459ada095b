"""Partitions a corpus into excerpts so that identical byte windows share a route (a partition of bounded size).

A window's anchor is the minimum hash of its substrings of about half its length (winnowing; Schleimer et al., 2003).
Identical windows have the same anchor, so a window whose anchor occurs in only one document has no duplicate in
another. The remaining anchors are routed by the position of their first occurrence. This keeps all copies of a passage
contiguous and co-located, making each route repetitive enough for a run-length index. Passages with more copies are
split into shorter segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import (
    GOLDEN,
    range_coverage_mask,
    flatten,
    mix,
    sizes_to_offsets,
    row_indices_at,
    row_indices,
    run_starts,
)
from tickermere.llm.tasks import num_hash_groups, pack_shuffle_records

HOT_ANCHOR_ROUTE = -1
PACK_BYTES = 6 << 20
ANCHORS_PER_BUCKET = 1_000_000
WINDOWS_PER_CHUNK = 1 << 15
# Segment size in bytes per route, for passages with up to 1/256, 1/16 and all of a route's maximum copy count.
_PIECE_BYTES = np.array([16384, 1024, 64])
_REPORT_SCHEMA = "address long, keys binary, blocks binary, places binary, copies binary, sender long"
_REPLY_SCHEMA = "address long, keys binary, routes binary"
_EXCERPT_SCHEMA = "route long, doc_id long, version long, start long, text binary"


def window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor (minimum k-gram hash) of every window of ``window_size`` bytes."""
    kgram_size = max(window_size // 2 - 1, 1)
    n_kgrams = len(data) - kgram_size + 1
    words64 = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)).copy()
    hashes = np.ones(n_kgrams, np.uint64)
    for start in range(0, kgram_size, 8):
        hashes += words64[start : start + n_kgrams] << 8 * max(
            start + 8 - kgram_size, 0
        )
        hashes ^= hashes >> 32
        hashes *= GOLDEN
    covered_bytes = kgram_size
    while covered_bytes < window_size:
        step = min(covered_bytes - kgram_size + 1, window_size - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


@dataclass(frozen=True)
class _Router:
    """Emits anchors per pack (hash bucket of documents), assigns routes per anchor bucket, then extracts excerpts."""

    length: int
    tallies: int
    max_copies: int

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, start and end of each run of same-anchor windows. A key's upper 32 bits are its bucket."""
        valid_starts = range_coverage_mask(
            offsets[:-1],
            np.maximum(offsets[1:] - self.length + 1, offsets[:-1]),
            len(data),
        )
        chunk_runs = [
            (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        for start in range(0, len(data) - self.length + 1, WINDOWS_PER_CHUNK):
            anchors = window_anchors(
                data[start : start + WINDOWS_PER_CHUNK + self.length - 1], self.length
            )
            is_valid = valid_starts[start : start + len(anchors)]
            doc_indices = row_indices(offsets.clip(start, start + len(anchors)))
            bounds = np.append(run_starts(anchors, is_valid, doc_indices), len(anchors))
            runs = np.flatnonzero(is_valid[bounds[:-1]])
            chunk_runs.append(
                (
                    mix(anchors[bounds[runs]]),
                    start + bounds[runs],
                    start + bounds[runs + 1],
                )
            )
        hashes, starts, ends = map(np.concatenate, zip(*chunk_runs))
        return (
            (hashes >> 32) % np.uint64(self.tallies) << 32 | hashes & 0xFFFFFFFF,
            starts,
            ends,
        )

    def report(self, docs: pa.Table) -> pa.Table:
        """Emit each distinct anchor's first position and count in a pack. Single-document counts are negated."""
        # Sort so that a retried task emits the same positions.
        docs = docs.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        data, offsets = flatten(docs["text"])
        keys, starts, ends = self._runs(data, offsets)
        order = np.argsort(keys)
        key_starts = run_starts(keys[order])
        doc_indices = row_indices_at(offsets, starts)[order]
        in_multiple_docs = np.minimum.reduceat(
            doc_indices, key_starts
        ) < np.maximum.reduceat(doc_indices, key_starts)
        counts = np.add.reduceat(
            ((ends - starts) // self.length + 1)[order], key_starts
        ).clip(max=self.max_copies + 1)
        keys = keys[order[key_starts]]
        positions = np.minimum.reduceat(starts[order], key_starts) // _PIECE_BYTES[-1]
        # Sorting by position makes the high bits form runs, which compress well in the shuffle.
        order = np.argsort(positions)
        records = pack_shuffle_records(
            keys[order] >> 32,
            keys=keys[order].astype(np.uint32),
            blocks=(positions[order] >> 8).astype(np.uint32),
            places=positions[order].astype(np.uint8),
            copies=np.where(in_multiple_docs, counts, -counts)[order].astype(np.int32),
        )
        return pa.table(
            {**records, "sender": pa.repeat(docs["pack"][0], len(records["address"]))}
        )

    def reply(self, anchor_stats: pa.Table) -> pa.Table:
        """Assign routes to anchors that occur in multiple documents, keyed by the packs that contain them."""
        keys, offsets = flatten(anchor_stats["keys"], np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        pack_ids = anchor_stats["sender"].to_numpy()[row_indices(offsets)[order]]
        positions = (
            flatten(anchor_stats["blocks"], np.uint32)[0] << 8
            | flatten(anchor_stats["places"])[0]
        )[order]
        counts = flatten(anchor_stats["copies"], np.int32)[0][order]
        equals_next = keys[1:] == keys[:-1]
        shared = (
            (counts > 0) | np.append(equals_next, False) | np.append(False, equals_next)
        )
        keys = keys[shared]
        pack_ids = pack_ids[shared]
        positions = positions[shared]
        counts = np.abs(counts[shared])

        key_starts = run_starts(keys)
        totals = np.add.reduceat(counts, key_starts, dtype=np.int64)
        tier = np.searchsorted([self.max_copies // 256, self.max_copies // 16], totals)
        segment_ids = (
            np.minimum.reduceat(pack_ids << 32 | positions, key_starts)
            // (_PIECE_BYTES // _PIECE_BYTES[-1])[tier]
        )
        routes = np.where(
            totals > self.max_copies,
            HOT_ANCHOR_ROUTE,
            segment_ids * len(_PIECE_BYTES) + tier,
        )
        keys = np.uint64(anchor_stats["address"][0].as_py() << 32) | keys
        return pa.table(
            pack_shuffle_records(
                pack_ids,
                keys=keys,
                routes=np.repeat(routes, np.diff(key_starts, append=len(keys))),
            )
        )

    def cut(self, docs: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract an excerpt for each maximal run of a document's windows that share a route."""
        data, offsets = flatten(docs["text"])
        keys, starts, ends = self._runs(data, offsets)
        route_idx = (
            pc.index_in(keys, pa.array(flatten(assignments["keys"], np.uint64)[0]))
            .fill_null(-1)
            .to_numpy()
        )
        shared = route_idx >= 0
        routes, starts, ends = (
            flatten(assignments["routes"], np.int64)[0][route_idx[shared]],
            starts[shared],
            ends[shared],
        )
        rows = row_indices_at(offsets, starts)
        cumulative_gaps = starts - sizes_to_offsets(ends - starts)[:-1]
        group_starts = run_starts(routes, rows, cumulative_gaps)
        rows, starts, ends = (
            rows[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts) + self.length - 1,
        )
        buffer = data.tobytes()
        texts = pa.array(
            [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        columns = [
            routes[group_starts],
            docs["doc_id"].take(rows),
            docs["version"].take(rows),
            starts - offsets[rows],
            texts,
        ]
        return pa.table(columns, ["route", "doc_id", "version", "start", "text"])


def shared_excerpts(
    documents: DataFrame, total_bytes: int, window_size: int, max_copies: int
) -> DataFrame:
    """Return excerpts (``route``, ``doc_id``, ``version``, ``start``, ``text``) covering every duplicated window.

    ``documents`` must have ``doc_id``, ``version`` and a binary ``text``. Windows whose anchor occurs more than
    ``max_copies`` times are assigned to ``HOT_ANCHOR_ROUTE``. Anchor hash collisions only produce extra excerpts.
    """
    spark = documents.sparkSession
    router = _Router(
        window_size,
        num_hash_groups(spark, total_bytes * 4 // window_size, ANCHORS_PER_BUCKET),
        max_copies,
    )
    pack_id = F.pmod(
        F.xxhash64("doc_id", "version"),
        F.lit(num_hash_groups(spark, total_bytes, PACK_BYTES)),
    )
    bucketed = documents.select(pack_id.alias("pack"), "doc_id", "version", "text")
    anchor_stats = bucketed.groupBy("pack").applyInArrow(
        lambda table: router.report(table), _REPORT_SCHEMA
    )
    assignments = anchor_stats.groupBy("address").applyInArrow(
        lambda table: router.reply(table), _REPLY_SCHEMA
    )
    cogrouped = bucketed.groupBy("pack").cogroup(assignments.groupBy("address"))
    return cogrouped.applyInArrow(
        lambda table, routes: router.cut(table, routes), _EXCERPT_SCHEMA
    )

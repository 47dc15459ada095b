"""Build sets of 64-bit word shingle hashes and count the shingles unique to each set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import flatten, mix, row_indices, run_starts, sorted_distinct
from tickermere.llm.tasks import (
    limit_arrow_batch_size,
    num_hash_groups,
    pack_shuffle_records,
    iter_task_slices,
)
from tickermere.llm.words import NOT_WHITE_SPACE, Words, window_hashes

SHINGLES_PER_TALLY = 1_500_000
SLICE_BYTES = 4 << 20
_REPLY_COLUMNS = ["sender", "rows", "counts", "names"]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes. A text of 1 to ``width`` words is a single shingle."""
    words = Words.of(texts, NOT_WHITE_SPACE)
    word_hashes = words.hashes()
    shingle_hashes = mix(window_hashes(word_hashes, width))
    return [
        (
            sorted_distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else mix(window_hashes(word_hashes[start:end], max(end - start, 1)))
        )
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
    ]


def set_hashes(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit hash of each set as two 64-bit halves."""
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return halves[0::2].copy(), halves[1::2].copy()


def count_unshared(
    texts: DataFrame, width: int, total_shingles: int | None
) -> DataFrame:
    """Return the first half of each binary ``text``'s ``set_hash`` and a lower bound on its ``unshared`` shingles.

    Each batch hash-partitions its distinct shingles into buckets, which return per-row counts of the shingles seen
    only once. A frequent shingle therefore costs one entry per batch. Within a bucket, shingles are keyed by 32 bits;
    a collision can only lower a count. A batch's set hashes are included in its first shuffle record.

    A retried task may batch its rows differently after some buckets have processed the first attempt. Counts are then
    partial and sets may be missing, so a missing set has a lower bound of 0.
    """
    limit_arrow_batch_size(texts.sparkSession)
    num_buckets = np.uint64(
        num_hash_groups(texts.sparkSession, total_shingles, SHINGLES_PER_TALLY)
    )

    def emit_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            iter_task_slices(batches, SLICE_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield _emit_shingle_owners(
                shingle_sets(batch["text"], width), num_buckets, batch_id
            )

    reports = texts.mapInArrow(
        emit_reports,
        "address long, keys binary, rows binary, sender long, names binary",
    )
    replies = reports.groupBy("address").applyInArrow(
        _build_owner_replies, "sender long, rows binary, counts binary, names binary"
    )
    counts = replies.groupBy("sender").applyInArrow(
        _sum_unshared_counts, "set_hash long, unshared long"
    )
    return counts.groupBy("set_hash").agg(F.min("unshared").alias("unshared"))


def _emit_shingle_owners(
    sets: list[np.ndarray], num_buckets: np.uint64, batch_id: int
) -> pa.RecordBatch:
    """Emit each distinct shingle with its 1-based row number, or 0 if it occurs in multiple rows."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    counts = np.zeros(len(shingles), np.int32)
    counts[order[starts]] = np.diff(starts, append=len(shingles))
    rows = np.repeat(
        np.arange(1, len(sets) + 1, dtype=np.int32), list(map(len, sets))
    ) * (counts == 1)
    shingles = shingles[counts > 0]
    rows = rows[counts > 0]
    records = pack_shuffle_records(
        (shingles >> 32) % num_buckets, keys=shingles.astype(np.uint32), rows=rows
    )
    num_records, (set_ids, _) = len(records["address"]), set_hashes(sets)
    packed_set_ids = pa.array(
        [b"" if index else set_ids.tobytes() for index in range(num_records)],
        pa.binary(),
    )
    sender_id = xxhash.xxh3_64_intdigest(set_ids, seed=batch_id) >> 1
    return pa.record_batch(
        {**records, "sender": np.full(num_records, sender_id), "names": packed_set_ids}
    )


def _build_owner_replies(reports: pa.Table) -> pa.Table:
    keys, offsets = flatten(reports["keys"], np.uint32)
    order = np.argsort(keys)
    key_starts = run_starts(keys[order])
    is_unique = np.zeros(len(keys), np.int32)
    is_unique[order[key_starts]] = np.diff(key_starts, append=len(keys)) == 1
    report_indices, (rows, _) = row_indices(offsets), flatten(reports["rows"], np.int32)
    runs = run_starts(report_indices, rows)
    records = pack_shuffle_records(
        report_indices[runs],
        rows=rows[runs],
        counts=np.add.reduceat(is_unique, runs, dtype=np.int32),
    )
    return pa.table(
        [reports["sender"], records["rows"], records["counts"], reports["names"]],
        _REPLY_COLUMNS,
    )


def _sum_unshared_counts(replies: pa.Table) -> pa.Table:
    set_ids, _ = flatten(replies["names"], np.int64)
    totals = np.bincount(
        *(flatten(replies[name], np.int32)[0] for name in ("rows", "counts")),
        len(set_ids) + 1,
    )
    return pa.table(
        {"set_hash": set_ids, "unshared": totals[1 : len(set_ids) + 1].astype(np.int64)}
    )

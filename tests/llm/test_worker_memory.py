"""Test that Python workers receive text in small batches and do not retain unneeded memory."""

import platform
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import random_text
from tickermere.llm.excerpts import _Router
from tickermere.llm.tasks import text_bytes, with_arrow_columns

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_bytes(session):
    def get_batch_bytes(texts):
        return [[texts.buffers()[-1].size] * len(texts)]

    documents_df = session.range(0, 5000, 1, 1).selectExpr(
        "repeat(sha2(string(id), 256), 64) AS text"
    )
    return (
        with_arrow_columns(documents_df, [text_bytes()], get_batch_bytes, "bytes long")
        .agg(F.max("bytes"))
        .first()[0]
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    assert measure_max_batch_bytes(spark.newSession()) <= 4 << 20


def test_respects_session_batch_size_override(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "10000000")
    assert 9_000_000 < measure_max_batch_bytes(session) < 11_000_000


def test_task_releases_freed_memory_to_os(spark, monkeypatch):
    def get_rss_bytes():
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * 4096
            if platform.libc_ver()[0] == "glibc"
            else 0
        )

    def fragment_heap(texts):
        # Retain a few blocks so the allocator cannot trim the heap automatically.
        retained_blocks.extend(
            [np.ones(1 << 16, np.uint8) for _ in range(4096)][63::64]
        )
        return [[0]]

    retained_blocks = []
    captured_funcs = []
    arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, schema: captured_funcs.append(func) or arrow_udf(func, schema),
    )
    with_arrow_columns(spark.range(1), [F.col("id")], fragment_heap, "zero long")
    rss_before = get_rss_bytes()
    assert len(list(captured_funcs[0](iter([pa.array([{"input_0": 0}])])))) == 1
    assert get_rss_bytes() - rss_before < 64 << 20


def test_excerpt_extraction_avoids_per_byte_index():
    texts = [random_text(seed, 2000).encode() for seed in range(50)] * 2
    pack = pa.table(
        {"pack": [0] * 100, "doc_id": range(100), "version": [0] * 100, "text": texts}
    )
    router = _Router(length=50, tallies=1, max_copies=1 << 14)
    replies = router.reply(router.report(pack))
    tracemalloc.start()
    excerpts = router.cut(pack, replies)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert excerpts["text"].nbytes >= pack["text"].nbytes
    assert all(
        texts[row["doc_id"]].startswith(row["text"], row["start"])
        for row in excerpts.to_pylist()
    )
    assert peak_bytes < 12 * pack["text"].nbytes

"""ORC storage for token ids, sorted by ``doc_id`` in ascending order.

``<path>/tokens`` has one file per shard and one row per document. Integers are run-length encoded, and stripes are
small enough to be read in parallel. Row indexes and Bloom filters on ``doc_id`` let a lookup skip files, stripes and
row groups. ``<path>/shards`` is written last and holds each shard's start offset in the global token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickermere.llm.arrays import to_list_array, sizes_to_offsets
from tickermere.llm.stretches import SLICE_BYTES, make_library_encoder, load_tokenizer
from tickermere.llm.tasks import (
    limit_arrow_batch_size,
    share,
    get_shuffle_partitions,
    iter_task_slices,
    text_bytes,
    with_arrow_columns,
)

PREFIX_BYTES = 32
_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """Output file count (defaults to the session's shuffle partitions) and ORC writer settings."""

    shards: int | None = None
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # Format 0.12 uses integer run-length encoding v2 (RLEv2), which adds bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text with the tokenizers library, append ``eos_token_id``, and write a new token store.

    ``path`` must be unused. A null or empty text is encoded as just ``eos_token_id``. Null document ids sort first,
    and rows with duplicate ids are all stored, ordered by text. Texts are shuffled once, before encoding; other
    columns are not read.
    """
    spark = documents_df.sparkSession
    limit_arrow_batch_size(spark)
    encoder = share(spark, make_library_encoder(load_tokenizer(tokenizer_path)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch_slice in iter_task_slices(batches, SLICE_BYTES):
            ids, offsets = encoder.value(batch_slice["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            encoded = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"],
                    "shard": batch_slice["shard"],
                    **encoded,
                }
            )
            tokens_written += len(ids)

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    # Adding a text prefix to the range key lets a skewed doc_id, especially null, be split across partitions.
    text_prefix = F.substring("text", 1, PREFIX_BYTES)
    partitioned_df = texts_df.repartitionByRange(
        layout.shards or get_shuffle_partitions(spark), "doc_id", text_prefix
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", F.spark_partition_id()
    )
    sorted_df.mapInArrow(encode_batches, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shard_sizes_df = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The shard table has one small row per file and is
    broadcast to avoid a shuffle.
    """
    shards_df = F.broadcast(spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"))
    tokens_df = (
        spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").join(shards_df, "shard")
    )
    return tokens_df.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def with_checksums(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each row's ``ids`` as little-endian 32-bit integers; 0 if ``ids`` is null."""

    def compute_checksums(id_lists: pa.ListArray) -> list[list[int]]:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return [
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
        ]

    return with_arrow_columns(df, [F.col("ids")], compute_checksums, "ids_crc32 long")

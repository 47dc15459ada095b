"""A Bloom filter, stored as a small table, that avoids shuffling texts that cannot match in a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted

BLOOM_BITS_PER_KEY = 16
NUM_PROBES = 3
# Each block is a 4 KiB Spark bitmap, so the filter never exceeds 32 MiB.
BLOCK_BITS = 15
MAX_BLOCKS = 1 << 13
# With this many keys, the false positive rate is about 1/7.
CAPACITY = (MAX_BLOCKS << BLOCK_BITS) // 4


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the ``count`` keys in ``build_side``.

    ``rows`` is not shuffled. Key matching is null-safe, and every row appears in exactly one output.
    """
    num_blocks = min((count * BLOOM_BITS_PER_KEY >> BLOCK_BITS) + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(
        *(F.col(quoted(key)).cast(rows.schema[key].dataType) for key in keys)
    )
    block = F.expr(
        f"pmod(shiftright(_sieve_hash, {NUM_PROBES * BLOCK_BITS}), {num_blocks})"
    )
    bits = [
        f"pmod(shiftright(_sieve_hash, {probe * BLOCK_BITS}), {1 << BLOCK_BITS})"
        for probe in range(NUM_PROBES)
    ]

    def add_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_sieve_hash", key_hash).withColumn("_sieve_block", block)

    # Repartition the hashes first; otherwise every task would shuffle a bitmap for every block.
    partitioned = (
        add_hash_columns(build_side)
        .select("_sieve_block", "_sieve_hash")
        .repartition("_sieve_block")
    )
    set_bits = partitioned.selectExpr(
        "_sieve_block", f"explode(array({', '.join(bits)})) AS bit"
    )
    bitmaps = set_bits.groupBy("_sieve_block").agg(
        F.bitmap_construct_agg("bit").alias("_sieve_bitmap")
    )
    probed = add_hash_columns(rows).join(F.broadcast(bitmaps), "_sieve_block", "left")
    might_match = F.expr(" AND ".join(map(_is_bit_set, bits)))
    columns = list(map(quoted, rows.columns))
    return probed.where(might_match).select(columns), probed.where(~might_match).select(
        columns
    )


def _is_bit_set(bit: str) -> str:
    byte = f"int(conv(hex(substr(_sieve_bitmap, {bit} div 8 + 1, 1)), 16, 10))"
    return f"getbit({byte}, {bit} % 8) <=> 1"

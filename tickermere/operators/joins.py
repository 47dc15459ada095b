"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quote_identifiers, quoted
from tickermere.session import materialize

# Maximum size of a broadcast hash table, and its per-row overhead.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at three million keys.
BLOOM_FILTER_WORDS = 1 << 19


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. ``right_df`` should have one row per key; ``left_df`` may be skewed.

    Spark broadcasts ``right_df`` if it is small. Otherwise the null-safe condition forces a separate shuffle on each
    side, even directly after an aggregation. This is the plan shape that adaptive query execution needs to split
    skewed partitions.
    """
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast, by measuring its contents.

    Spark's own estimate is based on the size of the source files, however few rows remain.
    """
    row_size_expr = " + ".join(
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in df.columns
    )
    return (
        df.selectExpr(f"coalesce(sum({_ROW_BYTES} + {row_size_expr}), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint that a narrow DataFrame should be the build side of a hash join.

    The probe side is never sorted, and is shuffled only if ``df`` is too large to broadcast.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "shuffle_hash")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df``, without shuffling ``df``. An exact filter must follow.

    The Bloom filter is broadcast as a bounded-size table in which each key sets four bits of one word. It has no false
    negatives, provided that the key types match on both sides.
    """
    hash_expr = f"xxhash64({quote_identifiers(keys)})"
    word_index = f"pmod({hash_expr}, {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter_df),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def find_skewed_keys(
    df: DataFrame, key: str, max_skewed_keys: int, *, counted: bool = False
) -> DataFrame:
    """Find keys with more than ``1 / max_skewed_keys`` of all rows. Fewer than ``max_skewed_keys`` can qualify.

    With ``counted``, the input is pre-aggregated to one row per key with its count in ``_rows``, and its other columns
    are preserved.
    """
    key_counts_df = (
        df if counted else df.groupBy(quoted(key)).agg(F.expr("count(*) AS _rows"))
    )
    total_df = df.selectExpr("sum(_rows)" if counted else "count(*)")
    return key_counts_df.where(
        F.expr(f"_rows * {max_skewed_keys}D") > total_df.scalar()
    ).drop("_rows")


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, max_skewed_keys: int = 1000
) -> DataFrame:
    """Left-join a lookup table with one row per key, avoiding skew ahead of expensive per-row work.

    Adaptive query execution only splits partitions that are large in bytes. Here the lookup rows for the few skewed
    keys are broadcast, so input rows with those keys are not shuffled at all.
    """
    skewed_keys_df = F.broadcast(
        materialize(find_skewed_keys(df, key, max_skewed_keys))
    )
    skewed_lookup_df = F.broadcast(
        null_safe_join(lookup_df, skewed_keys_df, [key], "left_semi")
    )
    skewed_joined_df = null_safe_join(
        null_safe_join(df, skewed_keys_df, [key], "left_semi"),
        skewed_lookup_df,
        [key],
        "left",
    )
    return skewed_joined_df.unionByName(
        null_safe_join(
            null_safe_join(df, skewed_keys_df, [key], "left_anti"),
            lookup_df,
            [key],
            "left",
        )
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in ``keys_df``."""
    return null_safe_join(
        df, keys_df.select(*map(quoted, keys)).distinct(), keys, "left_semi"
    )


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys do not occur in ``existing_df``.

    ``existing_df`` is first filtered to the keys in ``df``. When there are few, it is scanned but never shuffled.
    """
    matched_keys_df = semi_join(
        existing_df.select(*map(quoted, keys)), df, keys
    ).distinct()
    return null_safe_join(df, matched_keys_df, keys, "left_anti")

"""Exponential moving averages (EMA) using built-in window functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickermere.functions.sql_text import quoted

# Weights grow by at most this power of ten within a block, well below the point where a double overflows.
_MAX_WEIGHT_DIGITS = 100


def exponential_averages(
    df: DataFrame, key: str, order_col: str, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add one exponential moving average column per span, seeded with the first value.

    The recurrence ``a * value + (1 - a) * previous``, with ``a = 2 / (span + 1)``, unrolls to a running sum weighted
    by powers of ``1 - a``. The powers would overflow in a long series, so the sum is computed in blocks, each seeded
    with the exact final value of the previous block. Each key's series is held in one window partition, which suits
    series with one row per calendar period.
    """
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    block_size = max(1, int(_MAX_WEIGHT_DIGITS / -math.log10(min(decays.values()))))
    frame_prefix = f"ORDER BY {quoted(order_col)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    block_sum_exprs, ema_exprs = [], []
    for name, decay in decays.items():
        weighted_value = f"IF(_step = 0, 1, {1 - decay}D) * {quoted(value_col)} * pow({decay}D, -(_step % {block_size}))"
        running_sum = f"sum({weighted_value}) OVER (PARTITION BY {quoted(key)}, _block {frame_prefix} CURRENT ROW)"
        block_sum_exprs.append(
            f"{running_sum} * pow({decay}D, _step % {block_size}) AS {name}"
        )
        block_end = f"IF(_step % {block_size} = {block_size - 1}, {name}, NULL)"
        previous_block_ends = f"collect_list({block_end}) OVER (PARTITION BY {quoted(key)} {frame_prefix} 1 PRECEDING)"
        block_seed = f"aggregate({previous_block_ends}, 0D, (_held, _end) -> _held * pow({decay}D, {block_size}) + _end)"
        ema_exprs.append(
            f"{name} + {block_seed} * pow({decay}D, _step % {block_size} + 1) AS {name}"
        )
    return (
        df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(order_col)}) - 1 AS _step",
        )
        .selectExpr("*", f"_step div {block_size} AS _block")
        .selectExpr("*", *block_sum_exprs)
        .selectExpr(*map(quoted, df.columns), *ema_exprs)
    )

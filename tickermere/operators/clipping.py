"""Sigma clipping: iteratively removes outliers from each group until none remain."""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted
from tickermere.operators.joins import null_safe_join
from tickermere.operators.ordered import (
    FollowingAggregate,
    PrecedingAggregate,
    with_running_aggregates,
)
from tickermere.operators.ranks import DISTINCT_VALUES_PER_CHUNK
from tickermere.session import materialize

TAIL_VALUES = 20_000

_CLIP_RESULT_SCHEMA = "started bigint, kept bigint, rounds int, total decimal(38,0), low bigint, high bigint, settled boolean"


def sigma_clip(
    rows: DataFrame,
    key: str,
    value: str,
    num_sigmas: int = 3,
    tail_values: int = TAIL_VALUES,
) -> DataFrame:
    """Clip the decimal column ``value`` at ``num_sigmas`` sample standard deviations from each group's mean.

    Returns, per group, the initial and remaining counts (``started``, ``kept``), the number of iterations that removed
    values (``rounds``), and the ``mean``, ``low`` and ``high`` of the remaining values.

    Clipping removes values from the tails, so each pass sends a task only the outermost ``tail_values`` distinct
    values of each tail, plus sums for the interior. Groups whose clipping bounds reach the interior need another pass.
    All comparisons use exact integer arithmetic.
    """
    data_type = rows.schema[value].dataType
    scale_factor = 10**data_type.scale
    counts_df = (
        rows.where(f"{quoted(value)} IS NOT NULL")
        .groupBy(
            quoted(key),
            F.expr(f"CAST({quoted(value)} * {scale_factor} AS BIGINT) AS units"),
        )
        .agg(F.expr("count(*) AS copies"))
    )
    results_df = None
    while True:
        counts_df = materialize(counts_df)
        pass_result_df = materialize(
            _clip_tails(counts_df, key, num_sigmas, tail_values)
        )
        results_df = (
            pass_result_df
            if results_df is None
            else results_df.unionByName(pass_result_df)
        )
        unconverged_df = pass_result_df.where("NOT settled").select(
            quoted(key), "low", "high"
        )
        if unconverged_df.isEmpty():
            break
        counts_df = (
            null_safe_join(counts_df, unconverged_df, [key])
            .where("units BETWEEN low AND high")
            .drop("low", "high")
        )
    return results_df.groupBy(quoted(key)).agg(
        F.expr("max(started) AS started"),
        F.expr("min(kept) AS kept"),
        F.expr("CAST(sum(rounds) AS INT) AS rounds"),
        F.expr(f"max_by(double(total) / kept / {scale_factor}, settled) AS mean"),
        F.expr(
            f"CAST(CAST(max(low) AS DECIMAL(19, 0)) / {scale_factor} AS {data_type.simpleString()}) AS low"
        ),
        F.expr(
            f"CAST(CAST(min(high) AS DECIMAL(19, 0)) / {scale_factor} AS {data_type.simpleString()}) AS high"
        ),
    )


def _clip_tails(
    counts: DataFrame, key: str, num_sigmas: int, tail_values: int
) -> DataFrame:
    chunk_expr = f"floor(units / {DISTINCT_VALUES_PER_CHUNK})"
    ranked_df = with_running_aggregates(
        counts,
        [key],
        ["units"],
        chunk_expr,
        smaller=PrecedingAggregate("sum", "1"),
        greater=FollowingAggregate("sum", "1"),
    )
    is_interior = f"smaller >= {tail_values} AND greater >= {tail_values}"
    spans_df = ranked_df.groupBy(
        quoted(key), F.expr(f"IF({is_interior}, NULL, units) AS tail_value")
    ).agg(
        F.expr("min(units) AS low"),
        F.expr("max(units) AS high"),
        F.expr("sum(copies) AS copies"),
        F.expr("sum(CAST(units AS DECIMAL(38, 0)) * copies) AS total"),
        F.expr("sum(CAST(units AS DECIMAL(38, 0)) * units * copies) AS squares"),
    )

    def clip_group(group: pa.Table) -> pa.Table:
        result = _clip_spans(group.sort_by("low").to_pylist(), num_sigmas)
        arrow_types = {"rounds": pa.int32(), "total": pa.decimal128(38, 0)}
        return pa.table(
            {
                key: group[key][:1],
                **{n: pa.array([v], arrow_types.get(n)) for n, v in result.items()},
            }
        )

    schema = f"{quoted(key)} {counts.schema[key].dataType.simpleString()}, {_CLIP_RESULT_SCHEMA}"
    return spans_df.groupBy(quoted(key)).applyInArrow(clip_group, schema)


def _clip_spans(spans: list[dict], num_sigmas: int) -> dict:
    """Clip sorted spans of values until convergence, or until a clipping bound falls inside a span."""
    initial_count = sum(span["copies"] for span in spans)
    iterations = 0
    while True:
        count, total, sum_squares = (
            sum(int(span[name]) for span in spans)
            for name in ("copies", "total", "squares")
        )
        # A value x is retained if |count * x - total| <= threshold.
        threshold = math.isqrt(
            num_sigmas**2
            * count
            * (count * sum_squares - total**2)
            // max(count - 1, 1)
        )
        low = max(-((threshold - total) // count), spans[0]["low"])
        high = min((total + threshold) // count, spans[-1]["high"])
        converged = (low, high) == (spans[0]["low"], spans[-1]["high"])
        iterations += not converged
        spans = [span for span in spans if span["high"] >= low and span["low"] <= high]
        if converged or spans[0]["low"] < low or spans[-1]["high"] > high:
            return {
                "started": initial_count,
                "kept": count,
                "rounds": iterations,
                "total": Decimal(total),
                "low": low,
                "high": high,
                "settled": converged,
            }

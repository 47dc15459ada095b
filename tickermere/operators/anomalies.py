"""Anomaly scoring based on how far numeric fields deviate from per-key baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted, struct_sql, string_array_sql
from tickermere.operators.columns import compute_once
from tickermere.operators.joins import skew_aware_lookup
from tickermere.session import materialize

# Weight, in rows, of the prior that shrinks each key's variance toward the field's pooled within-key variance.
PRIOR_ROWS = 5
# Added to every variance so that a previously constant field can change by about 10% without looking anomalous.
VARIANCE_FLOOR = 0.01


def _numbers(fields: Sequence[str]) -> str:
    return f"array({', '.join(f'double({quoted(name)})' for name in fields)})"


def _log_scale(value_expr: str) -> str:
    """Build SQL for asinh, a log-like scale defined at zero on which a misplaced decimal point is a fixed offset."""
    # Spark's asinh loses all precision for large negative numbers, so the sign is handled separately.
    return f"(signum({value_expr}) * asinh(abs({value_expr})))"


def fit_baselines(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Compute each key's baselines as ``norms``: per field, the log-scale ``mean`` and ``spread`` and ``pull`` terms.

    A row at distance ``d`` from the mean has a leave-one-out z-score of ``sqrt(d^2 / (spread - pull * d^2))``.
    Excluding the row prevents a large outlier from masking itself by inflating the variance. If a key has only one
    value, it is compared with the values of all keys instead.
    """
    moments_df = materialize(
        df.selectExpr(
            quoted(key), f"posexplode({_numbers(fields)}) AS (field_no, number)"
        )
        .selectExpr(quoted(key), "field_no", f"{_log_scale('number')} AS level")
        .groupBy(quoted(key), "field_no")
        .agg(
            F.expr("count(level) AS n"),
            F.expr("avg(level) AS mean"),
            F.expr("var_pop(level) AS variance"),
        )
    )
    field_stats_df = moments_df.groupBy("field_no").agg(
        F.expr("try_divide(sum(n * mean), sum(n)) AS common_mean"),
        F.expr("try_divide(sum(n * variance), sum(n)) AS within_keys"),
        F.expr(
            "try_divide(sum(n * mean * mean), sum(n)) - pow(common_mean, 2) AS between_keys"
        ),
    )
    degrees_of_freedom = f"(n - 2 + {PRIOR_ROWS})"
    leave_one_out_factor = "((n - 1) / n)"
    smoothed_variance = (
        f"(n * variance + {PRIOR_ROWS} * within_keys) / {degrees_of_freedom}"
    )
    baseline_exprs = {
        "field_no": "field_no",
        "mean": "IF(n > 1, mean, common_mean)",
        "spread": f"""IF(n > 1, ({smoothed_variance} + {VARIANCE_FLOOR}D) * pow({leave_one_out_factor}, 2),
            within_keys + between_keys + {VARIANCE_FLOOR}D)""",
        "pull": f"IF(n > 1, {leave_one_out_factor} / {degrees_of_freedom}, 0)",
    }
    return (
        moments_df.join(F.broadcast(field_stats_df), "field_no")
        .groupBy(quoted(key))
        .agg(F.expr(f"sort_array(collect_list({struct_sql(baseline_exprs)})) AS norms"))
    )


def score_anomalies(
    df: DataFrame, key: str, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and each row's ``anomaly_score``, the largest absolute z-score among its fields.

    The highest-scoring field is reported as ``suspect_field``, with its ``suspect_value`` and baseline
    ``usual_value``. Rows with no numeric values score 0.
    """
    numeric_df = df.selectExpr(
        *map(quoted, dict.fromkeys([key, *keep])), f"{_numbers(fields)} AS _numbers"
    )
    squared_deviations = f"zip_with(_numbers, norms, (number, norm) -> pow({_log_scale('number')} - norm.mean, 2))"
    squared_z_scores = f"zip_with({squared_deviations}, norms, (square, norm) -> square / (norm.spread - norm.pull * square))"
    scored_df = compute_once(
        skew_aware_lookup(numeric_df, fit_baselines(df, key, fields), key),
        _scores=squared_z_scores,
    )
    return scored_df.selectExpr(
        "*", "int(array_position(_scores, array_max(_scores))) - 1 AS _worst"
    ).selectExpr(
        *map(quoted, keep),
        "coalesce(sqrt(_scores[_worst]), 0) AS anomaly_score",
        f"{string_array_sql(fields)}[_worst] AS suspect_field",
        "_numbers[_worst] AS suspect_value",
        "sinh(norms[_worst].mean) AS usual_value",
    )

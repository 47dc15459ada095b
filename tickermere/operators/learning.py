"""Small models fitted with aggregations: k-means, nearest-centroid classification and least-squares regression."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize

POINTS_PER_TASK = 100_000
CENTROIDS_PER_BLOCK = 1024
MAX_CLUSTERING_PASSES = 100
CENTROID_TOLERANCE = 0.002
# Directions whose feature variance is below this fraction of the largest are treated as collinear.
COLLINEARITY_THRESHOLD = 1e-12


def _squared_distance(left_expr: str, right_expr: str) -> str:
    return f"aggregate(zip_with({left_expr}, {right_expr}, (x, y) -> (x - y) * (x - y)), 0D, (total, square) -> total + square)"


def _compute_centroids(
    points_df: DataFrame, label_col: str, dimensions: int
) -> DataFrame:
    """Average ``point`` per label. Decimal sums do not depend on row order, so the result is deterministic."""
    mean_exprs = ", ".join(
        f"double(avg(CAST(point[{axis}] AS DECIMAL(24, 17))))"
        for axis in range(dimensions)
    )
    return points_df.groupBy(quoted(label_col)).agg(
        F.expr(f"array({mean_exprs}) AS centre")
    )


def k_means(
    points_df: DataFrame, key: str, dimensions: int, clusters: int
) -> DataFrame:
    """Run k-means on ``point`` and return each key's ``cluster_no`` and ``distance`` to that cluster's centroid."""
    num_points = points_df.count()
    if num_points == 0:
        return points_df.selectExpr(quoted(key), "0 AS cluster_no", "0D AS distance")
    # Initial centroids are sampled per partition, so fixed partitioning and ordering make the clusters reproducible.
    partitioned_df = points_df.repartition(
        math.ceil(num_points / POINTS_PER_TASK), quoted(key)
    ).sortWithinPartitions(quoted(key))
    features_df = materialize(partitioned_df.select(quoted(key), "point")).withColumn(
        "features", array_to_vector("point")
    )
    estimator = KMeans(
        k=clusters, seed=0, maxIter=MAX_CLUSTERING_PASSES, tol=CENTROID_TOLERANCE
    )
    assignments_df = (
        estimator.fit(features_df)
        .transform(features_df)
        .withColumnRenamed("prediction", "cluster_no")
    )
    return null_safe_join(
        assignments_df,
        F.broadcast(_compute_centroids(assignments_df, "cluster_no", dimensions)),
        ["cluster_no"],
    ).selectExpr(
        quoted(key),
        "cluster_no",
        f"sqrt({_squared_distance('point', 'centre')}) AS distance",
    )


def nearest_centroid(
    training_df: DataFrame,
    points_df: DataFrame,
    label_col: str,
    dimensions: int,
    block_size: int = CENTROIDS_PER_BLOCK,
) -> DataFrame:
    """Add ``predicted``, the label of the nearest training centroid, to each distinct row of ``points_df``.

    The prediction is null if there is no training data. Centroids are grouped into blocks of bounded size. A single
    block, the usual case, is broadcast; multiple blocks use a regular join.
    """
    centroids_df = materialize(_compute_centroids(training_df, label_col, dimensions))
    num_blocks = max(1, math.ceil(centroids_df.count() / block_size))
    blocks_df = centroids_df.groupBy(
        F.expr(f"pmod(hash({quoted(label_col)}), {num_blocks}) AS _block")
    ).agg(
        F.expr(
            f"collect_list(struct(centre, {quoted(label_col)} AS label)) AS _centroids"
        )
    )
    distances_expr = f"transform(_centroids, c -> struct({_squared_distance('point', 'c.centre')}, c.label AS label))"
    replicated_points_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS _block"
    )
    return (
        null_safe_join(
            replicated_points_df,
            F.broadcast(blocks_df) if num_blocks == 1 else blocks_df,
            ["_block"],
            "left",
        )
        .groupBy(*map(quoted, points_df.columns))
        .agg(F.expr(f"min(array_min({distances_expr})).label AS predicted"))
    )


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> str:
    """Regress the expression ``target`` on ``features`` with an intercept, and return SQL for the fitted value.

    A single aggregation computes the means and covariances. Fitted values are well defined even for collinear features.
    """
    variables = [*features, target]
    means, covariances = df.selectExpr(
        f"array({', '.join(f'coalesce(avg({x}), 0)' for x in variables)})",
        f"array({', '.join(f'coalesce(covar_pop({x}, {y}), 0)' for x in features for y in variables)})",
    ).first()
    cov_matrix = np.reshape(covariances, (len(features), len(variables)))
    coefficients = np.linalg.lstsq(
        cov_matrix[:, :-1], cov_matrix[:, -1], rcond=COLLINEARITY_THRESHOLD
    )[0]
    terms = (
        f"({coefficient}D) * ({x} - ({mean}D))"
        for coefficient, x, mean in zip(coefficients, features, means)
    )
    return f"({' + '.join([f'{means[-1]}D', *terms])})"

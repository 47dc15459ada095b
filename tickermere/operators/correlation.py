"""Summarises pairwise correlations between the series in each group without materializing a row per pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.operators.joins import null_safe_join

SERIES_PER_TILE = 512


def correlate_within_groups(
    series_df: DataFrame, min_overlap: int, tile_size: int = SERIES_PER_TILE
) -> DataFrame:
    """Compute the number of ``peers``, ``mean_correlation``, ``max_correlation`` and ``best_peer`` for each series.

    ``series_df`` has string columns ``name`` and ``group_name``, and parallel arrays ``periods`` and ``readings``. Two
    series in a group are peers if they share at least ``min_overlap`` periods and neither is constant over them.

    Each pair has its own overlap, so an exact result requires evaluating every pair. Each group is hash-partitioned
    into tiles, and each task multiplies the matrices of two tiles and returns one row per series. Memory per task is
    bounded, and larger groups get more tasks.
    """
    tile_counts_df = series_df.groupBy("group_name").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    tile_pairs_df = (
        null_safe_join(series_df, tile_counts_df, ["group_name"])
        .selectExpr(
            "*",
            "pmod(xxhash64(name), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(tile, other) AS first_tile",
            "greatest(tile, other) AS second_tile",
        )
        .drop("tiles", "other")
    )
    partial_stats_df = tile_pairs_df.groupBy(
        "group_name", "first_tile", "second_tile"
    ).applyInArrow(
        lambda series_table: _correlate_tiles(series_table, min_overlap),
        "name string, group_name string, peers bigint, total double, best double, best_peer string",
    )
    return partial_stats_df.groupBy("name", "group_name").agg(
        F.expr("sum(peers) AS peers"),
        F.expr("sum(total) / sum(peers) AS mean_correlation"),
        F.expr("max(best) AS max_correlation"),
        F.expr("min_by(best_peer, struct(-best, best_peer)) AS best_peer"),
    )


def _correlate_tiles(series_table: pa.Table, min_overlap: int) -> pa.Table:
    """Correlate one tile with another, or with itself if all series belong to the same tile."""
    series_table = series_table.sort_by([("tile", "ascending"), ("name", "ascending")])
    matrix = _as_matrix(series_table)
    first_tile_size = pc.sum(
        pc.equal(series_table["tile"], series_table["tile"][0])
    ).as_py()
    if first_tile_size == len(series_table):
        within_tile_corr = _pearson(matrix, matrix, min_overlap)
        np.fill_diagonal(within_tile_corr, np.nan)
        summaries = [_summarise(within_tile_corr, 0)]
    else:
        cross_tile_corr = _pearson(
            matrix[:first_tile_size], matrix[first_tile_size:], min_overlap
        )
        summaries = [
            _summarise(cross_tile_corr, first_tile_size),
            _summarise(cross_tile_corr.T, 0),
        ]
    peer_counts, sum_corr, max_corr, best_peer_indices = map(
        np.concatenate, zip(*summaries)
    )
    columns = {
        "peers": peer_counts,
        "total": sum_corr,
        "best": max_corr,
        "best_peer": series_table["name"].take(best_peer_indices),
    }
    return pa.table(
        {
            "name": series_table["name"],
            "group_name": series_table["group_name"],
            **columns,
        }
    ).filter(peer_counts > 0)


def _summarise(correlations: np.ndarray, peer_offset: int) -> tuple[np.ndarray, ...]:
    is_defined = ~np.isnan(correlations)
    masked_corr = np.where(is_defined, correlations, -np.inf)
    return (
        is_defined.sum(axis=1),
        np.nansum(correlations, axis=1),
        masked_corr.max(axis=1),
        masked_corr.argmax(axis=1) + peer_offset,
    )


def _as_matrix(series_table: pa.Table) -> np.ndarray:
    """Pivot to a matrix with one row per series and one column per period, using NaN for missing readings."""
    row_indices = np.repeat(
        np.arange(len(series_table)),
        pc.list_value_length(series_table["periods"]).to_numpy(),
    )
    periods, col_indices = np.unique(
        pc.list_flatten(series_table["periods"]).to_numpy(), return_inverse=True
    )
    matrix = np.full((len(series_table), len(periods)), np.nan)
    matrix[row_indices, col_indices] = pc.list_flatten(
        series_table["readings"]
    ).to_numpy()
    return matrix


def _pearson(left: np.ndarray, right: np.ndarray, min_overlap: int) -> np.ndarray:
    """Correlate every row of ``left`` with every row of ``right`` over shared non-NaN columns; NaN if undefined."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    overlap = left_mask @ right_mask.T

    def compute_moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        x_sum, y_sum = x @ right_mask.T, left_mask @ y.T
        return (
            x_sum * y_sum,
            overlap * (x**2 @ right_mask.T) - x_sum**2,
            overlap * (left_mask @ (y**2).T) - y_sum**2,
        )

    # Detect constant series using ranks: they are small integers, so their sums have no rounding error.
    _, left_rank_var, right_rank_var = compute_moments(
        _ranks(left) * left_mask, _ranks(right) * right_mask
    )
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    product_of_sums, x_scaled_var, y_scaled_var = compute_moments(x, y)
    is_defined = (overlap >= min_overlap) & (left_rank_var > 0) & (right_rank_var > 0)
    denominator = np.sqrt(
        np.where(
            is_defined,
            np.maximum(x_scaled_var * y_scaled_var, np.finfo(float).tiny),
            np.nan,
        )
    )
    return np.clip((overlap * (x @ y.T) - product_of_sums) / denominator, -1, 1)


def _ranks(matrix: np.ndarray) -> np.ndarray:
    return np.array([np.searchsorted(np.sort(row), row) for row in matrix], dtype=float)

"""Approximate nearest neighbour search for points in a low-dimensional unit cube."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import let
from tickermere.operators.ordered import PrecedingAggregate, with_running_aggregates
from tickermere.session import materialize

POINTS_PER_BLOCK = 512
NUM_CURVES = 6

_NEIGHBOURS_SCHEMA = (
    "name string, nearest array<struct<distance: double, peer: string>>"
)


def nearest_neighbours(
    points_df: DataFrame,
    dimensions: int,
    count: int,
    block_size: int = POINTS_PER_BLOCK,
    num_curves: int = NUM_CURVES,
) -> DataFrame:
    """Return the ``count`` neighbours nearest to each ``name``'s ``point``, as ``place``, ``peer`` and ``distance``.

    Points are sorted along several shifted Z-order curves, and each ordering is split into equal-sized blocks that
    are searched exhaustively. Neighbours separated by a block boundary on one curve almost always share a block on
    another. The cost is linear, and blocks stay balanced regardless of data skew.
    """
    num_points = points_df.count()
    num_blocks = max(1, num_points // max(block_size, count + 1))
    shifts = np.random.default_rng(0).random(
        (num_curves if num_blocks > 1 else 1, dimensions)
    )
    z_order_exprs = ", ".join(_z_order(shift) for shift in shifts)
    z_order_df = materialize(
        points_df.selectExpr(
            "name", "point", f"posexplode(array({z_order_exprs})) AS (curve, code)"
        )
    )
    candidates_df = (
        with_running_aggregates(
            z_order_df,
            ["curve"],
            ["code", "name"],
            earlier=PrecedingAggregate("sum", "1"),
        )
        .selectExpr(
            "name",
            "point",
            "curve",
            f"floor(coalesce(earlier, 0) / {max(num_points, 1) / num_blocks}D) AS block",
        )
        .groupBy("curve", "block")
        .applyInArrow(lambda block: _search_block(block, count), _NEIGHBOURS_SCHEMA)
    )
    top_k_expr = (
        f"slice(sort_array(array_distinct(flatten(collect_list(nearest)))), 1, {count})"
    )
    return (
        candidates_df.groupBy("name")
        .agg(F.expr(f"{top_k_expr} AS nearest"))
        .selectExpr("name", "posexplode(nearest) AS (rank, found)")
        .selectExpr("name", "rank + 1 AS place", "found.peer", "found.distance")
    )


def _z_order(shift: np.ndarray) -> str:
    """Build SQL that interleaves the bits of the shifted coordinates into one long (a Morton code)."""
    bits_per_axis = 62 // len(shift)
    cells = ", ".join(
        f"floor((point[{axis}] + {offset}D) * {1 << (bits_per_axis - 1)})"
        for axis, offset in enumerate(shift)
    )
    interleave_expr = (
        "aggregate(cells, code, (longer, cell) -> longer * 2 + getbit(cell, bit))"
    )
    return let(
        "cells",
        f"array({cells})",
        f"aggregate(sequence({bits_per_axis - 1}, 0), 0L, (code, bit) -> {interleave_expr})",
    )


def _search_block(block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("name")
    num_points = len(block)
    count = min(count, len(block) - 1)
    coordinates = pc.list_flatten(block["point"]).to_numpy().reshape(num_points, -1)
    squared_distances = sum(
        np.subtract.outer(axis, axis) ** 2 for axis in coordinates.T
    )
    np.fill_diagonal(squared_distances, np.inf)
    neighbour_indices = np.argpartition(squared_distances, count, axis=1)[:, :count]
    distances = np.sqrt(
        np.take_along_axis(squared_distances, neighbour_indices, axis=1)
    )
    names = block["name"].combine_chunks()
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), names.take(neighbour_indices.ravel())], ["distance", "peer"]
    )
    return pa.table(
        {
            "name": names,
            "nearest": pa.ListArray.from_arrays(
                np.arange(num_points + 1) * count, neighbours
            ),
        }
    )

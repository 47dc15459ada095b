"""Tests that generic operators match reference implementations, even with limits low enough to split groups."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.support.brute_force import sigma_clip as clip_plainly
from tests.support.compare import assert_rows, collect_tuples
from tests.support.lakes import create_df
from tickermere.operators.clipping import sigma_clip
from tickermere.operators.components import connected_components
from tickermere.operators.correlation import correlate_within_groups
from tickermere.operators.joins import skew_aware_lookup
from tickermere.operators.latest import latest_per_key, newest_versions
from tickermere.operators.learning import k_means, fit_least_squares, nearest_centroid
from tickermere.operators.neighbours import nearest_neighbours
from tickermere.operators.ordered import (
    CHUNK_COL,
    FollowingAggregate,
    PrecedingAggregate,
    with_running_aggregates,
    with_chunks,
)
from tickermere.operators.smoothing import exponential_averages

POINTS_SCHEMA = "name string, point array<double>"


@pytest.fixture
def rng():
    return random.Random(0)


def to_named_points(points):
    return [
        (f"p{i}", point)
        for i, point in enumerate(np.asarray(points, dtype=float).tolist())
    ]


@pytest.mark.parametrize("heavy_keys", [1, 10, 100_000])
def test_latest_records_are_independent_of_heavy_keys_setting(spark, rng, heavy_keys):
    keys = [None, "hot"] * 20 + [f"k{i}" for i in range(60)]
    rows = [
        (rng.choice(keys), rng.choice([None, 1, 2, 3, 4]), rng.randrange(2))
        for _ in range(300)
    ]
    times_by_key = {
        key: sorted(
            {time or 0 for row_key, time, _ in rows if row_key == key}, reverse=True
        )
        for key in keys
    }
    ranked = [(*row, times_by_key[row[0]].index(row[1] or 0) + 1) for row in rows]
    df = create_df(
        spark, "`the key` string, `the.time` int, value int", rows
    ).repartition(5)
    latest_df = latest_per_key(df, "the key", "the.time", heavy_keys)
    assert_rows(latest_df, [row[:3] for row in ranked if row[3] == 1])
    assert_rows(
        latest_per_key(latest_df, "the key", "the.time", heavy_keys),
        collect_tuples(latest_df),
    )
    two_versions_df = newest_versions(df, "the key", "the.time", heavy_keys, versions=2)
    assert_rows(two_versions_df, [row for row in ranked if row[3] <= 2])


@pytest.mark.parametrize("heavy_keys", [1, 5, 1000])
def test_skew_aware_lookup_is_independent_of_heavy_keys_setting(spark, rng, heavy_keys):
    rows = [
        (rng.choice([None, None, None, 0, 0, 0, *range(1, 6)]), number)
        for number in range(100)
    ]
    names = {None: "none", 1: "one", 2: "two"}
    lookup_df = create_df(spark, "key int, name string", list(names.items()))
    actual = skew_aware_lookup(
        create_df(spark, "key int, number int", rows), lookup_df, "key", heavy_keys
    )
    assert_rows(actual, [(key, number, names.get(key)) for key, number in rows])


def test_running_aggregates_carry_across_chunks(spark, rng):
    keys = [None, "a", "hot", "hot"]
    values = [None, *range(99)]
    rows = [(rng.choice(keys), step, rng.choice(values)) for step in range(-1000, 1000)]
    df = create_df(spark, "key string, step long, value int", rows)
    chunked_df = with_chunks(df, ["key", "step"], rows_per_chunk=100)
    assert (
        max(size for _, size in collect_tuples(chunked_df.groupBy(CHUNK_COL).count()))
        <= 100
    )
    window = "OVER (PARTITION BY key ORDER BY step ROWS BETWEEN"
    expected = df.selectExpr(
        "*",
        f"sum(value) {window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(value) {window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    actual = with_running_aggregates(
        chunked_df,
        ["key"],
        ["step"],
        CHUNK_COL,
        total=PrecedingAggregate("sum", "value"),
        least=FollowingAggregate("min", "value"),
    )
    assert_rows(actual.drop(CHUNK_COL), collect_tuples(expected))


def test_hot_key_within_one_minute_is_split_into_chunks(spark):
    key_expr = "IF(id % 3 = 0, 'hot', string(id)) AS key"
    df = spark.range(30_000).selectExpr(key_expr, "timestamp_millis(id) AS `the time`")
    chunked_df = with_chunks(df, df.columns, rows_per_chunk=500).where("key = 'hot'")
    assert (
        max(size for _, size in collect_tuples(chunked_df.groupBy(CHUNK_COL).count()))
        <= 500
    )


def test_exponential_averages_stay_exact_over_a_long_series(spark, rng):
    values = [rng.uniform(0.01, 1e8) for _ in range(7000)]
    expected, averages = [], [values[0]] * 2
    for step, value in enumerate(values):
        averages = [
            2 / (span + 1) * value + (1 - 2 / (span + 1)) * previous
            for span, previous in zip((2, 5000), averages)
        ]
        expected.append(("a", step, value, *averages))
    series_df = create_df(
        spark, "key string, step int, value double", [row[:3] for row in expected]
    )
    assert_rows(
        exponential_averages(
            series_df, "key", "step", "value", {"fast": 2, "slow": 5000}
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, rng):
    nodes = rng.sample(range(1000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(create_df(spark, "a int, b int", edges * 2)), expected
    )


@pytest.mark.parametrize("tail_values", [2, 1000])
def test_sigma_clip_is_exact_regardless_of_tail_size(spark, rng, tail_values):
    groups = {
        None: [
            Decimal(round(100 * rng.paretovariate(1.5) * rng.choice([-1, 1]))).scaleb(
                -2
            )
            for _ in range(400)
        ],
        "on the limit": [Decimal(value) for value in [-3, 3] + [0] * 17],
        "single": [Decimal("5.00")],
        "extreme": [Decimal("99999999.99")] * 30 + [Decimal("-99999999.99")],
    }
    df = create_df(
        spark,
        "key string, value decimal(10,2)",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected = [(key, *clip_plainly(values)) for key, values in groups.items()]
    assert_rows(sigma_clip(df, "key", "value", tail_values=tail_values), expected)


def test_correlations_are_independent_of_tile_size(spark, rng):
    series = {
        f"s{i}": {day: rng.gauss(0, 1) for day in rng.sample(range(12), 8)}
        for i in range(25)
    }
    series["flat where it overlaps"] = dict.fromkeys(range(12), 0.1) | {99: 5.0}
    expected = []
    for name, readings in series.items():
        overlaps = {
            peer: [
                (readings[day], peer_readings[day])
                for day in readings
                if day in peer_readings
            ]
            for peer, peer_readings in series.items()
        }
        eligible = {
            peer: pairs
            for peer, pairs in overlaps.items()
            if peer != name and len(pairs) >= 5
        }
        non_constant = {
            peer: pairs
            for peer, pairs in eligible.items()
            if np.ptp(pairs, axis=0).all()
        }
        correlations = {
            peer: np.corrcoef(pairs, rowvar=False)[0, 1]
            for peer, pairs in non_constant.items()
        }
        if correlations:
            best_peer = max(correlations, key=correlations.get)
            expected.append(
                (
                    name,
                    "g",
                    len(correlations),
                    float(np.mean(list(correlations.values()))),
                    float(correlations[best_peer]),
                    best_peer,
                )
            )
    rows = [
        (name, "g", list(readings), list(readings.values()))
        for name, readings in series.items()
    ]
    df = create_df(
        spark,
        "name string, group_name string, periods array<int>, readings array<double>",
        rows,
    )
    for tile_size in (3, 100):
        assert_rows(
            correlate_within_groups(df, min_overlap=5, tile_size=tile_size), expected
        )


def test_nearest_neighbours_recall_with_many_duplicate_points(spark):
    points = np.random.default_rng(1).random((30_000, 5))
    points[::3] = points[0]
    neighbours = (
        nearest_neighbours(
            create_df(spark, POINTS_SCHEMA, to_named_points(points)),
            dimensions=5,
            count=5,
        )
        .toArrow()
        .to_pandas()
    )
    assert (neighbours.groupby("name").peer.nunique() == 5).sum() == len(points)
    distances = neighbours.groupby("name").distance
    hits = [
        distances.get_group(f"p{i}")
        <= np.sort(np.linalg.norm(points - points[i], axis=1))[5] + 1e-12
        for i in range(500)
    ]
    assert np.mean(hits) >= 0.97


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_returns_all_pairs_with_fewer_than_k_points(spark, size):
    neighbours = nearest_neighbours(
        create_df(spark, POINTS_SCHEMA, to_named_points(np.eye(3)[:size] / 2)),
        dimensions=3,
        count=5,
    )
    assert neighbours.count() == size * (size - 1)


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    assignments = collect_tuples(
        k_means(
            create_df(spark, POINTS_SCHEMA, to_named_points([[0, 0], [0, 0], [1, 1]])),
            "name",
            dimensions=2,
            clusters=8,
        )
    )
    clusters = {name: cluster for name, cluster, _ in assignments}
    assert clusters["p0"] == clusters["p1"] != clusters["p2"] and {
        row[2] for row in assignments
    } == {0}


def test_nearest_centroid_with_more_labels_than_block_size(spark):
    points_df = create_df(
        spark, POINTS_SCHEMA, to_named_points(np.random.default_rng(2).random((40, 2)))
    )
    predictions_df = nearest_centroid(
        points_df, points_df, "name", dimensions=2, block_size=6
    )
    assert (
        predictions_df.where("predicted = name").count() == predictions_df.count() == 40
    )


@pytest.mark.parametrize("size", [1, 2, 50])
def test_least_squares_with_collinear_and_constant_inputs(spark, size):
    df = spark.range(size).selectExpr(
        "ln(id + 1) AS x", "ln(3 * id + 3) AS same", "0.1D AS flat", "7 - 2 * x AS y"
    )
    prediction_expr = fit_least_squares(df, "y", ["x", "same", "flat"])
    assert df.selectExpr(f"max(abs(y - {prediction_expr}))").first()[0] < 1e-9

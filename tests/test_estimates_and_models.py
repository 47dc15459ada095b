"""Validate queries with no SQL equivalent against their error bounds or a brute-force implementation."""

import bisect
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import (
    assert_rows,
    collect_dicts,
    run_duckdb_sql,
    collect_tuples,
)
from tickermere.analytics.models import (
    PROFILE_RATIO_COLUMNS,
    VALUATION_FEATURES,
    score_scraping_anomalies,
    predict_sectors,
)
from tickermere.plans import fundamentals, history, inputs, models, prices, streams
from tickermere.plans import sql_parts as sql
from tickermere.sources.tables import spread


def select(tables, query):
    return collect_tuples(run_duckdb_sql(tables, query))


def build_profile_points(tables):
    """Return the eligible tickers, their sectors and their rank-normalized feature matrix."""
    rank_exprs = ", ".join(
        f"(rank() OVER (ORDER BY {column}) - 1) / count(*) OVER ()"
        for column in PROFILE_RATIO_COLUMNS
    )
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in PROFILE_RATIO_COLUMNS
    )
    rows = select(
        tables,
        f"WITH {sql.CURRENT} SELECT papel, setor, [{rank_exprs}] FROM current WHERE {not_null_filter}",
    )
    return (
        [row[0] for row in rows],
        [row[1] for row in rows],
        np.reshape([row[2] for row in rows], (-1, 5)),
    )


def test_approx_ticker_counts_are_within_five_percent(spark, tables):
    query = f"""WITH {sql.DATED_HISTORY_CTE}, days AS (SELECT *, {sql.utc_date_expr("process_date")} AS day FROM dated)
        SELECT kind, start, count(*), count(DISTINCT papel), count(DISTINCT (papel, process_date))
        FROM days,
             LATERAL (VALUES ('day', day), ('month', date_trunc('month', day)::DATE), ('all', NULL)) p(kind, start)
        GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in select(tables, query)}
    estimates = collect_tuples(history.approx_ticker_counts(spark, tables))
    assert_rows(
        [row[:3] for row in estimates],
        [(*period, counts[0]) for period, counts in exact_counts.items()],
    )
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.05, abs=2)


def test_approx_ratio_quantiles_have_rank_error_within_half_a_percent(spark, tables):
    query = """SELECT setor, name, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT setor, COLUMNS('^indicadores_') FROM stock_history) ON COLUMNS('^indicadores_'))
        GROUP BY ALL"""
    sorted_values = {row[:2]: row[2] for row in select(tables, query)}
    estimates = collect_tuples(fundamentals.approx_ratio_quantiles(spark, tables))
    expected = [
        (*group, pct, len(values))
        for group, values in sorted_values.items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert_rows([row[:4] for row in estimates], expected)
    for sector, ratio_name, percentile, count, estimate in estimates:
        lower_rank = bisect.bisect_left(sorted_values[sector, ratio_name], estimate)
        upper_rank = bisect.bisect_right(sorted_values[sector, ratio_name], estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.005) * count
            and upper_rank >= (percentile / 100 - 0.005) * count
        )


def test_approx_hot_tickers_finds_heavy_hitters(spark, tables):
    query = f"WITH {sql.MESSAGES_CTE} SELECT papel, count(*) FROM decoded WHERE papel IS NOT NULL GROUP BY papel"
    exact_counts = dict(select(tables, query))
    total = sum(exact_counts.values())
    estimates = collect_tuples(streams.approx_hot_tickers(spark, tables))
    assert {
        ticker for ticker, count in exact_counts.items() if count > 0.01 * total
    } <= {row[0] for row in estimates}
    for ticker, estimate, message_count in estimates:
        assert message_count == total
        assert (
            exact_counts[ticker]
            >= 0.005 * total
            >= abs(estimate - exact_counts[ticker])
        )


def test_peer_correlations_match_brute_force(spark, tables):
    query = f"""WITH {sql.DAILY_BARS_CTE},
        homes AS (SELECT papel, last(subsetor ORDER BY process_date, subsetor) AS subsetor
                  FROM dated WHERE subsetor IS NOT NULL GROUP BY papel),
        placed AS (SELECT * FROM returns JOIN homes USING (papel))
        SELECT a.papel, subsetor, b.papel, corr(a.log_return, b.log_return)
        FROM placed AS a JOIN placed AS b USING (subsetor, bar_day) WHERE a.papel != b.papel GROUP BY 1, 2, 3
        HAVING count(*) >= 20 AND count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1"""
    peer_corrs = defaultdict(dict)
    for ticker, subsector, peer, correlation in select(tables, query):
        peer_corrs[ticker, subsector][peer] = correlation
    actual = collect_tuples(prices.peer_return_correlations(spark, tables))
    expected = [
        (*key, len(corrs), statistics.fmean(corrs.values()), max(corrs.values()))
        for key, corrs in peer_corrs.items()
    ]
    assert_rows([row[:5] for row in actual], expected)
    for row in actual:
        assert peer_corrs[row[:2]][row[5]] == pytest.approx(row[4])


def test_clipped_multiples_match_brute_force_sigma_clipping(spark, tables):
    query = f"""WITH {sql.CURRENT} SELECT setor, list(indicadores_fundamentalistas_pl) FROM current
        WHERE indicadores_fundamentalistas_pl IS NOT NULL GROUP BY setor"""
    expected = [
        (sector, *brute_force.sigma_clip(values))
        for sector, values in select(tables, query)
    ]
    assert_rows(fundamentals.clipped_sector_multiples(spark, tables), expected)


def test_fitted_values_match_least_squares(spark, tables):
    columns = ["valor_de_mercado", *VALUATION_FEATURES]
    positive_filter = " AND ".join(f"{column} > 0" for column in columns)
    rows = select(
        tables,
        f"WITH {sql.CURRENT} SELECT papel, {', '.join(columns)} FROM current WHERE {positive_filter}",
    )
    log_values = np.log(
        np.array([row[1:] for row in rows], dtype=float).reshape(-1, len(columns))
    )
    design_matrix = np.column_stack([np.ones(len(rows)), log_values[:, 1:]])
    fitted_values = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 0])[0]
    ).tolist()
    expected = [
        (*row[:2], fitted, row[1] / fitted) for row, fitted in zip(rows, fitted_values)
    ]
    assert_rows(models.fit_market_value(spark, tables), expected)


def check_nearest_peers(spark, tables):
    tickers, _, points = build_profile_points(tables)
    index_by_ticker = {ticker: index for index, ticker in enumerate(tickers)}
    distance_matrix = np.linalg.norm(points[:, None] - points[None], axis=2)
    peers_by_ticker = defaultdict(list)
    for ticker, rank, peer, distance in sorted(
        collect_tuples(models.approx_nearest_peers(spark, tables))
    ):
        assert distance == pytest.approx(
            distance_matrix[index_by_ticker[ticker], index_by_ticker[peer]]
        )
        peers_by_ticker[ticker].append((rank, peer, distance))
    hits, k = [], min(5, len(tickers) - 1)
    for query_ticker in tickers:
        ranks, peers, distances = zip(*peers_by_ticker[query_ticker])
        assert ranks == tuple(range(1, k + 1)) and len({query_ticker, *peers}) == k + 1
        assert list(distances) == sorted(distances)
        hits += [
            dist <= np.sort(distance_matrix[index_by_ticker[query_ticker]])[k] + 1e-9
            for dist in distances
        ]
    assert sum(hits) >= 0.97 * len(hits)


def test_approx_nearest_peers_have_high_recall(spark, tables):
    check_nearest_peers(spark, tables)


def test_approx_nearest_peers_across_multiple_blocks(spark, large):
    check_nearest_peers(spark, large)


def test_clusters_are_compact_and_deterministic(spark, tables):
    tickers, _, points = build_profile_points(tables)
    rows = collect_tuples(models.cluster_stocks(spark, tables))
    assert_rows(models.cluster_stocks(spark, tables), rows)
    assert sorted(row[0] for row in rows) == sorted(tickers)
    if tickers:
        assignments = {row[0]: row[1:] for row in rows}
        labels, reported_distances = map(
            np.array, zip(*(assignments[ticker] for ticker in tickers))
        )
        assert set(labels) <= set(range(8))
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_distances = np.linalg.norm(
            points - [centroids[label] for label in labels], axis=1
        )
        min_distances = np.min(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
        assert reported_distances == pytest.approx(assigned_distances)
        assert np.mean(assigned_distances <= min_distances + 1e-12) >= 0.95
        assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
            (points - points.mean(axis=0)) ** 2
        )


def test_predicted_sector_has_nearest_training_centroid(spark, tables):
    tickers, sectors, points = build_profile_points(tables)
    splits = [
        "unlabelled" if sector is None else "test" if ticker < "G" else "train"
        for ticker, sector in zip(tickers, sectors)
    ]
    training_points = defaultdict(list)
    for sector, split, point in zip(sectors, splits, points):
        if split == "train":
            training_points[sector].append(point)
    centroids = {
        sector: np.mean(sector_points, axis=0)
        for sector, sector_points in training_points.items()
    }
    predictions = [
        min(
            sorted(centroids),
            key=lambda sector: np.linalg.norm(point - centroids[sector]),
        )
        for point in points
    ]
    assert_rows(
        models.classify_sector(spark, tables),
        zip(tickers, sectors, splits, predictions),
    )


def test_predicted_sector_is_null_without_training_rows(spark, awkward):
    predictions = collect_dicts(
        predict_sectors(inputs.history(spark, awkward).where("papel < 'G'"))
    )
    assert predictions and {row["predicted_setor"] for row in predictions} == {None}


def test_every_snapshot_gets_a_finite_anomaly_score(spark, tables):
    scored_df = models.snapshot_anomaly_scores(spark, tables).where(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    assert_rows(
        scored_df.select("papel", "process_date"),
        select(tables, "SELECT papel, process_date FROM stock_history"),
    )


def test_anomaly_scores_detect_errors_confirmed_by_audit(spark, large):
    """The audit provides independent labels because the model does not use the price * shares = market value rule."""
    known_errors = {
        row[:2] for row in select(large, fundamentals.MARKET_VALUE_AUDIT_SQL)
    }
    scored_df = score_scraping_anomalies(spread(inputs.history(spark, large)))
    flagged = {row[:2] for row in collect_tuples(scored_df.where("is_suspect"))}
    assert len(known_errors & flagged) >= 0.9 * len(known_errors)
    assert len(known_errors & flagged) >= 0.8 * len(flagged)

"""Statistical and machine learning models built on ticker fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tickermere.operators.anomalies import score_anomalies
from tickermere.operators.latest import get_latest_values
from tickermere.operators.learning import k_means, fit_least_squares, nearest_centroid
from tickermere.operators.neighbours import nearest_neighbours
from tickermere.operators.ranks import count_below
from tickermere.session import materialize
from tickermere.stocks import (
    KEY_COLUMN,
    RATIO_PREFIX,
    SNAPSHOT_KEY_COLUMNS,
    TIME_COLUMN,
)

# Business profile features: gross margin, asset turnover, debt to equity, current ratio and price to book.
PROFILE_RATIO_COLUMNS = tuple(
    RATIO_PREFIX + name
    for name in (
        "marg_bruta_perc",
        "giro_ativos",
        "div_br_patrim",
        "liquidez_corr",
        "pvp",
    )
)
# Equity, assets, revenue and profit.
VALUATION_FEATURES = (
    "balanco_patrimonial_patrim_liq",
    "balanco_patrimonial_ativo",
    "receita_liquida_ultimos_12_meses",
    "lucro_liquido_ultimos_12_meses",
)
NUM_PEERS = 5
NUM_CLUSTERS = 8
FIRST_TRAINING_TICKER = "G"
ANOMALY_THRESHOLD_SIGMAS = 6


def build_ratio_features(history: DataFrame) -> DataFrame:
    """Return the sector (``setor``) and feature vector (``point``) of each ticker that has all profile ratios.

    Each feature is the fraction of those tickers with a lower ratio, so neither units nor outliers distort distances.
    """
    current = get_latest_values(
        history, KEY_COLUMN, TIME_COLUMN, ["setor", *PROFILE_RATIO_COLUMNS]
    )
    eligible = materialize(current.dropna(subset=list(PROFILE_RATIO_COLUMNS)))
    num_tickers = max(eligible.count(), 1)
    rank_cols = {
        f"below_{index}": name for index, name in enumerate(PROFILE_RATIO_COLUMNS)
    }
    features_expr = (
        f"array({', '.join(f'{name} / {num_tickers}' for name in rank_cols)}) AS point"
    )
    return materialize(
        count_below(eligible, rank_cols).selectExpr(KEY_COLUMN, "setor", features_expr)
    )


def find_comparable_tickers(
    history: DataFrame, num_peers: int = NUM_PEERS
) -> DataFrame:
    """Find each ticker's nearest neighbours by ratio features."""
    features = build_ratio_features(history).withColumnRenamed(KEY_COLUMN, "name")
    return nearest_neighbours(
        features, len(PROFILE_RATIO_COLUMNS), num_peers
    ).withColumnRenamed("name", KEY_COLUMN)


def cluster_profiles(history: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster tickers by their ratio features using k-means."""
    return k_means(
        build_ratio_features(history),
        KEY_COLUMN,
        len(PROFILE_RATIO_COLUMNS),
        num_clusters,
    )


def predict_sectors(history: DataFrame) -> DataFrame:
    """Predict sectors by nearest centroid. Labelled tickers sorting before ``FIRST_TRAINING_TICKER`` form the test set."""
    split_expr = f"""CASE WHEN setor IS NULL THEN 'unlabelled'
        WHEN papel < '{FIRST_TRAINING_TICKER}' THEN 'test' ELSE 'train' END"""
    features = build_ratio_features(history).selectExpr("*", f"{split_expr} AS split")
    predictions = nearest_centroid(
        features.where("split = 'train'"), features, "setor", len(PROFILE_RATIO_COLUMNS)
    )
    return predictions.selectExpr(
        KEY_COLUMN, "setor", "split", "predicted AS predicted_setor"
    )


def estimate_fair_values(history: DataFrame) -> DataFrame:
    """Fit a log-log regression of market value on fundamentals. A ``value_ratio`` below 1 suggests undervaluation."""
    fields = ["valor_de_mercado", *VALUATION_FEATURES]
    all_positive = " AND ".join(f"{name} > 0" for name in fields)
    eligible = materialize(
        get_latest_values(history, KEY_COLUMN, TIME_COLUMN, fields).where(all_positive)
    )
    prediction_expr = fit_least_squares(
        eligible, "ln(valor_de_mercado)", [f"ln({name})" for name in VALUATION_FEATURES]
    )
    return eligible.selectExpr(
        KEY_COLUMN,
        "valor_de_mercado",
        f"exp({prediction_expr}) AS fitted_value",
        "valor_de_mercado / fitted_value AS value_ratio",
    )


def score_scraping_anomalies(history: DataFrame) -> DataFrame:
    """Score each row against its ticker's other rows to detect scraping errors that pass contract validation."""
    numeric_cols = [
        field.name
        for field in history.schema
        if isinstance(field.dataType, NumericType)
    ]
    scored = score_anomalies(
        history, KEY_COLUMN, numeric_cols, keep=SNAPSHOT_KEY_COLUMNS
    )
    return scored.selectExpr(
        "*", f"anomaly_score > {ANOMALY_THRESHOLD_SIGMAS} AS is_suspect"
    )

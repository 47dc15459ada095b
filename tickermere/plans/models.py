"""Machine learning models trained on the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics import models
from tickermere.plans import inputs


def approx_nearest_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by current financial ratios."""
    return models.find_comparable_tickers(inputs.history(spark, sf_dir))


def cluster_stocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the tickers into eight clusters by current financial ratios."""
    return models.cluster_profiles(inputs.history(spark, sf_dir))


def classify_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on financial ratios and predict a sector for every ticker, including unlabelled ones."""
    return models.predict_sectors(inputs.history(spark, sf_dir))


def fit_market_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a market value model on financial statements to identify potentially undervalued or overvalued tickers."""
    return models.estimate_fair_values(inputs.history(spark, sf_dir))


def snapshot_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every snapshot against its ticker's baseline across all numeric fields to detect scraping errors."""
    return models.score_scraping_anomalies(inputs.table(spark, sf_dir, "stock_history"))

"""Daily price bars and derived risk and trend metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics import prices
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql


def daily_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample irregular snapshots into daily OHLC bars with returns."""
    return prices.daily_bars(inputs.history(spark, sf_dir))


DAILY_PRICE_BARS_SQL = f"""WITH {sql.DAILY_BARS_CTE} SELECT * FROM bars"""


def rolling_price_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's rolling 20-bar mean and volatility and 30-day range for every daily bar."""
    return prices.rolling_stats(inputs.history(spark, sf_dir))


ROLLING_PRICE_STATS_SQL = f"""
WITH {sql.DAILY_BARS_CTE}
SELECT papel, bar_day, close_price,
       CASE WHEN count(*) OVER last_bars = 20 THEN avg(close_price) OVER last_bars END AS mean_20,
       CASE WHEN count(day_return) OVER last_bars = 20 THEN stddev_samp(day_return) OVER last_bars END AS volatility_20,
       max(close_price) OVER last_days AS high_30d, min(close_price) OVER last_days AS low_30d
FROM bars
WINDOW last_bars AS (PARTITION BY papel ORDER BY bar_day ROWS 19 PRECEDING),
       last_days AS (PARTITION BY papel ORDER BY bar_day RANGE INTERVAL 29 DAYS PRECEDING)
"""


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return prices.max_drawdowns(inputs.history(spark, sf_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.DAILY_BARS_CTE},
falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY papel ORDER BY bar_day) AS peak,
           1 - (close_price * 100)::BIGINT / (peak * 100)::BIGINT AS drawdown
    FROM bars),
worst AS (
    SELECT papel, drawdown, peak, CASE WHEN drawdown > 0 THEN bar_day END AS trough_day FROM falls
    QUALIFY row_number() OVER (PARTITION BY papel ORDER BY drawdown DESC, bar_day) = 1)
SELECT papel, drawdown, min(bar_day) FILTER (bar_day < trough_day AND close_price = peak) AS peak_day, trough_day,
       min(bar_day) FILTER (bar_day > trough_day AND close_price >= peak) AS recovery_day
FROM worst JOIN bars USING (papel) GROUP BY papel, drawdown, trough_day
"""


def smoothed_price_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each ticker's closing prices."""
    return prices.exponential_moving_averages(inputs.history(spark, sf_dir))


SMOOTHED_PRICE_TREND_SQL = f"""
WITH {sql.DAILY_BARS_CTE}
SELECT papel, bar_day, close_price,
       list_reduce(closes, lambda held, price: 2 / 13 * price + 11 / 13 * held) AS fast_average,
       list_reduce(closes, lambda held, price: 2 / 27 * price + 25 / 27 * held) AS slow_average
FROM (SELECT *, list(close_price::DOUBLE) OVER (PARTITION BY papel ORDER BY bar_day) AS closes FROM bars)
"""


def daily_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the top ten gainers and top ten losers of each trading day."""
    return prices.top_movers(inputs.history(spark, sf_dir))


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.DATED_HISTORY_CTE},
moves AS (
    SELECT papel, {sql.utc_date_expr("data_ult_cot")} AS quote_day,
           last(oscilacoes_dia_perc ORDER BY process_date, oscilacoes_dia_perc) AS change_perc
    FROM dated WHERE data_ult_cot IS NOT NULL AND oscilacoes_dia_perc IS NOT NULL GROUP BY ALL)
SELECT quote_day, IF(change_perc > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY quote_day, side ORDER BY abs(change_perc) DESC, papel)::INT AS place,
       papel, change_perc
FROM moves WHERE change_perc != 0 QUALIFY place <= 10
"""


def sector_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compound daily returns into an equal-weighted price index per sector."""
    return prices.sector_indices(inputs.history(spark, sf_dir))


SECTOR_INDEX_SQL = f"""
WITH {sql.DAILY_BARS_CTE},
sectors AS (
    SELECT papel, {sql.utc_date_expr("process_date")} AS bar_day, last(setor ORDER BY process_date, setor) AS setor
    FROM dated WHERE setor IS NOT NULL GROUP BY ALL)
SELECT setor, bar_day, count(*) AS tickers, exp(avg(log_return)) AS day_factor,
       100 * product(day_factor) OVER (PARTITION BY setor ORDER BY bar_day) AS index_level
FROM returns ASOF JOIN sectors USING (papel, bar_day) GROUP BY setor, bar_day
"""


def market_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's beta and its correlation with the market return."""
    return prices.betas(inputs.history(spark, sf_dir))


MARKET_BETA_SQL = f"""
WITH {sql.DAILY_BARS_CTE}
SELECT papel, count(*) AS return_days,
       CASE WHEN count(DISTINCT market) = 1 THEN NULL WHEN count(DISTINCT log_return) = 1 THEN 0
            ELSE regr_slope(log_return, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1 THEN corr(log_return, market) END
           AS correlation
FROM (SELECT *, avg(log_return) OVER (PARTITION BY bar_day) AS market FROM returns)
GROUP BY papel HAVING count(*) >= 20
"""


def peer_return_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each ticker's returns with its subsector peers and identify the most correlated peer."""
    return prices.peer_correlations(inputs.history(spark, sf_dir))


def share_class_premiums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily premium of a company's other share classes over its common shares."""
    return prices.class_premiums(inputs.history(spark, sf_dir))


SHARE_CLASS_PREMIUMS_SQL = f"""
WITH {sql.DAILY_BARS_CTE}
SELECT own.papel, own.bar_day, common.papel AS common_papel, own.close_price / common.close_price AS price_ratio,
       avg(price_ratio) OVER (PARTITION BY own.papel ORDER BY own.bar_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
           AS usual_ratio
FROM bars AS own
JOIN bars AS common ON common.papel = regexp_extract(own.papel, '[A-Z]+') || '3' AND common.bar_day = own.bar_day
WHERE regexp_full_match(own.papel, '[A-Z]+[0-9]+') AND own.papel != common.papel
"""


def messages_with_prior_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each message to the preceding stored price and compute the price change."""
    return prices.with_prior_snapshots(
        inputs.messages(spark, sf_dir), inputs.history(spark, sf_dir)
    )


MESSAGES_WITH_PRIOR_SNAPSHOT_SQL = f"""
WITH {sql.MESSAGES_CTE},
priors AS (
    SELECT papel AS ticker, process_date AS prior_date, max(cotacao) AS prior_cotacao
    FROM stock_history WHERE cotacao IS NOT NULL AND process_date IS NOT NULL GROUP BY ALL)
SELECT message_id, papel, process_date, cotacao, prior_date, prior_cotacao, cotacao - prior_cotacao AS price_change
FROM snapshots ASOF LEFT JOIN priors ON papel = ticker AND process_date > prior_date
"""

"""Queries for financial statements, valuations and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics import fundamentals
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql


def quarterly_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each ticker's quarterly results from snapshots, with a restatement flag and revenue growth."""
    return fundamentals.statements(inputs.history(spark, sf_dir))


QUARTERLY_STATEMENTS_SQL = f"""
WITH {sql.DATED_HISTORY_CTE},
reports AS (
    SELECT papel, {sql.utc_date_expr("ult_balanco_processado")} AS statement_date, process_date,
           receita_liquida_ultimos_3_meses AS sales, lucro_liquido_ultimos_3_meses AS earnings
    FROM dated WHERE ult_balanco_processado IS NOT NULL),
quarters AS (
    SELECT papel, statement_date, min(process_date) AS first_seen,
           last(sales ORDER BY process_date, sales) FILTER (sales IS NOT NULL) AS revenue,
           last(earnings ORDER BY process_date, earnings) FILTER (earnings IS NOT NULL) AS profit,
           count(DISTINCT sales) > 1 OR count(DISTINCT earnings) > 1 AS restated
    FROM reports GROUP BY ALL)
SELECT *, CASE WHEN lag(revenue) OVER in_time > 0 THEN revenue / lag(revenue) OVER in_time - 1 END AS revenue_growth
FROM quarters WINDOW in_time AS (PARTITION BY papel ORDER BY statement_date)
"""


def market_value_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find snapshots where price times share count does not match market value, e.g. because of a parsing error."""
    return fundamentals.find_market_value_mismatches(inputs.history(spark, sf_dir))


MARKET_VALUE_AUDIT_SQL = """
SELECT papel, process_date, cotacao, nro_acoes, valor_de_mercado, cotacao::DECIMAL(38, 2) * nro_acoes AS implied_value
FROM stock_history
WHERE abs((cotacao * 100)::HUGEINT * nro_acoes - valor_de_mercado::HUGEINT * 100) > abs(valor_de_mercado::HUGEINT)
"""


def sector_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up current market metrics by subsector, sector and grand total."""
    return fundamentals.market_rollup(inputs.history(spark, sf_dir))


SECTOR_ROLLUP_SQL = f"""
WITH {sql.CURRENT},
companies AS (
    SELECT grouping(setor, subsetor) AS depth, setor, subsetor, empresa, max(valor_de_mercado) AS worth
    FROM current WHERE empresa IS NOT NULL GROUP BY empresa, ROLLUP (setor, subsetor)),
totals AS (
    SELECT grouping(setor, subsetor) AS depth, setor, subsetor, count(*) AS tickers,
           count(DISTINCT empresa) AS companies, sum(vol_med_2m)::DECIMAL(38, 0) AS turnover,
           median(indicadores_fundamentalistas_pl::DOUBLE) FILTER (indicadores_fundamentalistas_pl > 0) AS median_pl
    FROM current GROUP BY ROLLUP (setor, subsetor))
SELECT CASE depth WHEN 0 THEN 'subsector' WHEN 1 THEN 'sector' ELSE 'total' END AS rollup_level,
       setor, subsetor, tickers, companies,
       (SELECT sum(worth)::DECIMAL(38, 0) FROM companies AS own
        WHERE own.depth = totals.depth AND own.setor IS NOT DISTINCT FROM totals.setor
          AND own.subsetor IS NOT DISTINCT FROM totals.subsetor) AS market_value,
       turnover, median_pl
FROM totals
"""


def value_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 30 tickers by combined rank of low EV/EBIT and high return on invested capital (ROIC)."""
    return fundamentals.screen_stocks(inputs.history(spark, sf_dir))


VALUE_SCREEN_SQL = f"""
WITH {sql.CURRENT},
ranked AS (
    SELECT papel, indicadores_fundamentalistas_ev_ebit AS ev_ebit, indicadores_fundamentalistas_roic_perc AS roic,
           rank() OVER (ORDER BY ev_ebit) AS cheap_rank, rank() OVER (ORDER BY roic DESC) AS quality_rank
    FROM current WHERE ev_ebit > 0 AND roic > 0)
SELECT papel, row_number() OVER (ORDER BY cheap_rank + quality_rank, papel)::INT AS place, * EXCLUDE (papel)
FROM ranked QUALIFY place <= 30
"""


def peer_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentile rank of each ticker's current ratios within its sector."""
    return fundamentals.sector_percentiles(inputs.history(spark, sf_dir))


PEER_PERCENTILES_SQL = f"""
WITH {sql.CURRENT},
ratios AS (
    UNPIVOT (SELECT papel, setor, COLUMNS('^indicadores_') FROM current WHERE setor IS NOT NULL)
    ON COLUMNS('^indicadores_') INTO NAME field_name VALUE field_value)
SELECT papel, field_name, setor, field_value, count(*) OVER sector AS peers,
       (rank() OVER (sector ORDER BY field_value) - 1) / peers AS share_below,
       median(field_value::DOUBLE) OVER sector AS peer_median
FROM ratios WINDOW sector AS (PARTITION BY setor, field_name)
"""


def approx_ratio_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of each ratio per sector over the full history."""
    return fundamentals.ratio_quantiles(inputs.history(spark, sf_dir))


def clipped_sector_multiples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each sector's typical price-to-earnings ratio, removing outliers by iterative sigma clipping."""
    return fundamentals.sigma_clipped_multiples(inputs.history(spark, sf_dir))


def company_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tickers into companies, across share classes and any chain of ticker and name changes."""
    return fundamentals.resolve_ticker_lineages(inputs.history(spark, sf_dir))


COMPANY_LINEAGE_SQL = """
WITH RECURSIVE
namings AS (SELECT DISTINCT papel, nullif(empresa, '') AS name FROM stock_history WHERE papel IS NOT NULL),
reach(papel, relative) AS (
    SELECT papel, papel FROM namings
    UNION
    SELECT reach.papel, other.papel
    FROM reach JOIN namings AS own ON own.papel = reach.relative JOIN namings AS other ON other.name = own.name)
SELECT reach.papel, min(relative) AS lineage, count(DISTINCT relative) AS tickers, count(DISTINCT name) AS company_names
FROM reach JOIN namings ON namings.papel = reach.relative GROUP BY reach.papel
"""


def ratio_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest ratios against next-month returns, using point-in-time month-end data to avoid look-ahead bias."""
    return fundamentals.backtest_ratios(inputs.history(spark, sf_dir))


RATIO_BACKTEST_SQL = f"""
WITH closing AS (
    SELECT *, date_trunc('month', {sql.utc_date_expr("process_date")})::DATE AS month_start FROM stock_history
    WHERE papel IS NOT NULL AND process_date IS NOT NULL AND cotacao > 0
    QUALIFY rank() OVER (PARTITION BY papel, month_start ORDER BY process_date DESC) = 1),
ends AS (SELECT papel, month_start, max(cotacao) AS price, max(COLUMNS('^indicadores_.*')) FROM closing GROUP BY ALL),
ranked AS (
    SELECT *, (1 + 5 * (rank() OVER (peers ORDER BY known) - 1) // count(*) OVER peers)::INT AS quintile
    FROM (UNPIVOT ends ON COLUMNS('^indicadores_.*') INTO NAME field_name VALUE known)
    WINDOW peers AS (PARTITION BY month_start, field_name))
SELECT ranked.month_start, field_name, quintile, count(*) AS tickers, count(later.price) AS priced_tickers,
       avg(later.price::DOUBLE / ranked.price) AS mean_growth,
       median(later.price::DOUBLE / ranked.price) AS median_growth
FROM ranked LEFT JOIN ends AS later
  ON later.papel = ranked.papel AND later.month_start = ranked.month_start + INTERVAL 1 MONTH
GROUP BY ALL
"""

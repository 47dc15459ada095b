"""Price time series derived from the stock history.

Snapshots are first aggregated to one bar per ticker and day, so a window over a ticker's bars contains at most one
row per calendar day, regardless of scrape frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import matches
from tickermere.functions.times import utc_day
from tickermere.operators.correlation import correlate_within_groups
from tickermere.operators.joins import null_safe_join
from tickermere.operators.latest import get_latest_values
from tickermere.operators.ordered import as_of_join
from tickermere.operators.smoothing import exponential_averages
from tickermere.session import materialize
from tickermere.stocks import (
    HAS_SNAPSHOT_KEY,
    KEY_COLUMN,
    SNAPSHOT_KEY_COLUMNS,
    TIME_COLUMN,
    extract_quotes,
    price_ratio,
)

ROLLING_WINDOW_BARS = 20
RANGE_DAYS = 30
MOVERS_PER_SIDE = 10
INDEX_BASE = 100
TREND_SPANS = {"fast_average": 12, "slow_average": 26}
COMMON_SHARE_CLASS = "3"
# Means of identical returns can differ by this much due to floating-point rounding.
ROUNDING_TOLERANCE = 1e-14

_TICKER_DAY_WINDOW = "PARTITION BY papel ORDER BY bar_day"
_BAR_DAY = f"{utc_day(TIME_COLUMN)} AS bar_day"
_DAY_RETURN = f"{price_ratio('close_price', f'lag(close_price) OVER ({_TICKER_DAY_WINDOW})')} - 1 AS day_return"


def _filter_priced_snapshots(history: DataFrame) -> DataFrame:
    return history.where(f"{HAS_SNAPSHOT_KEY} AND cotacao > 0")


def daily_bars(history: DataFrame) -> DataFrame:
    """Compute OHLC bars per ticker and UTC day, with the return since the previous bar.

    When several prices share a timestamp, the highest is used for the open or close.
    """
    return (
        _filter_priced_snapshots(history)
        .groupBy(*SNAPSHOT_KEY_COLUMNS)
        .agg(F.expr("max(cotacao) AS highest"), F.expr("min(cotacao) AS lowest"))
        .groupBy(KEY_COLUMN, F.expr(_BAR_DAY))
        .agg(
            F.expr("min_by(highest, process_date) AS open_price"),
            F.expr("max(highest) AS high_price"),
            F.expr("min(lowest) AS low_price"),
            F.expr("max_by(highest, process_date) AS close_price"),
            F.expr("count(*) AS snapshots"),
        )
        .selectExpr("*", _DAY_RETURN)
    )


def daily_closes(history: DataFrame) -> DataFrame:
    """Compute the same ``close_price`` and ``day_return`` as :func:`daily_bars`, with one fewer shuffle."""
    return (
        _filter_priced_snapshots(history)
        .groupBy(KEY_COLUMN, F.expr(_BAR_DAY))
        .agg(F.expr("max(struct(process_date, cotacao)).cotacao AS close_price"))
        .selectExpr("*", _DAY_RETURN)
    )


def _log_returns(history: DataFrame) -> DataFrame:
    returns = daily_closes(history).where("day_return IS NOT NULL")
    return returns.selectExpr(KEY_COLUMN, "bar_day", "ln(1 + day_return) AS log_return")


def rolling_stats(history: DataFrame) -> DataFrame:
    """Compute each ticker's 20-bar moving average and volatility, and its 30-day closing high and low."""
    row_window = f"OVER ({_TICKER_DAY_WINDOW} ROWS BETWEEN {ROLLING_WINDOW_BARS - 1} PRECEDING AND CURRENT ROW)"
    range_window = f"OVER ({_TICKER_DAY_WINDOW} RANGE BETWEEN {RANGE_DAYS - 1} PRECEDING AND CURRENT ROW)"
    bar_number = f"row_number() OVER ({_TICKER_DAY_WINDOW})"
    return daily_closes(history).selectExpr(
        KEY_COLUMN,
        "bar_day",
        "close_price",
        f"IF({bar_number} >= {ROLLING_WINDOW_BARS}, avg(double(close_price)) {row_window}, NULL) AS mean_20",
        f"IF({bar_number} > {ROLLING_WINDOW_BARS}, stddev_samp(day_return) {row_window}, NULL) AS volatility_20",
        f"max(close_price) {range_window} AS high_30d",
        f"min(close_price) {range_window} AS low_30d",
    )


def max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    peak = f"max(struct(close_price AS price, -unix_date(bar_day) AS earliness, bar_day AS day)) OVER ({_TICKER_DAY_WINDOW})"
    trough = f"min(struct({price_ratio('close_price', 'peak.price')} AS share, bar_day AS day, peak))"
    has_recovered = "bar_day > worst.day AND close_price >= worst.peak.price"
    return (
        daily_closes(history)
        .selectExpr("*", f"{peak} AS peak")
        .selectExpr("*", f"{trough} OVER (PARTITION BY papel) AS worst")
        .groupBy(KEY_COLUMN, "worst")
        .agg(F.expr(f"min(IF({has_recovered}, bar_day, NULL)) AS recovery"))
        .selectExpr(
            KEY_COLUMN,
            "1 - worst.share AS drawdown",
            "IF(worst.share < 1, worst.peak.day, NULL) AS peak_day",
            "IF(worst.share < 1, worst.day, NULL) AS trough_day",
            "IF(worst.share < 1, recovery, NULL) AS recovery_day",
        )
    )


def exponential_moving_averages(history: DataFrame) -> DataFrame:
    """Compute fast and slow exponential moving averages of each ticker's closing prices."""
    return exponential_averages(
        daily_closes(history).drop("day_return"),
        KEY_COLUMN,
        "bar_day",
        "close_price",
        TREND_SPANS,
    )


def top_movers(history: DataFrame) -> DataFrame:
    """Rank the top gainers and losers per quote day. Each task keeps only its local top N before the shuffle."""
    rank = "row_number() OVER (PARTITION BY quote_day, side ORDER BY abs(change_perc) DESC, papel)"
    return (
        history.where(
            f"{HAS_SNAPSHOT_KEY} AND data_ult_cot IS NOT NULL AND oscilacoes_dia_perc IS NOT NULL"
        )
        .groupBy(KEY_COLUMN, F.expr(f"{utc_day('data_ult_cot')} AS quote_day"))
        .agg(
            F.expr(
                "max(struct(process_date, oscilacoes_dia_perc AS change)).change AS change_perc"
            )
        )
        .where("change_perc != 0")
        .selectExpr("*", "IF(change_perc > 0, 'gain', 'loss') AS side")
        .selectExpr("quote_day", "side", f"{rank} AS place", KEY_COLUMN, "change_perc")
        .where(f"place <= {MOVERS_PER_SIDE}")
    )


def sector_indices(history: DataFrame) -> DataFrame:
    """Compound the geometric mean of daily returns into an index per sector, using the sector as of each bar's date."""
    daily_snapshots = (
        history.where(HAS_SNAPSHOT_KEY)
        .groupBy(KEY_COLUMN, F.expr(_BAR_DAY))
        .agg(
            F.expr(
                "max(IF(cotacao > 0, struct(process_date, cotacao), NULL)).cotacao AS close_price"
            ),
            F.expr(
                "max(IF(setor IS NOT NULL, struct(process_date, setor), NULL)).setor AS shown"
            ),
        )
    )
    return (
        daily_snapshots.selectExpr(
            "*", f"last(shown, true) OVER ({_TICKER_DAY_WINDOW}) AS setor"
        )
        .where("close_price IS NOT NULL")
        .selectExpr("*", _DAY_RETURN)
        .where("day_return IS NOT NULL AND setor IS NOT NULL")
        .groupBy("setor", "bar_day")
        .agg(F.expr("count(*) AS tickers"), F.expr("avg(ln(1 + day_return)) AS growth"))
        .selectExpr(
            "* EXCEPT (growth)",
            "exp(growth) AS day_factor",
            f"{INDEX_BASE} * exp(sum(growth) OVER (PARTITION BY setor ORDER BY bar_day)) AS index_level",
        )
    )


def betas(history: DataFrame) -> DataFrame:
    """Regress each ticker's daily log returns on the market return, defined as the mean across all tickers."""
    returns = materialize(_log_returns(history))
    # Safe to broadcast: one row per calendar day, regardless of the number of tickers.
    market_returns = F.broadcast(
        returns.groupBy("bar_day").agg(F.expr("avg(log_return) AS market"))
    )
    market_has_variance = f"max(market) - min(market) > {ROUNDING_TOLERANCE}"
    ticker_has_variance = "max(log_return) > min(log_return)"
    covariance = "covar_pop(log_return, market)"
    beta = f"IF({ticker_has_variance}, try_divide({covariance}, var_pop(market)), 0)"
    correlation = (
        f"try_divide({covariance}, sqrt(var_pop(market) * var_pop(log_return)))"
    )
    return (
        null_safe_join(returns, market_returns, ["bar_day"])
        .groupBy(KEY_COLUMN)
        .agg(
            F.expr("count(*) AS return_days"),
            F.expr(f"IF({market_has_variance}, {beta}, NULL) AS beta"),
            F.expr(
                f"IF({market_has_variance} AND {ticker_has_variance}, {correlation}, NULL) AS correlation"
            ),
        )
        .where(f"return_days >= {ROLLING_WINDOW_BARS}")
    )


def peer_correlations(history: DataFrame) -> DataFrame:
    """Summarize the correlation of each ticker's daily log returns with its peers in its latest subsector."""
    subsectors = get_latest_values(
        history.where("subsetor IS NOT NULL"), KEY_COLUMN, TIME_COLUMN, ["subsetor"]
    )
    return_series = (
        _log_returns(history)
        .groupBy(KEY_COLUMN)
        .agg(
            F.expr(
                "collect_list(struct(unix_date(bar_day) AS day, log_return)) AS returns"
            )
        )
        .where(f"size(returns) >= {ROLLING_WINDOW_BARS}")
        .join(subsectors, KEY_COLUMN)
        .select(KEY_COLUMN, "subsetor", "returns.day", "returns.log_return")
        .toDF("name", "group_name", "periods", "readings")
    )
    summary = correlate_within_groups(materialize(return_series), ROLLING_WINDOW_BARS)
    return summary.withColumnsRenamed({"name": KEY_COLUMN, "group_name": "subsetor"})


def class_premiums(history: DataFrame) -> DataFrame:
    """Compute the daily price ratio of each non-common share class to the common share, and its trailing average."""
    valid_ticker_history = history.where(matches(KEY_COLUMN, r"[A-Z]+\d+"))
    closes = daily_closes(valid_ticker_history).selectExpr(
        KEY_COLUMN,
        "bar_day",
        "close_price",
        f"regexp_replace(papel, '[0-9]+', '{COMMON_SHARE_CLASS}') AS common_papel",
    )
    common_closes = closes.where("papel = common_papel").selectExpr(
        "common_papel", "bar_day", "close_price AS common_price"
    )
    trailing_avg = f"avg(price_ratio) OVER ({_TICKER_DAY_WINDOW} ROWS BETWEEN {ROLLING_WINDOW_BARS} PRECEDING AND 1 PRECEDING)"
    return (
        null_safe_join(
            closes.where("papel != common_papel"),
            common_closes,
            ["common_papel", "bar_day"],
        )
        .selectExpr(
            KEY_COLUMN,
            "bar_day",
            "common_papel",
            f"{price_ratio('close_price', 'common_price')} AS price_ratio",
        )
        .selectExpr("*", f"{trailing_avg} AS usual_ratio")
    )


def with_prior_snapshots(messages: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each message to its ticker's latest stored price strictly before the message timestamp."""
    quotes = materialize(extract_quotes(messages, ["message_id"]))
    prices = history.where("cotacao IS NOT NULL").select(
        *SNAPSHOT_KEY_COLUMNS, "cotacao"
    )
    return as_of_join(quotes, prices, KEY_COLUMN, TIME_COLUMN).selectExpr(
        "* EXCEPT (nearest)",
        "nearest.process_date AS prior_date",
        "nearest.cotacao AS prior_cotacao",
        "cotacao - nearest.cotacao AS price_change",
    )

"""Financial statements, valuations and peer comparisons derived from the stock history.

A ticker's *current* value for a field is the maximum non-null value among its rows with the latest timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted
from tickermere.functions.times import utc_day, utc_month
from tickermere.operators.clipping import sigma_clip
from tickermere.operators.columns import SALT_COL, unpivot_fields, with_salt
from tickermere.operators.components import connected_components
from tickermere.operators.joins import null_safe_join
from tickermere.operators.latest import get_latest_values
from tickermere.operators.ranks import count_below, medians, value_ranks
from tickermere.session import materialize
from tickermere.stocks import (
    HAS_SNAPSHOT_KEY,
    KEY_COLUMN,
    RATIO_PREFIX,
    SNAPSHOT_KEY_COLUMNS,
    TIME_COLUMN,
    price_ratio,
    get_ratio_fields,
)

PRICE_TO_EARNINGS = RATIO_PREFIX + "pl"
AUDIT_TOLERANCE_PERCENT = 1
SCREEN_TOP_N = 30
PERCENTILES = (1, 25, 50, 75, 99)
# This sketch size typically keeps the rank error of an estimated percentile within 0.1%.
QUANTILE_SKETCH_SIZE = 3000


def statements(history: DataFrame) -> DataFrame:
    """Return the last reported revenue and profit per ticker and quarter, with a restatement flag and revenue growth."""
    line_items = {
        "revenue": "receita_liquida_ultimos_3_meses",
        "profit": "lucro_liquido_ultimos_3_meses",
    }
    latest_amounts = [
        F.expr(
            f"max(IF({field} IS NULL, NULL, struct(process_date, {field} AS amount))).amount AS {name}"
        )
        for name, field in line_items.items()
    ]
    is_restated = " OR ".join(
        f"NOT min({field}) <=> max({field})" for field in line_items.values()
    )
    previous_revenue = "lag(revenue) OVER (PARTITION BY papel ORDER BY statement_date)"
    return (
        history.where(f"{HAS_SNAPSHOT_KEY} AND ult_balanco_processado IS NOT NULL")
        .groupBy(
            KEY_COLUMN, F.expr(f"{utc_day('ult_balanco_processado')} AS statement_date")
        )
        .agg(
            F.expr("min(process_date) AS first_seen"),
            *latest_amounts,
            F.expr(f"({is_restated}) AS restated"),
        )
        .selectExpr(
            "*",
            f"IF({previous_revenue} > 0, revenue / {previous_revenue} - 1, NULL) AS revenue_growth",
        )
    )


def find_market_value_mismatches(history: DataFrame) -> DataFrame:
    """Return rows where price times share count differs from the reported market value by more than 1%."""
    reported_value = "CAST(valor_de_mercado AS DECIMAL(20, 0))"
    implied_value = "cotacao * nro_acoes"
    return history.where(
        f"abs({implied_value} - {reported_value}) * 100 > abs({reported_value}) * {AUDIT_TOLERANCE_PERCENT}"
    ).selectExpr(
        *SNAPSHOT_KEY_COLUMNS,
        "cotacao",
        "nro_acoes",
        "valor_de_mercado",
        f"CAST({implied_value} AS DECIMAL(38, 2)) AS implied_value",
    )


def market_rollup(history: DataFrame) -> DataFrame:
    """Roll up current values by subsector, sector and grand total. A company with several share classes counts once."""
    group_cols = ["rollup_level", "setor", "subsetor"]
    fields = [
        "setor",
        "subsetor",
        "empresa",
        "valor_de_mercado",
        "vol_med_2m",
        PRICE_TO_EARNINGS,
    ]
    levels_expr = "stack(3, 'subsector', setor, subsetor, 'sector', setor, NULL, 'total', NULL, NULL)"
    tickers_by_level = materialize(
        get_latest_values(history, KEY_COLUMN, TIME_COLUMN, fields)
    ).selectExpr(
        "* EXCEPT (setor, subsetor)", f"{levels_expr} AS ({', '.join(group_cols)})"
    )
    per_company = tickers_by_level.groupBy(*group_cols, "empresa").agg(
        F.expr("count(*) AS tickers"),
        F.expr("CAST(max(valor_de_mercado) AS DECIMAL(38, 0)) AS market_value"),
        F.expr("sum(CAST(vol_med_2m AS DECIMAL(38, 0))) AS turnover"),
    )
    empty_total = history.sparkSession.sql(
        "SELECT 'total' AS rollup_level, 0L AS tickers"
    )
    totals = (
        per_company.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(tickers) AS tickers"),
            F.expr("count(empresa) AS companies"),
            F.expr("sum(IF(empresa IS NULL, NULL, market_value)) AS market_value"),
            F.expr("sum(turnover) AS turnover"),
        )
    )
    ranks = value_ranks(
        tickers_by_level.where(f"{PRICE_TO_EARNINGS} > 0"),
        group_cols,
        PRICE_TO_EARNINGS,
    )
    median_pl = medians(ranks, group_cols, PRICE_TO_EARNINGS).withColumnRenamed(
        "median", "median_pl"
    )
    return null_safe_join(totals, median_pl, group_cols, "left")


def screen_stocks(history: DataFrame, top_n: int = SCREEN_TOP_N) -> DataFrame:
    """Rank tickers by low EV/EBIT and by high ROIC, and return the ``top_n`` with the lowest rank sum."""
    aliases = {RATIO_PREFIX + "ev_ebit": "ev_ebit", RATIO_PREFIX + "roic_perc": "roic"}
    current = get_latest_values(
        history, KEY_COLUMN, TIME_COLUMN, list(aliases)
    ).withColumnsRenamed(aliases)
    eligible = materialize(current.where("ev_ebit > 0 AND roic > 0"))
    ranked = count_below(
        eligible, {"cheaper": "ev_ebit", "better": "-roic"}
    ).selectExpr(
        "cheaper + better AS score",
        KEY_COLUMN,
        "ev_ebit",
        "roic",
        "cheaper + 1 AS cheap_rank",
        "better + 1 AS quality_rank",
    )
    return (
        ranked.orderBy("score", KEY_COLUMN)
        .limit(top_n)
        .selectExpr("posexplode(sort_array(collect_list(struct(*)))) AS (ahead, pick)")
        .selectExpr("pick.*", "ahead + 1 AS place")
        .select(KEY_COLUMN, "place", "ev_ebit", "roic", "cheap_rank", "quality_rank")
    )


def sector_percentiles(history: DataFrame) -> DataFrame:
    """Compute the percentile rank of each ticker's current ratios within its sector."""
    ratios = get_ratio_fields(history)
    group_cols = ["setor", "field_name"]
    current = materialize(
        get_latest_values(history, KEY_COLUMN, TIME_COLUMN, ["setor", *ratios]).where(
            "setor IS NOT NULL"
        )
    )
    ratio_values = unpivot_fields(
        current, [KEY_COLUMN, "setor"], {name: quoted(name) for name in ratios}
    )
    ranks = materialize(value_ranks(ratio_values, group_cols, "field_value"))
    peer_stats = null_safe_join(
        ranks, medians(ranks, group_cols, "field_value"), group_cols
    ).selectExpr(
        *group_cols,
        "field_value",
        "total AS peers",
        "below / total AS share_below",
        "median AS peer_median",
    )
    return null_safe_join(
        ratio_values, peer_stats, [*group_cols, "field_value"]
    ).select(
        KEY_COLUMN,
        "field_name",
        "setor",
        "field_value",
        "peers",
        "share_below",
        "peer_median",
    )


def ratio_quantiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of every ratio per sector. Only KLL sketches of the ratios (scaled by 100) are shuffled."""
    ratios = get_ratio_fields(history)
    sketch_aggs = [
        F.expr(
            f"kll_sketch_agg_bigint(bigint({quoted(name)} * 100), {QUANTILE_SKETCH_SIZE}) AS {quoted(name)}"
        )
        for name in ratios
    ]
    partial_sketches = with_salt(history).groupBy("setor", SALT_COL).agg(*sketch_aggs)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    estimates_expr = f"arrays_zip(array{PERCENTILES}, kll_sketch_get_quantile_bigint(sketch, array({probabilities})))"
    return (
        unpivot_fields(
            partial_sketches, ["setor"], {name: quoted(name) for name in ratios}
        )
        .groupBy("setor", "field_name")
        .agg(
            F.expr(
                f"kll_merge_agg_bigint(field_value, {QUANTILE_SKETCH_SIZE}) AS sketch"
            )
        )
        .selectExpr("*", "kll_sketch_get_n_bigint(sketch) AS value_count")
        .where("value_count > 0")
        .selectExpr("*", f"inline({estimates_expr}) AS (percentile, hundredths)")
        .selectExpr("*", "CAST(hundredths * 0.01 AS DECIMAL(10, 2)) AS estimate")
        .select("setor", "field_name", "percentile", "value_count", "estimate")
    )


def sigma_clipped_multiples(history: DataFrame) -> DataFrame:
    """Summarise each sector's current price-to-earnings ratios after removing outliers by sigma clipping."""
    current = get_latest_values(
        history, KEY_COLUMN, TIME_COLUMN, ["setor", PRICE_TO_EARNINGS]
    )
    aliases = {
        "started": "tickers",
        "mean": "mean_pl",
        "low": "min_pl",
        "high": "max_pl",
    }
    return sigma_clip(current, "setor", PRICE_TO_EARNINGS).withColumnsRenamed(aliases)


def resolve_ticker_lineages(history: DataFrame) -> DataFrame:
    """Find connected components of tickers that ever shared a company name, labelling each by its minimum ticker.

    Tickers link only to their name's anchor (its minimum ticker), so each name's edge count is linear in its tickers.
    """
    ticker_names = materialize(
        history.where("papel IS NOT NULL")
        .selectExpr(KEY_COLUMN, "nullif(empresa, '') AS name")
        .distinct()
    )
    anchors = (
        ticker_names.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min(KEY_COLUMN).alias("anchor"))
    )
    components = connected_components(
        null_safe_join(ticker_names, anchors, ["name"]).select(KEY_COLUMN, "anchor")
    ).toDF(KEY_COLUMN, "root")
    # Attribute each name to its anchor ticker so it is counted once per lineage.
    name_counts = (
        ticker_names.selectExpr(KEY_COLUMN, "0 AS names")
        .unionByName(anchors.selectExpr("anchor AS papel", "1 AS names"))
        .groupBy(KEY_COLUMN)
        .agg(F.expr("sum(names) AS names"))
    )
    with_roots = null_safe_join(name_counts, components, [KEY_COLUMN], "left")
    members = materialize(
        with_roots.selectExpr(KEY_COLUMN, "coalesce(root, papel) AS lineage", "names")
    )
    lineage_sizes = members.groupBy("lineage").agg(
        F.expr("count(*) AS tickers"), F.expr("sum(names) AS company_names")
    )
    return null_safe_join(members.drop("names"), lineage_sizes, ["lineage"])


def backtest_ratios(history: DataFrame) -> DataFrame:
    """Bucket tickers into quintiles by each ratio at month end, and measure each quintile's next-month price growth."""
    ratios = get_ratio_fields(history)
    group_cols = ["month_start", "field_name"]
    month_end_aggs = (
        F.expr(f"max(struct({TIME_COLUMN}, {name})).{name} AS {name}")
        for name in ("cotacao", *ratios)
    )
    lead_expr = "lead({}) OVER (PARTITION BY papel ORDER BY month_start)".format
    growth_expr = price_ratio(lead_expr("cotacao"), "cotacao")
    month_ends = materialize(
        history.where(f"{HAS_SNAPSHOT_KEY} AND cotacao > 0")
        .groupBy(KEY_COLUMN, F.expr(f"{utc_month(TIME_COLUMN)} AS month_start"))
        .agg(*month_end_aggs)
        .selectExpr(
            "*",
            f"IF({lead_expr('month_start')} = add_months(month_start, 1), {growth_expr}, NULL) AS growth",
        )
    )
    ratio_values = unpivot_fields(
        month_ends, ["month_start", "growth"], {name: name for name in ratios}
    )
    ranks = value_ranks(ratio_values, group_cols, "field_value")
    quintiles = ranks.selectExpr(
        *group_cols, "field_value", "int(1 + 5 * below div total) AS quintile"
    )
    with_quintiles = materialize(
        null_safe_join(
            ratio_values.where("field_value IS NOT NULL"),
            quintiles,
            [*group_cols, "field_value"],
        )
    )
    quintile_cols = [*group_cols, "quintile"]
    totals = with_quintiles.groupBy(*quintile_cols).agg(
        F.count("*").alias("tickers"),
        F.count("growth").alias("priced_tickers"),
        F.avg("growth").alias("mean_growth"),
    )
    median_growth = medians(
        value_ranks(with_quintiles, quintile_cols, "growth"), quintile_cols, "growth"
    )
    return null_safe_join(
        totals,
        median_growth.withColumnRenamed("median", "median_growth"),
        quintile_cols,
        "left",
    )

"""Point-in-time, change tracking and data quality queries over the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics import history
from tickermere.functions.times import HOUR
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.session import new_scratch_path
from tickermere.stocks import KEY_COLUMN, TIME_COLUMN

PROFILE_COLUMNS = ("empresa", "tipo", "setor", "subsetor")
# Longer than a three-day holiday weekend, so those are not reported as gaps.
GAP_SECONDS = 96 * HOUR


def month_end_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the processed table as of the end of each month."""
    return pack_fields(
        history.month_ends(inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN),
        before=["month_start"],
    )


MONTH_END_SNAPSHOTS_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', {sql.utc_date_expr("process_date")})::DATE AS own_month
    FROM stock_history WHERE process_date IS NOT NULL)
SELECT month_start, {sql.PACKED_COLUMNS}
FROM dated JOIN (SELECT DISTINCT own_month AS month_start FROM dated) ON own_month <= month_start
QUALIFY rank() OVER (PARTITION BY month_start, papel ORDER BY process_date DESC) = 1
"""


def company_profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension of each ticker's company name, share class and sector."""
    return history.build_scd2_dimension(
        inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN, PROFILE_COLUMNS
    )


COMPANY_PROFILE_HISTORY_SQL = f"""
WITH {sql.DATED_HISTORY_CTE},
profiles AS (
    SELECT papel, process_date, empresa, tipo, setor, subsetor, [empresa, tipo, setor, subsetor] AS profile
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY papel, process_date ORDER BY
        empresa DESC NULLS LAST, tipo DESC NULLS LAST, setor DESC NULLS LAST, subsetor DESC NULLS LAST) = 1),
changes AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY papel ORDER BY process_date) AS changed
    FROM profiles),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY papel ORDER BY process_date)::INT AS version_no FROM changes)
SELECT papel, version_no, empresa, tipo, setor, subsetor, min(process_date) AS valid_from,
       lead(min(process_date)) OVER (PARTITION BY papel ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY papel, version_no, empresa, tipo, setor, subsetor
"""


def snapshot_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the fields that changed between consecutive snapshots of each ticker."""
    return history.build_change_feed(
        inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN
    )


SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {sql.DATED_HISTORY_CTE}
SELECT papel, process_date, lag(process_date) OVER in_time AS previous_date,
       {sql.field_names_where("{0} IS DISTINCT FROM lag({0}) OVER in_time")} AS changed_fields
FROM (SELECT papel, process_date, max(COLUMNS(* EXCLUDE (papel, process_date))) FROM dated GROUP BY papel, process_date)
WINDOW in_time AS (PARTITION BY papel ORDER BY process_date)
QUALIFY previous_date IS NULL OR len(changed_fields) > 0
"""


def version_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (ticker, timestamp) keys, distinguishing exact duplicates from conflicting snapshots."""
    return history.find_snapshot_conflicts(
        inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN
    )


VERSION_CONFLICTS_SQL = f"""
SELECT * FROM (
    SELECT papel, process_date, count(*) AS row_count, count(DISTINCT row({sql.COLUMNS})) AS distinct_rows,
           {sql.field_names_where("count(DISTINCT [{0}]) > 1")} AS differing_fields,
           rank() OVER (PARTITION BY papel ORDER BY process_date DESC NULLS LAST) = 1 AS is_newest
    FROM stock_history GROUP BY papel, process_date)
WHERE row_count > 1
"""


def history_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the null count, distinct count, minimum and maximum of every raw zone column."""
    return history.profile_columns(inputs.history(spark, sf_dir))


HISTORY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) - count({name}) AS null_values,
               count(DISTINCT {name}) AS distinct_values,
               {sql.serialize_field(name, f"min({name})")} AS min_text, {sql.serialize_field(name, f"max({name})")} AS max_text
        FROM stock_history""" for name in sql.FIELDS
)


def scrape_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scraping gaps longer than four days for each ticker, including ongoing gaps."""
    return history.find_snapshot_gaps(
        inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN, GAP_SECONDS
    )


SCRAPE_GAPS_SQL = f"""
WITH {sql.DATED_HISTORY_CTE},
steps AS (
    SELECT papel, process_date AS gap_start,
           lead(process_date) OVER (PARTITION BY papel ORDER BY process_date) AS gap_end,
           epoch_us(coalesce(gap_end, max(process_date) OVER ())) - epoch_us(process_date) AS micros
    FROM (SELECT DISTINCT papel, process_date FROM dated))
SELECT papel, gap_start, gap_end, micros // 1000000 AS gap_seconds FROM steps WHERE micros > 96 * 3600e6
"""


def approx_ticker_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches, then estimate distinct ticker and snapshot counts per period from the sketches alone."""
    path = new_scratch_path(spark, "daily-sketches")
    history.daily_sketches(
        inputs.history(spark, sf_dir), KEY_COLUMN, TIME_COLUMN
    ).write.parquet(path)
    return history.estimate_period_counts(spark.read.parquet(path)).withColumnRenamed(
        "keys", "tickers"
    )

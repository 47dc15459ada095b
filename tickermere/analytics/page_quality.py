"""Data quality reports for fetched pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.markup import count_data_tables, has_data_table
from tickermere.functions.times import utc_day
from tickermere.operators.pages import (
    FETCH_SUCCEEDED,
    PageLayout,
    with_named_fields,
    unknown_fields,
)


def label_drift(
    pages: DataFrame, layout: PageLayout, expected_fields: Sequence[str]
) -> DataFrame:
    """Report page fields not in ``expected_fields``, with their page and ticker counts and latest value."""
    return (
        with_named_fields(pages, layout)
        .selectExpr(
            "*",
            f"explode({unknown_fields(expected_fields)}) AS (field_name, field_value)",
        )
        .groupBy("field_name")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count(DISTINCT papel) AS tickers"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
            F.expr("max_by(field_value, struct(fetched_at, page_id)) AS latest_value"),
        )
    )


def scrape_coverage_by_ticker(
    pages: DataFrame, watchlists: DataFrame, layout: PageLayout
) -> DataFrame:
    """Count each ticker's watchlists and its failed, empty and usable fetches."""
    fetches = pages.select(
        "papel",
        "fetched_at",
        F.expr(f"{FETCH_SUCCEEDED} AS fetched"),
        has_data_table(f"IF({FETCH_SUCCEEDED}, html, NULL)", layout.table_class).alias(
            "usable"
        ),
    )
    return (
        fetches.unionByName(
            watchlists.select("papel", "list_name").distinct(), allowMissingColumns=True
        )
        .where("papel IS NOT NULL")
        .groupBy("papel")
        .agg(
            F.expr("count(list_name) AS lists"),
            F.expr("count_if(NOT fetched) AS failed_fetches"),
            F.expr("count_if(fetched AND NOT usable) AS empty_pages"),
            F.expr("count_if(usable) AS usable_pages"),
            F.expr("max(IF(usable, fetched_at, NULL)) AS last_usable_at"),
        )
    )


def layout_drift(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Count successfully fetched pages by day and number of data tables.

    Sections are identified by position only, so a page with a missing or extra table may be parsed incorrectly.
    """
    return (
        pages.where(FETCH_SUCCEEDED)
        .withColumn("data_tables", count_data_tables("html", layout.table_class))
        .groupBy(F.expr(f"{utc_day('fetched_at')} AS fetch_day"), "data_tables")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count(DISTINCT papel) AS tickers"),
            F.expr("min(page_id) AS example_page"),
        )
        .selectExpr("*", f"data_tables = {len(layout.sections)} AS as_expected")
    )

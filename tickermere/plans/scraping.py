"""Parse fetched pages into cleaned records and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics.page_quality import (
    scrape_coverage_by_ticker,
    label_drift,
    layout_drift,
)
from tickermere.datasets import Dataset
from tickermere.functions.sql_text import quote_identifiers
from tickermere.functions.text import normalize_texts
from tickermere.jobs.scrape import scrape
from tickermere.operators.cleaning import clean, cleaned_schema, count_cleaning_losses
from tickermere.operators.messages import conform_to_schema
from tickermere.operators.pages import (
    assemble_records,
    extract_cells,
    extract_fields,
    extract_label_values,
)
from tickermere.operators.validation import unexpected_names
from tickermere.plans import inputs
from tickermere.plans.packing import pack_fields
from tickermere.stocks import (
    CLEANING_RULES,
    DATASET,
    KEY_COLUMN,
    PAGE_LAYOUT,
    SOURCE,
    TEMPLATE_FIELDS,
)


def _read_page_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.pages(spark, sf_dir).select("page_id", "html")


def _read_scraped_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.table(spark, sf_dir, "scraped_records")


def page_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the cells of each page's data tables, with their positions and span text."""
    return extract_cells(_read_page_html(spark, sf_dir), PAGE_LAYOUT)


def page_label_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's label-value pairs, qualifying labels by section and column to disambiguate duplicates."""
    return extract_label_values(_read_page_html(spark, sf_dir), PAGE_LAYOUT)


def page_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's fields, normalizing labels to field names and keeping the last value per field."""
    return extract_fields(_read_page_html(spark, sf_dir), PAGE_LAYOUT)


def page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one record of strings per page with data tables. Fields not in the template go in separate columns."""
    records_df = assemble_records(
        _read_page_html(spark, sf_dir), PAGE_LAYOUT, TEMPLATE_FIELDS
    ).where("has_tables")
    extras_expr = "sort_array(map_entries(extras))"
    return records_df.selectExpr(
        "page_id",
        f"array({quote_identifiers(TEMPLATE_FIELDS)}) AS template_values",
        f"{extras_expr}.key AS extra_names",
        f"{extras_expr}.value AS extra_values",
    )


def page_label_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect labels that are not in the template, such as a new year, before they cause ingestion to reject batches."""
    return label_drift(inputs.pages(spark, sf_dir), PAGE_LAYOUT, TEMPLATE_FIELDS)


def page_layout_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pages per day that have an unexpected number of data tables."""
    return layout_drift(inputs.pages(spark, sf_dir), PAGE_LAYOUT)


def scrape_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each ticker is on a watchlist and whether its fetches failed, were empty or were usable."""
    return scrape_coverage_by_ticker(
        inputs.table(spark, sf_dir, "stock_pages"),
        inputs.table(spark, sf_dir, "watchlists"),
        PAGE_LAYOUT,
    )


def fold_record_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Unicode compatibility characters and strip accents and dots in every scraped field."""
    normalized_col = normalize_texts(f"array({quote_identifiers(TEMPLATE_FIELDS)})")
    return _read_scraped_records(spark, sf_dir).select(
        "record_id", normalized_col.alias("template_values")
    )


def clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse scraped Portuguese text into typed records with a scrape timestamp."""
    return pack_fields(
        clean(_read_scraped_records(spark, sf_dir), TEMPLATE_FIELDS, CLEANING_RULES),
        before=["record_id"],
    )


def cleaning_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the scraped values in each field that cleaning keeps, intentionally sets to null or fails to parse."""
    return count_cleaning_losses(
        _read_scraped_records(spark, sf_dir), TEMPLATE_FIELDS, CLEANING_RULES
    )


def scrape_pages_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scraper for the watchlist tickers and return the published messages."""
    schema = cleaned_schema(TEMPLATE_FIELDS, CLEANING_RULES)
    dataset = Dataset(SOURCE, DATASET, schema, KEY_COLUMN, KEY_COLUMN)
    lake = inputs.create_lake(spark, sf_dir, contracts=[dataset])
    scrape(
        lake,
        dataset,
        inputs.pages(spark, sf_dir),
        inputs.table(spark, sf_dir, "watchlists"),
    )
    messages_df = (
        lake.topic(DATASET)
        .read()
        .selectExpr(
            "page_id",
            "payload",
            f"sort_array({unexpected_names(schema)}) AS extra_names",
        )
    )
    return pack_fields(
        conform_to_schema(messages_df, schema, ["page_id", "extra_names"]),
        before=["page_id"],
        after=["extra_names"],
    )

"""End-to-end pipeline that runs the scrape, ingestion and refresh jobs in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickermere.datasets import Dataset
from tickermere.jobs.refresh import publish_processed
from tickermere.jobs.scrape import scrape
from tickermere.lake import Lake
from tickermere.operators.validation import PER_MESSAGE
from tickermere.streaming.ingest import Ingestion


def run_page_pipeline(
    lake: Lake, dataset: Dataset, pages_df: DataFrame, tickers_df: DataFrame
) -> DataFrame:
    """Load fetched pages into every zone and return the processed table, including each row's ``page_id``.

    Messages are validated individually: a scrape arrives as one batch, which a single bad page should not invalidate.
    """
    scrape(lake, dataset, pages_df, tickers_df)
    Ingestion(lake, dataset, PER_MESSAGE).catch_up()
    return publish_processed(lake, dataset, lineage=["page_id"])

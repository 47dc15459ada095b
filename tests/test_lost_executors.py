"""Tests that job results are unchanged when shuffle output is lost during execution."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.losses import losing_shuffles
from tickermere.plans import history, ingestion, processed, raw_zone, streams

WRITE_CASES = [
    (ingestion.ingest_stock_stream, ingestion.INGEST_STOCK_STREAM_SQL),
    (raw_zone.raw_compact, raw_zone.RAW_COMPACT_SQL),
    (processed.refresh_processed_table, processed.REFRESH_PROCESSED_TABLE_SQL),
]
ORDER_SENSITIVE_CASES = [
    (history.snapshot_change_feed, history.SNAPSHOT_CHANGE_FEED_SQL),
    (streams.stream_price_alerts, streams.STREAM_PRICE_ALERTS_SQL),
]


@pytest.mark.parametrize(
    "cases", [WRITE_CASES, ORDER_SENSITIVE_CASES], ids=["storing", "ordered"]
)
def test_queries_match_reference_sql_after_stage_retries(spark, awkward, cases):
    with losing_shuffles(spark, pause_seconds=0):
        for query, reference_sql in cases:
            assert_matches_sql(query(spark, awkward), awkward, reference_sql)

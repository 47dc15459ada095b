"""Tests that every query with a ``_SQL`` constant returns exactly the same rows as that reference SQL."""

import importlib
import pkgutil

import pytest

from tests.support.compare import assert_matches_sql, pair_queries_with_sql
from tickermere import plans
from tickermere.session import settings

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(plans.__path__)
]
CASES = pair_queries_with_sql(MODULES)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, tables, name):
    query, reference_sql = CASES[name]
    assert_matches_sql(query(spark, tables), tables, reference_sql)


@pytest.mark.parametrize(
    "name", ["snapshot_change_feed", "company_profile_history", "scrape_gaps"]
)
def test_query_matches_reference_sql_when_tickers_span_chunks(spark, awkward, name):
    query, reference_sql = CASES[name]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sql(query(spark, awkward), awkward, reference_sql)

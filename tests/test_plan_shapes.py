"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tests.support.lakes import executed_plan
from tickermere.analytics.history import daily_sketches
from tickermere.analytics.prices import daily_bars, top_movers
from tickermere.jobs.scrape import pages_to_messages
from tickermere.jobs.views import contract_view, decode_topic_messages
from tickermere.operators.joins import null_safe_join
from tickermere.operators.latest import last_per_key, latest_per_key
from tickermere.operators.messages import conform_to_schema
from tickermere.operators.validation import PER_MESSAGE, filter_accepted_messages
from tickermere.plans import inputs
from tickermere.plans.scraping import page_records
from tickermere.plans.serving import serving_view
from tickermere.session import settings
from tickermere.stocks import CLEANING_RULES, PAGE_LAYOUT, TEMPLATE_FIELDS

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_scraping_needs_no_shuffle_and_parses_each_page_once(spark, awkward):
    pages = inputs.table(spark, awkward, "stock_pages").drop("papel")
    plan = executed_plan(
        pages_to_messages(pages, PAGE_LAYOUT, TEMPLATE_FIELDS, CLEANING_RULES).where(
            "payload IS NOT NULL"
        )
    )
    assert "Exchange" not in plan and plan.count("tables(html") == 1


def test_filtering_records_does_not_reparse_pages(spark, awkward):
    assert (
        executed_plan(page_records(spark, awkward))
        .partition("Initial Plan")[0]
        .count("tables(html")
        == 1
    )


def test_validation_stays_in_the_jvm_and_decodes_each_message_once(spark, awkward):
    schema = inputs.read_stock_contract(spark, awkward).schema
    plan = executed_plan(
        filter_accepted_messages(
            inputs.table(spark, awkward, "stock_messages"), schema, PER_MESSAGE
        )
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("from_json(") == 1
    )


def test_validated_messages_skip_the_well_formedness_check(spark, awkward):
    schema = inputs.read_stock_contract(spark, awkward).schema
    messages = inputs.messages(spark, awkward)
    plans = [
        executed_plan(conform_to_schema(messages, schema, judged=is_validated))
        for is_validated in (False, True)
    ]
    assert (
        plans[0].count("lengthOfJsonArray") == plans[1].count("lengthOfJsonArray") + 1
    )


def test_topic_view_decodes_optional_columns_once_and_only_when_selected(
    spark, awkward
):
    view = decode_topic_messages(
        inputs.messages(spark, awkward),
        contract_view(inputs.read_stock_contract(spark, awkward)).fields,
    )
    required_plan, optional_plan, full_plan = map(
        executed_plan, (view.select("papel", "cotacao"), view.select("setor"), view)
    )
    assert "nro_acoes" not in required_plan and required_plan.count(
        "from_json("
    ) < full_plan.count("from_json(")
    assert full_plan.count("from_json(") == optional_plan.count("from_json(")


def test_raw_compaction_shuffles_once(spark, awkward, monkeypatch):
    lake = inputs.create_history_lake(spark, awkward)
    captured_dfs = []
    monkeypatch.setattr(
        "tickermere.sources.loads._write",
        lambda df, staging_dir: (captured_dfs.append(df), staging_dir.create()),
    )
    lake.raw(inputs.get_stock_dataset(lake)).compact()
    assert (
        executed_plan(captured_dfs[0]).partition("Initial Plan")[0].count("Exchange")
        == 1
    )


def test_daily_bars_use_column_pruning_and_predicate_pushdown(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(daily_bars(inputs.history(spark, awkward)))
    assert (
        "ReadSchema: struct<papel:string,process_date:timestamp,cotacao:decimal(10,2)>"
        in plan
    )
    assert "GreaterThan(cotacao,0.00)" in plan


def test_daily_sketches_use_column_pruning(spark, awkward):
    plan = executed_plan(
        daily_sketches(inputs.history(spark, awkward), "papel", "process_date")
    )
    assert "ReadSchema: struct<papel:string,process_date:timestamp>" in plan


def test_serving_view_pushes_down_prefix_filter_and_needs_no_shuffle(spark, awkward):
    plan = executed_plan(serving_view(spark, awkward))
    assert "StringStartsWith(entry_key,bolsa:stock:)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "pick",
    [
        lambda df: latest_per_key(df, "papel"),
        lambda df: last_per_key(df, ["papel"], ["cotacao"]),
        top_movers,
    ],
    ids=["latest", "last", "movers"],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward, pick):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(pick(inputs.history(spark, awkward))),
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same (null) key and time."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "1 AS time", "hash(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_split_when_joined_with_its_own_aggregate(spark, skewed, how):
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in executed_plan(
            null_safe_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        )


def test_latest_per_key_distributes_ties_across_partitions(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        partition_ids_df = latest_per_key(
            skewed, "key", "time", heavy_keys=100
        ).selectExpr("spark_partition_id() AS task")
        partition_sizes = [
            row["count"] for row in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6000

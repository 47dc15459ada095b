"""Scrape job that parses fetched pages and publishes cleaned messages to a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickermere import stocks
from tickermere.datasets import Dataset
from tickermere.functions.portuguese import parse_decimal, parse_integer
from tickermere.functions.sql_text import literal, quote_identifiers, string_array_sql
from tickermere.lake import Lake
from tickermere.operators.cleaning import CleaningRules, clean_normalized_records
from tickermere.operators.columns import compute_once
from tickermere.operators.joins import semi_join
from tickermere.operators.messages import to_json_expr
from tickermere.operators.pages import FETCH_SUCCEEDED, PageLayout, assemble_records
from tickermere.session import cached
from tickermere.sources.loads import AppendOnlyTable, compute_content_label
from tickermere.sources.tables import read_table


def _extra_fields_json(rules: CleaningRules, known_fields: Sequence[str]) -> str:
    """Serialize non-template fields as ``,"name":value`` fragments, applying the cleaning rule for each name."""

    def to_json_object(value: str) -> str:
        return to_json_expr(f"map(extra.key, {value})")

    def key_starts_with(prefixes: Sequence[str]) -> str:
        return f"exists({string_array_sql(prefixes)}, prefix -> startswith(extra.key, prefix))"

    json_object = f"""CASE
        WHEN {key_starts_with(rules.integer_prefixes)} THEN {to_json_object(parse_integer('extra.value'))}
        WHEN {key_starts_with(rules.decimal_prefixes)} THEN {to_json_object(parse_decimal('extra.value'))}
        ELSE {to_json_object(f'IF(extra.value = {literal(rules.no_value)}, NULL, extra.value)')} END"""
    extra_entries = f"filter(map_entries(extras), extra -> NOT array_contains({string_array_sql(known_fields)}, extra.key))"
    json_objects = f"transform({extra_entries}, extra -> {json_object})"
    return f"array_join(transform({json_objects}, object -> ',' || substr(object, 2, length(object) - 2)), '')"


def pages_to_messages(
    pages_df: DataFrame,
    layout: PageLayout,
    template: Sequence[str],
    rules: CleaningRules,
) -> DataFrame:
    """Replace ``html`` and ``fetched_at`` with a JSON ``payload``, which is null for pages without data tables.

    Labels missing from the template are published too, so that changes to the site surface as rejected messages
    during ingestion.
    """
    passthrough_cols = [
        name for name in pages_df.columns if name not in ("html", "fetched_at")
    ]
    records_df = clean_normalized_records(
        assemble_records(pages_df, layout, template), template, rules
    )
    known_fields = sorted(
        set(records_df.columns) - {*passthrough_cols, "has_tables", "extras"}
    )
    known_json = to_json_expr(f"struct({quote_identifiers(known_fields)})")
    json_df = compute_once(
        records_df,
        known=f"IF(has_tables, {known_json}, NULL)",
        more=_extra_fields_json(rules, known_fields),
    )
    return json_df.selectExpr(
        *passthrough_cols,
        "IF(more = '', known, left(known, length(known) - 1) || more || '}') AS payload",
    )


def scrape(
    lake: Lake, dataset: Dataset, pages_df: DataFrame, tickers_df: DataFrame
) -> DataFrame:
    """Publish one message per usable page of the requested tickers to the dataset's topic, ordered by ``page_id``.

    The topic assigns message IDs, and ``page_id`` is passed along as metadata. Runs are labelled by their content, so
    reruns are idempotent. ``tickers_df`` must have a ``papel`` column. Requested pages that produce no record are
    appended to a report in the job folder and returned with a ``reason``.
    """
    requested_df = semi_join(pages_df, tickers_df, [stocks.KEY_COLUMN]).selectExpr(
        "page_id",
        "papel AS requested",
        "fetched_at",
        "fetched_at AS received_at",
        f"{FETCH_SUCCEEDED} AS fetched",
        f"IF({FETCH_SUCCEEDED}, html, NULL) AS html",
    )
    report_table = AppendOnlyTable(
        lake.spark, f"{lake.job_folder('scrape', dataset)}/skipped"
    )
    with cached(
        pages_to_messages(
            requested_df,
            stocks.PAGE_LAYOUT,
            stocks.TEMPLATE_FIELDS,
            stocks.CLEANING_RULES,
        )
    ) as messages_df:
        run_label = f"scrape-{compute_content_label(messages_df)}"
        lake.topic(dataset.name).publish(
            messages_df.where("payload IS NOT NULL").orderBy("page_id"), run_label
        )
        skipped_df = messages_df.where("payload IS NULL").selectExpr(
            "page_id",
            "requested AS papel",
            "IF(fetched, 'no_data_table', 'fetch_failed') AS reason",
        )
        report_path = report_table.append(skipped_df.hint("rebalance"), run_label)
    return (
        read_table(lake.spark, report_path, skipped_df.schema).select(
            *skipped_df.columns
        )
        if report_path
        else skipped_df.limit(0)
    )

"""Tests that compare the page and record queries against a page-by-page reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.compare import assert_rows, read_rows
from tickermere.plans import processed, scraping
from tickermere.stocks import TEMPLATE_FIELDS


def extract_per_page(tables, extract):
    return [
        (page["page_id"], *row)
        for page in read_rows(tables, "stock_pages")
        for row in extract(page["html"])
    ]


def test_template_fields_match_scraped_records_columns(awkward):
    columns = set(pq.read_schema(f"{awkward}/scraped_records.parquet").names)
    assert list(TEMPLATE_FIELDS) == sorted(columns - {"record_id", "fetched_at"})


def test_page_cells(spark, tables):
    assert_rows(
        scraping.page_cells(spark, tables), extract_per_page(tables, brute_force.cells)
    )


def test_page_label_values(spark, tables):
    assert_rows(
        scraping.page_label_values(spark, tables),
        extract_per_page(tables, brute_force.label_values),
    )


def test_page_fields(spark, tables):
    assert_rows(
        scraping.page_fields(spark, tables),
        extract_per_page(tables, brute_force.fields),
    )


def test_page_records(spark, tables):
    def extract_record(html):
        field_values = {name: text for name, text, _ in brute_force.fields(html)}
        extra_fields = sorted(set(field_values) - set(TEMPLATE_FIELDS))
        if brute_force.tables(html):
            yield [field_values.get(name) for name in TEMPLATE_FIELDS], extra_fields, [
                field_values[name] for name in extra_fields
            ]

    assert_rows(
        scraping.page_records(spark, tables), extract_per_page(tables, extract_record)
    )


def test_page_label_drift(spark, tables):
    occurrences_by_field = defaultdict(list)
    for page in read_rows(tables, "stock_pages"):
        for name, text, _ in brute_force.fields(page["html"]):
            if name not in TEMPLATE_FIELDS:
                occurrences_by_field[name].append(
                    (page["fetched_at"], page["page_id"], page["papel"], text)
                )
    expected = [
        (
            name,
            len(occurrences),
            len({occurrence[2] for occurrence in occurrences}),
            min(occurrences)[0],
            max(occurrences)[0],
            max(occurrences)[3],
        )
        for name, occurrences in occurrences_by_field.items()
    ]
    assert_rows(scraping.page_label_drift(spark, tables), expected)


def test_page_layout_drift(spark, tables):
    groups = defaultdict(dict)
    for page in read_rows(tables, "stock_pages"):
        if page["http_status"] == 200 and page["html"] is not None:
            groups[page["fetched_at"].date(), len(brute_force.tables(page["html"]))][
                page["page_id"]
            ] = page["papel"]
    expected = [
        (*key, len(group), len(set(group.values())), min(group), key[1] == 5)
        for key, group in groups.items()
    ]
    assert_rows(scraping.page_layout_drift(spark, tables), expected)


def test_scrape_coverage(spark, tables):
    pages = read_rows(tables, "stock_pages")
    watchlists = read_rows(tables, "watchlists")
    expected = []
    for ticker in {row["papel"] for row in pages + watchlists} - {None}:
        ticker_pages = [page for page in pages if page["papel"] == ticker]
        fetched_pages = [
            page
            for page in ticker_pages
            if page["http_status"] == 200 and page["html"] is not None
        ]
        usable_fetch_times = [
            page["fetched_at"]
            for page in fetched_pages
            if brute_force.tables(page["html"])
        ]
        watchlist_names = {
            row["list_name"] for row in watchlists if row["papel"] == ticker
        }
        counts = (
            len(watchlist_names),
            len(ticker_pages) - len(fetched_pages),
            len(fetched_pages) - len(usable_fetch_times),
            len(usable_fetch_times),
        )
        expected.append((ticker, *counts, max(usable_fetch_times, default=None)))
    assert_rows(scraping.scrape_coverage(spark, tables), expected)


def test_fold_record_text(spark, tables):
    expected = [
        (
            record["record_id"],
            [brute_force.fold(record[name]) for name in TEMPLATE_FIELDS],
        )
        for record in read_rows(tables, "scraped_records")
    ]
    assert_rows(scraping.fold_record_text(spark, tables), expected)


def test_clean_records(spark, tables):
    field_types = brute_force.read_stock_field_types(tables)
    expected = []
    for record in read_rows(tables, "scraped_records"):
        normalized = {name: brute_force.fold(record[name]) for name in TEMPLATE_FIELDS}
        cleaned = brute_force.clean(normalized, record["fetched_at"], field_types)
        expected.append((record["record_id"], *brute_force.pack(cleaned, field_types)))
    assert_rows(scraping.clean_records(spark, tables), expected)


def test_cleaning_loss_report(spark, tables):
    records = read_rows(tables, "scraped_records")
    expected = []
    for name in TEMPLATE_FIELDS:
        raw_values = [record[name] for record in records]
        normalized_counts = Counter(map(brute_force.fold, raw_values))
        populated = [
            text for text in raw_values if brute_force.fold(text) not in (None, "", "-")
        ]
        unparseable = [
            text
            for text in populated
            if brute_force.clean_value(name, brute_force.fold(text)) is None
        ]
        counts = (
            normalized_counts[None],
            normalized_counts[""],
            normalized_counts["-"],
            len(unparseable),
            len(populated) - len(unparseable),
        )
        expected.append((name, *counts, min(unparseable, default=None)))
    assert_rows(scraping.cleaning_loss_report(spark, tables), expected)


def test_scrape_pages_to_topic(spark, tables):
    field_types = brute_force.read_stock_field_types(tables)
    expected = [
        (
            page_id,
            *brute_force.pack(message, field_types),
            sorted(set(message) - set(field_types)),
        )
        for page_id, message in brute_force.scrape(tables).items()
    ]
    assert_rows(scraping.scrape_pages_to_topic(spark, tables), expected)


def test_lake_end_to_end(spark, tables):
    field_types = brute_force.read_stock_field_types(tables)
    raw_rows = [row | {"page_id": None} for row in read_rows(tables, "stock_history")]
    for page_id, message in brute_force.scrape(tables).items():
        if set(message) == set(field_types) and None not in (
            message["papel"],
            message["empresa"],
            message["cotacao"],
        ):
            float_fields = {
                name: value
                for name, value in message.items()
                if isinstance(value, float)
            }
            rounded = {
                name: brute_force.typed(repr(value), field_types[name])
                for name, value in float_fields.items()
            }
            raw_rows.append(message | rounded | {"page_id": page_id})
    latest_times: dict[str | None, datetime] = {}
    for row in raw_rows:
        if row["process_date"]:
            latest_times[row["papel"]] = max(
                row["process_date"], latest_times.get(row["papel"], row["process_date"])
            )
    latest_rows = [
        row for row in raw_rows if row["process_date"] == latest_times.get(row["papel"])
    ]
    expected = [
        (*brute_force.pack(row, field_types), row["page_id"]) for row in latest_rows
    ]
    assert_rows(processed.lake_end_to_end(spark, tables), expected)

"""Extracts records from a table of fetched HTML pages.

Each step replaces ``html`` with the extracted data and passes all other columns through. Each page is processed within
one task, so extraction needs no shuffle. When closing tags are missing, a cell also belongs to every preceding row;
these duplicates are streamed or counted rather than held in memory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickermere.functions.markup import Page, parse_page
from tickermere.functions.sql_text import (
    map_from_arrays_keep_last,
    literal,
    quoted,
    struct_sql,
    string_array_sql,
)
from tickermere.functions.text import field_name, make_text_normalizer, tidy_value
from tickermere.operators.columns import VALUE_COL, compute_once, convert_columns

BATCH_BYTES = 4 * 1024 * 1024
# Maximum number of pages whose results are buffered as Python objects before conversion to Arrow.
PAGES_PER_BATCH = 256
FETCH_SUCCEEDED = "(http_status <=> 200 AND html IS NOT NULL)"


@dataclass(frozen=True)
class Section:
    """Parsing options for one data table. Each label replaces ``{}`` in its column's format string."""

    header_rows: int = 0
    first_column: str = "{}"
    other_columns: str = "{}"


@dataclass(frozen=True)
class PageLayout:
    """Layout of a site's data tables. Tables without a section and fields with a blank name are ignored."""

    table_class: str
    sections: tuple[Section, ...]
    blank_names: tuple[str, ...] = ("",)


def page_cells(page: Page) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield the table number, row number, cell number and span texts of every cell."""
    for table_no, rows in enumerate(page.tables):
        for row_no, row in enumerate(rows):
            for cell_no, cell in enumerate(page.rows[row]):
                yield table_no, row_no, cell_no, list(
                    map(page.span_text, page.cells[cell])
                )


def _cell_readers(page: Page) -> tuple[Callable[[int, str], str], Callable[[int], str]]:
    """Return cached functions that read a cell as a label (last span) and as a value (last non-empty span)."""

    @cache
    def read_label(cell: int, label_format: str) -> str:
        return label_format.format(page.span_text(page.cells[cell][-1]))

    @cache
    def read_value(cell: int) -> str:
        return next(
            filter(
                None, map(tidy_value, map(page.span_text, reversed(page.cells[cell])))
            ),
            "",
        )

    return read_label, read_value


def iter_label_value_pairs(
    page: Page, sections: Sequence[Section]
) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield each value's position, qualified label and text. Labels are forward-filled over cells without spans."""
    read_label, read_value = _cell_readers(page)
    for table_no, (rows, section) in enumerate(zip(page.tables, sections)):
        label = None
        for row_no in range(section.header_rows, len(rows)):
            for cell_no, cell in enumerate(page.rows[rows[row_no]]):
                if cell_no % 2 == 0 and page.cells[cell]:
                    label = read_label(
                        cell, section.other_columns if cell_no else section.first_column
                    )
                elif cell_no % 2 and label is not None and (value := read_value(cell)):
                    yield table_no, row_no, cell_no, [label, value]


def last_values(page: Page, sections: Sequence[Section]) -> list[tuple[str, str, int]]:
    """Return each label of :func:`iter_label_value_pairs` with its last value and count, ordered by last occurrence."""
    last_by_label, counts = {}, Counter()
    for position, label, value, occurrences in _counted_pairs(page, sections):
        last_by_label[label] = max(last_by_label.get(label, ()), (position, value))
        counts[label] += occurrences
    return [
        (label, last_by_label[label][1], counts[label])
        for label in sorted(last_by_label, key=last_by_label.get)
    ]


def _counted_pairs(
    page: Page, sections: Sequence[Section]
) -> Iterator[tuple[tuple[int, int, int], str, str, int]]:
    """Yield each pair's last position, label and value, and the number of rows that contain it.

    A row's suffix starts at its first label after the first column and is independent of the preceding cells. Rows
    without closing tags end at the same cell and so share suffixes, which are scanned only once.
    """
    read_label, read_value = _cell_readers(page)
    populated_cells = [cell for cell, spans in enumerate(page.cells) if spans]
    cells_by_parity = [
        [cell for cell in populated_cells if cell % 2 == parity] for parity in (0, 1)
    ]

    def iter_populated_cells(start: int, stop: int) -> Iterator[int]:
        return map(
            populated_cells.__getitem__,
            range(
                bisect_left(populated_cells, start), bisect_left(populated_cells, stop)
            ),
        )

    for table_no, (rows, section) in enumerate(zip(page.tables, sections)):
        label = None
        suffixes = defaultdict(lambda: defaultdict(list))
        for row in rows[section.header_rows :]:
            start, stop = page.rows[row].start, page.rows[row].stop
            for cell in iter_populated_cells(start, stop):
                if cell == start:
                    label = read_label(cell, section.first_column)
                elif cell % 2 == start % 2:
                    suffixes[stop, cell % 2][cell].append(row)
                    label_cells = cells_by_parity[cell % 2]
                    label = read_label(
                        label_cells[bisect_left(label_cells, stop) - 1],
                        section.other_columns,
                    )
                    break
                elif label is not None and (value := read_value(cell)):
                    yield (table_no, row, cell), label, value, 1
        for (stop, parity), rows_by_start in suffixes.items():
            occurrences = last_row = 0
            for cell in iter_populated_cells(min(rows_by_start), stop):
                if cell % 2 == parity:
                    label = read_label(cell, section.other_columns)
                    occurrences = occurrences + len(rows_by_start[cell])
                    last_row = max([last_row, *rows_by_start[cell]])
                elif value := read_value(cell):
                    yield (table_no, last_row, cell), label, value, occurrences


def _extract_positioned_texts(
    pages_df: DataFrame,
    layout: PageLayout,
    extractor: Callable[[Page], Iterator[tuple]],
) -> DataFrame:
    """Return one row per position yielded by ``extractor``, with its ``texts``, using size-bounded Arrow batches."""
    record_schema = StructType.fromDDL(
        "table_no int, row_no int, cell_no int, texts array<string>"
    )
    arrow_type = to_arrow_type(record_schema)

    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, tuple]]
    ) -> pa.RecordBatch:
        page_indices, records = zip(*buffer)
        passthrough = batch.drop_columns("html").take(list(page_indices))
        columns = [*passthrough.columns, *pa.array(records, arrow_type).flatten()]
        return pa.record_batch(
            columns, [*passthrough.schema.names, *record_schema.names]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, estimated_bytes = [], 0
            for page_index, html in enumerate(batch["html"]):
                for record in extractor(
                    parse_page(html.as_py() or "", layout.table_class)
                ):
                    buffer.append((page_index, record))
                    estimated_bytes += 64 * (1 + len(record[-1])) + sum(
                        map(len, record[-1])
                    )
                    if estimated_bytes > BATCH_BYTES:
                        yield build_output_batch(batch, buffer)
                        buffer, estimated_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return pages_df.mapInArrow(
        process_batches, StructType([*pages_df.drop("html").schema, *record_schema])
    )


def extract_cells(pages_df: DataFrame, layout: PageLayout) -> DataFrame:
    """Return one row per data table cell: ``table_no``, ``row_no``, ``cell_no`` and ``spans``."""
    return _extract_positioned_texts(pages_df, layout, page_cells).withColumnRenamed(
        "texts", "spans"
    )


def extract_label_values(pages_df: DataFrame, layout: PageLayout) -> DataFrame:
    """Return one row per value: ``table_no``, ``row_no``, ``cell_no``, the qualified ``label`` and ``value_text``."""
    pairs_df = _extract_positioned_texts(
        pages_df, layout, lambda page: iter_label_value_pairs(page, layout.sections)
    )
    return pairs_df.selectExpr(
        "* EXCEPT (texts)", "texts[0] AS label", "texts[1] AS value_text"
    )


def _summarise_pages(layout: PageLayout) -> Column:
    """Apply :func:`last_values` to ``html`` and normalize the labels and values; null for pages without tables."""
    item_type = pa.struct(
        {"label": pa.string(), "text": pa.string(), "count": pa.int64()}
    )
    normalize = make_text_normalizer()

    def summarise_page(page: Page) -> list[tuple[str, str, int]] | None:
        return last_values(page, layout.sections) if page.tables else None

    def summarise_batch(pages: pa.Array) -> pa.Array:
        summaries = [
            summarise_page(parse_page(html.as_py() or "", layout.table_class))
            for html in pages
        ]
        summary_array = pa.array(summaries, pa.list_(item_type))
        labels, texts, counts = summary_array.values.flatten()
        items = pa.StructArray.from_arrays(
            [normalize(labels), normalize(texts), counts], fields=list(item_type)
        )
        return pa.ListArray.from_arrays(
            summary_array.offsets, items, mask=summary_array.is_null()
        )

    def read_tables(pages: pa.Array) -> pa.Array:
        offsets = range(0, max(1, len(pages)), PAGES_PER_BATCH)
        return pa.concat_arrays(
            [
                summarise_batch(pages.slice(offset, PAGES_PER_BATCH))
                for offset in offsets
            ]
        )

    return F.arrow_udf(
        read_tables, "array<struct<label: string, text: string, count: bigint>>"
    )("html")


def with_named_fields(pages_df: DataFrame, layout: PageLayout) -> DataFrame:
    """Replace ``html`` with ``has_tables``, ``names``, ``counts`` and ``fields``.

    ``names`` holds the field name of each distinct label, and ``counts`` its number of values. ``fields`` maps each
    non-blank name to its last value, normalized.
    """
    summaries_df = pages_df.withColumn("found", _summarise_pages(layout))
    pairs_df = compute_once(
        summaries_df, has_tables="found IS NOT NULL", pairs="coalesce(found, array())"
    ).drop("html", "found")
    unpacked_df = pairs_df.selectExpr(
        "*", "pairs.label AS labels", "pairs.text AS texts", "pairs.count AS counts"
    )
    named_df = compute_once(
        unpacked_df, names=f"transform(labels, label -> {field_name('label')})"
    )
    is_blank = f"array_contains({string_array_sql(layout.blank_names)}, name)"
    fields_expr = f"map_filter({map_from_arrays_keep_last('names', 'texts')}, (name, text) -> NOT {is_blank})"
    return compute_once(named_df, fields=fields_expr).drop("pairs", "labels", "texts")


def extract_fields(pages_df: DataFrame, layout: PageLayout) -> DataFrame:
    """Return one row per page and field: ``field_name``, its last ``field_value`` and its number of ``occurrences``."""
    field_counts_expr = (
        "zip_with(names, counts, (name, count) -> IF(name = entry.key, count, 0))"
    )
    occurrences_expr = (
        f"aggregate({field_counts_expr}, 0L, (total, count) -> total + count)"
    )
    field_expr = struct_sql(
        {
            "field_name": "entry.key",
            "field_value": "entry.value",
            "occurrences": occurrences_expr,
        }
    )
    return with_named_fields(pages_df, layout).selectExpr(
        "* EXCEPT (has_tables, names, counts, fields)",
        f"inline(transform(map_entries(fields), entry -> {field_expr}))",
    )


def unknown_fields(template_fields: Sequence[str]) -> str:
    """Build SQL that filters the ``fields`` map to keys that are not in the template."""
    return f"map_filter(fields, (name, text) -> name NOT IN ({', '.join(map(literal, template_fields))}))"


def assemble_records(
    pages_df: DataFrame, layout: PageLayout, template_fields: Sequence[str]
) -> DataFrame:
    """Replace ``html`` with ``has_tables``, a string column per template field and an ``extras`` map of the rest."""
    conflicting_cols = set(pages_df.columns) & set(template_fields)
    if conflicting_cols:
        raise ValueError(
            f"Page columns clash with template fields: {', '.join(map(quoted, sorted(conflicting_cols)))}"
        )
    fields_df = with_named_fields(pages_df, layout).selectExpr(
        "*", f"{unknown_fields(template_fields)} AS extras"
    )
    lookups = {
        name: (literal(name), f"fields[{VALUE_COL}]") for name in template_fields
    }
    return convert_columns(
        fields_df, lookups, fields_df.drop("names", "counts", "fields").columns
    )

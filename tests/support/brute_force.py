"""Unoptimized, record-at-a-time reference implementations that use only the standard library."""

from __future__ import annotations

import json
import math
import re
import statistics
import unicodedata
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support.compare import read_rows

LONG_RANGE = range(-(2**63), 2**63)
# Date fields are matched by exact name; integer and decimal fields are matched by prefix.
DATE_FIELDS = ("data_ult_cot", "ult_balanco_processado")
INTEGER_FIELDS = tuple(
    """nro_acoes vol_med_2m valor result_int rec_servicos ebit_ultimos receita_liquida lucro_liquido
    balanco_patrimonial""".split()
)
DECIMAL_FIELDS = (
    "cotacao",
    "min_52_sem",
    "max_52_sem",
    "indicadores_fundamentalistas",
    "oscilacoes",
)


class RawJsonNumber(str):
    """The original, unparsed text of a JSON number."""


def _reject_json_constant(name: str) -> None:
    raise ValueError(name)


def parse_object(
    payload: str | None, number_type: type | None = RawJsonNumber
) -> dict | None:
    try:
        value = json.loads(
            payload,
            parse_float=number_type,
            parse_int=number_type,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _try_build_datetime(*parts: str) -> datetime | None:
    try:
        return datetime(*map(int, parts), tzinfo=UTC)
    except ValueError:
        return None


def typed(value: object, data_type: str) -> object:
    """Cast a parsed JSON value to a timestamp or numeric type, returning None if it is invalid or out of range."""
    if not isinstance(value, str):
        return None
    if data_type == "timestamp":
        match = re.fullmatch(
            r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", value, re.ASCII
        )
        return match and _try_build_datetime(*match.groups())
    if not re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII
    ) or math.isinf(float(value)):
        return None
    if data_type == "double":
        return float(value)
    number = Decimal(value) if float(value) else Decimal(0)
    if data_type == "long":
        return int(number) if int(number) in LONG_RANGE else None
    return (
        number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if number.copy_abs() < Decimal("99999999.995")
        else None
    )


def conform_payload(payload: str | None, field_types: dict[str, str]) -> dict:
    raw_values = parse_object(payload) or {}
    parsed_values = parse_object(payload, None) or {}

    def as_string(value: object) -> str | None:
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    return {
        name: (
            as_string(parsed_values.get(name))
            if data_type == "string"
            else typed(raw_values.get(name), data_type)
        )
        for name, data_type in field_types.items()
    }


def read_stock_field_types(data_dir: str) -> dict[str, str]:
    contract = next(
        row
        for row in read_rows(data_dir, "dataset_contracts")
        if row["contract_name"] == "bolsa/stock/1"
    )
    return {
        field["name"]: field["type"]
        for field in json.loads(contract["schema_json"])["fields"]
    }


def pack(record: dict, field_types: dict[str, str]) -> tuple:
    value_fields = sorted(set(field_types) - {"papel", "process_date"})
    arrays = (
        [record[name] for name in value_fields if field_types[name] == data_type]
        for data_type in ("string", "timestamp", "long", "decimal(10,2)")
    )
    return record["papel"], record["process_date"], *arrays


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def _span_texts(cell: Element) -> list[str]:
    return ["".join(span.itertext()) for span in cell.iter("span")]


def tables(html: str | None) -> list:
    return [
        [[_span_texts(cell) for cell in row.iter("td")] for row in table.iter("tr")]
        for table in _HtmlTreeParser(html or "").root.iter("table")
        if "w728" in table.get("class", "").split()
    ]


def cells(html: str | None) -> list[tuple]:
    return [
        (table_no, row_no, cell_no, spans)
        for table_no, table in enumerate(tables(html))
        for row_no, row in enumerate(table)
        for cell_no, spans in enumerate(row)
    ]


def label_values(html: str | None) -> list[tuple]:
    """Pair each value cell with the nearest preceding label cell in the same table."""
    body_cells = [
        cell
        for cell in cells(html)
        if cell[0] < 5 and cell[1] >= (0, 0, 1, 1, 2)[cell[0]]
    ]
    pairs = []
    for index, (table_no, row_no, cell_no, spans) in enumerate(body_cells):
        texts = [text for span in spans if (text := span.replace("\n", "").strip())]
        label_cells = (
            cell
            for cell in reversed(body_cells[:index])
            if cell[0] == table_no and cell[2] % 2 == 0 and cell[3]
        )
        if cell_no % 2 and texts and (label_cell := next(label_cells, None)):
            label_templates = {
                2: ("oscilacoes_{}", "indicadores_fundamentalistas_{}"),
                3: ("balanco_patrimonial_{}",) * 2,
                4: ("{}_ultimos_12_meses", "{}_ultimos_3_meses"),
            }.get(table_no, ("{}", "{}"))
            pairs.append(
                (
                    table_no,
                    row_no,
                    cell_no,
                    label_templates[label_cell[2] > 0].format(label_cell[3][-1]),
                    texts[-1],
                )
            )
    return pairs


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    chars_to_remove = [".", *filter(unicodedata.combining, decomposed)]
    return decomposed.translate(dict.fromkeys(map(ord, chars_to_remove)))


def fields(html: str | None) -> list[tuple]:
    normalized_fields = [
        (
            re.sub(
                "__", "_", re.sub("[$/()]", "", "_".join(fold(label).split(" ")))
            ).lower(),
            fold(text),
        )
        for *_, label, text in label_values(html)
    ]
    counts = Counter(name for name, _ in normalized_fields)
    blank_names = ("", "oscilacoes_", "indicadores_fundamentalistas_")
    return [
        (name, text, counts[name])
        for name, text in dict(normalized_fields).items()
        if name not in blank_names
    ]


def clean_value(name: str, normalized_text: str | None) -> object:
    if normalized_text in (None, "-"):
        return None
    if name in DATE_FIELDS:
        match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", normalized_text, re.ASCII)
        return match and _try_build_datetime(*reversed(match.groups()))
    is_integer = name.startswith(INTEGER_FIELDS)
    if not is_integer and not name.startswith(DECIMAL_FIELDS):
        return normalized_text
    text = (
        normalized_text
        if is_integer
        else normalized_text.translate({ord("%"): None, ord(","): "."})
    )
    try:
        number = int(text) if is_integer else float(text)
    except ValueError:
        return None
    in_range = number in LONG_RANGE if is_integer else math.isfinite(number)
    return number if in_range and set(text) <= set("0123456789+-. ") else None


def clean(
    normalized_fields: dict, fetched_at: datetime, field_types: dict[str, str]
) -> dict:
    record = {
        name: clean_value(name, normalized_fields.get(name.removesuffix("_perc")))
        for name in field_types
    }
    return record | {"process_date": fetched_at.replace(microsecond=0)}


def scrape(data_dir: str) -> dict[int, dict]:
    """Return the message for each valid page of a watchlisted ticker, keyed by page ID."""
    field_types = read_stock_field_types(data_dir)
    watchlist_tickers = {row["papel"] for row in read_rows(data_dir, "watchlists")}
    messages = {}
    for page in read_rows(data_dir, "stock_pages"):
        if (
            page["http_status"] == 200
            and page["papel"] in watchlist_tickers
            and tables(page["html"])
        ):
            page_fields = {name: text for name, text, _ in fields(page["html"])}
            extra_fields = {
                name: clean_value(name, text)
                for name, text in page_fields.items()
                if name + "_perc" not in field_types
            }
            messages[page["page_id"]] = extra_fields | clean(
                page_fields, page["fetched_at"], field_types
            )
    return messages


def sigma_clip(values: list[Decimal]) -> tuple:
    """Apply three-sigma clipping and return the input, retained and pass counts, then the clipped mean, min and max."""
    retained, passes = list(values), 0
    while len(retained) > 1:
        exact_values = list(map(Fraction, retained))
        mean, variance = statistics.mean(exact_values), statistics.variance(
            exact_values
        )
        inliers = [
            value for value in retained if (Fraction(value) - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        len(retained),
        passes,
        float(statistics.mean(retained)),
        min(retained),
        max(retained),
    )

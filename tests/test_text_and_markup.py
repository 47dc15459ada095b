"""Tests for HTML parsing, text normalization and Portuguese value parsing. The malformed markup is synthetic."""

import random
import sys
import time
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from tests.support.compare import assert_rows, at, collect_dicts, collect_tuples
from tests.support.lakes import create_df
from tickermere.functions.markup import contains_table, parse_page
from tickermere.functions.text import normalize_texts
from tickermere.operators.cleaning import CleaningRules, clean
from tickermere.operators.pages import (
    PageLayout,
    Section,
    assemble_records,
    extract_fields,
    last_values,
    page_cells,
    iter_label_value_pairs,
)
from tickermere.stocks import PAGE_LAYOUT, TEMPLATE_FIELDS

HTML_FRAGMENTS = [
    *(
        "<table class=w728>",
        "<TABLE id='>' CLASS = 'a\tw728'>",
        "<table class=w7280>",
        "<table title='class=w728'>",
    ),
    *(
        "<tr>",
        "<td>",
        "<th>",
        "<span>",
        '<span title="a>b">',
        "<span/>",
        "<span id=a/>",
        "<b>",
        "<br>",
        "<div>",
    ),
    *("</table>", "</tr>", "</TD >", "</span>", "</b>", "</br>", "</div>"),
    *(
        "<!-- <td> -->",
        "<script>'</span>'</script>",
        "<style>td{}</style>",
        "<!DOCTYPE x>",
        "x",
        " 1 < 2 ",
        "&eacute;",
    ),
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.booleans(), st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_parsed_tables_match_reference_parser(inside_table, fragments):
    html = "<table class=w728><tr><td><span>" * inside_table + "".join(fragments)
    parsed = parse_page(html, "w728")
    assert len(parsed.tables) == len(brute_force.tables(html)) and list(
        page_cells(parsed)
    ) == brute_force.cells(html)
    pairs = [
        (*position, *texts)
        for *position, texts in iter_label_value_pairs(parsed, PAGE_LAYOUT.sections)
    ]
    assert pairs == brute_force.label_values(html)
    assert contains_table(html, "w728") == bool(brute_force.tables(html))


def test_truncated_trailing_tag_is_excluded_from_text():
    assert (
        parse_page("<table class=w728><tr><td><span>12<b class='al", "w728").span_text(
            0
        )
        == "12"
    )


def build_table_without_end_tags(num_rows):
    return (
        '<table class="w728">'
        + ("<tr>" + "<td><span>ab</span>" * 4) * num_rows
        + "</table>"
    )


def test_page_without_end_tags_uses_linear_space():
    assert list(map(len, parse_page(build_table_without_end_tags(2500), "w728"))) == [
        1,
        2500,
        10_000,
        10_000,
        10_000,
    ]


def test_last_values_aggregates_all_pairs_with_arbitrary_row_nesting():
    rng = random.Random(0)
    sections = [Section(0, "first {}", "other {}"), Section(1)]
    cells = ["<td>", "</td>", "<td></td>", "<td><span>{}</span>", "<td><span>{}</td>"]
    fragments = ["<table class=t>", "<tr>", "</tr>", *cells]
    for _ in range(3000):
        sampled = rng.choices(
            fragments, [rng.random() for _ in fragments], k=rng.randrange(50)
        )
        parsed = parse_page(
            "<table class=t>"
            + "".join(fragment.format(rng.choice(" abcdef")) for fragment in sampled),
            "t",
        )
        expected = {}
        for *_, (label, value) in iter_label_value_pairs(parsed, sections):
            expected[label] = label, value, expected.pop(label, (0,))[-1] + 1
        assert last_values(parsed, sections) == list(expected.values())


@pytest.mark.parametrize("empty_rows", [0, 20_000])
def test_page_without_end_tags_is_aggregated_in_linear_time(empty_rows):
    html = build_table_without_end_tags(10_000).replace(
        "</table>", "<tr><td>" * empty_rows
    )
    start = time.thread_time()
    assert last_values(parse_page(html, "w728"), PAGE_LAYOUT.sections) == [
        ("ab", "ab", 10_000 * 10_001)
    ]
    assert time.thread_time() - start < 5


def test_page_without_end_tags_is_fully_extracted(spark):
    pages = create_df(
        spark,
        "size int, html string",
        [
            (num_rows, build_table_without_end_tags(num_rows))
            for num_rows in (9, 300, 1000)
        ],
    )
    expected = [
        (9, *brute_force.fields(build_table_without_end_tags(9))[0]),
        *((n, "ab", "ab", n * (n + 1)) for n in (300, 1000)),
    ]
    assert_rows(extract_fields(pages, PAGE_LAYOUT), expected)
    assert (
        collect_tuples(
            assemble_records(pages, PAGE_LAYOUT, TEMPLATE_FIELDS).select("extras")
        )
        == [([("ab", "ab")],)] * 3
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a b='", "<!--", "<script ", "<script>", "<b>", "</b>", "<", "<tr><td>"],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start = time.process_time()
    assert len(parse_page("<table class=w728>" + piece * 100_000, "w728").tables) == 1
    assert time.process_time() - start < 2


def test_normalization_matches_reference_for_all_unicode_characters(spark):
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    df = create_df(
        spark, "texts array<string>", [(assigned_chars,), (None,), ([],), ([None, ""],)]
    ).coalesce(1)
    expected = [
        ([brute_force.fold(char) for char in assigned_chars],),
        (None,),
        ([],),
        ([None, ""],),
    ]
    assert collect_tuples(df.select(normalize_texts("texts"))) == expected


def page(table_index, cells):
    row = (
        "<tr>"
        + "".join(
            f"<td><span>{text}</span></td>" if text else "<td></td>" for text in cells
        )
        + "</tr>"
    )
    return (
        "<table class=w728></table>" * table_index
        + f"<table class=w728><tr></tr><tr></tr>{row}</table>"
    )


def test_labels_map_to_field_names_by_section_and_column(spark):
    cases = {
        page(0, ["Cotação", "1", "Vol $ méd (2m)", "2.000"]): {
            "cotacao": "1",
            "vol_med_2m": "2000",
        },
        page(1, ["", "orphan", "a   b", "1", "", "2"]): {"a__b": "2"},
        page(2, ["Mês", "1"]): {"oscilacoes_mes": "1"},
        page(2, ["", "", "EV / EBITDA", "2"]): {
            "indicadores_fundamentalistas_ev_ebitda": "2"
        },
        page(3, ["Dív. Líquida", "\xa0-\n"]): {"balanco_patrimonial_div_liquida": "-"},
        page(4, ["EBIT", "1", "EBIT", "2"]): {
            "ebit_ultimos_12_meses": "1",
            "ebit_ultimos_3_meses": "2",
        },
        page(5, ["Sexta", "1"]): {},
    }
    pages = create_df(spark, "id string, html string", [(html, html) for html in cases])
    actual = collect_tuples(extract_fields(pages, PAGE_LAYOUT))
    assert {
        html: {row[1]: row[2] for row in actual if row[0] == html} for html in cases
    } == cases


def test_supports_custom_layout_and_cleaning_rules(spark):
    layout = PageLayout("facts", (Section(header_rows=2, first_column="old_{}"),))
    rules = CleaningRules(("dia",), ("old_",), ("taxa",), percent_fields=("taxa",))
    html = page(
        0, ["Total", "1.234.567", "Taxa", "-12,5%", "Dia", "1/2/2020", "Nota", "ok"]
    ).replace("w728", "facts")
    pages = create_df(
        spark,
        "fetched_at timestamp, html string",
        [(at("2020-02-02 10:00:00.7"), html)],
    )
    template = ["dia", "old_total", "taxa"]
    assert collect_dicts(
        clean(assemble_records(pages, layout, template), template, rules)
    ) == [
        {
            "has_tables": True,
            "extras": [("nota", "ok")],
            "dia": at("2020-02-01"),
            "old_total": 1234567,
            "taxa_perc": -12.5,
            "process_date": at("2020-02-02 10:00"),
        }
    ]


def test_rejects_page_column_that_collides_with_template_field(spark):
    with pytest.raises(ValueError, match="papel"):
        assemble_records(
            create_df(spark, "papel string, html string", []),
            PAGE_LAYOUT,
            TEMPLATE_FIELDS,
        )

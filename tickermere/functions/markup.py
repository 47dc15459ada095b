"""HTML data table extraction, the only scraping step that Spark's built-in functions cannot express."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""[^>=]*+(?:=(?:\s*+(?:"[^"]*+"|'[^']*+'))?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""(<(?: script(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</script\s*>|\Z)
             | style(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</style\s*>|\Z)
             | /?[a-z]{_ATTRIBUTES}>?
             | !--.*?(?:-->|\Z)
             | [!?/][^>]*+>? ))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)(.*)>", re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML elements that cannot have child elements.
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param script source style track wbr".split()
)
_DATA_TABLE = "#table"
# Maps each node kind in a data table to the kind of its children.
_CHILD_KIND_BY_PARENT = {_DATA_TABLE: "tr", "tr": "td", "td": "span", "span": "#text"}


class Page(NamedTuple):
    """Parsed nodes, each stored once in document order. An element is the index range of its nodes in the next list."""

    tables: list[range]
    rows: list[range]
    cells: list[range]
    spans: list[range]
    texts: list[str]

    def span_text(self, span_index: int) -> str:
        return "".join(
            self.texts[self.spans[span_index].start : self.spans[span_index].stop]
        )


def _parse_tag(markup: str, css_class: str) -> tuple[str, str, bool, bool]:
    """Parse a tag into ``(name, node kind, is_opening, is_closing)``."""
    tag_match = _TAG.fullmatch(markup)
    if not tag_match or (name := tag_match[2].lower()) in _CHILDLESS_TAGS:
        return "", "", False, False
    if tag_match[1]:
        return name, name, False, True
    kind = name
    if name == "table":
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(tag_match[3])
        }
        kind = (
            _DATA_TABLE
            if css_class in unescape(attributes.get("class", "")).split()
            else name
        )
    return name, kind, True, _ATTRIBUTE.sub("", tag_match[3]).endswith("/")


def parse_page(html: str, css_class: str) -> Page:
    """Extract the tables with the given CSS class and their rows, cells and spans, in linear time and space.

    An element contains every node opened before it closes, at any depth. An end tag closes the nearest open element
    of the same name and all its descendants. Any remaining elements are closed at the end of the page.
    """
    tokens = _MARKUP.split(html)
    tags = {markup: _parse_tag(markup, css_class) for markup in set(tokens[1::2])}
    nodes: dict[str, list] = {kind: [] for kind in (*_CHILD_KIND_BY_PARENT, "#text")}
    stack: list[tuple[str, str, int]] = []
    depth: dict[str, int] = defaultdict(int)

    def close_innermost() -> str:
        name, kind, index = stack.pop()
        depth[name] -= 1
        if kind in _CHILD_KIND_BY_PARENT:
            nodes[kind][index] = range(
                nodes[kind][index], len(nodes[_CHILD_KIND_BY_PARENT[kind]])
            )
        return name

    for markup, text in zip(tokens[1::2], tokens[2::2]):
        name, kind, is_opening, is_closing = tags[markup]
        if is_opening:
            stack.append((name, kind, len(nodes.get(kind, ()))))
            depth[name] += 1
            if kind in _CHILD_KIND_BY_PARENT:
                nodes[kind].append(len(nodes[_CHILD_KIND_BY_PARENT[kind]]))
        while is_closing and depth[name]:
            is_closing = close_innermost() != name
        if text and depth["span"]:
            nodes["#text"].append(unescape(text))
    while stack:
        close_innermost()
    return Page(*nodes.values())


def contains_table(html: str, css_class: str) -> bool:
    """Return whether the page has a table with the given CSS class, stopping at the first match."""
    return any(
        _parse_tag(markup[0], css_class)[1] == _DATA_TABLE
        for markup in _MARKUP.finditer(html)
    )


def count_data_tables(html_expr: str, css_class: str) -> Column:
    """Count the tables with the given CSS class in each page of an HTML column. Null pages return 0."""

    def count(pages: pa.Array) -> pa.Array:
        return pa.array(
            [len(parse_page(page.as_py() or "", css_class).tables) for page in pages],
            pa.int32(),
        )

    return F.arrow_udf(count, "int")(F.expr(html_expr))


def has_data_table(html_expr: str, css_class: str) -> Column:
    """Apply :func:`contains_table` to an HTML column. Null pages return false."""

    def has_table(pages: pa.Array) -> pa.Array:
        return pa.array(
            [contains_table(page.as_py() or "", css_class) for page in pages],
            pa.bool_(),
        )

    return F.arrow_udf(has_table, "boolean")(F.expr(html_expr))

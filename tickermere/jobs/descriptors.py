"""Topic views defined by JSON descriptor files, one per view::

    {"schemaName": "bolsa", "tableName": "stock", "topicName": "stock",
     "message": {"fields": [{"name": "day", "mapping": "coleta/dia", "type": "TIMESTAMP", "formatHint": "dd/MM/YYYY"}]}}

In a mapping, ``/`` separates nested field names. Timestamps are in UTC, and ``YYYY`` is the calendar year.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tickermere.functions.json_objects import parse_exact_members, infer_member_types
from tickermere.functions.json_values import cast_json_value
from tickermere.functions.sql_text import let, literal, matches, quoted
from tickermere.lake import Lake

VIEW_CONFIG = "topic-views"

_TYPES = {
    "VARCHAR": StringType(),
    "BIGINT": LongType(),
    "INTEGER": IntegerType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
}


@dataclass(frozen=True)
class TopicViewField:
    """A topic view column, with the JSON ``path`` to its value and an optional timestamp format.

    Columns that are not ``common`` are decoded together, and only when a query references one of them.
    """

    name: str
    data_type: DataType
    path: tuple[str, ...]
    time_format: str | None = None
    common: bool = True

    @property
    def is_plain(self) -> bool:
        """Whether the field is top-level with no custom time format, and so is parsed like a contract field."""
        return len(self.path) == 1 and not self.time_format

    def from_member_text(self, text: str, parent_json: str) -> str:
        """Extract and cast the value, given the text of its member in the top-level object ``parent_json``."""
        for outer_name, inner_name in zip(self.path, self.path[1:]):
            # The member text alone cannot distinguish an object from a string containing JSON.
            is_object = f"exists({infer_member_types(parent_json)}, _it -> _it.name = {literal(outer_name)} AND _it.kind = 'struct')"
            parsed_object = parse_exact_members(
                "_object", StructType().add(inner_name, StringType())
            )
            inner_text = let("_object", text, f"{parsed_object}.{quoted(inner_name)}")
            parent_json = text
            text = f"IF(startswith({text}, '{{') AND {is_object}, {inner_text}, NULL)"
        typed_value = (
            _parse_timestamp("_found", self.time_format)
            if self.time_format
            else cast_json_value("_found", self.data_type)
        )
        return let("_found", text, typed_value)


def _parse_timestamp(text: str, time_format: str) -> str:
    """Parse a timestamp in exactly this format. Check with a regex first, as Spark raises on some mismatched inputs."""
    regex = re.sub(
        r"([A-Za-z])\1*",
        _format_token_to_regex,
        re.escape(time_format.replace("'", "")),
    )
    return f"IF({matches(text, regex)}, try_to_timestamp({text} || ' Z', {literal(time_format + ' X')}), NULL)"


def _format_token_to_regex(letters: re.Match) -> str:
    if letters[1] not in "yMdHhmsS" or letters[0].startswith("MMM"):
        return r"\p{L}+"
    return {1: r"\d\d?", 4: r"(?!0000)\d{4}"}.get(
        len(letters[0]), rf"\d{{{len(letters[0])}}}"
    )


@dataclass(frozen=True)
class TopicView:
    """Definition of the ``<source>_<table>_topic`` view over the messages in ``topic``."""

    source: str
    table: str
    topic: str
    fields: tuple[TopicViewField, ...]

    @property
    def name(self) -> str:
        return quoted(f"{self.source}_{self.table}_topic")


def load_view_descriptors(lake: Lake) -> list[TopicView]:
    """Load the view descriptors from the lake's ``config/topic-views`` folder."""
    folder = lake.config(VIEW_CONFIG)
    return [
        _parse_view(json.loads(folder.read_text(filename)))
        for filename in folder.glob("*.json")
    ]


def _parse_view(described: dict) -> TopicView:
    fields = tuple(map(_parse_field, described["message"]["fields"]))
    return TopicView(
        described["schemaName"], described["tableName"], described["topicName"], fields
    )


def _parse_field(described: dict) -> TopicViewField:
    if (type_name := described["type"].upper()) not in _TYPES:
        raise ValueError(
            f"The field {described['name']} has the type {type_name}, not one of {', '.join(_TYPES)}"
        )
    time_format = (
        described.get("formatHint", "").replace("Y", "y")
        if type_name == "TIMESTAMP"
        else ""
    )
    return TopicViewField(
        described["name"],
        _TYPES[type_name],
        tuple(described["mapping"].split("/")),
        time_format or None,
    )

"""Makes a dataset's topic, serving store and processed table queryable in one SQL session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tickermere.datasets import Dataset
from tickermere.functions.json_objects import parse_exact_members
from tickermere.functions.sql_text import literal, quoted
from tickermere.functions.stored_text import deserialize_value
from tickermere.jobs.descriptors import TopicView, TopicViewField, load_view_descriptors
from tickermere.lake import Lake
from tickermere.operators.columns import VALUE_COL, compute_once, convert_columns
from tickermere.operators.messages import typed_record_expr
from tickermere.sources.serving import to_entries, filter_entries_by_prefix

ENVELOPE_COLUMNS = ("message_id", "partition_no", "received_at")


@dataclass(frozen=True)
class _SqlBuilder:
    """Builds projections and filters as SQL text. Spark re-resolves a SQL view and its file listing on every query."""

    sql: str

    def selectExpr(self, *columns: str) -> _SqlBuilder:
        return _SqlBuilder(f"SELECT {', '.join(columns)} FROM ({self.sql})")

    def where(self, condition: str) -> _SqlBuilder:
        return _SqlBuilder(f"SELECT * FROM ({self.sql}) WHERE {condition}")


Rows = TypeVar("Rows", DataFrame, _SqlBuilder)


def contract_view(dataset: Dataset) -> TopicView:
    """Derive a topic view from a contract. Decimals become doubles so that the view shows them as they were sent."""

    def to_view_field(field: StructField) -> TopicViewField:
        data_type = (
            DoubleType() if isinstance(field.dataType, DecimalType) else field.dataType
        )
        is_common = not field.nullable or field.name in (
            dataset.key,
            dataset.time_field,
        )
        return TopicViewField(field.name, data_type, (field.name,), common=is_common)

    return TopicView(
        dataset.source,
        dataset.name,
        dataset.name,
        tuple(map(to_view_field, dataset.schema)),
    )


def decode_topic_messages(messages: Rows, fields: Sequence[TopicViewField]) -> Rows:
    """Decode each message into a typed row without validation. An unparseable value nulls only its own column."""
    member_ref_counts = Counter(field.path[0] for field in fields)
    member_types = {
        field.path[0]: field.data_type
        for field in fields
        if field.is_plain and member_ref_counts[field.path[0]] == 1
    }
    deferred_fields = [
        field for field in fields if field.path[0] in member_types and not field.common
    ]
    deferred_schema = StructType(
        [StructField(field.path[0], field.data_type) for field in deferred_fields]
    )
    common_schema = StructType(
        [
            StructField(name, member_types.get(name, StringType()))
            for name in member_ref_counts
            if name not in deferred_schema.names
        ]
    )

    def build_column_expr(field: TopicViewField) -> str:
        member = quoted(field.path[0])
        value = (
            f"_rest.{member}"
            if field in deferred_fields
            else field.from_member_text(f"_common.{member}", "payload")
        )
        return f"{value} AS {quoted(field.name)}"

    decoded = compute_once(
        messages, _common=parse_exact_members("payload", common_schema)
    )
    if deferred_fields:
        decoded = decoded.selectExpr(
            "*",
            f"IF(_common IS NULL, NULL, {typed_record_expr('payload', deferred_schema)}) AS _rest",
        )
    return decoded.selectExpr(*ENVELOPE_COLUMNS, *map(build_column_expr, fields))


def decode_serving_entries(entries: Rows, dataset: Dataset) -> Rows:
    """Decode a dataset's serving entries into rows. Numeric fields are parsed; timestamps remain strings."""
    dataset_entries = filter_entries_by_prefix(
        entries, dataset.serving_prefix, dataset.key
    )
    conversions = {
        field.name: (
            f"fields[{literal(field.name)}]",
            deserialize_value(VALUE_COL, field.dataType),
        )
        for field in dataset.schema
        if field.name != dataset.key
    }
    return convert_columns(
        dataset_entries, conversions, ["entry_key", dataset.key], on_demand=True
    )


def register_topic_view(
    lake: Lake, dataset: Dataset, fields: Sequence[TopicViewField] | None = None
) -> str:
    """Create the view ``<source>_<dataset>_topic`` over the currently retained messages and return its name."""
    view = contract_view(dataset)
    return _register_topic(lake, replace(view, fields=tuple(fields or view.fields)))


def register_serving_view(lake: Lake, dataset: Dataset) -> str:
    """Create the view ``<source>_<dataset>_serving`` over the current entries and return its name."""
    decode_serving_entries(
        lake.serving(dataset).entries(), dataset
    ).createOrReplaceTempView(_serving_view_name(dataset))
    return _serving_view_name(dataset)


def query_zones(lake: Lake, datasets: Sequence[Dataset], sql: str) -> DataFrame:
    """Run SQL against a current snapshot of the topic views, serving views and ``<source>.<dataset>`` tables."""
    for view in _resolve_topic_views(lake, datasets):
        _register_topic(lake, view)
    for dataset in datasets:
        register_serving_view(lake, dataset)
        lake.processed(dataset).register()
    return lake.spark.sql(sql)


def register_zone_views(lake: Lake, datasets: Sequence[Dataset]) -> None:
    """Register the views and tables of :func:`query_zones` for the session, so that each query reads the latest data.

    Topic and serving views reflect writes from any process. Tables reflect refreshes made through the same catalog.
    """
    view_queries = {
        view.name: decode_topic_messages(
            _SqlBuilder(lake.topic(view.topic).live_sql()), view.fields
        )
        for view in _resolve_topic_views(lake, datasets)
    }
    for dataset in datasets:
        entries = to_entries(_SqlBuilder(lake.serving(dataset).live_sql()))
        view_queries[_serving_view_name(dataset)] = decode_serving_entries(
            entries, dataset
        )
        lake.processed(dataset).register()
    for name, query in view_queries.items():
        lake.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.sql}")


def _resolve_topic_views(lake: Lake, datasets: Sequence[Dataset]) -> list[TopicView]:
    """Merge the views from contracts and descriptors. Descriptors take precedence when names conflict."""
    return list(
        {
            view.name.lower(): view
            for view in (*map(contract_view, datasets), *load_view_descriptors(lake))
        }.values()
    )


def _register_topic(lake: Lake, view: TopicView) -> str:
    decode_topic_messages(
        lake.topic(view.topic).read(), view.fields
    ).createOrReplaceTempView(view.name)
    return view.name


def _serving_view_name(dataset: Dataset) -> str:
    return quoted(f"{dataset.source}_{dataset.name}_serving")

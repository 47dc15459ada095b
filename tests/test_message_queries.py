"""Tests that compare the message queries against Python's JSON parser."""

from collections import defaultdict
from datetime import datetime

from tests.support import brute_force
from tests.support.compare import assert_rows, read_rows, collect_tuples
from tickermere.plans import messages


def test_conform_messages(spark, tables):
    field_types = brute_force.read_stock_field_types(tables)
    expected = [
        (
            message["message_id"],
            *brute_force.pack(
                brute_force.conform_payload(message["payload"], field_types),
                field_types,
            ),
        )
        for message in read_rows(tables, "stock_messages")
    ]
    assert_rows(messages.conform_messages(spark, tables), expected)


def test_published_history_round_trips_through_json(spark, tables):
    field_types = brute_force.read_stock_field_types(tables)
    history = [
        {
            name: value.replace(microsecond=0) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in read_rows(tables, "stock_history")
    ]
    published = collect_tuples(messages.publish_records_json(spark, tables))
    assert_rows(
        [row[2:] for row in published],
        [brute_force.pack(row, field_types) for row in history],
    )
    for payload, field_count, *values in published:
        assert "\n" not in payload
        assert field_count == len(field_types) and set(
            brute_force.parse_object(payload)
        ) == set(field_types)
        assert brute_force.pack(
            brute_force.conform_payload(payload, field_types), field_types
        ) == tuple(values)


def inferred_type(values):
    value_types = {type(value) for value in values}
    if value_types == {brute_force.RawJsonNumber}:
        if not all(value.lstrip("-").isdigit() for value in values):
            return "double"
        return (
            "long"
            if all(int(value) in brute_force.LONG_RANGE for value in values)
            else "decimal"
        )
    type_names = {bool: "boolean", dict: "struct", list: "array"}
    return (
        type_names.get(value_types.pop(), "string")
        if len(value_types) == 1
        else "string"
    )


def test_infer_message_schema(spark, tables):
    values_by_field = defaultdict(list)
    for message in read_rows(tables, "stock_messages"):
        for name, value in (brute_force.parse_object(message["payload"]) or {}).items():
            values_by_field[name].append(value)
    expected = [
        (
            name,
            inferred_type([value for value in values if value is not None]),
            len(values),
            values.count(None),
        )
        for name, values in values_by_field.items()
    ]
    assert_rows(messages.infer_message_schema(spark, tables), expected)

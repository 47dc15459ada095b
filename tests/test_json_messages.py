"""Tests for message decoding, type casting and validation. The corrupt payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import brute_force
from tests.support.awkward import MALFORMED_PAYLOADS, EDGE_CASE_NUMBERS
from tests.support.compare import assert_rows, at, collect_dicts, collect_tuples
from tests.support.lakes import QUOTE_SCHEMA, create_payload_batch, create_df, payload
from tickermere.operators import validation
from tickermere.operators.messages import (
    conform_to_schema,
    decode_schemaless,
    decode_json,
    encode_json,
    infer_schema,
)

INVALID_JSON_PAYLOADS = [
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": "x\ty"}',
        '{"b": "\\x"}',
        '﻿{"a": 1}',
    ),
    *(
        '{"a": 1}, "b": 2',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}], [{}',
        '{"a": 1} // note',
        '"{}"',
        '{"a": +1}',
        '{"a": .5}',
    ),
]
NUMERIC_FIELD_TYPES = {"exact": "decimal(10,2)", "whole": "long", "loose": "double"}


def parse_ddl(ddl):
    return StructType.fromDDL(ddl)


def test_payload_must_be_a_single_json_object(spark):
    messages = create_payload_batch(
        spark,
        *MALFORMED_PAYLOADS,
        *INVALID_JSON_PAYLOADS,
        ' \n{"a": {"a": []}}\r\n',
        "{}",
    )
    decoded = decode_json(messages, parse_ddl("a bigint")).where("members IS NOT NULL")
    assert_rows(decoded.select("members.a"), [('{"a":[]}',), (None,)])
    assert conform_to_schema(messages, parse_ddl("a bigint")).dropna().isEmpty()


def check_number_parsing(spark, literals):
    """Compare parsing with the reference, using one message per literal and field to cover the fast and slow paths."""
    payloads = [
        f'{{"{name}": {literal}}}'
        for literal in literals
        for name in NUMERIC_FIELD_TYPES
    ]
    schema = parse_ddl(
        ", ".join(
            f"{name} {data_type}" for name, data_type in NUMERIC_FIELD_TYPES.items()
        )
    )
    expected = [
        (text, *brute_force.conform_payload(text, NUMERIC_FIELD_TYPES).values())
        for text in payloads
    ]
    assert_rows(
        conform_to_schema(create_payload_batch(spark, *payloads), schema, ["payload"]),
        expected,
    )


def test_parses_numeric_edge_cases(spark):
    extremes = [
        "0e50",
        "-0.0",
        "1e999999999",
        "1e-999999999",
        f"0.{'9' * 23}",
        f"0.{'9' * 23}e0",
    ]
    check_number_parsing(
        spark,
        [
            *EDGE_CASE_NUMBERS,
            *extremes,
            '"NaN"',
            '"Infinity"',
            '" 1"',
            '"1\\n"',
            '"１"',
            "9" * 400,
        ],
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_numbers_are_cast_from_their_original_literals(spark, rng):
    def random_digits(max_length):
        return "".join(
            rng.choices(
                rng.choice(["0123456789", "049", "9", "05"]),
                k=rng.randint(1, max_length),
            )
        )

    def random_literal():
        fraction = rng.choice(
            [
                "",
                f".{random_digits(3)}",
                f".{random_digits(2)}4{'9' * 20}",
                f".{random_digits(25)}",
            ]
        )
        literal = f"{rng.choice(['', '-'])}{int(random_digits(20))}{fraction}{rng.choice(['', '', f'e{rng.randint(-22, 22)}'])}"
        return rng.choice([literal, f'"{literal}"'])

    check_number_parsing(spark, [random_literal() for _ in range(700)])


def test_wide_decimals_preserve_precision(spark):
    messages = create_payload_batch(
        spark,
        '{"a": 12345678901234567890.125}',
        '{"a": 1.10000000000000000001}',
        '{"a": "1,5"}',
    )
    expected = [(Decimal("12345678901234567890.125"),), (Decimal("1.1"),), (None,)]
    assert_rows(conform_to_schema(messages, parse_ddl("a decimal(38,3)")), expected)
    near_double_df = create_payload_batch(spark, '{"a": 0.30000000000000005}')
    assert_rows(
        conform_to_schema(near_double_df, parse_ddl("a decimal(20,17)")),
        [(Decimal("0.30000000000000005"),)],
    )


def test_string_fields_keep_numbers_verbatim_and_other_values_as_compact_json(spark):
    message = create_payload_batch(
        spark,
        '{"a": 12345678.50, "b": {"z": [1.5, true], "a": "x y"}, "c": "1.5", "d": 1e999, "n": 1}',
    )
    expected = ("12345678.50", '{"z":[1.5,true],"a":"x y"}', "1.5", "1e999", 1)
    assert collect_tuples(
        conform_to_schema(
            message, parse_ddl("a string, b string, c string, d string, n int")
        )
    ) == [expected]


def test_string_fields_preserve_nested_numeric_literals(spark):
    json_values = "[0.12345678901234567890123,1e999]", '{"k":[1.50,"2.50","#1"]}'
    message = create_payload_batch(
        spark, f'{{"a": {json_values[0]}, "b": {json_values[1]}, "c": "[1.50]"}}'
    )
    assert collect_tuples(
        conform_to_schema(message, parse_ddl("a string, b string, c string, n int"))
    ) == [(*json_values, "[1.50]", None)]


def test_field_names_match_exactly_and_last_duplicate_wins(spark):
    message = create_payload_batch(
        spark,
        '{"A": 9, "\\u0061": 1, "a": 2, "b": 3, "b": null, "c.d": 4, "c": {"d": 5}, "e`\'f": 6}',
    )
    assert collect_tuples(
        conform_to_schema(message, parse_ddl("a int, b int, `c.d` int, `e``'f` int"))
    ) == [(2, None, 4, 6)]


def test_casting_rules_apply_to_nested_fields(spark):
    schema = parse_ddl(
        "s struct<n: decimal(4,2), t: timestamp>, l array<bigint>, m map<string, boolean>, d date"
    )
    messages = create_payload_batch(
        spark,
        '{"s": {"n": 1.004999999999999999, "t": "2018-11-04 00:30:00"}, "l": [1.9, "x"], "m": {"k": true, "z": 1}}',
        '{"s": 5, "l": 5, "m": [], "d": "2020-02-29"}',
    )
    assert collect_tuples(conform_to_schema(messages, schema)) == [
        (
            {"n": Decimal("1.00"), "t": at("2018-11-04 00:30")},
            [1, None],
            [("k", True), ("z", None)],
            None,
        ),
        (None, None, None, date(2020, 2, 29)),
    ]


def test_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="binary"):
        conform_to_schema(create_payload_batch(spark, "{}"), parse_ddl("a binary"))


def test_encoding_writes_nulls_and_utc_seconds(spark):
    row = (1, at("2018-11-04 03:00:00.9"), "a\nb", None)
    df = create_df(spark, "id int, t timestamp, s string, n decimal(4,2)", [row])
    (message,) = collect_dicts(encode_json(df, keep=["id"]))
    assert json.loads(message["payload"]) == {
        "t": "2018-11-04 03:00:00",
        "s": "a\nb",
        "n": None,
    }


def test_inferred_types(spark):
    first = """{"l": -0, "big": 1, "d": 1, "b": true, "o": {}, "a": [],
        "mix": 1, "text": "1", "none": null, "twice": "x"}"""
    second = '{"big": 9223372036854775808, "d": 1e999, "b": false, "mix": "1", "twice": 1, "twice": null, "": 1.0}'
    inferred = {
        name: rest
        for name, *rest in collect_tuples(
            infer_schema(create_payload_batch(spark, first, second, "{} x"))
        )
    }
    assert {name: rest[0] for name, rest in inferred.items()} == {
        **{
            "l": "long",
            "big": "decimal",
            "d": "double",
            "b": "boolean",
            "o": "struct",
            "a": "array",
            "": "double",
        },
        **dict.fromkeys(["mix", "text", "none", "twice"], "string"),
    }
    assert inferred["twice"][1:] == [2, 1]


def test_decodes_messages_without_a_schema(spark):
    messages = create_payload_batch(
        spark, '{"n": 1, "x": 1.5}', '{"n": 2, "o": {"k": true}}'
    )
    members = decode_schemaless(
        messages.union(create_payload_batch(spark, '{"n": 3, "n": null}', "{} x"))
    ).select("members")
    expected = [
        [("n", "1"), ("x", "1.5")],
        [("n", "2"), ("o", '{"k":true}')],
        [("n", None)],
        None,
    ]
    assert [items and sorted(items) for (items,) in collect_tuples(members)] == expected


@pytest.mark.parametrize(
    ("policy", "text", "reasons"),
    [
        (validation.PER_MESSAGE, payload("A", 1, "abc"), []),
        (validation.STRICT, payload("A", 1, "abc"), ["unreadable:cotacao"]),
        (
            validation.STRICT,
            payload(None, 1, Papel="A"),
            ["required:papel", "unexpected:Papel"],
        ),
        (validation.STRICT, "[]", ["malformed"]),
        (validation.PRESENCE, payload(None, 1, setor=None, extra=1), []),
        (validation.PRESENCE, '{"papel": "A"}', ["missing:cotacao,process_date,setor"]),
    ],
)
def test_rejection_reasons(spark, policy, text, reasons):
    assert collect_tuples(
        validation.judge(create_payload_batch(spark, text), QUOTE_SCHEMA, policy)
    ) == [(text, reasons)]


def test_validates_schema_with_no_required_fields(spark):
    validated_df = validation.judge(
        create_payload_batch(spark, "{}", "x"),
        QUOTE_SCHEMA.toNullable(),
        validation.STRICT,
    )
    assert collect_tuples(validated_df) == [("{}", []), ("x", ["malformed"])]


@pytest.mark.parametrize(
    ("policy", "accepted"),
    [(validation.WHOLE_BATCH, {3}), (validation.PER_MESSAGE, {0, 1, 3})],
)
def test_invalid_message_fails_its_batch_only_under_whole_batch_policy(
    spark, policy, accepted
):
    rows = [
        (0, 7, payload("A", 1)),
        (1, 7, payload("B", 1)),
        (2, 7, payload("C", 1, None)),
        (3, 8, payload("D", 1)),
    ]
    messages = create_df(spark, "message_id long, batch_id long, payload string", rows)
    validated_df = validation.judge(messages, QUOTE_SCHEMA, policy)
    accepted_ids, rejected_ids = (
        {row[0] for row in collect_tuples(df)}
        for df in validation.route(validated_df, policy)
    )
    assert (accepted_ids, rejected_ids) == (accepted, {0, 1, 2, 3} - accepted)

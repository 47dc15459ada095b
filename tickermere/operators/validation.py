"""Validates messages against a schema and splits them into accepted and rejected sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickermere.datasets import required_fields
from tickermere.functions.json_values import cast_json_value
from tickermere.functions.sql_text import let, names_where, quoted, string_array_sql
from tickermere.operators.columns import compute_once
from tickermere.operators.joins import fits_broadcast, null_safe_join
from tickermere.operators.messages import decode_json
from tickermere.session import materialize

# A rule takes a schema and returns a SQL expression that lists a decoded message's violations.
Rule = Callable[[StructType], str]

# Legacy producers of fallback messages add their error message to the payload under this key.
ERROR_FIELD = "error"
BATCH_SALT_BUCKETS = 64


def unexpected_names(schema: StructType) -> str:
    """Build SQL that lists the payload's top-level keys that are not in the schema."""
    return f"array_except(json_object_keys(payload), {string_array_sql(schema.names)})"


def required(schema: StructType) -> str:
    """Rule: required fields must be present and not JSON null."""
    required_names = required_fields(schema).names
    return names_where(
        {
            f"required:{name}": f"members.{quoted(name)} IS NULL"
            for name in required_names
        }
    )


def readable(schema: StructType) -> str:
    """Rule: non-null values of required fields must be castable to their schema types."""
    cast_failures = {}
    for field in required_fields(schema):
        raw_value = f"members.{quoted(field.name)}"
        cast_failures[f"unreadable:{field.name}"] = (
            f"{raw_value} IS NOT NULL AND ({cast_json_value(raw_value, field.dataType)}) IS NULL"
        )
    return names_where(cast_failures)


def expected(schema: StructType) -> str:
    """Rule: every top-level key must be in the schema (case-sensitive)."""
    return (
        f"transform({unexpected_names(schema)}, _name -> concat('unexpected:', _name))"
    )


def complete(schema: StructType) -> str:
    """Rule: every schema field must be present, though it may be null."""
    missing_keys = f"array_except({string_array_sql(sorted(schema.names))}, json_object_keys(payload))"
    return let(
        "_absent",
        missing_keys,
        "IF(size(_absent) = 0, _absent, array('missing:' || array_join(_absent, ',')))",
    )


@dataclass(frozen=True)
class ValidationPolicy:
    """The rules a message must satisfy, and whether one violation rejects its whole batch."""

    rules: tuple[Rule, ...]
    whole_batch: bool = False


WHOLE_BATCH = ValidationPolicy((required, expected), whole_batch=True)
PER_MESSAGE = ValidationPolicy((required, expected))
STRICT = ValidationPolicy((required, readable, expected))
PRESENCE = ValidationPolicy((complete,))


def violations_expr(
    schema: StructType, rules: Sequence[Rule] = PER_MESSAGE.rules
) -> str:
    """Build SQL that lists a decoded message's violations, sorted. Malformed messages report only ``malformed``."""
    violations = f"sort_array(concat({', '.join(rule(schema) for rule in rules)}))"
    return f"IF(members IS NULL, array('malformed'), {violations})"


def is_valid(schema: StructType, rules: Sequence[Rule] = PER_MESSAGE.rules) -> str:
    """Build a SQL predicate that is true if a decoded message satisfies all rules."""
    return f"(size({violations_expr(schema, rules)}) = 0)"


def judge(
    messages_df: DataFrame, schema: StructType, policy: ValidationPolicy
) -> DataFrame:
    """Validate messages and add their violations as ``reasons`` (empty if valid). Only required fields are decoded."""
    decoded_df = decode_json(
        messages_df.drop("reasons"),
        required_fields(schema),
        exact=readable in policy.rules,
    )
    return compute_once(decoded_df, reasons=violations_expr(schema, policy.rules)).drop(
        "members"
    )


def route(
    validated_df: DataFrame, policy: ValidationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`judge` into accepted and rejected DataFrames; each message is in exactly one."""
    if not policy.whole_batch:
        return validated_df.where("size(reasons) = 0"), validated_df.where(
            "size(reasons) > 0"
        )
    return _split_by_batch(validated_df, _find_rejected_batches(validated_df))


def filter_accepted_messages(
    messages_df: DataFrame, schema: StructType, policy: ValidationPolicy
) -> DataFrame:
    """Return the messages that the policy accepts."""
    validated_df = judge(messages_df, schema, policy)
    if not policy.whole_batch:
        return route(validated_df, policy)[0]
    return _split_by_batch(
        messages_df, materialize(_find_rejected_batches(validated_df))
    )[0]


def _find_rejected_batches(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("size(reasons) > 0").select("batch_id").distinct()


def _split_by_batch(
    messages_df: DataFrame, rejected_batches_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those from accepted batches and those from rejected batches.

    Messages are shuffled only if the rejected batch IDs are too many to broadcast. The join key is then salted to
    avoid skew, since one batch may contain most of the messages.
    """
    if fits_broadcast(rejected_batches_df):
        rejected_batches_df, join_keys = rejected_batches_df.hint("broadcast"), [
            "batch_id"
        ]
    else:
        rejected_batches_df = rejected_batches_df.selectExpr(
            "batch_id", f"explode(sequence(0, {BATCH_SALT_BUCKETS - 1})) AS _lane"
        )
        messages_df = messages_df.selectExpr(
            "*", f"pmod(hash(message_id), {BATCH_SALT_BUCKETS}) AS _lane"
        )
        join_keys = ["batch_id", "_lane"]
    accepted_df, rejected_df = (
        null_safe_join(messages_df, rejected_batches_df, join_keys, how).drop("_lane")
        for how in ("left_anti", "left_semi")
    )
    return accepted_df, rejected_df

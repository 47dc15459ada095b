"""Data quality reports that validate a topic's messages against a contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickermere.datasets import Dataset, required_fields
from tickermere.functions.sql_text import literal, names_where, quoted, string_array_sql
from tickermere.functions.times import utc_day
from tickermere.operators.columns import compute_once, with_field_placeholders
from tickermere.operators.messages import decode_json, cast_members
from tickermere.operators.validation import (
    ERROR_FIELD,
    expected,
    is_valid,
    required,
    unexpected_names,
)


def count_required_field_violations(
    messages: DataFrame, schema: StructType
) -> DataFrame:
    """Count the messages and batches missing each required field. Malformed messages count as missing all of them."""
    required_schema = required_fields(schema)
    missing_fields_expr = names_where(
        {name: f"members.{quoted(name)} IS NULL" for name in required_schema.names}
    )
    violations = decode_json(messages, required_schema, exact=False).selectExpr(
        "batch_id", f"explode({missing_fields_expr}) AS field_name"
    )
    return (
        with_field_placeholders(violations, required_schema.names)
        .groupBy("field_name")
        .agg(
            F.expr("count(batch_id) AS null_messages"),
            F.expr("count(DISTINCT batch_id) AS failed_batches"),
            F.expr("count(batch_id) = 0 AS passed"),
        )
    )


def find_unknown_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """List top-level fields not in the contract, with message and batch counts and first and last seen times."""
    return (
        decode_json(messages, StructType())
        .where("members IS NOT NULL")
        .selectExpr(
            "batch_id",
            "received_at",
            f"explode({unexpected_names(schema)}) AS field_name",
        )
        .groupBy("field_name")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT batch_id) AS batches"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
        )
    )


def validate_batches(messages: DataFrame, schema: StructType) -> DataFrame:
    """Accept or reject each batch as a whole, and count the valid messages lost in rejected batches."""
    validated = compute_once(
        decode_json(messages, required_fields(schema), exact=False),
        filled=is_valid(schema, [required]),
        known=is_valid(schema, [expected]),
    )
    verdict_expr = "CASE WHEN NOT every(filled) THEN 'required' WHEN NOT every(known) THEN 'unexpected' ELSE 'accepted' END"
    return validated.groupBy("batch_id").agg(
        F.expr(f"{verdict_expr} AS verdict"),
        F.expr("count(*) AS messages"),
        F.expr("count_if(NOT (filled AND known)) AS invalid_messages"),
        F.expr(
            "IF(every(filled AND known), 0, count_if(filled AND known)) AS valid_lost"
        ),
    )


def count_cast_outcomes(messages: DataFrame, schema: StructType) -> DataFrame:
    """For each field, count the well-formed messages where it is absent, is null, fails to cast or casts successfully."""
    decoded = decode_json(messages, schema).where("members IS NOT NULL")
    typed = cast_members(
        compute_once(decoded, _names="json_object_keys(payload)"),
        schema,
        ["message_id", "members", "_names"],
    )
    is_typed = ", ".join(f"{quoted(name)} IS NOT NULL" for name in schema.names)
    has_text = ", ".join(f"members.{quoted(name)} IS NOT NULL" for name in schema.names)
    field_flags_expr = f"arrays_zip({string_array_sql(schema.names)}, array({is_typed}), array({has_text}))"
    outcome_expr = """CASE WHEN is_typed THEN 'typed' WHEN has_text THEN 'lost'
        WHEN array_contains(_names, field_name) THEN 'null' ELSE 'absent' END"""
    outcome_counts = (
        typed.selectExpr(
            "message_id",
            "_names",
            f"inline({field_flags_expr}) AS (field_name, is_typed, has_text)",
        )
        .groupBy("field_name", F.expr(f"{outcome_expr} AS outcome"))
        .agg(F.expr("count(*) AS messages"), F.expr("min(message_id) AS first_message"))
    )
    count_aggs = [
        F.expr(f"sum(IF(outcome = '{outcome}', messages, 0)) AS {outcome}_values")
        for outcome in ("absent", "null", "lost", "typed")
    ]
    first_failure_agg = F.expr(
        "min(IF(outcome = 'lost', first_message, NULL)) AS first_lost_message"
    )
    return (
        with_field_placeholders(outcome_counts, schema.names)
        .groupBy("field_name")
        .agg(*count_aggs, first_failure_agg)
    )


def compare_contracts(
    messages: DataFrame, current: StructType, proposed: StructType
) -> DataFrame:
    """Count messages and batches by message validity and batch acceptance under the current and proposed contracts."""
    required_by_name = {
        field.name: field
        for field in [*required_fields(current), *required_fields(proposed)]
    }
    batch_counts = (
        decode_json(messages, StructType(list(required_by_name.values())), exact=False)
        .selectExpr(
            "batch_id",
            f"{is_valid(current)} AS valid_current",
            f"{is_valid(proposed)} AS valid_proposed",
        )
        .groupBy("batch_id", "valid_current", "valid_proposed")
        .count()
    )
    # Each batch has at most four rows after aggregation, so the window partitions are small.
    stored_exprs = [
        f"every(valid_{version}) OVER (PARTITION BY batch_id) AS stored_{version}"
        for version in ("current", "proposed")
    ]
    return (
        batch_counts.selectExpr("*", *stored_exprs)
        .groupBy("valid_current", "valid_proposed", "stored_current", "stored_proposed")
        .agg(F.expr("sum(count) AS messages"), F.expr("count(*) AS batches"))
    )


def triage_rejects(rejects: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rejected messages by day and first matching cause. ``neighbour`` marks a valid message in a rejected batch."""
    schema = dataset.schema
    cause_expr = f"""CASE WHEN members IS NULL THEN 'malformed'
        WHEN array_contains(json_object_keys(payload), {literal(ERROR_FIELD)}) THEN 'older_job'
        WHEN NOT {is_valid(schema, [required])} THEN 'required'
        WHEN NOT {is_valid(schema, [expected])} THEN 'unexpected'
        ELSE 'neighbour' END"""
    payload_counts = rejects.groupBy(
        F.expr(f"{utc_day('rejected_at')} AS rejected_day"), "payload"
    ).count()
    return (
        decode_json(payload_counts, required_fields(schema, dataset.key))
        .groupBy("rejected_day", F.expr(f"{cause_expr} AS cause"))
        .agg(
            F.expr("sum(count) AS messages"),
            F.expr("count(payload) AS distinct_payloads"),
            F.expr(f"count(DISTINCT members.{quoted(dataset.key)}) AS tickers"),
        )
    )

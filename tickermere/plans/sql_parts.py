"""Shared CTEs and column lists used to build the ``_SQL`` constants, in DuckDB's dialect."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickermere.operators.cleaning import cleaned_schema
from tickermere.plans.packing import group_fields_by_array
from tickermere.stocks import (
    CLEANING_RULES,
    RATIO_PREFIX,
    SNAPSHOT_KEY_COLUMNS,
    TEMPLATE_FIELDS,
)

_SCHEMA = cleaned_schema(TEMPLATE_FIELDS, CLEANING_RULES)
_PROPOSED_SCHEMA = StructType(
    [
        *_SCHEMA,
        *(
            StructField(name, DoubleType())
            for name in ("oscilacoes_2021", RATIO_PREFIX + "div_liq_ebitda")
        ),
    ]
)
_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
# Quote long numbers: DuckDB parses JSON decimals as doubles, which would lose precision.
_WITH_LONG_NUMBERS_QUOTED = (
    r"""regexp_replace(payload, '("\s*:\s*)(-?[\d.]{17,})(\s*[,}])', '\1"\2"\3', 'g')"""
)

FIELDS = sorted(_SCHEMA.names)
VALUE_FIELDS = [name for name in FIELDS if name not in SNAPSHOT_KEY_COLUMNS]
COLUMNS = ", ".join(FIELDS)


def utc_date_expr(time: str) -> str:
    return f"make_timestamp(epoch_us({time}))::DATE"


def truncate_to_hour(time: str) -> str:
    return f"to_timestamp(floor(epoch({time}) / 3600) * 3600)"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} || '+00' AS TIMESTAMPTZ) END"


def _is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite(try_cast({expr} AS DOUBLE))"


def parse_long(expr: str) -> str:
    return f"CASE WHEN {_is_number(expr)} THEN try(trunc({expr}::DECIMAL(38, 18))::BIGINT) END"


def parse_fractional(expr: str, fractional_type: str = "DOUBLE") -> str:
    return (
        f"CASE WHEN {_is_number(expr)} THEN try_cast({expr} AS {fractional_type}) END"
    )


def serialize_field(name: str, value: str | None = None) -> str:
    """Return SQL that serializes a field, or another value of its type, in the serving store's string format."""
    if _SCHEMA[name].dataType == TimestampType():
        return (
            f"strftime(make_timestamp(epoch_us({value or name})), '%Y-%m-%d %H:%M:%S')"
        )
    return f"({value or name})::VARCHAR"


def field_names_where(condition: str) -> str:
    """Return SQL that lists the value fields matching ``condition``, where ``{0}`` is the field name placeholder."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END" for name in VALUE_FIELDS
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


def select_latest_snapshots(table: str) -> str:
    return f"SELECT * FROM {table} QUALIFY rank() OVER (PARTITION BY papel ORDER BY process_date DESC NULLS LAST) = 1"


def _packed_columns(schema: StructType) -> str:
    array_exprs = (
        f"[{', '.join(names)}] AS {alias}"
        for alias, names in group_fields_by_array(schema).items()
    )
    return ", ".join([*SNAPSHOT_KEY_COLUMNS, *array_exprs])


def _typed_columns(schema: StructType, fractional_type: str) -> str:
    def cast_field(field: StructField) -> str:
        expr = f"texts['{field.name}']"
        return {
            StringType(): expr,
            TimestampType(): parse_timestamp(expr),
            LongType(): parse_long(expr),
            DoubleType(): parse_fractional(expr, fractional_type),
        }[field.dataType]

    return ", ".join(f"{cast_field(field)} AS {field.name}" for field in schema)


def _build_decode_ctes(
    table: str,
    key: str,
    schema: StructType,
    version: int,
    fractional_type: str = "DECIMAL(10, 2)",
) -> str:
    """Build the ``contract``, ``members`` and ``decoded`` CTEs, which parse and validate each message."""
    return f"""
contract AS (
    SELECT field ->> 'name' AS name, NOT (field ->> 'nullable')::BOOLEAN AS required
    FROM dataset_contracts, unnest(json_extract(schema_json, '$.fields[*]')) AS listed(field)
    WHERE source_name = 'bolsa' AND dataset_name = 'stock' AND contract_version = {version}),
objects AS (
    SELECT *, coalesce(try(json_type(payload)) = 'OBJECT', false) AS well_formed FROM {table}),
members AS (
    SELECT {key}, member.key AS name, member.type AS kind, member.value ->> '$' AS text
    FROM (SELECT * FROM objects WHERE well_formed), json_each({_WITH_LONG_NUMBERS_QUOTED}) AS member
    QUALIFY row_number() OVER (PARTITION BY {key}, member.key ORDER BY member.id DESC) = 1),
decoded AS (
    SELECT objects.*, texts, {_typed_columns(schema, fractional_type)},
           list_filter(required_names, lambda name: texts[name] IS NULL) AS lacking,
           list_filter(map_keys(texts), lambda name: NOT list_contains(known_names, name)) AS unknown_names,
           list_filter(known_names, lambda name: NOT coalesce(map_contains(texts, name), false)) AS absent_names,
           well_formed AND len(lacking) = 0 AND len(unknown_names) = 0 AS valid
    FROM (SELECT list(name ORDER BY name) AS known_names, list(name) FILTER (required) AS required_names FROM contract),
         objects
    LEFT JOIN (SELECT {key}, map(list(name), list(text)) AS texts FROM members GROUP BY ALL) USING ({key}))"""


def _serving_columns() -> str:
    def cast_field(field: StructField) -> str:
        expr = f"texts['{field.name}']"
        return {
            LongType(): rf"CASE WHEN regexp_full_match({expr}, '-?\d+') THEN try_cast({expr} AS BIGINT) END",
            DoubleType(): rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN {expr}::DOUBLE END",
        }.get(field.dataType, expr)

    return ", ".join(
        f"{cast_field(field)} AS {field.name}"
        for field in _SCHEMA
        if field.name != "papel"
    )


PACKED_COLUMNS = _packed_columns(_SCHEMA)
PROPOSED_PACKED_COLUMNS = _packed_columns(_PROPOSED_SCHEMA)
HASH_FIELDS_EXPR = "[{}]".format(
    ", ".join(
        f"{{'field_name': '{name}', 'field_value': {serialize_field(name)}}}"
        for name in FIELDS
        if name != "papel"
    )
)

MESSAGES_CTE = f"""{_build_decode_ctes("stock_messages", "message_id", _SCHEMA, 1)},
judged AS (
    SELECT *, bool_and(valid) OVER (PARTITION BY batch_id) AS accepted,
           valid AND cotacao IS NOT NULL AND process_date IS NOT NULL AS sound
    FROM decoded),
snapshots AS (SELECT * FROM decoded WHERE papel IS NOT NULL AND process_date IS NOT NULL)"""
UNROUNDED_MESSAGES_CTE = _build_decode_ctes(
    "stock_messages", "message_id", _SCHEMA, 1, "DOUBLE"
)
PROPOSED_SCHEMA_MESSAGES_CTE = _build_decode_ctes(
    "stock_messages", "message_id", _PROPOSED_SCHEMA, 2
)
REJECTS_CTE = _build_decode_ctes("fallback_messages", "fallback_id", _SCHEMA, 1)
PROPOSED_SCHEMA_REJECTS_CTE = _build_decode_ctes(
    "fallback_messages", "fallback_id", _PROPOSED_SCHEMA, 2
)

ENTRIES_CTE = f"""
entry_fields AS (
    SELECT entry_key, item.field_name AS field_name, arg_max(item.field_value, place) AS field_value
    FROM (SELECT entry_key, unnest(hash_fields) AS item, generate_subscripts(hash_fields, 1) AS place
          FROM serving_entries)
    WHERE item.field_name IS NOT NULL AND item.field_value IS NOT NULL
    GROUP BY ALL),
served AS (
    SELECT entry_key, substr(entry_key, 13) AS papel, texts, {_serving_columns()}
    FROM serving_entries
    LEFT JOIN (SELECT entry_key, map(list(field_name), list(field_value)) AS texts FROM entry_fields GROUP BY ALL)
    USING (entry_key)
    WHERE starts_with(entry_key, 'bolsa:stock:'))"""

DATED_HISTORY_CTE = "dated AS (SELECT * FROM stock_history WHERE papel IS NOT NULL AND process_date IS NOT NULL)"
CURRENT = f"""{DATED_HISTORY_CTE},
current AS (SELECT papel, max(COLUMNS(* EXCLUDE (papel))) FROM ({select_latest_snapshots("dated")}) GROUP BY papel)"""
DAILY_BARS_CTE = f"""{DATED_HISTORY_CTE},
days AS (
    SELECT papel, {utc_date_expr("process_date")} AS bar_day,
           first(cotacao ORDER BY process_date, cotacao DESC) AS open_price,
           max(cotacao) AS high_price, min(cotacao) AS low_price,
           last(cotacao ORDER BY process_date, cotacao) AS close_price,
           count(DISTINCT process_date) AS snapshots
    FROM dated WHERE cotacao > 0 GROUP BY ALL),
bars AS (
    SELECT *, (close_price * 100)::BIGINT
              / lag((close_price * 100)::BIGINT) OVER (PARTITION BY papel ORDER BY bar_day) - 1 AS day_return
    FROM days),
returns AS (SELECT papel, bar_day, ln(1 + day_return) AS log_return FROM bars WHERE day_return IS NOT NULL)"""

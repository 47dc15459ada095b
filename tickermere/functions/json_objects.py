"""Strict JSON object parsing using only built-in functions. An invalid value never affects other fields."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tickermere.functions.json_values import NUMBER_PATTERN, cast_json_value
from tickermere.functions.sql_text import (
    let,
    literal,
    matches,
    quoted,
    struct_sql,
    struct_type_sql,
)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15
# Values that the JSON parser must not convert to decimals: it accepts strings such as "1,5" and expands any exponent.
_AMBIGUOUS_DECIMAL_PATTERN = r':\s*+(?:"(?:[-+.,eE\p{Nd}]|\\u....)++"|[-.\d]++[eE])'

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def _parse_object(
    payload: str, field_types: Mapping[str, str], well_formed: bool = False
) -> str:
    """Parse top-level members, or return null unless ``payload`` is exactly one JSON object matching ``field_types``.

    Spark's parsers ignore content after the first value, so the payload is wrapped in braces for parsing and in
    brackets for counting: no trailing content is valid in both. Most payloads end with their only closing brace,
    which rules out trailing content, so they skip the count.
    """
    schema = literal(f"body {struct_type_sql(field_types)}, corrupt STRING")
    parsed = f"""from_json(concat('{{"body":', {payload}, '}}'), {schema}, {_STRICT_JSON_OPTIONS})"""
    # Slicing bytes is much cheaper than counting characters.
    without_last_byte = (
        f"string(substr(binary({payload}), 1, octet_length({payload}) - 1))"
    )
    is_flat = f"(endswith({payload}, '}}') AND NOT contains({without_last_byte}, '}}'))"
    is_single_value = (
        "true"
        if well_formed
        else f"({is_flat} OR json_array_length(concat('[', {payload}, ']')) = 1)"
    )
    return let(
        "_parsed",
        parsed,
        f"IF(_parsed.corrupt IS NULL AND {is_single_value}, _parsed.body, NULL)",
    )


def parse_members(payload: str, names: Sequence[str]) -> str:
    """Parse the named top-level members as strings, or return null unless ``payload`` is exactly one JSON object.

    Strings are unescaped, other values are returned as compact JSON, and duplicate keys keep their last value.
    """
    return _parse_object(payload, dict.fromkeys(names, "STRING"))


def parse_exact_members(payload: str, schema: StructType) -> str:
    """Like :func:`parse_members`, but preserve the numeric precision that each field's type requires.

    Spark parses fractional numbers as doubles. If that could lose precision, the payload is reparsed with its numbers
    quoted. They are tagged with the payload's hash so that the added quotes can be removed from string fields.
    """
    members = parse_members(payload, schema.names)
    patterns = _precision_loss_patterns(schema)
    if not patterns:
        return members
    next_number_pattern = literal(
        rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({NUMBER_PATTERN})'
    )
    marker = f"'#' || hex(xxhash64({payload})) || '#'"
    quoted_payload = (
        f"""regexp_replace({payload}, {next_number_pattern}, '$1"' || _mark || '$2"')"""
    )
    raw_members = f"from_json({quoted_payload}, {literal(struct_type_sql(dict.fromkeys(patterns, 'STRING')))})"
    field_exprs = {name: f"_members.{quoted(name)}" for name in schema.names}
    for name in patterns:
        raw_value = f"_written.{quoted(name)}"
        if schema[name].dataType == StringType():
            raw_value = (
                f"""regexp_replace({raw_value}, '"' || _mark || '([^"]*)"', '$1')"""
            )
        field_exprs[name] = f"replace({raw_value}, _mark)"
    reparsed = let(
        "_mark", marker, let("_written", raw_members, struct_sql(field_exprs))
    )
    return let(
        "_members",
        members,
        f"IF({_matches_any_pattern('_members', patterns)}, {reparsed}, _members)",
    )


def parse_members_with_numbers(
    payload: str, schema: StructType, well_formed: bool = False
) -> str:
    """Like :func:`parse_exact_members`, but cast numeric fields according to :func:`cast_json_value`.

    Most messages have plain numbers in their numeric fields, which the JSON parser converts faster than explicit
    casts. Explicit casts are the fallback when the parser fails or might produce a different value.
    """
    numeric_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    if not numeric_types:
        return parse_exact_members(payload, schema)
    field_types = {
        name: numeric_types.get(name, StringType()).simpleString()
        for name in schema.names
    }
    fast_path = _parse_object(payload, field_types, well_formed)
    if any(isinstance(data_type, DecimalType) for data_type in numeric_types.values()):
        fast_path = f"IF({payload} RLIKE {literal(_AMBIGUOUS_DECIMAL_PATTERN)}, NULL, {fast_path})"
    maybe_lossy = _matches_any_pattern(
        "_plain",
        _precision_loss_patterns(
            field for field in schema if field.name not in numeric_types
        ),
    )
    fallback = _parse_and_cast_numbers(payload, schema, numeric_types)
    return let(
        "_plain", fast_path, f"IF(_plain IS NULL OR {maybe_lossy}, {fallback}, _plain)"
    )


def _parse_and_cast_numbers(
    payload: str, schema: StructType, numeric_types: Mapping[str, DataType]
) -> str:
    """Parse members as strings, then cast the numeric fields using one array per data type."""
    field_exprs = {name: f"_texts.{quoted(name)}" for name in schema.names}
    typed_arrays = {}
    for type_index, (data_type, names) in enumerate(
        _group_names_by_value(numeric_types).items()
    ):
        elements = ", ".join(field_exprs[name] for name in names)
        typed_arrays[f"kind_{type_index}"] = (
            f"transform(array({elements}), _text -> {cast_json_value('_text', data_type)})"
        )
        field_exprs |= {
            name: f"_numbers.kind_{type_index}[{index}]"
            for index, name in enumerate(names)
        }
    return let(
        "_texts",
        parse_exact_members(payload, schema),
        let("_numbers", struct_sql(typed_arrays), struct_sql(field_exprs)),
    )


def _precision_loss_patterns(fields: Iterable[StructField]) -> dict[str, str]:
    return {
        field.name: pattern
        for field in fields
        if (pattern := _precision_loss_pattern(field.dataType))
    }


def _matches_any_pattern(members: str, patterns: Mapping[str, str]) -> str:
    conditions = (
        f"concat_ws(char(10), {', '.join(f'{members}.{quoted(name)}' for name in names)}) RLIKE {literal(pattern)}"
        for pattern, names in _group_names_by_value(patterns).items()
    )
    return f"({' OR '.join(conditions) or 'false'})"


def _precision_loss_pattern(data_type: DataType) -> str | None:
    """Return a regex matching any string whose cast value may have been changed by a round trip through a double."""
    match data_type:
        case StringType():
            return r'(?dm)^(?:-?\d+\.[\dE-]+$|"-?Infinity"$|[\[{].*(?:\d\.\d|Infinity))'
        case DecimalType() if data_type.precision < _DOUBLE_DIGITS:
            return rf"E|\.\d{{{data_type.scale + 1}}}"
        case DecimalType() | IntegralType():
            return r"\."
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            return _precision_loss_pattern(inner_type)
        case StructType():
            return (
                "|".join(
                    filter(
                        None,
                        (
                            _precision_loss_pattern(field.dataType)
                            for field in data_type
                        ),
                    )
                )
                or None
            )
    return None


def _group_names_by_value(values: Mapping[str, Hashable]) -> dict[Hashable, list[str]]:
    return {
        value: [name for name in values if values[name] == value]
        for value in dict.fromkeys(values.values())
    }


def infer_member_types(payload: str) -> str:
    """Return ``(name, kind)`` for each member of a well-formed object, using the last value of duplicate keys.

    ``kind`` is string, boolean, struct, array, long, decimal (an integer exceeding 64 bits) or double, and is null for
    JSON null. Every string is prefixed with ``s`` before parsing to distinguish ``"1"`` from ``1``.
    """
    string_pattern = literal(f'"({_STRING_BODY})"')
    tagged_members = f"""from_json(regexp_replace({payload}, {string_pattern}, '"s$1"'), 'MAP<STRING, STRING>')"""
    is_integer = matches("_entry.value", r"-?\d+")
    inferred_type = f"""CASE left(_entry.value, 1)
        WHEN 's' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '{{' THEN 'struct' WHEN '[' THEN 'array'
        ELSE CASE WHEN {is_integer} THEN IF(try_cast(_entry.value AS BIGINT) IS NULL, 'decimal', 'long')
                  WHEN _entry.value IS NOT NULL THEN 'double' END END"""
    deduplicated = """IF(size(array_distinct(_entries.key)) = size(_entries), _entries,
        filter(_entries, (_entry, _at) -> array_position(reverse(_entries.key), _entry.key) = size(_entries) - _at))"""
    member_struct = struct_sql({"name": "substr(_entry.key, 2)", "kind": inferred_type})
    return let(
        "_entries",
        f"map_entries({tagged_members})",
        f"transform({deduplicated}, _entry -> {member_struct})",
    )

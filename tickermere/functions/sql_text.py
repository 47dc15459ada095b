"""Helpers for building Spark SQL identifiers, literals and common expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Build a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Build an escaped string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build a struct from field names and their expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def struct_type_sql(field_types: Mapping[str, str]) -> str:
    """Build a struct type from field names and their types."""
    return f"STRUCT<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in field_types.items())}>"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that checks whether ``text`` fully matches a Java regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(variable: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``variable`` within ``body``."""
    return f"transform(array({value}), {variable} -> {body})[0]"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in ascending order."""
    elements = ", ".join(
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return (
        f"filter(CAST(array({elements}) AS ARRAY<STRING>), _name -> _name IS NOT NULL)"
    )


def map_from_arrays_keep_last(keys: str, values: str) -> str:
    """Build a map from key and value arrays, keeping the last value for duplicate keys."""
    value_lookup = (
        "transform(_unique, _name -> _values[array_position(_names, _name) - 1])"
    )
    last_values = f"IF(size(_unique) = size(_names), _values, {value_lookup})"
    deduplicated_map = let(
        "_unique", "array_distinct(_names)", f"map_from_arrays(_unique, {last_values})"
    )
    return let(
        "_names",
        f"reverse({keys})",
        let("_values", f"reverse({values})", deduplicated_map),
    )

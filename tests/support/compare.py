"""Compares results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def at(text: str) -> datetime:
    """Read a time as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder's tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def pair_queries_with_sql(
    modules: Iterable[ModuleType],
) -> dict[str, tuple[Callable, str]]:
    """Pair each ``_SQL`` constant with the query that it is named after."""
    return {
        query: (getattr(module, query), statement)
        for module in modules
        for name, statement in vars(module).items()
        if name.endswith("_SQL") and (query := name.removesuffix("_SQL").lower())
    }


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, (list, tuple)):
        return (tuple(map(_sort_key, value)),)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (float(f"{value:.6g}") if isinstance(value, float) else value,)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    found = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    wanted = sorted(expected, key=_sort_key)
    for found_row, wanted_row in zip(found, wanted):
        assert _values_match(
            found_row, wanted_row
        ), f"\nfound  {found_row}\nwanted {wanted_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def _normalize_type(data_type: pa.DataType) -> str:
    """Name a type without what the two engines settle differently: time zones, and the width of sums of integers."""
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    if pa.types.is_integer(data_type) or (
        pa.types.is_decimal(data_type) and data_type.scale == 0
    ):
        return "integer"
    if pa.types.is_decimal(data_type):
        return f"decimal of scale {data_type.scale}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    expected = run_duckdb_sql(folder, statement)
    assert (
        actual.columns == expected.column_names
    ), f"found {actual.columns}, wanted {expected.column_names}"
    found = actual.toArrow()
    kinds = [
        {field.name: _normalize_type(field.type) for field in table.schema}
        for table in (found, expected)
    ]
    assert (
        kinds[0] == kinds[1]
    ), f"types differ: {sorted(kinds[0].items() ^ kinds[1].items())}"
    assert_rows(collect_tuples(found), collect_tuples(expected))

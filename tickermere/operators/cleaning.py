"""Cleans scraped text records into typed records. Cleaning never shuffles, and invalid values always become null."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tickermere.functions.portuguese import parse_date, parse_decimal, parse_integer
from tickermere.functions.sql_text import (
    literal,
    quote_identifiers,
    quoted,
    string_array_sql,
)
from tickermere.functions.text import normalize_texts
from tickermere.functions.times import truncate_to_second
from tickermere.operators.columns import (
    VALUE_COL,
    convert_columns,
    with_field_placeholders,
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules that select a parser by field name. Fields that match no rule remain strings."""

    date_fields: tuple[str, ...] = ()
    integer_prefixes: tuple[str, ...] = ()
    decimal_prefixes: tuple[str, ...] = ()
    percent_fields: tuple[str, ...] = ()
    percent_suffix: str = "_perc"
    no_value: str = "-"

    def parser(self, name: str) -> Callable[[str], str] | None:
        """Return the parser for the field, or None if it remains a string."""
        if name in self.date_fields:
            return parse_date
        if name.startswith(self.integer_prefixes):
            return parse_integer
        if name.startswith(self.decimal_prefixes):
            return parse_decimal
        return None


def normalize_text(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Normalize Unicode compatibility forms and strip accents and dots (thousands separators) from the fields."""
    normalized_df = records.withColumn(
        "_folded", normalize_texts(f"array({quote_identifiers(fields)})")
    )
    normalized_exprs = {
        name: f"_folded[{index}] AS {quoted(name)}" for index, name in enumerate(fields)
    }
    return normalized_df.selectExpr(
        *(normalized_exprs.get(name, quoted(name)) for name in records.columns)
    )


def nullify_sentinels(
    records: DataFrame, fields: Iterable[str], sentinel: str = "-"
) -> DataFrame:
    """Replace values that exactly match ``sentinel`` with null."""
    nullify_expr = f"IF({VALUE_COL} = {literal(sentinel)}, NULL, {VALUE_COL})"
    return convert_columns(
        records,
        {name: (quoted(name), nullify_expr) for name in fields},
        records.columns,
    )


def parse_fields(
    records: DataFrame, fields: Iterable[str], rules: CleaningRules
) -> DataFrame:
    """Parse fields as dates, integers or decimals according to ``rules``."""
    conversions = {
        name: (quoted(name), parser(VALUE_COL))
        for name in fields
        if (parser := rules.parser(name))
    }
    return convert_columns(records, conversions, records.columns)


def suffix_columns(records: DataFrame, fields: Iterable[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the field names, regardless of their values."""
    return records.withColumnsRenamed({name: name + suffix for name in fields})


def stamp_records(records: DataFrame, time: str = "current_timestamp()") -> DataFrame:
    """Add the record version column ``process_date``, set to ``time`` truncated to whole seconds."""
    return records.withColumn("process_date", F.expr(truncate_to_second(time)))


def clean_normalized_records(
    records: DataFrame, fields: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Clean records whose text is already normalized, deriving ``process_date`` from ``fetched_at``."""
    return (
        records.transform(nullify_sentinels, fields, rules.no_value)
        .transform(parse_fields, fields, rules)
        .transform(suffix_columns, rules.percent_fields, rules.percent_suffix)
        .transform(stamp_records, "fetched_at")
        .drop("fetched_at")
    )


def clean(records: DataFrame, fields: Sequence[str], rules: CleaningRules) -> DataFrame:
    """Normalize and clean raw scraped records."""
    return clean_normalized_records(normalize_text(records, fields), fields, rules)


def cleaned_schema(fields: Sequence[str], rules: CleaningRules) -> StructType:
    """Return the schema of the cleaned fields, including ``process_date``."""
    type_by_parser = {
        parse_date: TimestampType(),
        parse_integer: LongType(),
        parse_decimal: DoubleType(),
    }
    schema = StructType().add("process_date", TimestampType())
    for name in fields:
        suffix = rules.percent_suffix if name in rules.percent_fields else ""
        schema.add(name + suffix, type_by_parser.get(rules.parser(name), StringType()))
    return schema


def count_cleaning_losses(
    records: DataFrame, fields: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Count null, empty, dash, unparseable and parsed values per field, with an example of an unparseable value."""
    values_df = (
        records.selectExpr(f"array({quote_identifiers(fields)}) AS texts")
        .withColumn("folded_texts", normalize_texts("texts"))
        .selectExpr(
            f"inline(arrays_zip({string_array_sql(fields)}, texts, folded_texts)) AS (field_name, text, folded)"
        )
    )
    failure_clauses = [
        f"WHEN field_name IN ({', '.join(literal(name) for name in fields if rules.parser(name) is parser)}) "
        f"AND {parser('folded')} IS NULL THEN 'failed'"
        for parser in dict.fromkeys(filter(None, map(rules.parser, fields)))
    ]
    outcome_expr = f"""CASE WHEN text IS NULL THEN 'null' WHEN folded = '' THEN 'empty'
        WHEN folded = {literal(rules.no_value)} THEN 'dash' {' '.join(failure_clauses)} ELSE 'parsed' END"""
    outcome_counts_df = (
        values_df.withColumn("outcome", F.expr(outcome_expr))
        .groupBy(
            "field_name",
            "outcome",
            F.expr("IF(outcome = 'failed', text, NULL) AS failed_text"),
        )
        .count()
    )
    outcome_totals = [
        F.expr(f"sum(IF(outcome = '{outcome}', count, 0)) AS {outcome}_values")
        for outcome in ("null", "empty", "dash", "failed", "parsed")
    ]
    failed_example = F.expr("min(failed_text) AS failed_example")
    return (
        with_field_placeholders(outcome_counts_df, fields)
        .groupBy("field_name")
        .agg(*outcome_totals, failed_example)
    )

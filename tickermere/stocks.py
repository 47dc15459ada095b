"""Stock dataset definitions: column names, page layout, cleaning rules and message extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickermere.operators.cleaning import CleaningRules
from tickermere.operators.messages import conform_to_schema
from tickermere.operators.pages import PageLayout, Section

SOURCE = "bolsa"
DATASET = "stock"
PROPOSED_VERSION = 2
KEY_COLUMN = "papel"
TIME_COLUMN = "process_date"
SNAPSHOT_KEY_COLUMNS = (KEY_COLUMN, TIME_COLUMN)
HAS_SNAPSHOT_KEY = f"{KEY_COLUMN} IS NOT NULL AND {TIME_COLUMN} IS NOT NULL"

CHANGE_PREFIX = "oscilacoes_"
RATIO_PREFIX = "indicadores_fundamentalistas_"
BALANCE_PREFIX = "balanco_patrimonial_"
YEAR_SUFFIX = "_ultimos_12_meses"
QUARTER_SUFFIX = "_ultimos_3_meses"

# A company page has five tables: quote, company size, price changes and ratios, balance sheet, income statement.
PAGE_LAYOUT = PageLayout(
    table_class="w728",
    sections=(
        Section(),
        Section(),
        Section(
            header_rows=1,
            first_column=CHANGE_PREFIX + "{}",
            other_columns=RATIO_PREFIX + "{}",
        ),
        Section(
            header_rows=1,
            first_column=BALANCE_PREFIX + "{}",
            other_columns=BALANCE_PREFIX + "{}",
        ),
        Section(
            header_rows=2,
            first_column="{}" + YEAR_SUFFIX,
            other_columns="{}" + QUARTER_SUFFIX,
        ),
    ),
    blank_names=("", CHANGE_PREFIX, RATIO_PREFIX),
)

# Field names derived from the page labels, grouped by section.
_QUOTE_FIELDS = "papel tipo empresa setor subsetor cotacao data_ult_cot min_52_sem max_52_sem vol_med_2m".split()
_COMPANY_SIZE_FIELDS = (
    "valor_de_mercado valor_da_firma ult_balanco_processado nro_acoes".split()
)
_CHANGE_PERIODS = ["dia", "mes", "30_dias", "12_meses", *map(str, range(2012, 2021))]
_PLAIN_RATIOS = (
    "div_br_patrim ev_ebit ev_ebitda giro_ativos liquidez_corr lpa "
    "pativ_circ_liq pativos pcap_giro pebit pl psr pvp vpa"
).split()
_PERCENT_RATIOS = "cres_rec_5a div_yield ebit_ativo marg_bruta marg_ebit marg_liquida roe roic".split()
_BALANCE_SHEET_FIELDS = "ativo ativo_circulante cart_de_credito depositos disponibilidades div_bruta div_liquida patrim_liq".split()
_INCOME_STATEMENT_FIELDS = (
    "ebit lucro_liquido rec_servicos receita_liquida result_int_financ".split()
)

PERCENT_FIELDS = (
    *(CHANGE_PREFIX + name for name in _CHANGE_PERIODS),
    *(RATIO_PREFIX + name for name in _PERCENT_RATIOS),
)
TEMPLATE_FIELDS = tuple(
    sorted(
        [
            *_QUOTE_FIELDS,
            *_COMPANY_SIZE_FIELDS,
            *PERCENT_FIELDS,
            *(RATIO_PREFIX + name for name in _PLAIN_RATIOS),
            *(BALANCE_PREFIX + name for name in _BALANCE_SHEET_FIELDS),
            *(
                name + suffix
                for name in _INCOME_STATEMENT_FIELDS
                for suffix in (YEAR_SUFFIX, QUARTER_SUFFIX)
            ),
        ]
    )
)

# Date fields are matched by name; integer and decimal fields are matched by name prefix.
CLEANING_RULES = CleaningRules(
    date_fields=("data_ult_cot", "ult_balanco_processado"),
    integer_prefixes=(
        "nro_acoes",
        "vol_med_2m",
        "valor",
        "result_int",
        "rec_servicos",
        "ebit_ultimos",
        "receita_liquida",
        "lucro_liquido",
        "balanco_patrimonial",
    ),
    decimal_prefixes=(
        "cotacao",
        "min_52_sem",
        "max_52_sem",
        "indicadores_fundamentalistas",
        "oscilacoes",
    ),
    percent_fields=PERCENT_FIELDS,
)

_SNAPSHOT_FIELDS = [
    StructField(KEY_COLUMN, StringType()),
    StructField(TIME_COLUMN, TimestampType()),
]
_PRICE_FIELD = StructField("cotacao", DecimalType(10, 2))


def extract_snapshot_keys(
    messages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the ticker and timestamp from messages that have both. No other fields are decoded or validated."""
    return conform_to_schema(
        messages, StructType(_SNAPSHOT_FIELDS), passthrough_cols
    ).where(HAS_SNAPSHOT_KEY)


def extract_quotes(
    messages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`extract_snapshot_keys`, but also extract the price, which may be null."""
    return conform_to_schema(
        messages, StructType([*_SNAPSHOT_FIELDS, _PRICE_FIELD]), passthrough_cols
    ).where(HAS_SNAPSHOT_KEY)


def get_ratio_fields(history: DataFrame) -> list[str]:
    """Return the sorted names of the fundamental ratio columns."""
    return sorted(name for name in history.columns if name.startswith(RATIO_PREFIX))


def price_ratio(price: str, base_price: str) -> str:
    """Build a SQL expression for a price ratio. Whole cents are exact as doubles, so equal ratios compare equal."""
    return f"(CAST({price} * 100 AS DOUBLE) / CAST({base_price} * 100 AS DOUBLE))"

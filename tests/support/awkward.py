"""Generate small test tables that are far dirtier than real data. All content, including corrupt text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import at

HOT = "HOT3"
EDGE_CASE_TICKERS = [
    "",
    " ",
    "hot3",
    "HOT3 ",
    "HOT03",
    "A:B",
    "A/B=%",
    "Ação4",
    "Ａ",
    "\U0001f4c8",
    "NOME 1",
    "HOT3\n",
]
TICKERS = [
    "HOT4",
    "HOT11",
    *(f"{root}{root}X{suffix}" for root in "BDFHKMPRTV" for suffix in (3, 4)),
    *EDGE_CASE_TICKERS,
]
SECTORS = [None, "", "Bancos", "bancos", "Energia", "Água"]
WEEK_START = at("2020-12-28")

# Raw JSON literals.
EDGE_CASE_NUMBERS = """null true "" "-" "1,5" "\\u0031.5" "+1" "01" "1." "1e2" 1E2 -0.005 2.675 99999999.994 99999999.995
    1.00499999999999999 12345678.125 9007199254740993.5 9223372036854775807 9223372036854775808
    -9223372036854775808.9 2.82879384806159e17 1e-7 [1] {"a":1,"a":2}""".split()
EDGE_CASE_TIMESTAMPS = [
    "null",
    '""',
    '"2021-02-30 00:00:00"',
    '"2021-01-01T00:00:00"',
    '"2021-01-01 24:00:00"',
    "1609459200",
]
EDGE_CASE_STRINGS = [
    "null",
    '""',
    "3",
    "false",
    '{"z": [1, "é"], "a": null}',
    '"a\\"b\\\\ \\n:1e5"',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "42",
    "texto",
    '{"papel": "A"',
    '{"papel": "A"} x',
    "{}{}",
    "{}]",
    "{}}",
]
EDGE_CASE_FIELD_NAMES = ["Papel", "a.b c", "", "error", "oscilacoes_2021", "papel"]

# Raw values as they might appear on a scraped page.
PAGE_VALUES = [
    *(
        "1.234,56",
        "-12,5%",
        "%1%2",
        "1.5",
        "+7",
        " 8 ",
        "\xa09",
        ",5",
        "5,",
        ",",
        "1,2,3",
        "1e3",
        "1,005",
        "NaN",
    ),
    *(
        "9.223.372.036.854.775.807",
        "9.223.372.036.854.775.808",
        "9" * 400,
        "１２",
        "−3",
        "٣",
        "4\n",
        "2²",
    ),
    *(
        "30/09/2020",
        "1/2/2020",
        "31/02/2020",
        "29/02/2020",
        "1/1/20",
        "01/01/0000",
        " 1/2/2020",
        "10/10/1582",
    ),
    *("-", "-.", " -", "", ".", "…", "Ação S.A.", "Ação", "ﬁ Ø 한", 'a"b\\'),
]
PAGE_LABELS = [
    *(
        "Papel",
        "Empresa",
        "Cotação",
        "Setor",
        "Vol $ méd (2m)",
        "Data últ. cot.",
        "Nro. Ações",
        "Dia",
        "2021",
        "P/L",
    ),
    *(
        "EV / EBIT",
        "Ativo",
        "EBIT",
        "Valor novo",
        "Process date",
        "Dia perc",
        "a   b",
        "",
        " ",
        "$",
        'x"y',
        "İ",
    ),
]
EDGE_CASE_PAGES = [
    None,
    "",
    "<p>w728</p><table class='w7280 W728'><tr><td><span>a</span></table>",
    '<table class="w728"></table>',
    "<!-- <table class=w728> --><script>'<table class=w728>'</script><style>a{}</style>",
    "<TABLE CLASS=w728><TR><TD><SPAN title='a>b'>Papel</SPAN></TD><th>x</th><TD><span>A<!-- c -->&amp;<br>B &lt; 1 < 2",
    "<table class='a w728'><tr><td><span>L</span><td><span>v<span>w</span></span><tr><td><span>M</b></span></table>",
    "<table class=w728><tr><td><span>O</span></td><td><table class=w728><tr><td><span>I</span></td>"
    "<td><span>1</span></td></tr></table></td></tr><td><span>loose</span></td></table>",
    "<div><table class=w728><tr><td></td><td><span>orphan</span></td><td><span/></td><td><span>x</div><span>out</span>",
]


def _random_ticker(rng: random.Random) -> str:
    return HOT if rng.random() < 1 / 3 else rng.choice(TICKERS)


def _generate_history(rng: random.Random, schema: pa.Schema) -> list[dict]:
    def generate_value(field: pa.Field) -> object:
        if rng.random() < 0.04:
            return None
        if pa.types.is_decimal(field.type):
            cents = (
                rng.choice([0, -50, 100, 9_999_999_999])
                if rng.random() < 0.1
                else rng.randint(90, 130)
            )
            return Decimal(cents).scaleb(-2)
        if pa.types.is_integer(field.type):
            return (
                rng.choice([0, -(2**63), 2**63 - 1])
                if rng.random() < 0.05
                else rng.randint(1, 10**6)
            )
        if pa.types.is_timestamp(field.type):
            return at("2020-06-30 01:00") + timedelta(days=rng.choice([0, 92, 184]))
        return rng.choice(SECTORS)

    rows = []
    for _ in range(2500):
        row = {field.name: generate_value(field) for field in schema}
        ticker = _random_ticker(rng)
        day = rng.choice([*range(25, 61), *range(92, 100), 149])
        seconds = rng.choice([0, 0.5, 3600, 86_399.999999])
        row["papel"] = None if rng.random() < 0.02 else ticker
        row["process_date"] = (
            None
            if rng.random() < 0.02
            else at("2020-08-01") + timedelta(days=day, seconds=seconds)
        )
        company_key = (
            TICKERS.index(ticker) + rng.randint(0, 1)
            if ticker in TICKERS[:15]
            else rng.choice([None, ticker])
        )
        row["empresa"] = (
            company_key if company_key in (None, "") else f"NOME {company_key}"
        )
        rows.append(row)
    rows += [rows[0] | {"papel": "UNDATED3", "process_date": None}] * 2
    rows += [
        rows[1] | {"papel": "SAME3", "process_date": WEEK_START - timedelta(days=day)}
        for day in range(90, 125)
    ]
    rows += [
        rows[2] | {"papel": "OLD3", "process_date": at("1969-12-31 23:59:59.5")},
        dict.fromkeys(schema.names),
    ]
    return rows + rng.choices(rows, k=200)


def _generate_payload(
    rng: random.Random, schema: pa.Schema, corruption_rate: float
) -> str | None:
    def generate_json_literal(field: pa.Field) -> str:
        use_edge_case = rng.random() < corruption_rate
        if pa.types.is_string(field.type):
            return (
                rng.choice(EDGE_CASE_STRINGS)
                if use_edge_case
                else json.dumps(_random_ticker(rng))
            )
        if pa.types.is_timestamp(field.type):
            timestamp = WEEK_START + timedelta(
                minutes=10 * rng.randint(-6, 40), seconds=rng.choice([0, 0, 1])
            )
            return (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if use_edge_case
                else f'"{timestamp:%Y-%m-%d %H:%M:%S}"'
            )
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if use_edge_case
            else rng.choice(["10", "10.5", "9.5", "10.49", '"20"'])
        )

    if rng.random() < corruption_rate / 2:
        return rng.choice(MALFORMED_PAYLOADS)
    members = [
        (field.name, generate_json_literal(field))
        for field in schema
        if rng.random() > corruption_rate / 20
    ]
    if rng.random() < corruption_rate:
        members.append(
            (rng.choice(EDGE_CASE_FIELD_NAMES), rng.choice(EDGE_CASE_STRINGS))
        )
    if rng.random() < corruption_rate:
        members.insert(0, ("cotacao", "null"))
    return " {" + ",\n".join(f'"{name}" : {text}' for name, text in members) + "}\t"


def _generate_messages(rng: random.Random, schema: pa.Schema) -> list[dict]:
    payloads = [
        _generate_payload(rng, schema, 0.05) for _ in range(450)
    ] + MALFORMED_PAYLOADS
    payloads += rng.choices(payloads, k=40)
    return [
        {
            "message_id": message_id,
            "batch_id": rng.randint(-5, 150),
            "partition_no": rng.randrange(3),
            "received_at": WEEK_START
            + timedelta(hours=rng.randint(0, 30), microseconds=rng.choice([0, 0, 1])),
            "payload": payload,
        }
        for message_id, payload in zip(
            rng.sample(range(-100, 2000), len(payloads)), payloads
        )
    ]


def _render_cell(*texts: str) -> str:
    return "<td>" + "".join(f"<span>{text}</span>" for text in texts) + "</td>"


def _generate_page_html(rng: random.Random, ticker: str) -> str:
    def generate_cell(texts: list[str]) -> str:
        return _render_cell(*rng.choices(texts, k=rng.choice([0, 1, 1, 2])))

    def generate_row() -> str:
        return (
            "<tr>"
            + "".join(
                generate_cell(PAGE_VALUES if cell_no % 2 else PAGE_LABELS)
                for cell_no in range(rng.randint(0, 6))
            )
            + "</tr>"
        )

    quote_fields = {
        "Papel": ticker,
        "Empresa": "Ação S.A.",
        "Cotação": rng.choice(PAGE_VALUES[:14]),
    }
    quote_html = "".join(
        f"<tr>{_render_cell(label)}{_render_cell(text)}</tr>"
        for label, text in quote_fields.items()
    )
    tables = [
        quote_html,
        *(
            "".join(generate_row() for _ in range(5))
            for _ in range(rng.choice([0, 0, 2, 4, 5]))
        ),
    ]
    return "".join(f'<table class="w728">{table}</table>' for table in tables)


def _generate_pages(rng: random.Random) -> list[dict]:
    tickers = [_random_ticker(rng) for _ in range(80)]
    responses = [
        (ticker, rng.choice([200] * 8 + [500, None]), _generate_page_html(rng, ticker))
        for ticker in tickers
    ]
    responses += [(HOT, 200, html) for html in EDGE_CASE_PAGES]
    return [
        {
            "page_id": page_id,
            "papel": ticker,
            "url": f"/page/{page_id}",
            "fetched_at": WEEK_START
            + timedelta(days=1, seconds=rng.randint(-3, 3) / 2),
            "http_status": status,
            "html": html,
        }
        for page_id, (ticker, status, html) in enumerate(responses)
    ]


def _entries(rng: random.Random) -> list[dict]:
    field_names = [
        None,
        "papel",
        "Cotacao",
        "cotacao",
        "process_date",
        "process_date",
        "nro_acoes",
        "setor",
        "data_ult_cot",
    ]
    timestamps = ["2020-12-28 06:40:01", "2030-01-01 00:00:00", "ontem"]
    field_values = [None, "", "-0.50", "007", "1e3", "+1", "1.", "9" * 19, *timestamps]
    keys = [
        f"bolsa:stock:{ticker}" for ticker in [HOT, "GONE3", "UNDATED3", *TICKERS[10:]]
    ]
    return [
        {
            "entry_key": key,
            "hash_fields": [
                {
                    "field_name": rng.choice(field_names),
                    "field_value": rng.choice(field_values),
                }
                for _ in range(rng.choice([0, 5, 20]))
            ],
        }
        for key in [*keys, "BOLSA:stock:HOT3", "bolsa.stock:HOT3", "bolsa:stock", ""]
    ]


def _generate_shared_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [
        None,
        *map(
            datetime.fromisoformat,
            ["2018-11-04 00:30:00.9", "2018-11-04 00:30", "1969-01-01"],
        ),
    ]
    amounts = [
        None,
        float("nan"),
        float("inf"),
        1.005,
        -2.675,
        1e-7,
        1e8,
        99999999.99,
        0.1 + 0.2,
    ]
    events = [
        {
            "event_id": rng.randrange(80),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([None, 1, 2, 3]),
            "event_type": rng.choice([None, "", "view", "a/b"]),
            "value": rng.choice(amounts),
            "props": rng.choice([None, "", '{"k": 1.50}', "linha\nnova"]),
        }
        for _ in range(120)
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([None, *range(15)]),
            "o_orderdate": rng.choice(timestamps),
        }
        for key in range(40)
    ]
    return {"events": events, "orders": orders}


def write_tables(
    output_dir: Path, reference_dir: Path, empty: bool = False, seed: int = 0
) -> None:
    """Write synthetic Parquet tables using the schemas and data contracts in ``reference_dir``."""
    rng = random.Random(seed)
    stock_schema = pq.read_schema(reference_dir / "stock_history.parquet")
    scraped_columns = pq.read_schema(reference_dir / "scraped_records.parquet").names
    tables = {
        "stock_history": _generate_history(rng, stock_schema),
        "stock_messages": _generate_messages(rng, stock_schema),
        "fallback_messages": [
            {
                "fallback_id": row_id,
                "rejected_at": WEEK_START + timedelta(hours=rng.randint(-26, 32)),
                "payload": _generate_payload(rng, stock_schema, 0.2),
            }
            for row_id in range(200)
        ],
        "stock_pages": _generate_pages(rng),
        "scraped_records": [
            {name: rng.choice([None, *PAGE_VALUES]) for name in scraped_columns}
            | {
                "record_id": row_id,
                "fetched_at": WEEK_START + timedelta(seconds=row_id / 3),
            }
            for row_id in range(60)
        ],
        "watchlists": [
            {"papel": ticker, "list_name": rng.choice("ab")}
            for ticker in [None, "NEW3", HOT, *TICKERS[5:]] * 2
        ],
        "serving_entries": _entries(rng),
        **_generate_shared_tables(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(
        pq.read_table(reference_dir / "dataset_contracts.parquet"),
        output_dir / "dataset_contracts.parquet",
    )

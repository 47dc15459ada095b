"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
CONVERSATIONS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 67.89 !!!",
    "It's THEY'RE we'll 'tis O'Neil's",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 a\u0323\u0307 ﬁ Ⅻ ½",
    "日本語のテキスト、空白なし。한국어 😀👩‍👩‍👧",
    "a\xa0 b\u2003  c\u3000\nd\x85 e\x1c f\u200b g\x00h",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 5000,
    "the " * 700,
    "line\r\n\r\n\nnext line  \n",
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words separated by spaces and occasional newlines."""
    rng = random.Random(seed)
    parts = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
        + rng.choice(" " * 19 + "\n")
        for _ in range(n_words)
    )
    return "".join(parts).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"z{rng.randrange(10**6)}"
    return " ".join(words)


def create_text_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    key: str = "doc_id",
) -> DataFrame:
    """Create a multi-partition DataFrame from (ID, text) rows."""
    schema = pa.schema({key: "int64", "text": "string"})
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(3)


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write the four corpus tables as Parquet, with nulls wherever allowed, or with no rows if ``empty`` is set."""
    aa_texts = [random_text(seed, 60 + seed) for seed in range(40)]
    bb_texts = [random_text(seed, 80, "qrstuvwxyzáéíñ") for seed in range(40, 80)]
    duplicates = [
        aa_texts[0],
        replace_random_words(aa_texts[30], 1, 1),
        f"{random_text(90, 70)} {aa_texts[2][:120]}",
    ]
    texts = [
        *((text, "aa") for text in aa_texts + duplicates),
        *((text, "bb") for text in bb_texts),
    ]
    texts += [(text, None) for text in EDGE_CASE_TEXTS]
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", None),
        (2, None, None, "x"),
        *[(3, 0, "user", "</s>")] * 2,
    ]
    tables = {
        "documents": (
            [
                (n, text, lang, None, len(text or ""))
                for n, (text, lang) in enumerate(texts)
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, None if n % 9 == 0 else int(n < 43), None) for n in range(len(texts))],
            LABELS_SCHEMA,
        ),
        "benchmark": (
            [
                (1, aa_texts[5][:150]),
                (2, None),
                (None, bb_texts[3]),
                (10, aa_texts[5][90:]),
            ],
            BENCHMARK_SCHEMA,
        ),
        "conversations": (turns, CONVERSATIONS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            _to_arrow_table([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

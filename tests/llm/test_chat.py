"""Test turn order validation and chat formatting round trips. All conversations here are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support.compare import assert_rows, read_rows, collect_dicts
from tickermere.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleStyle,
    audit_chats,
    format_chats,
    validate_turn_order,
)
from tickermere.llm.queries import read_corpus_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def expected_digests(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(transcript).hexdigest(),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_state_machine_accepts_exactly_the_valid_role_sequences(spark):
    sequences = [
        "".join(sequence)
        for size in range(1, 6)
        for sequence in product(ROLES, repeat=size)
    ]
    rows = [
        (n, 5000 * i - 7000, ROLES[role], "")
        for n, sequence in enumerate(sequences)
        for i, role in enumerate(sequence)
    ]
    result_df = validate_turn_order(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    ).select("conv_id", "valid")
    assert_rows(
        result_df,
        [
            (n, bool(re.fullmatch("s?(ua)+", sequence)))
            for n, sequence in enumerate(sequences)
        ],
    )


def test_validates_long_conversations_across_blocks(spark):
    role_expr = "IF(id div 2 % 2 = 0 OR id = 30003, 'user', 'assistant') AS role"
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", role_expr
    )
    assert_rows(
        validate_turn_order(turns), [(0, "answered", True), (1, "broken", False)]
    )


def test_null_and_duplicate_turns_are_invalid(spark):
    rows = [
        (1, 0, "user"),
        (1, 0, "user"),
        (2, None, "user"),
        (3, 0, None),
        (None, -(2**63), "user"),
    ]
    rows += [(conv_id, 2**63 - 1, "assistant") for conv_id in (1, 2, 3, None)]
    result_df = validate_turn_order(
        spark.createDataFrame([(*row, "") for row in rows], TURNS_SCHEMA)
    )
    assert_rows(
        result_df,
        [*((n, "broken", False) for n in (1, 2, 3)), (None, "answered", True)],
    )


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    parts = [*INSTRUCT_TEMPLATE.markers, *"\\<>[]/s\n😀", "<\\s>", "INST", "\\\\", "$1"]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(600)),
    ]
    roles = [*ROLES.values(), None, "[SAYS]</s>"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    turns = spark.createDataFrame(rows * 2, TURNS_SCHEMA).withColumns(
        {"valid": F.lit("clash"), "segments": F.lit(0)}
    )
    assert_rows(audit_chats(turns).select(*DIGEST_COLUMNS), expected_digests(rows * 2))


def test_conversations_table_round_trips(spark, corpus):
    digests = audit_chats(read_corpus_table(spark, corpus, "conversations"))
    rows = [tuple(row.values()) for row in read_rows(corpus, "conversations")]
    assert_rows(digests.select(*DIGEST_COLUMNS), expected_digests(rows))


def test_custom_template_controls_markers_loss_mask_and_turn_order(spark):
    template = ChatTemplate(
        {
            "ask": RoleStyle("<|q|>", "<|end|>"),
            "tell": RoleStyle("<|a|>", "<|end|>", learn_text=True, learn_closing=True),
        },
        {"start": {"ask": "open"}, "open": {"tell": "open"}},
        frozenset({"open"}),
    )
    turns = spark.createDataFrame(
        [(1, 0, "ask", "x<|end|>"), (1, 1, "tell", "y"), (1, 2, "tell", "\\")],
        TURNS_SCHEMA,
    )
    rows = collect_dicts(format_chats(turns, template).orderBy("turn"))
    segments = [segment for row in rows for segment in row["segments"]]
    formatted = "".join(segment["text"] for segment in segments)
    assert formatted == r"<|q|>x<\|end|><|end|><|a|>y<|end|><|a|>\\<|end|>" and all(
        row["valid"] for row in rows
    )
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "y",
        "<|end|>",
        "\\\\",
        "<|end|>",
    ]
    assert list(template.read(formatted)) == [
        ("ask", "x<|end|>"),
        ("tell", "y"),
        ("tell", "\\"),
    ]


@pytest.mark.parametrize("marker", ["#", "##", "a\\b", "x[INST]y", "x[", "[INST]"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, other=RoleStyle(marker, "[/ROLE]"))

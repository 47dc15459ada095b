"""Chat formatting by a finite-state machine over roles, declared as a template.

The machine reads a conversation's roles in order of their turns. On each it emits the role's markers around the
escaped text, as segments with loss flags, and moves to the next state. What it emits depends on the role alone, and
its moves compose, so neither formatting nor validation gathers a conversation in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickermere.llm.tasks import split_batch
from tickermere.operators.joins import null_safe_join

START, BROKEN = "start", "broken"
TURN_BITS_PER_STEP = 12
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class RoleStyle:
    """The markers around a role's text, and whether the model learns the text and the closing marker."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``moves[state][role]`` is the next state, from ``start`` on. A valid conversation ends in an ``accepting`` one.

    A role without a style is written as ``other``, with its name and ``name_end`` ahead of its text. Within a text,
    backslashes are doubled and one is put after the first character of any marker, so no text can forge a turn.
    """

    styles: Mapping[str, RoleStyle]
    moves: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    other: RoleStyle = RoleStyle("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        openings = [style.opening for style in (*self.styles.values(), self.other)]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for marker in self.markers:
            tails = [marker[start:] for start in range(1, len(marker))]
            overlaps = any(
                other.startswith(tail) for tail in tails for other in self.markers
            )
            if (
                not tails
                or "\\" in marker
                or overlaps
                or sum(marker in other for other in self.markers) > 1
            ):
                raise ValueError(
                    f"The marker {marker!r} is one character, has a backslash, or overlaps a marker"
                )

    @cached_property
    def markers(self) -> list[str]:
        styles = (*self.styles.values(), self.other)
        return sorted(
            {
                self.name_end,
                *(
                    marker
                    for style in styles
                    for marker in (style.opening, style.closing)
                ),
            }
        )

    @cached_property
    def states(self) -> list[str]:
        reached = (state for moves in self.moves.values() for state in moves.values())
        return list(dict.fromkeys([START, BROKEN, *self.moves, *reached]))

    def escape(self, text: Column) -> Column:
        doubled = F.replace(
            F.coalesce(text.cast("string"), F.lit("")), F.lit("\\"), F.lit("\\\\")
        )
        return F.regexp_replace(
            doubled, f"(?s)(?={'|'.join(map(re.escape, self.markers))})(.)", r"$1\\"
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Emit a turn as three segments of ``text`` and ``loss``: its opening, its text and its closing."""

        def emit(style: RoleStyle, opening: Column) -> Column:
            parts = (
                (opening, False),
                (self.escape(text), style.learn_text),
                (F.lit(style.closing), style.learn_closing),
            )
            return F.array(
                *(
                    F.struct(part.alias("text"), F.lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        named = F.concat(
            F.lit(self.other.opening), self.escape(role), F.lit(self.name_end)
        )
        known = (
            F.when(role == name, emit(style, F.lit(style.opening)))
            for name, style in self.styles.items()
        )
        return F.coalesce(*known, emit(self.other, named))

    def move(self, role: Column) -> Column:
        """Give a role's move as an array from state numbers to state numbers. A null role breaks every state."""

        def targets(name: str | None) -> Column:
            return F.lit(
                [
                    self.states.index(self.moves.get(state, {}).get(name, BROKEN))
                    for state in self.states
                ]
            )

        roles = sorted({name for moves in self.moves.values() for name in moves})
        return F.coalesce(
            *(F.when(role == name, targets(name)) for name in roles), targets(None)
        )

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Recover the role and text of each turn from formatted text."""
        roles = {style.opening: name for name, style in self.styles.items()}
        parts = iter(re.split(f"({'|'.join(map(re.escape, self.markers))})", formatted))
        for _, opening in zip(parts, parts):
            role = roles.get(opening)
            if role is None:
                role, _ = unescape(next(parts)), next(parts)
            text, _ = next(parts), next(parts)
            yield role, unescape(text)


def unescape(text: str) -> str:
    """Undo ``ChatTemplate.escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    styles={
        "system": RoleStyle("<<SYS>>", "<</SYS>>"),
        "user": RoleStyle("[INST]", "[/INST]"),
        "assistant": RoleStyle("<s>", "</s>", learn_text=True),
    },
    moves={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Give the ``final_state`` of each ``conv_id``, and whether it is ``valid``.

    A role that the state does not allow, or a null or repeated ``turn``, leads to ``broken``. Gaps between turns do not
    matter. Moves are composed in blocks of 4,096 turn numbers, and those again, so no group holds more than that.
    """
    numbered = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("block"),
        F.col("role").cast("string"),
    )
    first, last = numbered.agg(F.min("block"), F.max("block")).first()
    sound = (F.count("*") == 1) & F.col("block").isNotNull()
    blocks = numbered.groupBy("conv_id", "block").agg(
        template.move(F.when(sound, F.max("role"))).alias("move")
    )
    composed = F.aggregate(
        F.sort_array(F.collect_list(F.struct("block", "move"))),
        F.lit(list(range(len(template.states)))).cast("array<int>"),
        lambda so_far, step: F.transform(
            so_far, lambda state: F.get(step["move"], state)
        ),
    ).alias("move")
    for _ in range(
        (((last or 0) - (first or 0)).bit_length() - 1) // TURN_BITS_PER_STEP
    ):
        blocks = blocks.groupBy(
            "conv_id", F.shiftright("block", TURN_BITS_PER_STEP).alias("block")
        ).agg(composed)
    state = F.get(F.lit(template.states), F.col("move")[template.states.index(START)])
    verdict = state.alias("final_state"), state.isin(*template.accepting).alias("valid")
    return blocks.groupBy("conv_id").agg(composed).select("conv_id", *verdict)


def emit_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add its ``segments`` to every row of ``role`` and ``text``, without a shuffle. A null text or role is empty."""
    return turns.withColumn(
        "segments", template.segments(F.col("role").cast("string"), F.col("text"))
    )


def with_turn_validation(
    rows: DataFrame, turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add what :func:`validate_turn_order` says of ``turns`` to any rows with their ``conv_id``."""
    return null_safe_join(
        rows.drop("final_state", "valid"),
        validate_turn_order(turns, template),
        ["conv_id"],
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add to each row of ``conv_id``, ``turn``, ``role`` and ``text`` its ``segments`` and its conversation's verdict.

    Every row is formatted, repeated ones and those of invalid conversations too; filter on ``valid`` to train. Rows
    with a null ``conv_id`` are one conversation.
    """
    return emit_segments(with_turn_validation(turns, turns, template), template)


def audit_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format each conversation, and digest its turns and learned text as they read back from the segments alone.

    Turns are in order of ``turn``, nulls last, with ties ordered by role and text. SHA-256 cannot be split, so each
    conversation streams through one task, in constant memory.
    """
    fields = StructType([turns.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    schema = to_arrow_schema(fields)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in split_batch(batch)
            for row in part.to_pylist()
        )
        results = (
            (key, *_digest_conversation(group, template))
            for key, group in groupby(rows, lambda row: row["conv_id"])
        )
        while block := list(islice(results, 1000)):
            yield pa.record_batch(list(map(list, zip(*block))), schema=schema)

    order = (
        "conv_id",
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("role"),
        F.asc_nulls_last("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions(*order)
    digests = (
        emit_segments(ordered, template)
        .select("conv_id", "segments")
        .mapInArrow(digest, fields)
    )
    return with_turn_validation(digests, turns, template)


def _digest_conversation(rows: Iterable[dict], template: ChatTemplate) -> tuple:
    turns = hashlib.sha256()
    learned = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        formatted_chars += len(formatted)
        for role, text in template.read(formatted):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
        text = unescape(
            "".join(segment["text"] for segment in row["segments"] if segment["loss"])
        )
        loss_chars += len(text)
        learned.update(text.encode())
    return n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars

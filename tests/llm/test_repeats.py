"""Test the run-length index and repeated passage removal against brute-force references."""

import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_text_df,
    random_text,
)
from tests.support.compare import assert_rows, read_rows
from tickermere.llm import queries, repeats
from tickermere.llm.arrays import flatten
from tickermere.llm.excerpts import HOT_ANCHOR_ROUTE, shared_excerpts
from tickermere.llm.repeats import find_repeats, remove_repeats
from tickermere.llm.run_index import RunLengthIndex, concatenate_texts, suffix_array


def brute_force_repeats(rows, min_length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                repeat_mask[start : start + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained_bytes


def assert_repeats(spark, rows, min_length, **options):
    documents = create_text_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("spans", "kept", "version")}
    )
    result_df = find_repeats(documents, min_length, **options)
    assert_rows(
        result_df.selectExpr("doc_id", "nvl(octet_length(text), 0)", "spans", "kept"),
        brute_force_repeats(rows, min_length),
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("a\0", max_size=40) | st.text(max_size=5), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_index_matches_naive_suffix_sort(texts, length):
    text = concatenate_texts(*flatten(pa.array(texts)))
    suffixes = [text[start:].tolist() for start in range(len(text))]
    order = sorted(range(len(text)), key=suffixes.__getitem__)
    index = RunLengthIndex.of(text)
    assert suffix_array(text).tolist() == order
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[start - 1] for start in order
    ]
    matches = [
        (a, b, len(commonprefix([suffixes[a], suffixes[b]])))
        for a, b in zip(order, np.roll(order, 1))
    ]
    assert [
        match for step in index.matching_statistics(text) for match in zip(*step)
    ] == sorted(matches)
    prefixes = [suffix[:length] for suffix in suffixes]
    assert index.first_occurrences(text, length).tolist() == list(
        map(prefixes.index, prefixes)
    )


def test_duplicate_texts_add_few_runs_to_index():
    single_index, repeated_index = (
        RunLengthIndex.of(
            concatenate_texts(*flatten(pa.array([random_text(0, 300)] * n_copies)))
        )
        for n_copies in (1, 200)
    )
    assert len(repeated_index.lengths) <= len(single_index.lengths) + 3


def test_query_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows)
    ]
    assert_rows(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize("max_copies", [8, 300])
def test_shared_passages_and_edge_cases_match_brute_force(spark, max_copies):
    source = random_text(0, 200)
    passage = random_text(1, 30)
    long_text = random_text(2, 30_000)
    boundary_cases = [
        source,
        f"#{source[:49]}#",
        f"#{source[100:150]}#",
        source[300:330],
        source[330:360],
        source[-50:],
    ]
    overlapping_texts = [
        f"{random_text(seed, seed % 9)} {passage} {random_text(seed + 99, 9)}"
        for seed in range(10, 70)
    ]
    variants = [
        replace_random_words(random_text(3, 120, "aéñ日"), seed, 2)
        for seed in range(30)
    ]
    texts = [
        *boundary_cases,
        *overlapping_texts,
        *variants,
        *EDGE_CASE_TEXTS * 2,
        "b" + "a" * 70,
        random_text(4, 20) * 3,
        long_text,
        replace_random_words(long_text, 0, 99),
    ]
    rows = [(n - 3, text) for n, text in enumerate(texts)]
    rows += [
        rows[9],
        (500, random_text(5, 40)),
        (500, random_text(5, 40) + "!"),
        (None, source),
        (501, random_text(5, 30)),
    ]
    assert_repeats(spark, rows, 50, max_copies=max_copies)


@pytest.mark.parametrize("length", [1, 13, 21])
def test_repeats_in_random_text_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(2**60), "".join(rng.choices("ab", k=rng.randrange(200))))
        for _ in range(120)
    ]
    assert_repeats(spark, rows, length)


def test_shared_excerpts_limits_route_size_and_excludes_unique_text(spark):
    rows = [
        (
            n,
            f"{random_text(0, 20)} {random_text(1 + n % 20, 300)} {random_text(100 + n, 600)}",
        )
        for n in range(400)
    ]
    documents = create_text_df(spark, rows).selectExpr(
        "doc_id", "0L AS version", "binary(text) AS text"
    )
    bytes_by_route = dict(
        shared_excerpts(documents, 0, 50, 64)
        .groupBy("route")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert sum(bytes_by_route.values()) < 0.7 * sum(len(text) for _, text in rows)
    assert (
        bytes_by_route.pop(HOT_ANCHOR_ROUTE)
        and max(bytes_by_route.values()) <= 64 * 200
    )


def test_exact_duplicates_are_indexed_once(spark, monkeypatch):
    indexed_ids = []

    def shared_excerpts_spy(documents, *args):
        indexed_ids.extend(row.doc_id for row in documents.collect())
        return shared_excerpts(documents, *args)

    monkeypatch.setattr(repeats, "shared_excerpts", shared_excerpts_spy)
    text = random_text(0, 40)
    assert_repeats(
        spark, [*[(1, text), (2, text), (3, f"{text}!")] * 300, (4, f"!{text}")], 50
    )
    assert sorted(indexed_ids) == [1, 3, 4]


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared_text = random_text(0, 30)
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"<©{shared_text}è>"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    documents = create_text_df(spark, rows).selectExpr(
        "'kept' AS spans", "*", "-1L AS n_chars"
    )
    expected = [
        ("kept", *rows[0], -1),
        ("kept", 2, "<>", 2),
        ("kept", 4, None, -1),
        ("kept", 5, "", -1),
    ]
    assert_rows(remove_repeats(documents), expected)

"""Test that phrase hashes depend only on content and local context, and that fingerprints estimate text similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_df, random_text
from tests.support.compare import assert_rows, collect_dicts
from tickermere.llm.arrays import flatten
from tickermere.llm.fingerprints import (
    SKETCH_SIZE,
    compute_fingerprints,
    estimate_jaccard_similarity,
    parse_phrases,
    with_fingerprints,
    with_phrases,
)


def phrases(text):
    _, *columns = parse_phrases(*flatten(pa.array([text])))
    return list(zip(*(column.tolist() for column in columns)))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=60) | st.text(max_size=20), max_size=6))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    fingerprints = compute_fingerprints(pa.array(texts, pa.string()))
    assert fingerprints == [compute_fingerprints(pa.array([text]))[0] for text in texts]
    assert len(set(fingerprints)) == len(set(texts))


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 256, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage = f"{random_text(0, 600)} {'ab' * 40} {'c' * 33} {random_text(1, 600)}"
    interior = {
        (phrase_hash, start, end)
        for phrase_hash, start, end in phrases(passage)
        if end - start < 100 and start > 1000 and end < len(passage) - 1000
    }
    shifted = {
        (phrase_hash, start - offset, end - offset)
        for phrase_hash, start, end in phrases(
            random_text(2, 400)[:offset] + passage + random_text(3, 9)
        )
    }
    assert len(interior) > 300 and interior <= shifted


def test_phrases_with_equal_hashes_have_equal_bytes(spark):
    texts = [
        random_text(0, 300),
        random_text(1, 50) + random_text(0, 300),
        *EDGE_CASE_TEXTS,
    ]
    content_by_hash = {}
    for row in collect_dicts(with_phrases(create_text_df(spark, enumerate(texts)))):
        for phrase in row["phrases"]:
            content = row["text"].encode()[phrase["start"] : phrase["end"]]
            assert (
                len(content) >= 8
                and content_by_hash.setdefault(phrase["name"], content) == content
            )


def test_jaccard_similarity_estimate_is_unbiased(spark):
    texts = [random_text(seed, 1000) for seed in range(201)]
    pairs = [
        (texts[n], texts[n][: 25 * n] + texts[n + 1][25 * n :]) for n in range(200)
    ]
    fingerprinted_df = with_fingerprints(
        spark.createDataFrame(pairs, ["a", "b"]), {"a": "one", "b": "other"}
    )
    errors = []
    for row in collect_dicts(
        fingerprinted_df.withColumn("near", estimate_jaccard_similarity("one", "other"))
    ):
        counts_a, counts_b = (
            Counter(phrase_hash for phrase_hash, _, _ in phrases(row[side]))
            for side in "ab"
        )
        errors.append(
            row["near"] - (counts_a & counts_b).total() / (counts_a | counts_b).total()
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.5 / SKETCH_SIZE**0.5


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate([*EDGE_CASE_TEXTS, random_text(0, 300_000)]),
            (None, "x"),
            (3, "a"),
        ],
    ],
    ids=len,
)
def test_with_fingerprints_handles_edge_cases(spark, rows):
    fingerprinted_df = with_fingerprints(
        create_text_df(spark, rows).withColumn("fingerprint", F.lit(0))
    )
    expected = [
        (n, compute_fingerprints(pa.array([text or ""]))[0], 1.0) for n, text in rows
    ]
    assert_rows(
        fingerprinted_df.select(
            "doc_id",
            "fingerprint",
            estimate_jaccard_similarity("fingerprint", "fingerprint"),
        ),
        expected,
    )

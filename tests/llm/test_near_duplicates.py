"""Test that the Jaccard similarity join has no false negatives or false positives."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_text_df,
    random_text,
)
from tests.support.compare import assert_matches_sql, assert_rows
from tickermere.llm import near_duplicates, queries, shingles
from tickermere.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tickermere.llm.partenum import PartEnum


def brute_force_near_duplicates(rows, width=5, percent=80):
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components):
        member_ids = [
            other_id
            for (other_id, _), other_component in zip(rows, components)
            if other_component == component and other_id is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sets_at_the_threshold_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(percent)
    for union_size in [*range(1, 60)] * 40 + [*range(60, 3000, 37)]:
        features = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differences = union_size * (100 - percent) // 100
        split = rng.integers(n_differences + 1)
        left = np.sort(features[split:])
        right = np.sort(features[: union_size - n_differences + split])
        assert len(np.intersect1d(scheme.signatures(left), scheme.signatures(right)))


def test_disjoint_sets_share_no_signature():
    rng = np.random.default_rng(0)
    scheme = PartEnum(80)
    feature_sets = [
        np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        for size in [*range(1, 80)] * 10
    ]
    signatures = np.concatenate(
        [np.unique(scheme.signatures(features)) for features in feature_sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus),
        corpus,
        queries.NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_transitive_chains_and_edge_cases_match_brute_force(spark):
    words = random_text(0, 400).split()
    long_text = random_text(9, 30_000)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_cases = [
        " ".join(random_text(seed, 104).split()[:size])
        for seed, prefix_size in ((1, 84), (2, 83))
        for size in (104, prefix_size)
    ]
    variants = [
        replace_random_words(random_text(3, 90), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts = [
        *chain,
        *boundary_cases,
        *variants,
        *EDGE_CASE_TEXTS * 2,
        "A  b\nC",
        "a b c",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 300),
    ]
    rows = [((37 * n) % 1009 - 500, text) for n, text in enumerate(texts)]
    rows += [
        rows[0],
        (rows[1][0], "another text under a used id"),
        (None, chain[3]),
        (None, "alone without an id"),
    ]
    documents = create_text_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("node", "high", "component_id")}
    )
    assert_rows(near_duplicate_components(documents), brute_force_near_duplicates(rows))


def test_large_buckets_of_dissimilar_sets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_SLICE", 4)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 4)
    rng = np.random.default_rng(0)
    rows = [
        (n, " ".join(map(str, rng.choice(20, rng.integers(3, 12), replace=False))))
        for n in range(300)
    ]
    assert_rows(
        near_duplicate_components(create_text_df(spark, rows), width=1, percent=65),
        brute_force_near_duplicates(rows, 1, 65),
    )


def test_unshared_counts_remain_lower_bounds_with_mixed_task_attempts():
    shingle_sets = shingles.shingle_sets(
        pa.array(
            [
                f"{random_text(0, 50)} {random_text(n, 10 * n)}".encode()
                for n in range(1, 9)
            ]
        ),
        5,
    )

    def compute_lower_bounds(*attempts):
        map_outputs = [
            pa.table(
                shingles._emit_shingle_owners(attempt, np.uint64(len(attempts)), 0)
            )
            for attempt in attempts
        ]
        reducer_inputs = [
            output.filter(pc.field("address") == reducer_id)
            for reducer_id, output in enumerate(map_outputs)
        ]
        replies = pa.concat_tables(map(shingles._build_owner_replies, reducer_inputs))
        totals = [
            shingles._sum_unshared_counts(replies.filter(pc.field("sender") == sender))
            for sender in replies["sender"].unique()
        ]
        return dict(zip(*pa.concat_tables(totals).to_pydict().values()))

    exact_counts = compute_lower_bounds(shingle_sets, shingle_sets, shingle_sets)
    mixed_counts = compute_lower_bounds(shingle_sets, shingle_sets[::-1], shingle_sets)
    assert sorted(exact_counts.values()) == list(range(10, 90, 10))
    assert mixed_counts != exact_counts and all(
        count <= exact_counts[set_hash] for set_hash, count in mixed_counts.items()
    )


def test_missing_unshared_shingle_counts_cause_no_false_negatives(spark, monkeypatch):
    def count_unshared_subset(*args):
        return shingles.count_unshared(*args).where("set_hash > 0")

    monkeypatch.setattr(near_duplicates, "count_unshared", count_unshared_subset)
    rows = [
        (n, replace_random_words(random_text(n // 2, 150), n, 1)) for n in range(40)
    ]
    assert_rows(
        near_duplicate_components(create_text_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )


@pytest.fixture
def compared(monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return pair_counts


def test_comparison_count_is_bounded_for_variants_of_mixed_similarity(spark, compared):
    rows = [
        (n, replace_random_words(random_text(0, 150), n, n % 6)) for n in range(800)
    ]
    assert_rows(
        near_duplicate_components(create_text_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )
    assert sum(compared) < 20 * len(rows)


def test_comparison_count_is_bounded_for_large_near_duplicate_group(spark, compared):
    rows = [(n, replace_random_words(random_text(0, 150), n, 1)) for n in range(1500)]
    assert_rows(
        near_duplicate_components(create_text_df(spark, rows))
        .groupBy("component_id")
        .count(),
        [(0, 1500)],
    )
    assert sum(compared) < 10 * len(rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = random_text(0, 200)
    rows = [
        (4, text),
        *[(2, replace_random_words(text, 0, 1))] * 2,
        (9, text),
        (5, None),
        (6, ""),
        (7, random_text(1, 9)),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_text_df(spark, rows).selectExpr(
            "'kept' AS goes", "*", "array(doc_id) AS `others`"
        )
    )
    assert deduplicated_df.columns == ["goes", "doc_id", "text", "others"]
    assert_rows(
        deduplicated_df,
        [("kept", n, doc_text, [n]) for n, doc_text in (rows[1], *rows[4:7])],
    )

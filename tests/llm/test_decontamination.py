"""Test that benchmark n-gram matching is exact regardless of benchmark size."""

import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_df, random_text
from tests.support.compare import assert_matches_sql, assert_rows
from tickermere.llm import queries
from tickermere.llm.decontamination import (
    ContaminationConfig,
    BenchmarkNgramIndex,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tickermere.llm.words import Words


def split(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, width):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.benchmark_contamination(spark, corpus),
        corpus,
        queries.BENCHMARK_CONTAMINATION_SQL,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlapping_ngrams_and_edge_cases_match_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "7"]) + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(n, generate_text(rng.randint(3, 12))) for n in range(30)]
    items += [(5, generate_text(9)), (None, "the the"), (31, None), (32, "?")]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n) for n in range(80)),
                generate_text(50_000),
            ]
        ),
        (None, generate_text(40)),
    ]
    rows += [rows[50], (60, generate_text(30))]
    documents = create_text_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("spans", "n_hit", "item_ids")}
    )
    result_df = find_contamination(
        documents,
        create_text_df(spark, items * 2, "item_id"),
        ContaminationConfig(6, block_bytes=block_bytes),
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        brute_force_contamination(rows, items, 6),
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.codes), np.uint64)
    )
    index = BenchmarkNgramIndex(
        pa.table({"item_id": ["1", "2"], "text": ["one two", "three four"]}), 13
    )
    null_spans = pa.nulls(
        2, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    _, n_hit, _, item_ids = index.scan(
        pa.array(["two one three", "four three four"]), null_spans
    )
    assert n_hit.tolist() == [0, 2] and item_ids.to_pylist() == [[], ["2"]]


def test_broadcast_index_size_is_bounded_regardless_of_ngram_width():
    texts = [random_text(seed, 1 + seed) for seed in range(400)]
    items = pa.table({"item_id": list(map(str, range(len(texts)))), "text": texts})
    for width in (13, 50):
        index = BenchmarkNgramIndex(items, width)
        filter_bytes = sum(table.sieve.nbytes for table in index.by_width.values())
        assert filter_bytes < 9 << 20 and len(
            pickle.dumps(index)
        ) - filter_bytes < 8 * sum(map(len, texts))


def test_drops_documents_at_five_percent_overlap_and_removes_spans_at_any_overlap(
    spark,
):
    item = random_text(0, 13, "xyz")
    rows = [
        (1, f"{random_text(1, 247)} {item}"),
        (2, f"{item.upper()}. {random_text(2, 248)}"),
        (3, item),
        (4, None),
        (5, "clean"),
    ]
    documents = create_text_df(spark, rows).withColumn("contaminated", F.lit(7))
    benchmark = create_text_df(spark, [(0, item)], "item_id")
    assert_rows(
        drop_contaminated(documents, benchmark), [(*rows[n], 7) for n in (1, 3, 4)]
    )
    expected = [
        (1, random_text(1, 247) + " "),
        (2, ". " + random_text(2, 248)),
        *rows[3:],
    ]
    assert_rows(
        remove_benchmark_spans(create_text_df(spark, rows), benchmark), expected
    )

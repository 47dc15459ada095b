"""Test that each corpus pipeline stage applies its transformation and preserves clean documents."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, write_corpus
from tests.support.compare import assert_rows, collect_dicts
from tickermere.llm.queries import BPE_FILE, read_corpus_table
from tickermere.llm.stretches import resolve_tokenizer_path

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "component_id",
    "spans",
    "kept",
    "contaminated",
    "others",
    "ids",
    "a.b",
)


def test_each_stage_produces_expected_output_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickermere.llm.tasks.BROADCAST_BYTES", 0)
    corpus_dir = write_corpus(tmp_path)
    documents = read_corpus_table(spark, corpus_dir)
    null_id_df = documents.where("doc_id = 8").withColumn("doc_id", F.lit(None))
    docs = documents.union(documents.where("doc_id = 7")).union(null_id_df)
    docs = docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    schema = docs.dtypes
    snapshots = [{row["doc_id"]: row["text"] for row in collect_dicts(docs)}]
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        rows = collect_dicts(docs)
        assert docs.dtypes == schema and {
            row[column] for row in rows for column in CONFLICTING_COLUMNS
        } == {"extra"}
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        snapshots.append({row["doc_id"]: row["text"] for row in rows})
        dropped_ids[name] = snapshots[-2].keys() - snapshots[-1].keys()

    assert (
        {None, "", "12345 67.89 !!!"}
        <= {snapshots[0][doc_id] for doc_id in dropped_ids.pop("language_id")}
        <= set(EDGE_CASE_TEXTS)
    )
    assert dropped_ids == {
        "near_duplicates": {40, 41, None},
        "repeated_passages": set(),
        "decontamination": {5, 46},
    }
    assert {
        n: text for n, text in snapshots[-1].items() if text != snapshots[0][n]
    } == {42: random_text(90, 70) + " "}
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).select(
        "doc_id", "ids"
    )
    assert_rows(
        tokens,
        [
            (n, reference_tokenizer.encode(text, add_special_tokens=False).ids)
            for n, text in snapshots[-1].items()
        ],
    )


@pytest.mark.parametrize("empty", [False, True])
def test_run_returns_tokens_for_remaining_documents(spark, tmp_path, empty):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, empty))
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result_df.where("doc_id < 83 AND n_tokens > 0").count() == (
        0 if empty else 79
    )

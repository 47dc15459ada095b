"""Test that operators return the same rows when their shuffle output is lost and recomputed."""

import corpus_pipeline
from tests.llm.corpora import write_corpus
from tests.support.compare import assert_rows, collect_tuples
from tests.support.losses import losing_shuffles
from tickermere.llm.queries import stored_token_ids


def test_pipeline_and_token_store_are_deterministic_under_stage_retries(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path)
    baseline = {
        query: collect_tuples(query(spark, corpus_dir))
        for query in (corpus_pipeline.run, stored_token_ids)
    }
    with losing_shuffles(spark):
        for query, expected in baseline.items():
            assert_rows(query(spark, corpus_dir), expected)

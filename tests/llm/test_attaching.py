"""Test that document attribute join strategies agree and that the Bloom filter limits the rows to shuffle."""

import pytest

from tests.support.compare import assert_rows
from tickermere.llm import sieve, tasks
from tickermere.llm.sieve import split_by_bloom_filter
from tickermere.llm.tasks import join_document_attributes
from tickermere.operators.joins import null_safe_join

KEYS = ["doc_id", "version"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "exceeded", [[], ["BROADCAST_BYTES"], ["BROADCAST_BYTES", "CAPACITY"]], ids=len
)
def test_all_join_strategies_match_null_safe_join(spark, monkeypatch, how, exceeded):
    for limit_name in exceeded:
        monkeypatch.setattr(tasks, limit_name, 0)
    documents = spark.range(600).selectExpr(
        "nullif(id % 200, 0) AS doc_id", "nullif(id % 2, 0) AS version", "id `a.b`"
    )
    attributes = spark.range(0, 400, 5).selectExpr(
        "nullif(int(id), 0) AS doc_id", "nullif(id % 3, 0) AS version", "id fact"
    )
    actual_df = join_document_attributes(documents, attributes, KEYS, how)
    expected_df = null_safe_join(documents, attributes, KEYS, how)
    assert actual_df.dtypes == expected_df.dtypes
    column_names = [name.replace(".", "_") for name in expected_df.columns]
    assert_rows(actual_df.toDF(*column_names), map(tuple, expected_df.collect()))


@pytest.mark.parametrize(
    ("max_blocks", "strays"), [(sieve.MAX_BLOCKS, 0.01), (3, 0.15)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_blocks, strays
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"], 20_000
    )
    assert rejected_df.where("id % 10 = 0").isEmpty()
    assert (
        200_000 - rejected_df.count()
        == candidates_df.count()
        < 20_000 + strays * 180_000
    )

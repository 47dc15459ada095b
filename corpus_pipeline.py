"""Prepare a corpus for training: identify languages, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. Stage outputs are checkpointed
to shared storage, so an executor failure only requires recomputing the current stage. Stages accept null and empty
values, duplicate rows, empty tables and extra columns; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermere.llm import bpe
from tickermere.llm.decontamination import drop_contaminated
from tickermere.llm.language import fit_language_model, filter_by_language_score
from tickermere.llm.near_duplicates import drop_near_duplicates
from tickermere.llm.queries import BPE_FILE, read_corpus_table
from tickermere.llm.repeats import remove_repeats
from tickermere.llm.stretches import resolve_tokenizer_path
from tickermere.session import new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts that are null, have no letters or score too low."""
    return filter_by_language_score(docs, fit_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact and near duplicates. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes found in an earlier document, and drop documents emptied by the removal."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256. Null text has no tokens."""
    encoded_df = bpe.round_trip(docs, resolve_tokenizer_path(BPE_FILE))
    n_tokens = F.size("ids").cast("long")
    digest = F.sha2("decoded", 256)
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", digest.alias("decoded_sha256")
    )


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokens of the remaining documents."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs

"""Predefined corpus queries. Each takes a SparkSession and a table directory and returns per-document results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermere.llm import bpe
from tickermere.llm.decontamination import find_contamination
from tickermere.llm.language import fit_language_model, identify_language
from tickermere.llm.near_duplicates import near_duplicate_components
from tickermere.llm.quality import fit_quality, score_quality
from tickermere.llm.repeats import find_repeats
from tickermere.llm.sampling import in_fold
from tickermere.llm.stretches import resolve_tokenizer_path
from tickermere.llm.token_counts import count_tokens, load_word_pieces
from tickermere.llm.token_store import read_tokens, with_checksums, write_tokens
from tickermere.session import new_scratch_path
from tickermere.sources.tables import read_table, table_path

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
QUALITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``sf_dir``."""
    return read_table(spark, table_path(sf_dir, table_name))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, and hash both outputs so that runs can be compared."""
    return bpe.round_trip(
        read_corpus_table(spark, sf_dir), resolve_tokenizer_path(BPE_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words and word pieces in each text to estimate the token budget of a training run."""
    token_counts = count_tokens(
        read_corpus_table(spark, sf_dir),
        load_word_pieces(resolve_tokenizer_path(PIECE_FILE)),
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each text with a model trained on the labels of three out of four folds."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = in_fold(2, 4)
    model = fit_quality(
        documents, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each text with a model trained on two out of three folds."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = in_fold(1, 3)
    predictions = identify_language(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    return near_duplicate_components(read_corpus_table(spark, sf_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each text is removed by dropping every 50-byte substring seen in an earlier document."""
    return find_repeats(read_corpus_table(spark, sf_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each text is covered by word 13-grams from the benchmark, and which items they match."""
    return find_contamination(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
items AS (SELECT *, least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0),
wanted AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words) WHERE doc_id IS NOT NULL),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM offered JOIN wanted USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to a new ORC store in the shared directory, read them back and return per-document checksums."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, sf_dir), path, resolve_tokenizer_path(BPE_FILE), END_ID
    )
    return with_checksums(read_tokens(spark, path)).drop("ids")

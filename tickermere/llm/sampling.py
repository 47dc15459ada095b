"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermere.llm.tasks import text_bytes
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total text bytes in a training sample."""

    documents: int = 4000
    text_bytes: int = 32 << 20


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def balanced_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample whole texts with their ``label``, drawing about equally from each label until a limit is reached.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either, empty texts and texts larger than a tenth of
    the byte limit are excluded. ``draw`` numbers the sampled rows in a deterministic order based on their ids.
    """
    lengths = documents.select(
        "doc_id",
        F.length(text_bytes()).alias("size"),
        F.xxhash64("text").alias("version"),
    )
    eligible = lengths.where(F.col("size").between(1, limits.text_bytes // 10))
    candidates = materialize(
        eligible.join(labels.select("doc_id", "label").dropna(), "doc_id").distinct()
    )
    label_counts = candidates.groupBy("label").agg(F.count("*").alias("population"))
    # A label's k-th document gets a priority near k, regardless of how many documents the label has.
    priority = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("population")
    sort_keys = ["priority", "doc_id", "version", "label"]
    prioritized = null_safe_join(candidates, label_counts, ["label"]).withColumn(
        "priority", priority
    )
    top_rows = (
        prioritized.where(F.col("priority") <= 2 * limits.documents)
        .orderBy(*sort_keys)
        .limit(limits.documents)
    )
    window = Window.orderBy(*sort_keys)
    ranked = top_rows.withColumns(
        {"draw": F.row_number().over(window), "total": F.sum("size").over(window)}
    )
    sampled = F.broadcast(ranked.where(F.col("total") <= limits.text_bytes))
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    ).join(sampled, ["doc_id", "version"])
    return materialize(texts.select("draw", "label", "text").distinct())

"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import (
    flatten,
    to_list_array,
    mix,
    sizes_to_offsets,
    row_indices_at,
    row_indices,
    find_true_runs,
)
from tickermere.llm.crf import LinearChainCRF, fit_crf
from tickermere.llm.sampling import SampleLimits, balanced_sample
from tickermere.llm.tasks import text_bytes, with_arrow_columns
from tickermere.llm.words import NOT_WHITE_SPACE, Words, window_hashes

# Byte classes whose ratios are used as line features. Any other byte is classed as a symbol.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
]
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b'.?"')
SHORT_WORD, LONG_WORD = 3, 15
TRAINING_CHAIN_LENGTH = 16
LINES_PER_STEP = 1 << 14
# Keep slices small: a 2-byte line expands to about 200 bytes of features.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class LineFeatures:
    """Features and byte lengths of the non-empty lines in a batch, with the offsets of each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        data, offsets = flatten(texts)
        is_content = data != ord("\n")
        starts, ends = find_true_runs(is_content, offsets)
        lengths = ends - starts
        n_classes = len(_BYTE_CLASSES) + 1
        class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
        bins = (
            np.repeat(np.arange(len(starts)) * n_classes, lengths)
            + class_ids[is_content]
        )
        byte_ratios = (
            np.bincount(bins, minlength=len(starts) * n_classes).reshape(-1, n_classes)
            / lengths[:, None]
        )
        ratios = np.column_stack(
            [byte_ratios, *_word_ratios(Words.of(texts, NOT_WHITE_SPACE), starts)]
        )
        shape_features = [
            np.log(lengths),
            class_ids[starts] == _BYTE_TO_CLASS[ord("A")],
            np.isin(data[ends - 1], _SENTENCE_ENDS),
        ]
        # Ratios are more informative on longer lines, so also weight them by log length.
        features = np.column_stack(
            [np.sqrt(ratios), ratios * np.log(lengths)[:, None], *shape_features]
        )
        return cls(features, lengths, np.searchsorted(starts, offsets))


def _word_ratios(words: Words, line_starts: np.ndarray) -> list[np.ndarray]:
    """Return per-line ratios of short words, long words, consecutive duplicates and words ending a repeated trigram."""
    lengths = words.ends - words.starts
    text_indices = row_indices(words.offsets)
    keys = mix(text_indices << 32 | words.codes)
    repeats_previous, ends_repeated_trigram = np.zeros((2, len(keys)), bool)
    repeats_previous[1:] = keys[1:] == keys[:-1]
    trigram_ids = (
        pa.array(window_hashes(keys, 3)).dictionary_encode().indices.to_numpy()
    )
    ends_repeated_trigram[2:] = np.bincount(trigram_ids)[trigram_ids] > 1
    word_offsets = np.append(np.searchsorted(words.starts, line_starts), len(keys))
    masks = (
        lengths <= SHORT_WORD,
        lengths >= LONG_WORD,
        repeats_previous,
        ends_repeated_trigram,
    )
    return [
        np.diff(sizes_to_offsets(mask)[word_offsets])
        / np.maximum(np.diff(word_offsets), 1)
        for mask in masks
    ]


def _add_context_features(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of line features extended with those of the previous and next lines and a bias term.

    At a chain boundary, the line's own features replace those of the missing neighbour.
    """
    for indices in np.array_split(
        np.arange(len(features)), len(features) // LINES_PER_STEP + 1
    ):
        chain_ids = row_indices_at(offsets, indices)
        prev_indices = np.maximum(indices - 1, offsets[chain_ids])
        next_indices = np.minimum(indices + 1, offsets[chain_ids + 1] - 1)
        yield np.column_stack(
            [
                features[indices],
                features[prev_indices],
                features[next_indices],
                np.ones(len(indices)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A CRF over standardized line features, where state 1 denotes a good line."""

    centre: np.ndarray
    scale: np.ndarray
    field: LinearChainCRF

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the overall score and per-line scores of each text."""
        lines = LineFeatures.of(texts)
        batches = _add_context_features(
            (lines.features - self.centre) / self.scale, lines.offsets
        )
        log_odds = np.concatenate(
            [features @ self.field.weights for features in batches]
        )
        line_scores = self.field.marginals(log_odds, lines.offsets).round(9)
        text_indices = row_indices(lines.offsets)
        total_bytes = np.bincount(text_indices, lines.lengths, len(texts))
        scores = np.bincount(
            text_indices, line_scores * lines.lengths, len(texts)
        ) / np.maximum(total_bytes, 1)
        return scores, to_list_array(line_scores, lines.offsets)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 5.0,
) -> QualityModel:
    """Fit a model on a sample of the documents whose ``quality`` in ``labels`` is 0 or 1, capped by ``limits``.

    Lines inherit their document's label. Training chains cross document boundaries so that the CRF also sees
    transitions between good and bad lines. With no labels, every line scores 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )

    def extract_features(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        lines = LineFeatures.of(texts)
        return np.diff(lines.offsets), to_list_array(
            lines.features.ravel(), lines.offsets * lines.features.shape[1]
        )

    sample = balanced_sample(documents, valid_labels, limits)
    featurized = with_arrow_columns(
        sample,
        [text_bytes()],
        extract_features,
        "n_lines bigint, features array<double>",
    )
    table = featurized.drop("text").toArrow().sort_by("draw")
    n_features = LineFeatures.of(pa.array([""])).features.shape[1]
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    states = np.repeat(table["label"].to_numpy(), table["n_lines"].to_numpy())
    mean, std = (
        (features.mean(axis=0), features.std(axis=0))
        if len(states)
        else np.zeros((2, n_features))
    )
    scale = np.maximum(std, 0.05)
    chain_offsets = np.append(
        np.arange(0, len(states), TRAINING_CHAIN_LENGTH), len(states)
    )
    crf = fit_crf(
        np.vstack([*_add_context_features((features - mean) / scale, chain_offsets)]),
        chain_offsets,
        states,
        penalty,
    )
    return QualityModel(mean, scale, crf)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores`` (the probability that each non-empty line is good) and their length-weighted mean, ``score``.

    No shuffle is required. Null texts and texts with no non-empty lines score 0.
    """
    schema = "score double, line_scores array<double>"
    return with_arrow_columns(
        documents, [text_bytes()], model.judge, schema, SLICE_BYTES
    )

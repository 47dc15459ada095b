"""Language identification with a string kernel (Ionescu et al., 2016) and the Nystrom method (Williams and Seeger, 2001).

The kernel counts the distinct character n-grams, up to length ``MAX_NGRAM_LENGTH``, that two texts have in common,
normalized so that self-similarity is 1. A one-vs-rest ridge regression predicts the language from the kernel values
between a text and a small set of landmark texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import GOLDEN, to_list_array
from tickermere.llm.sampling import SampleLimits, balanced_sample
from tickermere.llm.spans import nest_other_columns, unnest_other_columns
from tickermere.llm.tasks import share, text_bytes, with_arrow_columns

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_HASH_BITS = 18
MATMUL_BATCH_SIZE = 128
CHARS_PER_CHUNK = 1 << 16
_SPACE_CODE_POINT = ord(" ")


def spectrum(text: bytes) -> np.ndarray:
    """Return a binary vector of hashed n-grams, after lowercasing and collapsing runs of non-letters to one space."""
    features = np.zeros(1 << FEATURE_HASH_BITS, bool)
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return features
    code_points = np.where(is_letter, code_points, _SPACE_CODE_POINT)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    for start in range(0, len(code_points), CHARS_PER_CHUNK):
        chunk = code_points[
            start : start + CHARS_PER_CHUNK + MAX_NGRAM_LENGTH - 1
        ].astype(np.uint64)
        ngram_hashes = np.zeros(len(chunk) + 1, np.uint64)
        for offset in range(MAX_NGRAM_LENGTH):
            ngram_hashes = (ngram_hashes[:-1] + chunk[offset:]) * GOLDEN
            features[(ngram_hashes >> (64 - FEATURE_HASH_BITS)).view(np.int64)] = True
    return features


@dataclass(frozen=True)
class Landmarks:
    """Landmark features. ``presence[i, j]`` is 1 if landmark j contains the hashed n-gram ``cells[i]``."""

    cells: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Landmarks:
        ngrams_by_text = [np.flatnonzero(spectrum(text)) for text in texts]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *ngrams_by_text]))
        presence = np.zeros((len(vocabulary), len(texts)), np.float32)
        for column, ngrams in enumerate(ngrams_by_text):
            presence[np.searchsorted(vocabulary, ngrams), column] = 1
        return cls(vocabulary, presence, presence.sum(axis=0, dtype=np.float64))

    def kernel(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the kernel matrix between texts and landmarks, and a mask of the texts that contain a letter."""
        overlaps = np.zeros((len(texts), len(self.sizes)))
        ngram_counts = np.zeros(len(texts))
        for start in range(0, len(texts), MATMUL_BATCH_SIZE):
            batch = texts.slice(start, MATMUL_BATCH_SIZE).to_pylist()
            presence = np.empty((len(batch), len(self.cells)), np.float32)
            for row, features in enumerate(map(spectrum, batch)):
                presence[row], ngram_counts[start + row] = features.take(
                    self.cells
                ), np.count_nonzero(features)
            overlaps[start : start + len(batch)] = presence @ self.presence
        return (
            overlaps / np.sqrt(np.maximum(np.outer(ngram_counts, self.sizes), 1)),
            ngram_counts > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights[j, k]`` is the coefficient of landmark j for ``languages[k]``."""

    languages: np.ndarray
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and score, which is that language's fraction of the positive outputs."""
        kernel, has_letter = self.landmarks.kernel(texts)
        outputs = (kernel @ self.weights).round(12)
        positive_outputs = outputs.clip(0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        return (
            np.where(has_letter, self.languages[outputs.argmax(axis=1)], UNDETERMINED),
            scores,
        )


def fit_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(),
    n_landmarks: int = 192,
    l2_penalty: float = 0.1,
) -> LanguageModel:
    """Fit a classifier on a sample of the documents labelled with ``lang``, capped by ``limits``.

    The first ``n_landmarks`` sampled texts are the landmarks. With no labelled documents, the model always predicts
    ``UNDETERMINED``.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = balanced_sample(documents, labels, limits)
    landmark_rows = (
        sample.where(F.col("draw") <= n_landmarks)
        .select("draw", text_bytes())
        .collect()
    )
    landmarks = Landmarks.of([bytes(text) for _, text in sorted(landmark_rows)])
    if not landmark_rows:
        return LanguageModel(
            np.array([UNDETERMINED], object), landmarks, np.zeros((0, 1))
        )
    broadcast_landmarks = share(documents.sparkSession, landmarks)

    def compute_kernel_rows(texts: pa.Array) -> list[pa.Array]:
        kernel, _ = broadcast_landmarks.value.kernel(texts)
        return [
            to_list_array(kernel.ravel(), np.arange(len(texts) + 1) * kernel.shape[1])
        ]

    featurized = with_arrow_columns(
        sample, [text_bytes()], compute_kernel_rows, "kernel array<double>"
    )
    table = featurized.drop("text").toArrow().sort_by("draw")
    broadcast_landmarks.destroy()
    kernel = (
        table["kernel"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    languages, class_ids = np.unique(table["label"].to_numpy(), return_inverse=True)
    return LanguageModel(
        languages,
        landmarks,
        nystrom_ridge(kernel, np.eye(len(languages))[class_ids], l2_penalty),
    )


def nystrom_ridge(
    kernel: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Solve kernel ridge regression within the span of the landmarks, which are the first rows of ``kernel``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    is_positive = eigenvalues > 1e-9
    whitening = eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + l2_penalty * np.eye(features.shape[1]),
        features.T @ targets,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns without a shuffle. Ties are broken alphabetically.

    Null texts and texts without letters get ``und`` and a score of 0.
    """
    broadcast_model = share(documents.sparkSession, model)
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        documents,
        [text_bytes()],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``. Rows are not modified."""
    predictions = identify_language(nest_other_columns(documents), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unnest_other_columns(predictions.where(is_confident), documents.columns)

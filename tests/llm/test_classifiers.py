"""Test the quality and language classifiers against brute-force references and check their held-out accuracy."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_df, random_text
from tests.support.compare import assert_rows, read_rows, collect_dicts, collect_tuples
from tickermere.llm import queries
from tickermere.llm.crf import LinearChainCRF
from tickermere.llm.language import (
    Landmarks,
    fit_language_model,
    identify_language,
    filter_by_language_score,
    nystrom_ridge,
)
from tickermere.llm.quality import fit_quality, score_quality
from tickermere.llm.sampling import SampleLimits, balanced_sample, in_fold

OFFSETS = np.array([0, 1, 1, 7, 10])
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000), "a\n" * 40_000]),
    (None, "no id"),
    *[(99, "twice over")] * 2,
]


def random_crf_case():
    rng = np.random.default_rng(0)
    return (
        LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))),
        rng.normal(size=(10, 3)),
        rng.integers(2, size=10),
    )


def test_forward_backward_matches_enumeration():
    crf, features, states = random_crf_case()
    marginals, loss = [], 0.0
    for start, end in zip(OFFSETS, OFFSETS[1:]):
        paths = np.array(list(product([0, 1], repeat=end - start)), int)
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(
            paths @ (features[start:end] @ crf.weights) + transition_scores
        )
        marginals.extend(weights @ paths / weights.sum())
        loss -= np.log(
            weights[(paths == states[start:end]).all(axis=1)].sum() / weights.sum()
        )
    assert crf.marginals(features @ crf.weights, OFFSETS) == pytest.approx(marginals)
    assert crf.loss(features, OFFSETS, states)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    crf, features, states = random_crf_case()
    loss, gradient = crf.loss(features, OFFSETS, states)
    perturbed_params = np.append(crf.weights, crf.transitions) + 1e-7 * np.eye(7)
    losses = [
        LinearChainCRF(params[:3], params[3:].reshape(2, 2)).loss(
            features, OFFSETS, states
        )[0]
        for params in perturbed_params
    ]
    assert (np.array(losses) - loss) / 1e-7 == pytest.approx(gradient, abs=1e-4)


def test_quality_accuracy_on_held_out_documents(spark, given_corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(given_corpus, "labels")
    }
    rows = [
        row
        for row in collect_dicts(queries.quality_scores(spark, given_corpus))
        if row["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if labels.get(row["doc_id"]) == label
                ]
            )
            >= 0.95
        )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, given_corpus):
    documents, labels = (
        queries.read_corpus_table(spark, given_corpus, name)
        for name in ("documents", "labels")
    )
    model = fit_quality(documents, labels)
    clean_text = (
        documents.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
        .first()["text"]
    )
    # Append a deliberately corrupted copy of the text.
    mixed_text = clean_text + "\n" + clean_text.upper().replace(" ", "!! ")
    input_df = create_text_df(spark, [(-1, mixed_text), *EDGE_CASE_ROWS]).withColumn(
        "score", F.lit("clash")
    )
    scored = {
        row["doc_id"]: row for row in collect_dicts(score_quality(input_df, model))
    }
    line_lengths = [len(line.encode()) for line in mixed_text.split("\n") if line]
    assert scored[-1]["score"] == pytest.approx(
        np.average(scored[-1]["line_scores"], weights=line_lengths)
    )
    assert scored[-1]["score"] == pytest.approx(
        len(clean_text) / len(mixed_text), abs=0.1
    )
    assert [(scored[n]["score"], scored[n]["line_scores"]) for n in (0, 1)] == [
        (0, [])
    ] * 2
    for row in scored.values():
        assert 0 <= row["score"] <= 1
        assert row["score"] == pytest.approx(
            model.judge(pa.array([row["text"] or ""]))[0][0]
        )


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["the cat", "that hat", "ñandú"]
    ngrams = [
        {f" {text} "[i : i + n] for n in range(1, 5) for i in range(len(text) + 3 - n)}
        for text in texts
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    landmarks = Landmarks.of([text.encode() for text in texts])
    kernel, has_letter = landmarks.kernel(
        pa.array(["THE, 7 cat!", *texts[1:], "12"], pa.binary())
    )
    assert kernel[:3] == pytest.approx(np.array(expected)) and has_letter.tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_nystrom_with_all_rows_as_landmarks_matches_kernel_ridge_regression():
    points = np.random.default_rng(0).normal(size=(8, 5))
    kernel = points @ points.T
    targets = np.eye(2)[[0, 1] * 4]
    expected = kernel @ np.linalg.solve(kernel + 0.3 * np.eye(8), targets)
    assert kernel @ nystrom_ridge(kernel, targets, 0.3) == pytest.approx(expected)


def test_language_accuracy_on_held_out_documents(spark, given_corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(given_corpus, "documents")
    }
    rows = [
        row
        for row in collect_dicts(queries.language_predictions(spark, given_corpus))
        if row["held_out"]
    ]
    for language in set(labels.values()):
        assert (
            np.mean(
                [
                    row["lang_pred"] == language
                    for row in rows
                    if labels[row["doc_id"]] == language
                ]
            )
            >= 0.95
        )


def test_texts_without_letters_are_undetermined_and_dropped(spark):
    train_rows = [
        (n, random_text(n, 40, "абвгдежз" if n % 2 else "abcdefgh")) for n in range(20)
    ]
    model = fit_language_model(
        create_text_df(spark, train_rows).selectExpr(
            "*", "IF(doc_id % 2 = 1, 'ru', 'la') AS lang"
        )
    )
    documents = create_text_df(spark, [*EDGE_CASE_ROWS, (-1, "где жезв")]).withColumn(
        "score", F.lit("clash")
    )
    predictions = collect_dicts(identify_language(documents, model))
    assert (
        len(predictions) == len(EDGE_CASE_ROWS) + 1
        and {row["doc_id"]: row["lang_pred"] for row in predictions}[-1] == "ru"
    )
    for row in predictions:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        ) and 0 <= row["score"] <= 1
    expected = [
        (row["doc_id"], row["text"], "clash")
        for row in predictions
        if row["lang_pred"] != "und"
    ]
    assert_rows(filter_by_language_score(documents, model, min_score=0), expected)


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.quality_scores, 2, 4), (queries.language_predictions, 1, 3)],
)
def test_every_document_has_score_and_held_out_flag(spark, corpus, query, fold, folds):
    result_df = query(spark, corpus).selectExpr(
        "doc_id", "held_out", "score BETWEEN 0 AND 1"
    )
    doc_ids = [row["doc_id"] for row in read_rows(corpus, "documents")]
    assert_rows(
        result_df,
        [(n, zlib.crc32(str(n).encode()) % folds == fold, True) for n in doc_ids],
    )


def test_held_out_labels_do_not_leak_into_training(spark, given_corpus, tmp_path):
    documents, labels = (
        queries.read_corpus_table(spark, given_corpus, name)
        for name in ("documents", "labels")
    )
    documents = documents.withColumn(
        "lang", F.when(in_fold(1, 3), "xx").otherwise(F.col("lang"))
    )
    labels = labels.withColumn(
        "quality",
        F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    for name, df in {"documents": documents, "labels": labels}.items():
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.quality_scores, queries.language_predictions):
        assert_rows(
            query(spark, str(tmp_path)), collect_tuples(query(spark, given_corpus))
        )


def test_balanced_sample_respects_limits_and_keeps_minority_class(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "int(id < 10) AS label"
    )
    label_counts = Counter(
        row["label"]
        for row in collect_dicts(
            balanced_sample(documents, documents, SampleLimits(60))
        )
    )
    assert label_counts == {0: 50, 1: 10}
    assert (
        balanced_sample(documents, documents, SampleLimits(60, text_bytes=2000)).count()
        == 20
    )

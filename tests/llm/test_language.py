"""Tests for language identification: finite-difference gradient checks and held-out accuracy."""

import zlib
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.kernels import gru
from matinee.llm.language import LanguageIdentifier, TrainingSettings
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

SMALL_TRAINING_SETTINGS = TrainingSettings(max_examples=90)


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (generate_text(n, 60, lang), lang) for n in range(100) for lang in ("en", "fi")
    ]
    examples += [(generate_text(0, 60, "ru"), "ru")] * 500
    examples += [(None, "de"), ("123", "fr"), ("unlabelled", None)]
    return with_conflicting_columns(
        spark.createDataFrame(examples, "text string, lang string")
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.train(labelled, SMALL_TRAINING_SETTINGS)


def _predict(spark, identifier, texts):
    predictions = make_documents(spark, texts).select(
        "doc_id", identifier.predict(F.col("text"))
    )
    return [prediction[:2] for _, prediction in rows(predictions)]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(w.astype(float) for w in gru.Network.random(3, 4, rng).weights)
    )
    symbols = rng.choice([0, 1, 255, gru.PAD_SYMBOL], (7, 5))
    labels = rng.integers(4, size=5)

    def loss():
        label_probs = network.probabilities(symbols)[labels, :, np.arange(5)].T
        return -np.log(label_probs)[symbols != gru.PAD_SYMBOL].mean()

    for weights, gradient in zip(
        network.weights, network.gradients(symbols, np.eye(4)[labels])
    ):
        for _ in range(5):
            perturbation = 1e-7 * rng.normal(size=weights.shape)
            base_loss = loss()
            weights += perturbation
            assert loss() - base_loss == pytest.approx(
                (perturbation * gradient).sum(), rel=1e-3
            )
            weights -= perturbation


def test_prediction_uses_bidirectional_context(identifier):
    def english_prob_at_digit(text):
        symbols = np.frombuffer(text.encode(), np.uint8).astype(int)[:, None]
        position = text.encode().index(b" 1 ") + 1
        return identifier.network.probabilities(symbols)[0, position, 0]

    english = generate_text(500, 5, "en")
    finnish = generate_text(500, 5, "fi")
    mixed_probs = english_prob_at_digit(
        f"{english} 1 {finnish}"
    ), english_prob_at_digit(f"{finnish} 1 {english}")
    assert english_prob_at_digit(f"{english} 1 {english}") > max(mixed_probs)


def test_long_text_is_not_truncated(spark, identifier):
    head = generate_text(200, 20_000, "en")
    tail = generate_text(201, 50_000, "fi")
    finnish_ratio = len(tail.encode()) / len(f"{head} {tail}".encode())
    (prediction,) = _predict(spark, identifier, [f"{head} {tail}"])
    assert prediction == ("fi", pytest.approx(finnish_ratio, abs=0.03))


def test_splits_mixed_text_at_language_boundary(spark, identifier):
    head = generate_text(300, 70, "fi")
    tail = generate_text(301, 90, "en")
    docs = make_documents(spark, [None, f"{head} {tail}", "", head])
    spans = rows(docs.select("doc_id", F.inline(identifier.spans(F.col("text")))))
    boundary = pytest.approx(len(head), abs=8)
    end = len(head) + 1 + len(tail)
    assert spans == [
        (1, "en", boundary, end),
        (1, "fi", 0, spans[0][2]),
        (3, "fi", 0, len(head)),
    ]


def test_letterless_texts_are_undetermined_and_duplicate_only_language_is_learned(
    spark, identifier
):
    assert identifier.languages == ("en", "fi", "ru")
    actual = _predict(
        spark,
        identifier,
        [None, "", " 12 ?! 😀", generate_text(7, 9, "ru"), "THING WHED"],
    )
    assert actual[:3] == [("und", 0.0)] * 3
    assert [language for language, _ in actual[3:]] == ["ru", "en"]
    assert _predict(spark, identifier, []) == []


def test_predictions_are_independent_of_batching(identifier):
    texts = [generate_text(n, 1 + 37 * n, "fi") for n in range(6)]
    predict = partial(identifier.network.pooled, names=pa.array(identifier.languages))
    unbatched = [pytest.approx(predict(pa.array([text]))[0].as_py()) for text in texts]
    assert predict(pa.array(texts)).to_pylist() == unbatched


def test_training_is_independent_of_partitioning(labelled, identifier):
    retrained = LanguageIdentifier.train(
        labelled.repartition(3), SMALL_TRAINING_SETTINGS
    )
    assert all(
        map(np.array_equal, retrained.network.weights, identifier.network.weights)
    )


def test_accepts_mixed_known_languages_and_rejects_low_confidence(spark, identifier):
    mixed = " ".join(generate_text(9, 100, lang) for lang in identifier.languages)
    docs = make_documents(
        spark, [generate_text(9, 30), mixed, None, "42", "这是一段模型不认识的文本"]
    )
    assert rows(docs.filter(identifier.accepts(F.col("text"))).select("doc_id")) == [
        (0,),
        (1,),
    ]
    uniform_network = replace(
        identifier.network, outputs=0 * identifier.network.outputs
    )
    uniform_identifier = replace(identifier, network=uniform_network)
    assert _predict(spark, uniform_identifier, ["tie"]) == [
        ("en", pytest.approx(1 / 3))
    ]
    assert docs.filter(uniform_identifier.accepts(F.col("text"))).isEmpty()


def test_untrained_model_predicts_undetermined_and_rejects_only_letterless_texts(
    spark, labelled
):
    untrained = LanguageIdentifier.train(labelled.limit(0))
    docs = make_documents(spark, ["a", None, "4"])
    assert _predict(spark, untrained, ["word"]) == [("und", 0.0)]
    assert rows(docs.filter(untrained.accepts(F.col("text"))).select("doc_id")) == [
        (0,)
    ]


def test_job_is_accurate_on_held_out_documents(spark, larger_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(larger_dir, "documents")
    }
    actual = rows(queries.identify_languages(spark, larger_dir).drop("certainty"))
    expected_split = [(n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(labels)]
    assert [row[:2] for row in actual] == expected_split
    assert (
        np.mean(
            [language == labels[n] for n, held_out, language, _ in actual if held_out]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in actual)

"""Test the CRF against brute-force enumeration of tag sequences, and the scanner on held-out texts.

All keys and passwords here are synthetic test data.
"""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.kernels import crf
from matinee.llm.secret_scan import SecretScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def _find_secrets_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _scan(spark, scanner, texts):
    results = rows(
        make_documents(spark, texts).select("doc_id", scanner.spans(F.col("text")))
    )
    return [list(map(tuple, spans)) for _, spans in results]


def _generate_key(seed, alphabet=string.ascii_letters + string.digits, length=30):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def _path_score(model, scores, path):
    transition_score = sum(
        model.transitions[a, b] for a, b in pairwise([crf.OUTSIDE, *path])
    )
    return transition_score + sum(scores[step, tag] for step, tag in enumerate(path))


@pytest.fixture
def field():
    rng = np.random.default_rng(1)
    return crf.LinearChainCRF(rng.normal(size=(9, 3)), 2 * rng.normal(size=(3, 3)))


def test_viterbi_finds_highest_scoring_path(field):
    offsets = np.cumsum([0, 3, 1, 6, 6, 2, 5])
    features = np.random.default_rng(2).integers(9, size=(2, offsets[-1]))
    tags = field.viterbi(features, offsets)
    scores = field.scores(features)
    for start, end in pairwise(offsets):
        paths = product(crf.TAGS, repeat=end - start)
        best_score = max(_path_score(field, scores[start:end], path) for path in paths)
        assert _path_score(field, scores[start:end], tags[start:end]) == pytest.approx(
            best_score
        )


def test_gradients_match_finite_differences_of_exact_loss(field):
    rng = np.random.default_rng(3)
    features = rng.integers(9, size=(2, 4, 3))
    tags = rng.integers(3, size=(4, 3))

    def loss():
        def sequence_nll(scores, true_tags):
            path_scores = [
                _path_score(field, scores, path) for path in product(crf.TAGS, repeat=4)
            ]
            return np.logaddexp.reduce(path_scores) - _path_score(
                field, scores, true_tags
            )

        return np.mean(
            list(map(sequence_nll, field.scores(features).swapaxes(0, 1), tags.T))
        )

    gradients = field.gradients(features, tags)
    for weights, gradient in zip([field.emissions, field.transitions], gradients):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = loss()
        weights += delta
        assert loss() - loss_before == pytest.approx((delta * gradient).sum(), rel=1e-3)


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{generate_text(n, 30)} {4000 + n**5}, x = {n}\n{generate_text(-n, 30)}."
        for n in range(300)
    ]
    keys = [_generate_key(n, "0123456789abcdef", 40) for n in range(150)]
    texts += [
        f'{generate_text(n, 30)} token = "{key}" {generate_text(-n, 30)}'
        for n, key in enumerate(keys)
    ]
    return SecretScanner.train(make_documents(spark, texts + EDGE_CASE_TEXTS))


def test_crf_detects_keys_missed_by_regex_without_false_positives(spark, scanner):
    secret_texts = [
        f"{generate_text(n, 20)} auth: {_generate_key(n)} {generate_text(-n, 20)}"
        for n in range(1000, 1050)
    ]
    clean_texts = [
        f"{generate_text(n, 200)} 4111111111111111, y = 12" for n in range(2000, 2050)
    ]
    spans = _scan(spark, scanner, secret_texts + clean_texts)
    starts = [text.index("auth: ") + 6 for text in secret_texts]
    assert (
        sum(
            doc_spans == [("tagged", start, start + 30)]
            for doc_spans, start in zip(spans, starts)
        )
        >= 45
    )
    assert not any(spans[50:])


def test_preserves_regex_spans_regardless_of_crf_predictions(spark, scanner):
    rng = random.Random(4)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "ſecret",
        "AKIA",
        "Q7" * 6,
        "a0" * 8,
        *"==:\"' \n😀-",
    ]
    texts = [
        "".join(rng.choices(fragments, k=50)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts.append(f"{generate_text(5, 30_000)} passwd=hunter2hunter2")
    spans = _scan(spark, scanner, texts)
    assert [[s for s in doc_spans if s[0] != "tagged"] for doc_spans in spans] == list(
        map(_find_secrets_by_regex, texts)
    )
    assert {kind for doc_spans in spans for kind, *_ in doc_spans} >= set(
        REFERENCE_PATTERNS
    )
    assert not any(spans[300:-1])
    assert _scan(spark, scanner, [None]) == [[]]


def test_learns_multi_token_secrets_from_labelled_spans(spark):
    def make_example(n):
        prefix = f"{generate_text(n, 15)} pin "
        pin = _generate_key(n, string.digits, 8)
        text = f"{prefix}{pin[:4]}-{pin[4:]} {generate_text(-n, 15)}"
        return text, [(len(prefix), len(prefix) + 9), None, (3, None)]

    examples = [*map(make_example, range(100)), (None, [(0, 5)])]
    examples += [(f"{generate_text(n, 30)} {1900 + n}", None) for n in range(100)]
    schema = "text string, marked array<struct<start: int, end: int>>"
    scanner = SecretScanner.train(spark.createDataFrame(examples, schema), "marked")
    text, (span, *_) = make_example(500)
    assert _scan(spark, scanner, [text]) == [[("tagged", *span)]]


def test_falls_back_to_regex_without_training_data(spark):
    scanner = SecretScanner.train(make_documents(spark, []))
    assert _scan(spark, scanner, [f"secret: {_generate_key(1)}", _generate_key(2)]) == [
        [("assign", 0, 38)],
        [],
    ]
    assert _scan(spark, scanner, []) == []


def test_query_lists_and_hashes_spans(spark, larger_dir):
    actual = rows(queries.scan_for_secrets(spark, larger_dir))
    for row, doc in zip(actual, read_stored_rows(larger_dir, "documents"), strict=True):
        spans = _find_secrets_by_regex(doc["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:5] == (
            doc["doc_id"],
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )
    assert sum("tagged" in row[5] for row in actual) <= 0.005 * len(actual)

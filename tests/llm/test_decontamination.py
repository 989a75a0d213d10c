"""Tests for benchmark matching against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import queries
from matinee.llm.decontamination import benchmark_matches, drop_contaminated
from matinee.llm.kernels.windows import BenchmarkIndex, HammingIndex, MatchSettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import rows

BENCHMARK_ITEMS = [generate_text(1000 + n, 12 + 9 * n) for n in range(12)]


def _to_multiset(words):
    shingles = Counter()
    for start in range(max(len(words) - 4, 1)):
        shingles[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5])
        )
    return shingles


def _similarity(text, item):
    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    starts = range(max(len(words) - len(item_words) + 1, 1))
    item_bag = _to_multiset(item_words)
    window_bags = (
        _to_multiset(words[start : start + len(item_words)]) for start in starts
    )
    return max(
        (bag & item_bag).total() / (bag | item_bag).total() for bag in window_bags
    )


def _make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("radius", "block_bits"), [(0, 16), (3, 16), (9, 16), (15, 8), (19, 8), (16, 4)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(radius, block_bits):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    groups = np.arange(300) % 3
    noise = np.packbits(rng.random((300, 64)) < rng.random((300, 1)) / 3).view(
        np.uint64
    )
    probes = fingerprints ^ noise
    in_radius = np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    actual = HammingIndex(fingerprints, groups, radius, block_bits).search(
        probes, groups
    )
    assert (
        actual.tolist()
        == np.argwhere(in_radius & (groups[:, None] == groups)).tolist()
        != []
    )


@pytest.fixture(scope="module")
def leaks():
    """Return texts containing an item with up to three word edits, and expected similarities."""
    rng, texts = random.Random(2), []
    for doc_id in range(120):
        words = BENCHMARK_ITEMS[doc_id % 12].split()
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choice([[], ["other"]])
        texts.append(
            f"{generate_text(doc_id, doc_id % 7)} {' '.join(words)} {generate_text(-doc_id, doc_id % 5)}"
        )
    scores = {
        (n, n % 12): _similarity(text, BENCHMARK_ITEMS[n % 12])
        for n, text in enumerate(texts)
    }
    return texts, {pair: score for pair, score in scores.items() if score >= 0.8}


@pytest.mark.parametrize(("radius", "recall"), [(64, 1.0), (19, 1.0), (15, 0.97)])
def test_similarities_are_exact_and_recall_depends_on_radius(leaks, radius, recall):
    texts, expected = leaks
    index = BenchmarkIndex(
        pa.array(range(12)), pa.array(BENCHMARK_ITEMS), MatchSettings(radius=radius)
    )
    matches = index.matches(pa.array(texts)).to_pylist()
    actual = {
        (n, m["item_id"]): m["similarity"]
        for n, hits in enumerate(matches)
        for m in hits
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= recall * len(expected)
    assert (
        20 < sum(score < 1 for score in expected.values()) < len(expected) < len(texts)
    )


def test_recall_is_high_just_above_similarity_threshold():
    items = [generate_text(2000 + n, 52) for n in range(600)]
    texts = [
        " ".join([*words[:25], "other", *words[26:]]) for words in map(str.split, items)
    ]
    borderline = [
        n
        for n, pair in enumerate(zip(texts, items))
        if 0.8 <= _similarity(*pair) < 0.85
    ]
    index = BenchmarkIndex(pa.array(range(600)), pa.array(items), MatchSettings())
    matches = index.matches(pa.array(texts)).to_pylist()
    detected = [
        n for n in borderline if n in [match["item_id"] for match in matches[n]]
    ]
    assert len(detected) >= 0.995 * len(borderline) > 300


def test_splitting_benchmark_into_blocks_preserves_matches(spark, leaks):
    docs = make_documents(spark, leaks[0])
    benchmark = _make_benchmark(spark, BENCHMARK_ITEMS)
    expected = rows(benchmark_matches(docs, benchmark))
    assert rows(benchmark_matches(docs, benchmark, block_bytes=2000)) == expected != []


def test_handles_edge_case_documents_and_items(spark):
    noisy_item = BENCHMARK_ITEMS[3].upper().replace(" ", "!!\n")
    filler = generate_text(1, 100_000)
    texts = [
        f"😀 {noisy_item}",
        f"😀 {noisy_item}",
        f"{filler} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}",
        "Yes, sir!",
    ]
    clean_texts = [
        "yes sir indeed",
        BENCHMARK_ITEMS[5][:100],
        *EDGE_CASE_TEXTS[:4],
        "?!",
    ]
    docs = make_documents(
        spark, texts + clean_texts, [1, 1, None, 2, *[1] * len(clean_texts)]
    )
    items = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[3],
        BENCHMARK_ITEMS[3],
        "yes sir",
        BENCHMARK_ITEMS[5],
        None,
        "",
        "?!",
    ]
    benchmark = _make_benchmark(spark, items, [None, 3, 3, 4, 5, 6, 7, 8])
    start = len(filler) + 1
    assert rows(benchmark_matches(docs, benchmark)) == [
        (None, None, start, start + len(BENCHMARK_ITEMS[0]), 1.0),
        *[(1, 3, 2, 2 + len(noisy_item), 1.0)] * 2,
        (2, 4, 0, 8, 1.0),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert Counter(row.text for row in decontaminated.collect()) == Counter(clean_texts)
    assert benchmark_matches(docs, benchmark.limit(0)).isEmpty()
    assert benchmark_matches(docs.limit(0), benchmark).isEmpty()


def test_job_finds_all_verbatim_items_without_false_positives(spark, larger_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(larger_dir, "documents")
    }
    items = {
        item["item_id"]: item["text"]
        for item in read_stored_rows(larger_dir, "benchmark")
    }
    matches = rows(queries.find_benchmark_leaks(spark, larger_dir))
    verbatim = {
        (doc, item) for doc in texts for item in items if items[item] in texts[doc]
    }
    assert set() < verbatim <= {row[:2] for row in matches}
    for doc, item, start, end, similarity in matches:
        assert _similarity(texts[doc][start:end], items[item]) == similarity >= 0.8

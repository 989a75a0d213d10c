"""Tests for sequence packing: brute-force subset-sum checks and an exact token id round trip."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.bin_slack import generate_bin_patterns
from matinee.llm.packing import pack_chunks, assemble_sequences, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
    token_ids,
)
from tests.support import rows


def assert_gapless(placements, capacity):
    """Assert (sequence, offset, length) rows are contiguous and fit; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_each_bin_contains_longest_item_with_minimum_slack(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(rng.sample(range(1, 101), 9), k=60))
    for pattern, num_bins in generate_bin_patterns(dict(remaining), 100):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 100
                }
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(subset_sums)
            remaining -= pattern
    assert not remaining


def test_uses_fewer_bins_than_first_fit_decreasing():
    patterns = list(generate_bin_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert [sorted(pattern.elements()) for pattern, _ in patterns] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        n: int(rng.uniform(1, 2) * 1e8 * math.exp(-n / 600)) for n in range(1, 2049)
    }
    patterns = list(generate_bin_patterns(histogram, 2048))
    assert sum(len(pattern) for pattern, _ in patterns) < 20_000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(num_bins for _, num_bins in patterns) < 1.001 * total_tokens / 2048


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " the" * 31, " the" * 32, generate_text(1, 5000)]
    texts += [generate_text(n, n) for n in range(30)]
    packed = pack_chunks(
        tokenize_documents(make_documents(spark, texts), capacity=32), capacity=32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for doc_id, chunk_idx, start, length, _, sequence_id, offset in rows(packed):
        assert (start, chunk_idx) == (len(restored[doc_id]), math.ceil(start / 32))
        assert length == 32 or chunk_idx == 0
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert list(restored.values()) == [[*token_ids(text), 0] for text in texts]
    assert_gapless(rows(packed.select("sequence_id", "offset", "length")), 32)


def test_handles_skewed_lengths_duplicates_and_conflicting_columns(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chunks = spark.range(0, 3000, 1, 3).selectExpr(
        "nullif(id % 100, 0) doc_id",
        "if(id % 3 = 0, 7, id % 50 + 1) length",
        "id position",
        "0 offset",
    )
    packed = pack_chunks(chunks, capacity=50)
    assert rows(packed.drop("sequence_id", "offset")) == rows(chunks.drop("offset"))
    num_sequences = assert_gapless(
        rows(packed.select("sequence_id", "offset", "length")), 50
    )
    assert num_sequences <= 1.01 * chunks.agg(F.sum("length")).first()[0] / 50


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert pack_chunks(tokenize_documents(make_documents(spark, []))).isEmpty()
    chunks = spark.createDataFrame(
        [(1, 0), (2, None), (3, 9), (4, 8)], "doc_id long, length long"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(chunks, capacity=8)


def test_job_produces_near_optimal_packing(spark, larger_dir):
    expected = []
    for doc in read_stored_rows(larger_dir, "documents"):
        ids = np.array([*token_ids(doc["text"]), 0], "<u4")
        for chunk_idx, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    chunk_idx,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    actual = rows(queries.pack_documents(spark, larger_dir))
    assert [row[:5] for row in actual] == sorted(expected)
    num_sequences = assert_gapless([(*row[5:], row[3]) for row in actual], 2048)
    assert num_sequences <= 1.01 * sum(row[3] for row in actual) / 2048

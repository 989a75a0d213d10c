"""Test segmented encoding and incremental token counts against full re-encoding."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.kernels.bpe import Encoder
from matinee.llm.kernels.token_trees import TokenTree, apply_edits, build_trees
from matinee.llm.pii import DisclosureSettings, sanitise
from matinee.llm.rows import read_corpus_table
from matinee.llm.token_counts import TokenCounter
from matinee.llm.tokenizer import DEFAULT_FILE, create_encoder_factory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *"    \n\n\t\r.'1é😀中\u00a0\u0085\u2003\u3000\x1f",
    "'s",
    "ll",
    "the",
    " of",
]
EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text(encoding="utf-8")
    )


def _random_text(rng, most):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(most)))


def test_segmented_encoding_matches_full_text_encoding(encoder):
    rng = random.Random(1)
    texts = [_random_text(rng, 40) for _ in range(3000)] + EDGE_CASE_TEXTS
    texts += ["a  <|endoftext|>", "a" * 20_000, " " * 1_100_000 + "x"]
    texts.append("".join(map(chr, range(3000))))
    ids, offsets = encoder.encode(pa.array(texts)).joined_ids()
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        create_encoder_factory(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_counts_and_tree_sums_stay_exact_after_repeated_edits(encoder):
    rng = random.Random(2)
    texts = [
        _random_text(rng, fragment_limit)
        for fragment_limit in (1, 10, 400)
        for _ in range(15)
    ]
    indexes = build_trees(encoder, pa.array(texts)).to_pylist()
    for _ in range(25):
        changes = []
        for i, (text, index) in enumerate(zip(texts, indexes)):
            starts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 3)))
            edits = []
            for start, limit in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = min(start + rng.choice([0, 1, 2, 90]), limit)
                replacement = _random_text(rng, rng.choice([1, 3, 3, 120]))
                texts[i] = texts[i][:start] + replacement + texts[i][end:]
                edits.append({"start": start, "end": end, "replacement": replacement})
            changes.append({"text": text, "tree": index["tree"], "edits": edits})
        results = apply_edits(encoder, pa.array(changes)).to_pylist()
        indexes = [result["index"] for result in results]
        assert [result["text"] for result in results] == texts
        assert [index["n_tokens"] for index in indexes] == [
            len(token_ids(t)) for t in texts
        ]
    for index in indexes:
        nodes = TokenTree.from_bytes(index["tree"]).nodes
        assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_rejects_index_built_from_different_text(encoder):
    (index,) = build_trees(encoder, pa.array(["one"])).to_pylist()
    with pytest.raises(ValueError, match="does not belong"):
        apply_edits(
            encoder, pa.array([{"text": "other", "tree": index["tree"], "edits": []}])
        )


def test_handles_edge_case_edits_and_reencodes_incrementally(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("", [], ""),
        ("one two", [None, (None, 2, "x"), (3, 99, None)], "one"),
        ("one two", [(2, 5, "b"), (-4, 3, "a"), (7, 7, "1"), (7, 7, "2")], "abwo12"),
        ("one two", [(0, 7, "")], ""),
        (
            long_text,
            [(300_000, 300_001, " é ")],
            f"{long_text[:300_000]} é {long_text[300_001:]}",
        ),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], f"text string, edits {EDITS_SCHEMA}"
    )
    counter = TokenCounter(spark)
    text_col = F.col("text")
    edited_col = counter.edit(text_col, counter.index(text_col), F.col("edits")).alias(
        "edited"
    )
    actual = (
        with_conflicting_columns(df.coalesce(2))
        .select(edited_col)
        .select("edited.*")
        .collect()
    )
    assert [(row.text, row["index"].n_tokens) for row in actual] == [
        (expected, len(token_ids(expected))) for *_, expected in cases
    ]
    assert 0 < actual[-1].reencoded_chars < 200
    assert df.limit(0).select(edited_col).isEmpty()


def test_query_counts_tokens_before_and_after_masking(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    masked = sanitise(docs, DisclosureSettings(min_support=10**6))
    texts = rows(masked.select("doc.doc_id", "doc.text", "clean_text"))
    result = queries.count_tokens_through_masking(spark, sample_dir)
    assert rows(result.select("doc_id", "n_tokens", "n_tokens_edited")) == [
        (doc_id, len(token_ids(before)), len(token_ids(after)))
        for doc_id, before, after in texts
    ]
    assert any(before != after for _, before, after in texts)

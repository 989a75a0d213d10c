"""Detect passwords, keys and tokens with regexes and a conditional random field (CRF).

The CRF assigns each token a BIO tag (beginning, inside or outside of a secret) based on its shape,
the surrounding words and the file type. It is trained on labelled spans. If none are provided, the
regex matches serve as weak labels and the CRF detects additional secrets that resemble them.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.columns import apply_text_kernel, broadcast_model
from matinee.llm.kernels.credentials import (
    PATTERNS,
    find_secrets,
    fit_snippets,
    pattern_labels,
    training_snippets,
)
from matinee.llm.kernels.crf import LinearChainCRF
from matinee.runtime import materialize

PATTERN_KINDS = tuple(PATTERNS)


class SecretScanner:
    """Secret detector backed by a trained CRF, which takes 3 MB regardless of training set size."""

    def __init__(self, spark: SparkSession, model: LinearChainCRF):
        self._field = broadcast_model(spark, model)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        secrets_col: str | None = None,
        max_documents: int = 2000,
        steps: int = 250,
        seed: int = 0,
        text_col: str = "text",
    ) -> "SecretScanner":
        """Fit the CRF on snippets from a stratified sample of at most ``max_documents`` texts.

        Texts with and without secrets each make up at most half of that limit. ``secrets_col``
        holds structs of ``start`` and ``end``; null and incomplete structs are ignored. Duplicates
        count once. If the training data has no secrets, the scanner reports only regex matches.
        """
        text = F.col(text_col)
        regex_spans = apply_text_kernel(
            text, lambda: pattern_labels, "array<struct<start: int, end: int>>"
        )
        valid_spans = F.filter(
            secrets_col or regex_spans, lambda span: span["start"] < span["end"]
        )
        secrets = F.coalesce(valid_spans, F.array())
        sample_key = F.xxhash64(F.lit(seed), text)

        candidates = docs.select(
            sample_key.alias("lot"), (F.size(secrets) > 0).alias("has_secret")
        ).distinct()
        candidates = materialize(candidates, "lots")
        strata = (
            candidates.filter(F.col("has_secret") == has_secret)
            for has_secret in (True, False)
        )
        selected_keys = DataFrame.union(
            *(stratum.orderBy("lot").limit(max_documents // 2) for stratum in strata)
        )
        sample = docs.join(
            F.broadcast(selected_keys.select("lot")),
            sample_key == selected_keys["lot"],
            "left_semi",
        )

        def extract_snippets(texts: pa.Array, labels: pa.Array) -> pa.Array:
            offsets = (
                [(s["start"], s["end"]) for s in doc_spans.as_py()]
                for doc_spans in labels
            )
            strings = texts.fill_null("").to_pylist()
            return pa.array(map(training_snippets, strings, offsets), pa.binary())

        examples = (
            sample.select(F.arrow_udf(extract_snippets, "binary")(text, secrets))
            .distinct()
            .collect()
        )
        model = fit_snippets(
            sorted(bytes(serialized) for (serialized,) in examples), steps, seed
        )
        return cls(docs.sparkSession, model)

    def spans(self, text: Column) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, sorted by start, then kind.

        The full text is scanned. A regex span covers the entire match, and spans of different kinds
        may overlap. Spans added by the CRF have kind ``tagged``. Each line is Viterbi-decoded in
        full, with ties resolved to "outside". Null or empty text has no spans. Rows are processed
        independently.
        """
        model = self._field
        schema = "array<struct<kind: string, start: int, end: int>>"
        return apply_text_kernel(
            text, lambda: partial(find_secrets, model.value), schema
        )

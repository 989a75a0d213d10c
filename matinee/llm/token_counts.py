"""Update exact token counts incrementally after edits, without re-encoding whole documents.

A cleaning pass changes only a few characters in a few documents. Each text has an *index*: a
segment tree whose leaves are short runs of complete pre-tokens. An edit re-encodes the leaves that
overlap it or the character on either side, then updates the sums in their ancestors.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matinee.llm.columns import apply_text_kernel, text_or_empty
from matinee.llm.kernels.token_trees import apply_edits, build_trees
from matinee.llm.tokenizer import ENCODE_BATCH_BYTES, create_encoder_factory

_INDEX_SCHEMA = "struct<n_tokens: long, tree: binary>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, index: {_INDEX_SCHEMA}, reencoded_chars: long>"
)


class TokenCounter:
    """Row-wise token counting expressions, unaffected by ids, duplicates and other columns."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        self._new_encoder = create_encoder_factory(spark, tokenizer_path)

    def index(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` and ``tree`` for the full text. Null text has 0 tokens."""
        encoder_factory = self._new_encoder
        return apply_text_kernel(
            text,
            lambda: partial(build_trees, encoder_factory()),
            _INDEX_SCHEMA,
            ENCODE_BATCH_BYTES,
        )

    def edit(self, text: Column, index: Column, edits: Column) -> Column:
        """Apply ``edits`` and return a struct of ``text``, ``index`` and ``reencoded_chars``.

        Edits are structs of ``start``, ``end`` and ``replacement``, with offsets into the original
        text. They are applied by start, then end, then input order. An edit that is out of bounds
        or overlaps an earlier edit is clipped to the remaining range. A null replacement deletes
        the range, and an edit with a null offset is ignored. Rows with no edits or no index are
        returned unchanged.
        """
        encoder_factory = self._new_encoder

        def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(partial(apply_edits, encoder_factory()), batches)

        tree = index["tree"].alias("tree")
        udf_input = F.struct(
            text_or_empty(text).alias("text"), tree, edits.alias("edits")
        )
        edited = F.arrow_udf(edit_batches, _EDIT_RESULT_SCHEMA)(
            F.when((F.size(edits) > 0) & tree.isNotNull(), udf_input)
        )
        zero_reencoded_chars = F.lit(0).cast("long").alias("reencoded_chars")
        return F.coalesce(
            edited,
            F.struct(text.alias("text"), index.alias("index"), zero_reencoded_chars),
        )

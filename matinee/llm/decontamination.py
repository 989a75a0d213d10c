"""Find and drop documents that contain an evaluation benchmark item.

Each text is scanned with sliding windows of each item's size. A multi-index finds candidate items
whose SimHash is within a radius of the window's, and exact weighted Jaccard similarity verifies
them. To avoid shuffling text, the benchmark is broadcast, in size-bounded blocks if it is large.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import apply_text_kernel, broadcast_model
from matinee.llm.deletion import KeyedCorpus
from matinee.llm.kernels.windows import BenchmarkIndex, MatchSettings
from matinee.runtime import materialize

# Maximum benchmark text per block, excluding its longest item. The index is six times as large.
BLOCK_BYTES = 1 << 24


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best-matching window for each benchmark item found in each document.

    ``benchmark`` has columns ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``,
    ``start``, ``end`` and ``similarity``, with no rows for clean documents. Matching ignores case
    and punctuation, and ties go to the first window. An item shorter than a shingle only matches a
    document consisting of exactly its words. Null and empty texts on either side never match.
    Duplicate documents each produce rows, while items are deduplicated. Ids may be null. Empty
    input produces an empty result.
    """
    texts = docs.select(id_col, text_col).toDF("doc_id", "text")
    return _matches(texts, benchmark, settings, block_bytes)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`benchmark_matches`, unchanged."""
    corpus = KeyedCorpus(docs, id_col, text_col)
    texts = corpus.docs.select(corpus.mark, text_col).toDF("mark", "text")
    return corpus.docs.filter(
        ~corpus.is_among(_matches(texts, benchmark, settings, block_bytes))
    )


def _matches(
    texts: DataFrame, benchmark: DataFrame, settings: MatchSettings, block_bytes: int
) -> DataFrame:
    """Return one row per benchmark match in ``text``, keyed by the first column of ``texts``."""
    items = materialize(benchmark.select("item_id", "text").distinct(), "benchmark")
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"array<struct<item_id: {id_type}, start: int, end: int, similarity: double>>"
    )
    num_blocks = _choose_block_count(items, block_bytes)

    def match_block(block_id: int) -> DataFrame:
        block = items.filter(_block_of(num_blocks) == block_id).toArrow()
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in block.columns), settings
        )
        broadcast_index = broadcast_model(texts.sparkSession, index)
        matches = apply_text_kernel(
            F.col("text"), lambda: broadcast_index.value.matches, schema
        )
        matches_df = materialize(
            texts.select(texts.columns[0], F.inline(matches)), "matches"
        )
        broadcast_index.destroy()
        return matches_df

    return reduce(DataFrame.union, map(match_block, range(num_blocks)))


def _block_of(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))


def _choose_block_count(items: DataFrame, block_bytes: int) -> int:
    size, num_blocks = F.octet_length("text"), 1
    while True:
        loads = items.groupBy(_block_of(num_blocks)).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_load = loads.agg(F.max("load")).first()[0] or 0
        if max_load <= block_bytes:
            return num_blocks
        num_blocks = math.ceil(num_blocks * max_load / block_bytes)

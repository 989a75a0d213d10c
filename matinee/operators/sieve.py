"""Bloom filter for pruning a large table to the rows a batch may match, without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sizes import estimate_size_bytes, coalesce_if_tiny

# Stored input bytes per 64-bit filter word, which is about four keys.
_BYTES_PER_WORD = 64
# Cap on the number of broadcast words. Beyond it, extra keys raise the false positive rate.
_MOST_WORDS = 1 << 22
# Maximum stored size of the keys for which the false positive rate stays low.
BLOOM_FILTER_BYTES = _BYTES_PER_WORD * _MOST_WORDS


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of ``build_df``, held as a DataFrame of 64-bit words.

    Null is treated as a regular key. :meth:`candidates` and :meth:`others` return complementary
    subsets of their input.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        num_words = min(
            estimate_size_bytes(build_df) // _BYTES_PER_WORD + 1, _MOST_WORDS
        )
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = f"pmod({key_hash} >> 12, {num_words})"
        mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
        by_word = coalesce_if_tiny(build_df).groupBy(F.expr(word_index).alias("_word"))
        self._words = by_word.agg(F.expr(f"bit_or({mask}) AS _bits"))
        self._is_set = F.expr(f"_word = {word_index} AND (_bits & {mask}) = {mask}")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(F.broadcast(self._words), self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self._words), self._is_set, "left_anti")

"""Delete documents from a corpus without shuffling it.

A tenth of a large corpus is too many ids to broadcast, and an anti-join would shuffle every text.
Instead, each row is tagged with its row range (``stretch``) in the input file. Deletion lists are
stored by row range, and a task that rescans a range reads only that range's list, using PyArrow.
"""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.kernels.storage import lookup_membership
from matinee.llm.rows import row_key
from matinee.runtime import materialize, make_temp_path

# Maximum rows per row range, which also bounds the deletion list that a task reads at a time.
STRETCH_ROWS = 1 << 16


class KeyedCorpus:
    """Pairs ``docs`` with ``mark``, a struct of each row's ``key`` and row range (``stretch``).

    Input that is not read directly from a single Parquet table is materialized first.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        try:
            range_id = _row_range_id(docs)
            docs.select(range_id)
        except AnalysisException:
            docs = materialize(docs, "documents")
            range_id = _row_range_id(docs)
        self.docs = docs
        key = row_key(F.col(id_col), F.col(text_col))
        self.mark = F.struct(key.alias("key"), range_id.alias("stretch"))

    def is_among(self, deletions: DataFrame) -> Column:
        """Return a predicate on ``docs`` that is true if a row's ``mark`` is in ``deletions``."""
        spark = deletions.sparkSession
        path = make_temp_path(spark, "deletion-lists")
        num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        entries = deletions.select(
            F.pmod("mark.stretch", F.lit(num_shards)).alias("shard"),
            "mark.stretch",
            F.xxhash64("mark.key").alias("code"),
        )
        by_shard = entries.repartition("shard").sortWithinPartitions("shard", "stretch")
        by_shard.write.partitionBy("shard").parquet(path)

        @F.arrow_udf("boolean")
        def is_listed(range_ids: pa.Array, key_hashes: pa.Array) -> pa.Array:
            return lookup_membership(path, num_shards, range_ids, key_hashes)

        return is_listed(self.mark["stretch"], F.xxhash64(self.mark["key"]))


def _row_range_id(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / STRETCH_ROWS)
    )

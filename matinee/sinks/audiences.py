"""Approximate distinct user counts, updated incrementally without storing user IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.sinks.tables import SummaryTable

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_REGISTER_BITS = 13


class AudienceSketches:
    """Stores a rating count and a HyperLogLog sketch of user IDs for each group of ratings.

    ``group_schema`` is the DDL schema of the grouping columns, such as ``"movieid bigint"``.
    """

    def __init__(self, spark: SparkSession, path: str, group_schema: str):
        self._table = SummaryTable(
            spark,
            path,
            f"{group_schema}, rating_count bigint, users binary",
            keys=StructType.fromDDL(group_schema).names,
            merge={
                "rating_count": F.sum("rating_count"),
                "users": F.hll_union_agg("users"),
            },
        )

    def add(self, ratings_df: DataFrame, load: str | None = None) -> None:
        partial_agg_df = ratings_df.groupBy(self._table.keys).agg(
            F.count("*").alias("rating_count"),
            F.hll_sketch_agg("userid", _REGISTER_BITS).alias("users"),
        )
        self._table.add(partial_agg_df, load)

    def estimates(self) -> DataFrame:
        """Return the exact ``rating_count`` and the ``approx_usercount`` for each group."""
        df = self._table.read()
        return df.withColumn("approx_usercount", F.hll_sketch_estimate("users")).drop(
            "users"
        )

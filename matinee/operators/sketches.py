"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import explode_user_and_movie

# Partial sketches are pre-merged in this many groups to limit the work of the final merge task.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find the values of ``column`` with a relative frequency of at least ``share``, in one pass.

    Returns the value, its ``approx_count`` and the exact ``total`` of non-null values. The error
    of the frequent-items sketch is at most 3.5 / ``max_tracked`` of the total, which is less than
    ``share / 4``. There are thus no false negatives, and no value below ``share / 2`` is reported.
    """
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    partials = df.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group")).agg(
        F.expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch"),
        F.count(column).alias("total"),
    )
    # approx_top_k_combine fails on empty input. Grouping by a constant skips it in that case.
    merged = partials.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    is_frequent = F.col("item").isNotNull() & (
        F.col("count") >= 0.75 * share * F.col("total")
    )
    return top_items.filter(is_frequent).toDF(column, "approx_count", "total")


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, within 0.01% rank error."""
    counts = ratings.select(explode_user_and_movie()).groupBy("side", "id").count()
    values = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], 10_000
    )
    per_side = counts.groupBy("side").agg(values.alias("rating_count"))
    return per_side.withColumn("percentile", F.lit(list(percentiles))).select(
        "side", F.inline(F.arrays_zip("percentile", "rating_count"))
    )

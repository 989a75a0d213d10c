"""Top-k and row numbering operators that avoid sorting a whole group or table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.runtime import materialize

SortOrder = Sequence[Column | str]


def top_per_group(df: DataFrame, group_col: str, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles
    at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_overall(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``position`` assigned after the limit."""
    position = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order)
    )
    return df.orderBy(*order).limit(k).coalesce(1).withColumn("position", position)


def add_global_row_number(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based ``position`` across all rows.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver to compute the offsets for global numbering.
    """
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(helper_cols), "sorted")
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.withColumn("position", F.col("_serial") + offset).drop(
        *helper_cols
    )

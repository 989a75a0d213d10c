"""Count rows by high-cardinality numeric keys, where map-side aggregation is ineffective."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matinee.kernels.tallies import PARTIAL_COUNTS_SCHEMA, merge_partial_counts, pack
from matinee.sizes import estimate_partition_count


def get_count_partitions(df: DataFrame) -> int | None:
    """Return the number of partitions that :func:`sum_duplicate_counts` uses for ``df``.

    Returns ``None`` unless ``df`` is large and all its columns are ``bigint`` or ``double``.
    """
    is_packable = all(dtype in ("bigint", "double") for _, dtype in df.dtypes)
    return estimate_partition_count(df) if is_packable else None


def sum_duplicate_counts(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Sum ``copies``, grouping by all other columns.

    Large tables are shuffled in compressed form into fixed-size partitions, each with sorted
    output. ``partition_cols`` must be functionally dependent on the grouping columns.
    """
    keys = df.drop("copies").columns
    if not (num_partitions := get_count_partitions(df)):
        return df.groupBy(keys).agg(F.sum("copies").alias("copies"))
    schema = df.select(*keys, "copies").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    partition_id = F.pmod(F.hash(*partition_cols), F.lit(num_partitions))
    grouped = group_counts_by_partition(
        df.select(partition_id.alias("share"), *schema.names), num_partitions
    )
    return grouped.applyInArrow(
        lambda partials: merge_partial_counts(partials, arrow_schema), schema
    )


def group_counts_by_partition(df: DataFrame, num_partitions: int) -> GroupedData:
    """Pack (partition id, 64-bit keys, count) rows into partial counts, grouped by partition."""
    return (
        df.mapInArrow(pack, PARTIAL_COUNTS_SCHEMA)
        .repartitionById(num_partitions, "share")
        .groupBy("share")
    )

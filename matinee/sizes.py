"""Broadcast and partitioning decisions based on size estimates, without running the query."""

from pyspark.sql import DataFrame

from matinee.runtime import task_count

# Below this size, the cost of a shuffle outweighs the gain in parallelism.
_SINGLE_PARTITION_MAX_BYTES = 1 << 20
# Target on-disk size per partition: about a million ratings, or a 100 MB hash table.
_BYTES_PER_SHARE = 8 << 20
_MAX_PARTITIONS = 50_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (total file size for a stored table)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``, ignoring selects and joins."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows)


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so it can be grouped without a shuffle."""
    is_tiny = estimate_size_bytes(rows) <= min(
        _SINGLE_PARTITION_MAX_BYTES, get_broadcast_threshold(rows)
    )
    return rows.coalesce(1) if is_tiny else rows


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` to a target partition size, ahead of grouping by them.

    When keys are nearly unique, map-side aggregation saves little and holds a task's entire input
    in memory. If the input fits in one partition, needs too many partitions or has an unknown
    size, the session's default partitioning is used.
    """
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count for :func:`repartition_by_size`, or None to use the default."""
    size = stored_bytes(rows)
    if not 1 < size / _BYTES_PER_SHARE <= _MAX_PARTITIONS:
        return None
    return task_count(
        rows.sparkSession,
        size,
        least=_SINGLE_PARTITION_MAX_BYTES,
        most=_BYTES_PER_SHARE,
    )

"""Exact nearest-neighbour search by cosine similarity, with pruning of distant regions."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import to_matrix
from matinee.kernels.cells import SAMPLE_PER_CELL, VoronoiCells
from matinee.kernels.search import (
    UnitVectorShard,
    route_nearest_first,
    find_candidate_cells,
)
from matinee.operators.ranking import top_per_group
from matinee.recommender.search import (
    MATCH_SCHEMA,
    SHARD_SIZE,
    search_broadcast,
    search_shuffled,
    search_stored,
    with_score_thresholds,
)
from matinee.runtime import is_shared_root_python_readable, materialize, empty_dataframe

# Caps the region broadcast at 8 MB. Beyond this, more items only add shards to each region.
_MAX_REGIONS = 1024
# Number of tasks that the queries from one shard are split across.
_QUERY_PARTITIONS_PER_SHARD = 4


def find_nearest_neighbours(
    items: DataFrame, k: int, shelf_size: int = SHARD_SIZE
) -> DataFrame:
    """Use each ``item`` as a ``query`` and return the ``k`` other items nearest to its ``vector``.

    Vectors must be unit length or all zeros. They are partitioned by direction at two levels: into
    Voronoi regions, stored as shards that fit in a task, and into small cells within each shard.
    A query searches its own shard first, then uses its ``k``-th score to prune regions and cells
    whose boundaries are further away. Its task reads the remaining shards from shared storage.
    If Python cannot read that storage, the query is shuffled to each of those shards instead.
    """
    spark = items.sparkSession
    item_count = items.count()
    if not item_count:
        return empty_dataframe(spark, MATCH_SCHEMA)
    self_pairs = items.selectExpr("item AS query", "item")
    if item_count <= shelf_size:
        queries = items.withColumnRenamed("item", "query")
        return search_broadcast(
            queries, item_count, items, self_pairs, k, UnitVectorShard
        )

    num_partitions = math.ceil(item_count / shelf_size)
    regions_bc = spark.sparkContext.broadcast(
        _build_regions(items, min(2 * num_partitions, _MAX_REGIONS))
    )

    @F.arrow_udf("long")
    def assign_region(vectors: pa.Array) -> pa.Array:
        return pa.array(regions_bc.value.homes(to_matrix(vectors)))

    @F.arrow_udf("array<int>")
    def find_candidate_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        return find_candidate_cells(regions_bc.value, vectors, thresholds)

    with_regions = materialize(
        items.withColumn("region", assign_region("vector")), "regions"
    )
    region_sizes = dict(with_regions.groupBy("region").count().collect())
    shard_counts = [
        math.ceil(region_sizes.get(region, 0) / shelf_size)
        for region in range(len(regions_bc.value))
    ]
    start, end = _region_shard_range(shard_counts)
    shard_id = (start + F.pmod(F.xxhash64("item"), end - start)).cast("int")
    sharded_items = with_regions.select("item", "vector", shard_id.alias("shelf"))

    if is_shared_root_python_readable(spark):
        partition_expr = f"shelf * {_QUERY_PARTITIONS_PER_SHARD} + pmod(hash(item), {_QUERY_PARTITIONS_PER_SHARD}) AS lane"
        return search_stored(
            sharded_items.selectExpr(partition_expr, "item AS query", "vector"),
            sum(shard_counts) * _QUERY_PARTITIONS_PER_SHARD,
            sharded_items,
            sharded_items.selectExpr(partition_expr, "item AS query", "item"),
            k,
            lambda vectors: route_nearest_first(
                regions_bc.value, shard_counts, vectors
            ),
            UnitVectorShard,
        )

    queries = sharded_items.toDF("query", "vector", "own_shelf")
    local_probes = queries.withColumns(
        {"shelf": F.col("own_shelf"), "floor": F.lit(-math.inf)}
    )
    initial_matches = materialize(
        search_shuffled(local_probes, 1, sharded_items, self_pairs, k, UnitVectorShard),
        "matches",
    )
    probes = (
        with_score_thresholds(queries, initial_matches, k)
        .withColumn("region", F.explode(find_candidate_regions("vector", "floor")))
        .withColumn("shelf", F.explode(F.when(start < end, F.sequence(start, end - 1))))
        .filter("shelf != own_shelf")
    )
    other_matches = search_shuffled(
        probes, num_partitions, sharded_items, self_pairs, k, UnitVectorShard
    )
    return top_per_group(
        initial_matches.unionByName(other_matches),
        "query",
        [F.desc("score"), "item"],
        k,
    )


def _build_regions(items: DataFrame, num_regions: int) -> VoronoiCells:
    sample = (
        items.orderBy(F.hash("item"), "item")
        .limit(num_regions * SAMPLE_PER_CELL)
        .toArrow()
    )
    return VoronoiCells(to_matrix(sample["vector"]))


def _region_shard_range(shard_counts: Sequence[int]) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) shard ids of a row's ``region``."""
    offsets = accumulate(shard_counts, initial=0)
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    return offset_array[F.col("region")], offset_array[F.col("region") + 1]

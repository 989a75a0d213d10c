"""Exact top-k search by dot product without materializing the cross join.

The ``shelf`` column holds the item shard id, and ``lane`` holds the query partition id.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.functions.vectors import norm
from matinee.kernels.search import (
    Route,
    VectorShard,
    longest_first,
    search_stored_shards,
    search_streamed_items,
)
from matinee.kernels.tallies import merge_partial_counts
from matinee.operators.joins import lookup, semi_join, semi_join_map_side
from matinee.operators.ranking import add_global_row_number, top_per_group
from matinee.operators.tallies import group_counts_by_partition
from matinee.runtime import (
    is_shared_root_python_readable,
    materialize,
    make_temp_path,
    empty_dataframe,
    task_count,
)
from matinee.sizes import coalesce_if_tiny

MATCH_SCHEMA = "query bigint, position int, item bigint, score double"
_EXCLUSION_SCHEMA = pa.schema(dict.fromkeys(["query", "item", "copies"], pa.int64()))
# Maximum number of query or item vectors per broadcast or task: 40 MB at rank 20.
SHARD_SIZE = 250_000
# A query partition that reads stored shards holds its excluded pairs for all of them, so limit
# its query count to this fraction of the shard size and cap the number of shards.
_QUERY_PARTITION_FRACTION = 1 / 8
_MAX_STORED_SHARDS = 64
# With fewer queries than this, loading a shard takes longer than searching it.
_MIN_QUERIES_PER_PARTITION = 2000
# Sorting the items is not worthwhile if the total result size is at most this fraction of a shard.
_SHORT_LISTS_FRACTION = 0.1


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
    banned: DataFrame | None = None,
    shelf_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``k`` highest-scoring items for each ``query``, excluding ``banned`` pairs.

    Items are split into shards of bounded size by descending ``vector`` norm. Each query searches
    the first shard, then prunes all shards whose norms are too small to beat its ``k``-th score.
    Query tasks either read the remaining shards from storage, or the queries are shuffled to them.
    A small set of queries with no exclusions is broadcast instead, to avoid shuffling the items.
    """
    spark = queries.sparkSession
    query_count, item_count = (coalesce_if_tiny(df).count() for df in (queries, items))
    if not query_count or not item_count:
        return empty_dataframe(spark, MATCH_SCHEMA)
    if banned is None:
        if (
            item_count > shelf_size
            and query_count * k <= _SHORT_LISTS_FRACTION * shelf_size
        ):
            return _search_map_side(queries, items, k, shelf_size)
        banned = empty_dataframe(spark, "query bigint, item bigint")
    if item_count <= shelf_size:
        return search_broadcast(queries, query_count, items, banned, k)

    with_norms = items.withColumn("length", norm("vector", rank))
    if (
        item_count <= _MAX_STORED_SHARDS * shelf_size
        and is_shared_root_python_readable(spark)
    ):
        sharded_items, route = _assign_shards_map_side(with_norms, shelf_size)
        partition_size = math.ceil(_QUERY_PARTITION_FRACTION * shelf_size)
        num_partitions = task_count(
            spark, query_count, least=_MIN_QUERIES_PER_PARTITION, most=partition_size
        )
        partition_expr = f"pmod(hash(bigint(query)), {num_partitions}) AS lane"
        partitioned_queries = queries.selectExpr(partition_expr, "query", "vector")
        exclusions = banned.selectExpr(partition_expr, "query", "item").dropna()
        return search_stored(
            partitioned_queries, num_partitions, sharded_items, exclusions, k, route
        )

    ranked = add_global_row_number(with_norms, [F.desc("length"), "item"])
    sharded_items = ranked.withColumn(
        "shelf", F.expr(f"int((position - 1) div {shelf_size})")
    )
    first_shard = sharded_items.filter("shelf = 0")
    other_shards = sharded_items.filter("shelf > 0")
    initial_matches = materialize(
        search_broadcast(queries, query_count, first_shard, banned, k), "matches"
    )
    probes = _find_candidate_shards(
        with_score_thresholds(queries, initial_matches, k), other_shards, rank
    )
    num_partitions = math.ceil(query_count / shelf_size)
    candidates = initial_matches.unionByName(
        search_shuffled(probes, num_partitions, other_shards, banned, k)
    )
    return top_per_group(candidates, "query", [F.desc("score"), "item"], k)


def _assign_shards_map_side(
    items: DataFrame, shelf_size: int
) -> tuple[DataFrame, Route]:
    """Assign ``items`` to shards by descending norm and return them with a shard routing function.

    Only the norms (``length``) and ids are sorted, to find the boundary item of each shard.
    """
    length, item = F.col("length"), F.col("item")
    ranked = add_global_row_number(items.select(length, item), [length.desc(), item])
    boundaries = ranked.filter(f"(position - 1) % {shelf_size} = 0").collect()
    boundary_checks = [
        (length < row.length) | ((length == row.length) & (item >= row.item))
        for row in boundaries
    ]
    shard_id = sum(check.cast("int") for check in boundary_checks) - 1
    max_norms = {(row.position - 1) // shelf_size: row.length for row in boundaries}
    return items.withColumn("shelf", shard_id), partial(longest_first, max_norms)


def _search_map_side(
    queries: DataFrame, items: DataFrame, k: int, shelf_size: int
) -> DataFrame:
    """Broadcast ``queries`` and search ``items`` map-side. Callers must check the query count."""
    unfiltered_defaults = {
        "floor": F.lit(-math.inf),
        "banned": F.array().cast("array<bigint>"),
    }
    prepared_queries = queries.select("query", "vector").withColumns(
        unfiltered_defaults
    )
    queries_bc = queries.sparkSession.sparkContext.broadcast(prepared_queries.toArrow())
    candidates = items.select("item", "vector").mapInArrow(
        lambda batches: search_streamed_items(queries_bc.value, batches, k, shelf_size),
        MATCH_SCHEMA,
    )
    return top_per_group(candidates, "query", [F.desc("score"), "item"], k)


def search_broadcast(
    queries: DataFrame,
    query_count: int,
    items: DataFrame,
    banned: DataFrame,
    k: int,
    shard_cls: type[VectorShard] = VectorShard,
) -> DataFrame:
    """Broadcast ``items`` as a single shard and search it. Callers must check the item count."""
    spark = queries.sparkSession
    shard = items.select("item", "vector").toArrow()
    shard_bc = spark.sparkContext.broadcast(shard)
    shard_exclusions = semi_join_map_side(banned, items, "item")
    exclusion_sets = shard_exclusions.groupBy("query").agg(
        F.collect_set("item").alias("banned")
    )
    num_partitions = task_count(spark, query_count * len(shard), least=5e6, most=1e10)
    prepared_queries = queries.join(exclusion_sets, "query", "left").withColumn(
        "floor", F.lit(-math.inf)
    )
    return prepared_queries.repartition(num_partitions, "query").mapInArrow(
        lambda batches: shard_cls(shard_bc.value).search(batches, k), MATCH_SCHEMA
    )


def search_stored(
    queries: DataFrame,
    num_partitions: int,
    sharded_items: DataFrame,
    banned: DataFrame,
    k: int,
    route: Route,
    shard_cls: type[VectorShard] = VectorShard,
) -> DataFrame:
    """Write each shard once, then have each query partition search those selected by ``route``.

    Each ``banned`` pair must include its query's partition id (``lane``). Unlike
    :func:`search_shuffled`, this does not replicate queries or items as the number of shards and
    partitions grows.
    """
    spark = queries.sparkSession
    folder = make_temp_path(spark, "shelves")
    sharded_items.select("shelf", "item", "vector").write.partitionBy("shelf").parquet(
        folder
    )
    shard_uris = {
        int(name.removeprefix("shelf=")): filesystem.uri(spark, f"{folder}/{name}")
        for name in filesystem.list_subfolders(spark, folder)
    }
    grouped_queries = queries.repartitionById(num_partitions, "lane").groupBy("lane")
    excluded_pairs = banned.selectExpr(
        "lane", "bigint(query)", "bigint(item)", "1L copies"
    )
    return grouped_queries.cogroup(
        group_counts_by_partition(excluded_pairs, num_partitions)
    ).applyInArrow(
        lambda partition, exclusions: search_stored_shards(
            partition,
            merge_partial_counts(exclusions, _EXCLUSION_SCHEMA),
            shard_uris,
            route,
            k,
            shard_cls,
        ),
        MATCH_SCHEMA,
    )


def with_score_thresholds(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add each query's current ``k``-th score as ``floor``, the threshold new matches must beat."""
    thresholds = matches.filter(F.col("position") == k).select(
        "query", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query", "left").fillna({"floor": -math.inf})


def _find_candidate_shards(
    queries: DataFrame, sharded_items: DataFrame, rank: int
) -> DataFrame:
    """Return one row per query and shard whose score upper bound exceeds the query's ``floor``."""
    max_norms = sharded_items.groupBy("shelf").agg(F.max("length").alias("longest"))
    shard_stats = max_norms.agg(F.collect_list(F.struct("shelf", "longest"))).scalar()
    queries = queries.withColumns(
        {"length": norm("vector", rank), "shelves": shard_stats}
    )
    candidate_shards = F.filter(
        "shelves", lambda s: s["longest"] * F.col("length") > F.col("floor")
    )
    return queries.select(
        "query", "vector", "floor", F.explode(candidate_shards["shelf"]).alias("shelf")
    )


def search_shuffled(
    probes: DataFrame,
    num_partitions: int,
    sharded_items: DataFrame,
    banned: DataFrame,
    k: int,
    shard_cls: type[VectorShard] = VectorShard,
) -> DataFrame:
    """Hash-partition each shard's queries and search a replica of the shard in each partition.

    ``probes`` has one row per query and shard to search.
    """
    probes = probes.withColumn("lane", F.pmod(F.hash("query"), F.lit(num_partitions)))
    shard_exclusions = lookup(banned, sharded_items.select("item", "shelf"), "item")
    exclusion_sets = shard_exclusions.groupBy("query", "shelf").agg(
        F.collect_set("item").alias("banned")
    )
    partitions_by_shard = probes.groupBy("shelf").agg(
        F.collect_set("lane").alias("lanes")
    )
    replicated_items = lookup(sharded_items, partitions_by_shard, "shelf").select(
        "shelf", F.explode("lanes").alias("lane"), "item", "vector"
    )

    def search_shard(queries: pa.Table, items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(shard_cls(items).search(queries.to_batches(), k))

    grouped_queries = probes.join(exclusion_sets, ["query", "shelf"], "left").groupBy(
        "shelf", "lane"
    )
    return grouped_queries.cogroup(
        replicated_items.groupBy("shelf", "lane")
    ).applyInArrow(search_shard, MATCH_SCHEMA)


def find_approximate_matches(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
    recall: float = 0.96,
    first_sample: int = 250,
) -> DataFrame:
    """Approximate :func:`find_top_k_matches`, returning about ``recall`` of the true top matches.

    Few items ever reach a top-k result. An exact search on a sample of the queries builds a
    shortlist of high-ranking items, and all queries are then searched against that shortlist.
    Recall is estimated by leave-one-out over the sample, which grows until it meets the target.
    """
    sample_fraction = first_sample / max(queries.count(), 1)
    while True:
        sample = queries.filter(F.xxhash64("query") / 2.0**64 + 0.5 < sample_fraction)
        sample_matches = materialize(
            find_top_k_matches(sample, items, rank, 4 * k), "near-top"
        )
        item_counts = sample_matches.groupBy("item").agg(
            F.count("*").alias("lists"),
            F.count_if(F.col("position") <= k).alias("wins"),
        )
        covered_matches = F.sum(F.when(F.col("lists") > 1, F.col("wins")))
        (estimated_recall,) = item_counts.agg(covered_matches / F.sum("wins")).first()
        if sample_fraction >= 1 or (estimated_recall or 0) >= recall:
            return find_top_k_matches(
                queries, semi_join(items, sample_matches, "item"), rank, k
            )
        sample_fraction *= 4

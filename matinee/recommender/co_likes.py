"""Item-item similarity between movies liked by the same users."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.overlap import (
    PAIR_COUNTS_SCHEMA,
    top_k_by_heavy_fans,
    count_common_fans,
)
from matinee.operators.joins import lookup
from matinee.operators.ranking import top_per_group
from matinee.recommender.model import TOP_N
from matinee.recommender.popularity import distinct_likes
from matinee.runtime import materialize, task_count

# A single common fan is not evidence that two movies are similar.
_MIN_COMMON_FANS = 2
# Heavy users beyond this limit are processed in the tiles like regular users.
_MAX_HEAVY_USERS = 16


def find_co_liked_movies(
    ratings: DataFrame, n: int = TOP_N, tile_size: int = 4_000_000
) -> DataFrame:
    """Return each movie's exact ``n`` nearest neighbors by the Jaccard similarity of their fans.

    The movie co-occurrence matrix is split into tiles that each cost about ``tile_size``. A task
    computes one tile as a sparse matrix product and keeps each movie's top neighbors, which spreads
    a very active user's work across all tiles. A tile skewed by a hot movie is split by user.

    Heavy users are excluded from the products because their cost is quadratic in their likes.
    Instead, each movie stores its heavy fans in a bitset, used both to add them to the counts of
    pairs found through regular users and to rank pairs that share only heavy fans.
    """
    likes = materialize(distinct_likes(ratings), "likes")
    heavy_users, remaining_cost = _find_heavy_users_and_remaining_cost(likes)
    movies = _get_candidate_movies(likes, heavy_users)
    regular_likes = lookup(
        likes.filter(~F.col("userid").isin(heavy_users)), movies, "movieid"
    )
    get_task_count = partial(
        task_count, likes.sparkSession, least=tile_size / 16, most=tile_size
    )
    num_blocks = math.isqrt(2 * get_task_count(remaining_cost))
    tiles = _assign_tiles(materialize(regular_likes, "likes"), num_blocks)
    num_tasks = num_blocks * (num_blocks + 1) // 2
    # Use one task per tile, since a tile takes far more compute than its size suggests.
    partition_key = F.when(F.col("complete"), F.col("tile")).otherwise(
        F.hash("tile", "slice")
    )
    slices = _split_oversized_tiles(tiles, tile_size).withColumn(
        "task", F.pmod(partition_key, F.lit(num_tasks)).cast("int")
    )
    counts = (
        slices.repartitionById(num_tasks, "task")
        .groupBy("task", "tile", "slice")
        .applyInArrow(
            lambda tile_slice: count_common_fans(tile_slice, n, _MIN_COMMON_FANS),
            PAIR_COUNTS_SCHEMA,
        )
    )

    shared_fans = F.col("shared_fans")
    pairs = (
        counts.union(
            _find_heavy_user_pairs(movies, n, get_task_count(4 ** len(heavy_users)))
        )
        .groupBy("movieid", "similar_movieid", "fan_sum")
        .agg((F.sum("counted") + F.max("heavy")).alias("shared_fans"))
        .filter(shared_fans >= _MIN_COMMON_FANS)
        .withColumn("similarity", shared_fans / (F.col("fan_sum") - shared_fans))
    )
    neighbors = top_per_group(
        pairs, "movieid", [F.desc("similarity"), "similar_movieid"], n
    )
    return neighbors.select(
        "movieid", "position", "similar_movieid", "shared_fans", "similarity"
    )


def _find_heavy_users_and_remaining_cost(likes: DataFrame) -> tuple[list[int], float]:
    """Return the heavy user ids and the estimated cost of all other users.

    The most active users count as heavy as long as each saves more than an extra bitset bit costs.
    """
    user_costs = likes.groupBy("userid").agg(
        (F.pow(F.count("*") + 1, 2) / 2).alias("work")
    )
    user_costs = materialize(user_costs, "work")
    top_users = user_costs.orderBy(F.desc("work"), "userid").take(_MAX_HEAVY_USERS)
    heavy_users = [user for bit, (user, cost) in enumerate(top_users) if cost > 4**bit]
    (cost,) = (
        user_costs.filter(~F.col("userid").isin(heavy_users)).agg(F.sum("work")).first()
    )
    return heavy_users, cost or 0


def _get_candidate_movies(likes: DataFrame, heavy_users: list[int]) -> DataFrame:
    """Return the ``fans`` count and ``heavy_fans`` bitset of each movie with enough fans to compare."""
    bit_position = F.array_position(
        F.lit(heavy_users).cast("array<bigint>"), F.col("userid")
    )
    movies = (
        likes.withColumn("place", bit_position)
        .groupBy("movieid")
        .agg(
            F.count("*").alias("fans"),
            F.expr("bit_or(shiftleft(1L, place) >> 1) AS heavy_fans"),
        )
    )
    return materialize(movies.filter(F.col("fans") >= _MIN_COMMON_FANS), "comparable")


def _find_heavy_user_pairs(movies: DataFrame, n: int, num_tasks: int) -> DataFrame:
    """Return each movie's top neighbors based only on shared heavy fans.

    Among movies with the same bitset, only those with the fewest fans can be a top neighbor,
    so at most ``(n + 1) * 2 ** _MAX_HEAVY_USERS`` candidates are broadcast.
    """
    eligible = movies.filter(F.bit_count("heavy_fans") >= _MIN_COMMON_FANS)
    candidates = top_per_group(
        eligible, "heavy_fans", ["fans", "movieid"], n + 1
    ).toArrow()
    candidates_bc = movies.sparkSession.sparkContext.broadcast(candidates)
    return eligible.repartitionByRange(num_tasks, "heavy_fans", "movieid").mapInArrow(
        lambda batches: top_k_by_heavy_fans(
            batches, candidates_bc.value, n, _MIN_COMMON_FANS
        ),
        PAIR_COUNTS_SCHEMA,
    )


def _assign_tiles(likes: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each like to the tiles pairing its movie's block with any block its user has likes in."""
    block_likes = likes.withColumn(
        "block", F.pmod(F.xxhash64("movieid"), F.lit(num_blocks))
    )
    user_blocks = block_likes.groupBy("userid").agg(
        F.collect_set("block").alias("reach")
    )
    replicated = lookup(block_likes, user_blocks, "userid").withColumn(
        "other", F.explode("reach")
    )
    block = F.col("block")
    other_block = F.col("other")
    row = F.greatest(block, other_block)
    column = F.least(block, other_block)
    return replicated.select(
        (F.shiftright(row * (row + 1), 1) + column).alias("tile"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        *likes.columns,
    )


def _split_oversized_tiles(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Assign a ``slice`` by user hash within oversized tiles, and mark other tiles ``complete``."""
    slice_counts = tiles.groupBy("tile").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    oversized = materialize(slice_counts.filter(F.col("slices") > 1), "tile-sizes")
    return lookup(tiles, oversized, "tile", "left").withColumns(
        {
            "slice": F.pmod(F.hash("userid"), "slices"),
            "complete": F.col("slices").isNull(),
        }
    )

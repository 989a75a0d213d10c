"""Popularity-based recommendations, which also cover cold-start users."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import is_like
from matinee.operators.joins import lookup, semi_join_map_side
from matinee.operators.ranking import add_global_row_number, top_per_group
from matinee.recommender.model import TOP_N
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS

_PAGE_SIZE = 64


def distinct_likes(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_like()).select(USER_MOVIE_KEYS).distinct()


def count_fans(likes: DataFrame) -> DataFrame:
    return likes.groupBy("movieid").agg(F.count("*").alias("fans"))


def recommend_popular_unseen(
    movies: DataFrame, ratings: DataFrame, users: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each user's top ``n`` catalog movies by fan count, excluding those they have rated.

    The global ranking is split into pages of 64 movies. A user's rated movies on each page are
    encoded as a bitmask, and the first unset bits become the recommendations. Each user only needs
    one page more than the number of pages they have almost fully rated, which avoids a cross join
    of users and movies.
    """
    liked_movies = movies.select("movieid", "title").join(
        count_fans(distinct_likes(ratings)), "movieid"
    )
    ranking = add_global_row_number(liked_movies, [F.desc("fans"), "movieid"])
    ranking = ranking.withColumn("place", F.col("position") - 1).drop("position")
    target_users = users.select("userid").dropna().distinct()

    seen = semi_join_map_side(ratings.select(USER_MOVIE_KEYS), target_users, "userid")
    seen_ranks = lookup(seen, ranking.select("movieid", "place"), "movieid")
    by_page = seen_ranks.groupBy(
        "userid", F.expr(f"place div {_PAGE_SIZE}").alias("page")
    )
    mask = F.expr(f"bit_or(shiftleft(1L, int(place % {_PAGE_SIZE})))")
    masks = materialize(by_page.agg(mask.alias("mask")), "masks")
    is_dense = _PAGE_SIZE - F.bit_count("mask") < min(n, _PAGE_SIZE)
    dense_page_counts = masks.groupBy("userid").agg(
        F.count_if(is_dense).alias("crowded")
    )
    last_page = F.coalesce("crowded", F.lit(0)) + math.ceil(n / _PAGE_SIZE) - 1
    pages = target_users.join(dense_page_counts, "userid", "left").select(
        "userid", F.explode(F.sequence(F.lit(0), last_page)).alias("page")
    )

    pages_with_masks = pages.join(masks, ["userid", "page"], "left").fillna({"mask": 0})
    bits = F.sequence(F.lit(0), F.lit(_PAGE_SIZE - 1))
    unset_bits = F.slice(F.filter(bits, lambda bit: F.getbit("mask", bit) == 0), 1, n)
    unseen_ranks = pages_with_masks.withColumn("bit", F.explode(unset_bits)).select(
        "userid", (F.col("page") * _PAGE_SIZE + F.col("bit")).alias("place")
    )
    recommendations = lookup(
        top_per_group(unseen_ranks, "userid", ["place"], n), ranking, "place"
    )
    return recommendations.select("userid", "position", "movieid", "title", "fans")

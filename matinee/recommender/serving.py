"""Recommendation serving with fallbacks for cold-start users."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import semi_join_map_side
from matinee.operators.reports import with_titles
from matinee.recommender.model import TOP_N, FactorModel
from matinee.recommender.popularity import recommend_popular_unseen
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS

_OUTPUT_COLUMNS = ["userid", "position", "movieid", "title", "source"]


def lists_with_fallback(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    n: int = TOP_N,
) -> DataFrame:
    """Recommend ``n`` catalog movies to each of ``users``, excluding those they have rated.

    The ``source`` column is ``model`` for trained users, ``fold_in`` for new users who have rated
    a trained movie, and ``popular`` for everyone else.
    """
    target_users = materialize(users.select("userid").dropna().distinct(), "wanted")
    trained_users = model.for_users(target_users).users.withColumn(
        "source", F.lit("model")
    )
    new_users = model.fold_in(semi_join_map_side(ratings, target_users, "userid")).users
    known_users = trained_users.unionByName(
        new_users.withColumn("source", F.lit("fold_in"))
    )
    known_users = materialize(known_users, "known-users")

    catalog_factors = semi_join_map_side(model.movies, movies, "movieid")
    seen = semi_join_map_side(ratings.select(USER_MOVIE_KEYS), known_users, "userid")
    personalized = (
        replace(model, users=known_users, movies=catalog_factors)
        .recommend(n, seen)
        .drop("score")
    )
    personalized = materialize(
        personalized.join(known_users.select("userid", "source"), "userid"), "lists"
    )
    popular = recommend_popular_unseen(
        movies, ratings, target_users.join(known_users, "userid", "left_anti"), n
    )
    popular = popular.withColumn("source", F.lit("popular"))
    return (
        with_titles(personalized, movies)
        .select(_OUTPUT_COLUMNS)
        .union(popular.select(_OUTPUT_COLUMNS))
    )

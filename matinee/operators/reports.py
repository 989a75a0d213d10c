"""The ten standard reports.

``movies`` has one row per movie id; ``ratings`` holds valid ratings, and duplicates are counted.
Ratings with no match in ``movies`` are excluded from every report that includes a title.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import (
    DISLIKE_THRESHOLD,
    LIKE_THRESHOLD,
    is_dislike,
    is_like,
    is_zero_rating,
)
from matinee.operators.joins import lookup, lookup_in_shares, semi_join
from matinee.operators.totals import movie_totals, user_totals


@dataclass(frozen=True)
class ReportSettings:
    """Filters, rating thresholds and top-k limit for the reports."""

    year: str = "1993"
    prefix: str = "M"
    userid: int = 4169
    like_above: float = LIKE_THRESHOLD
    dislike_below: float = DISLIKE_THRESHOLD
    top: int = 10


DEFAULT_REPORT_SETTINGS = ReportSettings()


def with_titles(
    df: DataFrame, movies: DataFrame, how: str = "inner", join: Callable = lookup
) -> DataFrame:
    return join(df, movies.select("movieid", "title"), "movieid", how)


def max_min_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each rated movie's highest and lowest rating and distinct user count."""
    return movies.select("movieid", "title").join(movie_totals(ratings), "movieid")


def titles_with_year(
    movies: DataFrame, year: str = DEFAULT_REPORT_SETTINGS.year
) -> DataFrame:
    """Return movies whose title contains ``year`` as a substring."""
    return movies.filter(F.col("title").contains(year)).drop("genres")


def titles_with_prefix(
    movies: DataFrame, prefix: str = DEFAULT_REPORT_SETTINGS.prefix
) -> DataFrame:
    """Return movies whose title starts with ``prefix`` (case-sensitive)."""
    return movies.filter(F.col("title").startswith(prefix)).drop("genres")


def movies_rated_by_user(
    movies: DataFrame, ratings: DataFrame, userid: int = DEFAULT_REPORT_SETTINGS.userid
) -> DataFrame:
    """Count one user's ratings of movies in the catalog. Returns no rows if there are none."""
    matched = count_user_ratings_per_movie(ratings, userid).join(
        movies, "movieid", "left_semi"
    )
    return matched.groupBy("userid").agg(F.sum("count").alias("numberofmovies"))


def rating_desc_order() -> list[Column]:
    return [F.desc("rating"), F.asc("movieid")]


def activity_desc_order() -> list[Column]:
    return [F.desc("moviescount"), F.asc("userid")]


def top_ratings(
    movies: DataFrame, ratings: DataFrame, top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Return the highest individual ratings; a movie can appear in multiple rows.

    Ratings are aggregated by movie and value before the join, then exploded back into rows at the end.
    """
    rating_counts = ratings.groupBy("movieid", "rating").count()
    top_groups = (
        rating_counts.join(movies, "movieid").orderBy(rating_desc_order()).limit(top)
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(top))))
    exploded = top_groups.withColumn("copy", copy_index).select(
        "movieid", "title", "rating"
    )
    return exploded.orderBy(rating_desc_order()).limit(top)


def most_active_users(
    user_totals: DataFrame, top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Return the users with the highest ``moviescount``."""
    return (
        user_totals.select("userid", "moviescount")
        .orderBy(activity_desc_order())
        .limit(top)
    )


def ratings_above(
    movies: DataFrame, ratings: DataFrame, above: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return ratings strictly above the threshold, with their movie titles."""
    return with_titles(ratings.filter(is_like(above)), movies).select(
        "movieid", "title", "rating"
    )


def rated_movies_with_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie's distinct rating values, with its title and raw genres string."""
    distinct_ratings = ratings.select("movieid", "rating").distinct()
    return distinct_ratings.join(movies, "movieid").select(
        "movieid", "title", "rating", "genres"
    )


def find_likes_and_dislikes(
    movies: DataFrame,
    ratings: DataFrame,
    above: float = LIKE_THRESHOLD,
    below: float = DISLIKE_THRESHOLD,
    join: Callable = lookup,
) -> DataFrame:
    """Filter ``ratings`` to likes and dislikes, keeping all columns and adding the title."""
    return with_titles(
        ratings.filter(is_like(above) | is_dislike(below)), movies, join=join
    )


def liked_disliked(
    movies: DataFrame,
    ratings: DataFrame,
    above: float = LIKE_THRESHOLD,
    below: float = DISLIKE_THRESHOLD,
    join: Callable = lookup,
) -> DataFrame:
    """Return the user, title and rating for every like and dislike."""
    return find_likes_and_dislikes(movies, ratings, above, below, join).select(
        "userid", "title", F.col("rating").alias("mostlikedanddisliked")
    )


def zero_ratings(
    movies: DataFrame, ratings: DataFrame, join: Callable = lookup
) -> DataFrame:
    """Return the user, title and rating for every zero rating (meaning "not rated")."""
    zero_rated = ratings.filter(is_zero_rating())
    return with_titles(zero_rated, movies, join=join).select(
        "userid", "title", "rating"
    )


def build_movie_tables(
    movies: DataFrame, rated_movies: DataFrame, settings: ReportSettings
) -> dict[str, DataFrame]:
    """Build the five movie-level report tables.

    ``rated_movies`` holds movies joined to their totals. Tables that store only one rating per
    movie use the highest.
    """
    with_max_rating = rated_movies.withColumn("rating", F.col("maxrate"))
    return {
        "max_min_ratings": rated_movies,
        "ratedmovies_base_on_genres": with_max_rating,
        "movietitles_above_4_ratings": with_max_rating.filter(
            is_like(settings.like_above)
        ),
        "movietitles_based_on_year": titles_with_year(movies, settings.year),
        "movietitles_with_sorted_order": titles_with_prefix(movies, settings.prefix),
    }


def filter_opinion_ratings(ratings: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter ``ratings`` to the likes, dislikes and zeros used by :func:`build_opinion_tables`."""
    is_like_or_dislike = is_like(settings.like_above) | is_dislike(
        settings.dislike_below
    )
    return ratings.filter(is_like_or_dislike | is_zero_rating())


def count_user_ratings_per_movie(
    ratings: DataFrame, userid: int, *group_cols: str
) -> DataFrame:
    """Return one user's rating ``count`` per movie, optionally also grouped by ``group_cols``."""
    return (
        ratings.filter(F.col("userid") == userid)
        .groupBy("userid", "movieid", *group_cols)
        .count()
    )


def build_opinion_tables(
    movies: DataFrame,
    ratings: DataFrame,
    settings: ReportSettings,
    join: Callable = lookup,
) -> dict[str, DataFrame]:
    """Build the rows for the two report tables that store a single rating per user."""
    thresholds = settings.like_above, settings.dislike_below
    return {
        "mostlikedanddisliked_movies": liked_disliked(
            movies, ratings, *thresholds, join
        ),
        "not_rated_movies": zero_ratings(movies, ratings, join),
    }


def build_leaderboard_tables(
    rated_movies: DataFrame,
    ratings: DataFrame,
    totals_per_user: DataFrame,
    settings: ReportSettings,
) -> dict[str, DataFrame]:
    """Build the three small report tables from all ``rated_movies`` and all user totals.

    The highest individual ratings can only belong to the movies with the highest ``maxrate``.
    """
    top_movies = rated_movies.orderBy(F.desc("maxrate"), "movieid").limit(settings.top)
    return {
        "movies_rated_by_specific_user": movies_rated_by_user(
            rated_movies, ratings, settings.userid
        ),
        "top10movies": top_ratings(
            top_movies, semi_join(ratings, top_movies, "movieid"), settings.top
        ),
        "activeusers": most_active_users(totals_per_user, settings.top),
    }


def table_rows(
    movies: DataFrame,
    rated_movies: DataFrame,
    ratings: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> dict[str, DataFrame]:
    """Return the rows to write to each of the ten report tables, keyed by table name."""
    return {
        **build_movie_tables(movies, rated_movies, settings),
        **build_opinion_tables(movies, ratings, settings, lookup_in_shares),
        **build_leaderboard_tables(
            rated_movies, ratings, user_totals(ratings), settings
        ),
    }

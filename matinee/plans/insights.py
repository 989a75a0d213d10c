"""Jobs that build catalog indexes, rankings and profiles from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ratings import is_like
from matinee.operators import insights
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS
from matinee.sources.tables import read_movies, read_ratings


def titles_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and first title for each release year.

    The year is the last ``(YYYY)`` in the title; titles without that pattern get a null year.
    """
    return insights.titles_per_release_year(read_movies(spark, data_dir))


def titles_per_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an A-Z index of the catalog, grouping titles with any other initial under ``#``."""
    return insights.titles_per_initial(read_movies(spark, data_dir))


def top_ten_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten catalog movies, ranked by the user's highest rating of each."""
    return insights.top_movies_per_user(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def top_ten_movies_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating, among those rated by at least 20 users.

    Only a user's latest rating of a movie counts, so repeat ratings cannot inflate the mean.
    """
    ratings = read_ratings(spark, data_dir, "rated_at")
    return insights.top_movies_by_mean(read_movies(spark, data_dir), ratings)


def top_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top movie by mean rating; a movie may rank first in several genres."""
    return insights.top_movie_per_genre(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def most_liked_and_disliked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and dislikes per movie, and flag the most liked and the most disliked."""
    return insights.likes_and_dislikes(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def movies_unrated_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog movies the default user has not rated, as recommendation candidates."""
    user_ratings = read_ratings(spark, data_dir).filter(
        F.col("userid") == DEFAULT_REPORT_SETTINGS.userid
    )
    return insights.filter_unrated_movies(
        read_movies(spark, data_dir), user_ratings
    ).select("movieid", "title")


def movies_rated_above_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog movies with at least one rating above 4."""
    likes = read_ratings(spark, data_dir).filter(is_like())
    return insights.filter_rated_movies(read_movies(spark, data_dir), likes).select(
        "movieid", "title"
    )


def movies_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog movies with no ratings, which rating reports and models do not cover."""
    return insights.filter_unrated_movies(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def rating_profile_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity, mean rating, likes, dislikes and favorite genre.

    The favorite is the genre with the most likes, or null if the user has no likes in any genre.
    """
    return insights.user_profiles(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie count, min/max/mean rating and distinct users for every genre, rated or not."""
    return insights.genre_summary(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )

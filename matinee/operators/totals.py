"""Per-movie and per-user aggregates used by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.ranking import top_per_group
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sizes import repartition_by_size

MOVIE_TOTALS_SCHEMA = "movieid bigint, maxrate double, minrate double, usercount bigint"


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute each movie's ``maxrate``, ``minrate`` and distinct user count.

    The first shuffle is by user and movie, which spreads hot movies across tasks to avoid skew.
    """
    by_pair = repartition_by_size(ratings, *USER_MOVIE_KEYS).groupBy(USER_MOVIE_KEYS)
    pairs = by_pair.agg(F.max("rating").alias("high"), F.min("rating").alias("low"))
    return pairs.groupBy("movieid").agg(
        F.max("high").alias("maxrate"),
        F.min("low").alias("minrate"),
        F.count("*").alias("usercount"),
    )


def partial_totals(df: DataFrame) -> DataFrame:
    """Convert rows with a ``rating``, a ``usercount`` or both to partial :func:`movie_totals`."""
    rating = F.col("rating")
    return df.withColumns({"maxrate": rating, "minrate": rating}).fillna(
        {"usercount": 0}
    )


def movie_totals_merge_exprs() -> dict[str, Column]:
    """Return the aggregate expressions that merge :func:`partial_totals` rows."""
    return {
        "maxrate": F.max("maxrate"),
        "minrate": F.min("minrate"),
        "usercount": F.sum("usercount"),
    }


def collect_top_ratings(ratings: DataFrame, top_n: int) -> DataFrame:
    """Collect each movie's ``top_n`` ratings into ``highest``, which suffices for top-N reports."""
    top_ratings = top_per_group(
        ratings.select("movieid", "rating"), "movieid", [F.desc("rating")], top_n
    )
    return top_ratings.groupBy("movieid").agg(F.collect_list("rating").alias("highest"))


def user_totals(ratings: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count ratings as ``moviescount``, grouped by user and any additional ``group_cols``."""
    return ratings.groupBy("userid", *group_cols).agg(F.count("*").alias("moviescount"))

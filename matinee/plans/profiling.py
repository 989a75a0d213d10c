"""Profiling jobs for the rating data: data quality, skew and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import quality, sketches
from matinee.operators.components import rating_components
from matinee.runtime import make_temp_path
from matinee.sinks.audiences import AudienceSketches
from matinee.sources.tables import (
    read_history,
    read_live,
    read_movies,
    read_ratings,
    read_table,
)


def audit_rating_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that would break or bias reports and training, per source.

    Checks for missing ids and ratings, out-of-range ratings, unknown movies, ids exceeding 32 bits
    and duplicate user-movie pairs.
    """
    movies = read_movies(spark, data_dir)

    def audit_source(source: str) -> DataFrame:
        metrics = quality.audit_ratings(
            read_table(spark, data_dir, f"ratings_{source}"), movies
        )
        return metrics.select(F.lit(source).alias("source"), "*")

    return audit_source("history").unionByName(audit_source("live"))


def ratings_without_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies missing from the catalog, which have no title and drop out of reports."""
    return quality.find_unknown_movies(
        read_movies(spark, data_dir),
        read_history(spark, data_dir),
        read_live(spark, data_dir),
    )


def rating_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live rating arrival delays per day, to choose a watermark for daily aggregates."""
    return quality.summarize_arrival_delays(read_live(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Each user and movie is labeled with its ``component`` (the lowest user id in it) and the
    component's size. Model scores across components are not meaningful.
    """
    return rating_components(read_ratings(spark, data_dir))


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct user count from stored sketches of bounded size.

    The history is sketched once; live ratings are merged in without a second pass over it.
    """
    user_sketches = AudienceSketches(
        spark, make_temp_path(spark, "audiences"), "movieid bigint"
    )
    user_sketches.add(read_history(spark, data_dir), load="history")
    user_sketches.add(read_live(spark, data_dir), load="live")
    return user_sketches.estimates()


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies with at least 0.1% of all ratings, using a frequent-items sketch."""
    frequent = sketches.find_frequent_values(
        read_ratings(spark, data_dir), "movieid", share=0.001
    )
    return frequent.withColumnRenamed("total", "total_ratings")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, to show sparsity and skew."""
    return sketches.activity_quantiles(read_ratings(spark, data_dir))

"""Data quality checks for rating issues that would break or bias reports and training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    has_both_ids,
    has_finite_rating,
)
from matinee.functions.times import truncate_to_day, epoch_seconds
from matinee.operators.joins import lookup
from matinee.schemas import USER_MOVIE_KEYS


def _exceeds_int32(column: str) -> Column:
    return ~F.col(column).between(-(2**31), 2**31 - 1)


def _sum_or_zero(name: str, amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).alias(name)


def audit_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of data quality counts for unfiltered ratings; a row can fail several checks.

    The table is scanned once and aggregated by user-movie pair, then by movie, before being joined
    to the catalog.
    """
    is_finite = F.coalesce(has_finite_rating(), F.lit(False))
    in_range = F.col("rating").between(MIN_RATING, MAX_RATING)
    per_pair = raw_ratings.groupBy(USER_MOVIE_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_finite).alias("missing_rating"),
        F.count_if(is_finite & ~in_range).alias("off_scale"),
    )
    row_count = F.col("row_count")
    metrics = {
        "row_count": row_count,
        "missing_id": F.when(~has_both_ids(), row_count),
        "missing_rating": F.col("missing_rating"),
        "off_scale": F.col("off_scale"),
        "unknown_movie": F.when(F.col("movieid").isNotNull(), row_count),
        "wide_id": F.when(
            _exceeds_int32("userid") | _exceeds_int32("movieid"), row_count
        ),
        "repeated_pairs": F.when(has_both_ids(), row_count - 1),
    }
    per_movie = per_pair.groupBy("movieid").agg(
        *map(_sum_or_zero, metrics, metrics.values())
    )
    joined = per_movie.join(
        movies.select("movieid", F.lit(1).alias("known")), "movieid", "left"
    )
    joined = joined.withColumn(
        "unknown_movie", F.when(F.col("known").isNull(), F.col("unknown_movie"))
    )
    return joined.agg(*[_sum_or_zero(name, F.col(name)) for name in metrics])


def find_unknown_movies(
    movies: DataFrame, history: DataFrame, live: DataFrame
) -> DataFrame:
    """Return rated movies missing from the catalog, with their rating and user counts."""
    all_ratings = history.select(
        *USER_MOVIE_KEYS, F.lit(False).alias("is_live")
    ).unionByName(live.select(*USER_MOVIE_KEYS, F.lit(True).alias("is_live")))
    unmatched = lookup(all_ratings, movies.select("movieid"), "movieid", "left_anti")
    return unmatched.groupBy("movieid").agg(
        F.count("*").alias("rating_count"),
        F.count_if("is_live").alias("live_count"),
        F.count_distinct("userid").alias("usercount"),
    )


def summarize_arrival_delays(live: DataFrame) -> DataFrame:
    """Count ratings per arrival day, bucketed by the delay between event time and arrival time.

    Each rating falls in exactly one bucket; the minute, hour and day upper bounds are inclusive.
    """
    delay = F.col("delay")
    buckets = {
        "undated": delay.isNull(),
        "future": delay < 0,
        "within_minute": delay.between(0, 60),
        "within_hour": (delay > 60) & (delay <= 3600),
        "within_day": (delay > 3600) & (delay <= 86400),
        "later": delay > 86400,
    }
    arrival_delays = live.select(
        truncate_to_day(F.col("arrived_at")).alias("arrived_on"),
        (epoch_seconds(F.col("arrived_at")) - epoch_seconds(F.col("rated_at"))).alias(
            "delay"
        ),
    )
    bucket_counts = [
        F.count_if(condition).alias(name) for name, condition in buckets.items()
    ]
    return arrival_delays.groupBy("arrived_on").agg(
        F.count("*").alias("rating_count"), *bucket_counts
    )

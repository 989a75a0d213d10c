"""Column expressions for validating ratings and classifying them as likes or dislikes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale and the exclusive thresholds for dislikes and likes.
MIN_RATING = 0.0
MAX_RATING = 5.0
DISLIKE_THRESHOLD = 1.0
LIKE_THRESHOLD = 4.0


def has_finite_rating() -> Column:
    """Check whether the rating is finite, using comparisons that push down to the Parquet scan.

    NaN is excluded because Spark orders it above infinity.
    """
    return (F.col("rating") > -math.inf) & (F.col("rating") < math.inf)


def has_both_ids() -> Column:
    return F.col("userid").isNotNull() & F.col("movieid").isNotNull()


def is_valid_rating() -> Column:
    """Check for non-null user and movie ids and a finite rating, which may be out of range."""
    return has_both_ids() & has_finite_rating()


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    return F.col("rating") > threshold


def is_dislike(threshold: float = DISLIKE_THRESHOLD) -> Column:
    return F.col("rating") < threshold


def is_zero_rating() -> Column:
    """Check whether the rating is 0.0 or -0.0.

    Uses a range because a pushed-down equality filter on 0.0 skips Parquet files with only -0.0.
    """
    return (F.col("rating") > -math.ulp(0)) & (F.col("rating") < math.ulp(0))


def explode_user_and_movie() -> Column:
    """Unpivot each rating into two ``(side, id)`` rows, one for the user and one for the movie."""
    return F.expr("stack(2, 'user', userid, 'movie', movieid) AS (side, id)")

"""Additive baseline model: global mean plus movie bias plus user bias."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import (
    lookup_map_side,
    repeated_lookup,
    should_scan_dimension,
)
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS

_BYTES_PER_BIAS = 24
_SWEEPS_PER_CHECKPOINT = 2


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and movie biases by alternating updates.

    Each sweep sets every movie's bias to its mean residual, regularized as if it had ``damping``
    extra ratings with zero residual, then does the same for users. Duplicate ratings of a
    user-movie pair are pre-aggregated.

    Returns ``side``, ``id``, ``rating_count`` and ``adjusted_mean`` (global mean plus bias).
    """
    pairs = ratings.groupBy(USER_MOVIE_KEYS).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    pairs = materialize(pairs, "pairs")
    global_mean, user_count, movie_count = pairs.agg(
        F.sum("total") / F.sum("n"),
        F.count_distinct("userid"),
        F.count_distinct("movieid"),
    ).first()
    global_mean = F.lit(global_mean).cast("double")

    def update_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        residual = F.sum(F.col("total") - F.col("n") * (global_mean + F.col("bias")))
        return with_other_bias.groupBy(key).agg(
            F.sum("n").alias("rating_count"),
            (residual / (F.sum("n") + damping)).alias("bias"),
        )

    with (
        _open_bias_lookup(
            pairs, "userid", user_count, summed_by="movieid"
        ) as join_user_biases,
        _open_bias_lookup(
            pairs, "movieid", movie_count, summed_by="userid"
        ) as join_movie_biases,
    ):
        with_user_bias = pairs.withColumn("bias", F.lit(0.0))
        for sweeps_left in reversed(range(sweeps)):
            movie_biases = update_biases("movieid", with_user_bias)
            if sweeps_left % _SWEEPS_PER_CHECKPOINT == 0:
                movie_biases = movie_biases.checkpoint()
            user_biases = update_biases(
                "userid", join_movie_biases(movie_biases.drop("rating_count"))
            )
            with_user_bias = join_user_biases(user_biases.drop("rating_count"))
        user_biases = user_biases.checkpoint()

    def to_adjusted_means(side: str, biases: DataFrame) -> DataFrame:
        columns = [
            F.lit(side),
            f"{side}id",
            "rating_count",
            global_mean + F.col("bias"),
        ]
        return biases.select(columns).toDF(
            "side", "id", "rating_count", "adjusted_mean"
        )

    return to_adjusted_means("user", user_biases).unionByName(
        to_adjusted_means("movie", movie_biases)
    )


def _open_bias_lookup(
    pairs: DataFrame, join_key: str, key_count: int, summed_by: str
) -> AbstractContextManager[Callable[[DataFrame], DataFrame]]:
    """Return a context manager yielding a function that joins ``pairs`` to each sweep's biases.

    Partitioning by ``join_key`` makes map-side aggregation ineffective, so nearly every pair is
    shuffled. If the biases are small enough for each task to scan, the pairs are partitioned by
    the aggregation key ``summed_by`` instead.
    """
    size_bytes = key_count * _BYTES_PER_BIAS
    if not should_scan_dimension(pairs, size_bytes):
        return repeated_lookup(pairs, join_key, size_bytes)
    partitioned = materialize(pairs.repartitionByRange(summed_by, join_key), "pairs")
    return nullcontext(lambda biases: lookup_map_side(partitioned, {join_key: biases}))

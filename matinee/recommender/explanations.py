"""Recommendation explanations, following Hu, Koren and Volinsky (2008).

A user's factors are inv(A) * sum(r * v) over their ratings r of movies with factors v, where the
regularized Gram matrix A does not depend on the values r. Their score for a movie with factors m
is therefore sum(r * dot(v, inv(A) * m)), which has one term per rating.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import dot
from matinee.kernels.attribution import gram_matrices, solve_sensitivities
from matinee.operators.joins import (
    HotKeyFinder,
    make_hot_key_finder,
    lookup,
    lookup_map_side,
    lookup_wide,
    should_scan_dimension,
)
from matinee.operators.ranking import top_per_group
from matinee.recommender.model import FactorModel
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sizes import stored_bytes


def explain_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    reasons: int = 3,
    ratings_per_part: int = 20_000,
) -> DataFrame:
    """Return each user's top unseen movie and the rated movies that contribute most to its score.

    ``ratings`` must be the model's training data. The ``contribution`` values of all a user's rated
    movies sum to ``score``. To limit skew, a heavy user's Gram matrix is summed from parts of about
    ``ratings_per_part`` ratings each.
    """
    ridge = model.settings.ridge
    pairs = ratings.groupBy(USER_MOVIE_KEYS).agg(
        F.count("*").alias("copies"), F.sum("rating").alias("total")
    )
    pairs = materialize(pairs, "rated-pairs")
    movie_factors = model.movies.select("movieid", "factors")
    hot_keys = make_hot_key_finder(pairs)

    @F.arrow_udf("array<double>")
    def compute_gram(vectors: pa.Array, pair_counts: pa.Array) -> pa.Array:
        return gram_matrices(ridge.rank, vectors, pair_counts)

    @F.arrow_udf("array<double>")
    def compute_sensitivity(
        grams: pa.Array, rating_counts: pa.Array, target_factors: pa.Array
    ) -> pa.Array:
        return solve_sensitivities(ridge, grams, rating_counts, target_factors)

    top_movies = materialize(model.recommend(1, seen=pairs), "best-movies")
    top_movies = top_movies.select("userid", F.col("movieid").alias("target"), "score")
    targets = lookup(
        top_movies.drop("score"), movie_factors.toDF("target", "aim"), "target"
    ).drop("target")
    targets = materialize(
        targets.join(model.users.select("userid", "rating_count"), "userid"), "aims"
    )
    part_count = F.ceil(F.col("rating_count") / ratings_per_part).alias("parts")
    heavy_users = materialize(
        model.users.select("userid", part_count).filter("parts > 1"), "busy-users"
    )
    rated = lookup(pairs, heavy_users, "userid", "left", hot_keys)
    rated = rated.withColumn("part", F.pmod(F.xxhash64("movieid"), "parts"))

    # A Gram matrix is far larger than its input movie list, so only shuffle those of heavy users.
    unsalted, salted = (
        _collect_rated_vectors(
            rated.filter(condition), movie_factors, targets, hot_keys
        )
        for condition in ("part IS NULL", "part IS NOT NULL")
    )
    unsalted = unsalted.select(
        *targets.columns, F.array(compute_gram("factors", "copies")).alias("grams")
    )
    salted = salted.select(
        *targets.columns, compute_gram("factors", "copies").alias("gram")
    )
    linear_systems = unsalted.union(
        salted.groupBy(targets.columns).agg(F.collect_list("gram"))
    )
    sensitivity = compute_sensitivity("grams", "rating_count", "aim").alias(
        "sensitivity"
    )
    dimensions = {
        "movieid": movie_factors,
        "userid": materialize(linear_systems.select("userid", sensitivity), "targets"),
    }
    contribution = F.col("total") * dot("factors", "sensitivity", ridge.rank)
    contributions = lookup_wide(pairs, dimensions, hot_keys=hot_keys)
    contributions = contributions.select(
        *USER_MOVIE_KEYS, contribution.alias("contribution")
    )
    top_contributions = top_per_group(
        contributions, "userid", [F.desc("contribution"), "movieid"], reasons
    )
    return top_contributions.join(top_movies, "userid").selectExpr(
        "userid",
        "position",
        "target movieid",
        "score",
        "movieid because_movieid",
        "contribution",
    )


def _collect_rated_vectors(
    rated: DataFrame, movie_factors: DataFrame, users: DataFrame, hot_keys: HotKeyFinder
) -> DataFrame:
    """Collect ``factors`` and ``copies`` into arrays per user and ``part``, joined to ``users``."""

    def collect_by_part(df: DataFrame, column: str) -> DataFrame:
        movies = F.collect_list(F.struct(column, "copies")).alias("movies")
        parts = df.groupBy("userid", "part").agg(movies)
        return parts.select("userid", f"movies.{column}", "movies.copies").join(
            users, "userid"
        )

    if should_scan_dimension(rated, stored_bytes(movie_factors)):
        return lookup_map_side(
            collect_by_part(rated, "movieid"), {"movieid": movie_factors}
        )
    return collect_by_part(
        lookup(rated, movie_factors, "movieid", hot_keys=hot_keys), "factors"
    )

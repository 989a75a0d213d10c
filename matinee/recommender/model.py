"""Persistence, scoring and recommendation for a trained matrix factorization model."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.functions.vectors import dot, norm
from matinee.kernels.stored import TableSource, can_open
from matinee.operators.joins import anti_join_map_side, lookup_wide, semi_join_map_side
from matinee.recommender.blocks import RatingBlocks
from matinee.recommender.neighbours import find_nearest_neighbours
from matinee.recommender.search import find_approximate_matches, find_top_k_matches
from matinee.recommender.settings import ModelSettings
from matinee.runtime import materialize, run_concurrently, save_new
from matinee.schemas import USER_MOVIE_KEYS, RATING_COLUMNS

TOP_N = 5


@dataclass(frozen=True)
class FactorModel:
    """A matrix factorization model with user and movie factor tables.

    ``users`` and ``movies`` each hold a 64-bit id, ``rating_count`` and ``factors``. A score is the
    unclipped dot product of a user's and a movie's factors.
    """

    users: DataFrame
    movies: DataFrame
    settings: ModelSettings
    # Storage location of these exact factor tables. Derived models do not inherit it.
    _uri: str | None = field(default=None, init=False)

    def found_at(self, path: str) -> "FactorModel":
        """Return this model tagged with its source ``path``, so scoring can reuse its files."""
        model = FactorModel(self.users, self.movies, self.settings)
        object.__setattr__(model, "_uri", filesystem.uri(self.users.sparkSession, path))
        return model

    def save(self, path: str) -> "FactorModel":
        """Write both factor tables as Parquet to an unused ``path`` and return the saved model."""
        writes = [
            partial(save_new, self.settings.noted_in(self.users), f"{path}/users"),
            partial(save_new, self.settings.noted_in(self.movies), f"{path}/movies"),
        ]
        tables = run_concurrently(self.users.sparkSession, writes)
        return FactorModel(*tables, self.settings).found_at(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        users = spark.read.parquet(f"{path}/users")
        schema = users.withColumnRenamed("userid", "movieid").schema
        movies = spark.read.schema(schema).parquet(f"{path}/movies")
        return cls(users, movies, ModelSettings(**schema["factors"].metadata)).found_at(
            path
        )

    def factors(self) -> DataFrame:
        """Return the union of the user and movie factor tables, labelled by ``side``."""
        users = self.users.select(F.lit("user"), "userid", "rating_count", "factors")
        movies = self.movies.select(
            F.lit("movie"), "movieid", "rating_count", "factors"
        )
        return users.union(movies).toDF("side", "id", "rating_count", "factors")

    def for_users(self, target_users: DataFrame) -> "FactorModel":
        """Return the model filtered to ``target_users``."""
        users = semi_join_map_side(self.users, target_users, "userid")
        return FactorModel(users, self.movies, self.settings)

    def for_user(self, userid: int) -> "FactorModel":
        return FactorModel(
            self.users.filter(F.col("userid") == userid), self.movies, self.settings
        )

    def fold_in(self, ratings: DataFrame) -> "FactorModel":
        """Fit a model for only the new users in ``ratings``, keeping the movie factors fixed."""
        new_user_ratings = anti_join_map_side(
            ratings.select(RATING_COLUMNS), self.users, "userid"
        )
        usable_ratings = materialize(
            semi_join_map_side(new_user_ratings, self.movies, "movieid"), "new-ratings"
        )
        rated_movies = semi_join_map_side(self.movies, usable_ratings, "movieid")
        (users,) = RatingBlocks(usable_ratings).alternate(
            rated_movies, self.settings, turns=1
        )
        return FactorModel(users, self.movies, self.settings)

    def predict(
        self, pairs: DataFrame, drop_untrained: bool = False, with_support: bool = False
    ) -> DataFrame:
        """Add a ``prediction`` column to ``pairs``, null where the user or movie is untrained.

        ``with_support`` also adds the training rating counts as ``of_user`` and ``of_movie``.
        """
        aliases = {
            "userid": {"userid": "userid", "factors": "taste"},
            "movieid": {"movieid": "movieid", "factors": "traits"},
        }
        support_columns = ["of_user", "of_movie"] if with_support else []
        for key, support_column in zip(USER_MOVIE_KEYS, support_columns):
            aliases[key]["rating_count"] = support_column
        dimensions = {
            key: table.select(*aliases[key]).toDF(*aliases[key].values())
            for key, table in zip(USER_MOVIE_KEYS, (self.users, self.movies))
        }
        how = "inner" if drop_untrained else "left"
        joined = lookup_wide(pairs, dimensions, how, saved=self._files(aliases))
        score = dot("taste", "traits", self.settings.rank).cast("float")
        return joined.select(
            *pairs.columns, score.alias("prediction"), *support_columns
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Run :meth:`predict` and add a ``scored`` flag for rows with a non-null prediction."""
        scored = F.col("prediction").isNotNull().alias("scored")
        return self.predict(pairs).select(*pairs.columns, scored, "prediction")

    def predict_for_user(self, userid: int) -> DataFrame:
        """Score every trained movie for one user. Return no rows if the user is untrained."""
        user_row = self.for_user(userid).users.select("factors").first()
        user_factors = F.lit(user_row.factors if user_row else None).cast(
            "array<float>"
        )
        scorable = self.movies.withColumn("taste", user_factors).dropna(subset="taste")
        score = dot("taste", "factors", self.settings.rank).cast("float")
        return scorable.select(
            F.lit(userid).cast("bigint").alias("userid"),
            "movieid",
            score.alias("prediction"),
        )

    def recommend(self, n: int = TOP_N, seen: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``n`` movies by score, excluding any pairs in ``seen``."""
        exclusions = (
            None if seen is None else seen.select(USER_MOVIE_KEYS).toDF("query", "item")
        )
        return _to_recommendations(
            find_top_k_matches(*self._search_sides(), self.settings.rank, n, exclusions)
        )

    def recommend_approximately(self, n: int = TOP_N) -> DataFrame:
        """Approximate :meth:`recommend` at a fraction of the cost. Returned scores are exact."""
        return _to_recommendations(
            find_approximate_matches(*self._search_sides(), self.settings.rank, n)
        )

    def similar_movies(self, n: int = TOP_N) -> DataFrame:
        """Return each movie's ``n`` nearest neighbours by cosine similarity of their factors.

        Zero vectors have a similarity of 0.
        """
        with_norms = self.movies.withColumn(
            "length", norm("factors", self.settings.rank)
        )
        unit_vector = F.transform(
            "factors", lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(0.0))
        )
        neighbours = find_nearest_neighbours(
            with_norms.select("movieid", unit_vector).toDF("item", "vector"), n
        )
        return neighbours.toDF("movieid", "position", "similar_movieid", "similarity")

    def _files(self, names: dict[str, dict[str, str]]) -> dict[str, TableSource]:
        """Return the saved tables by join key, with columns selected and aliased by ``names``.

        The result is empty if the model has no files that tasks can read.
        """
        if not self._uri or not can_open(self._uri):
            return {}
        return {
            "userid": TableSource(f"{self._uri}/users", names["userid"]),
            "movieid": TableSource(f"{self._uri}/movies", names["movieid"]),
        }

    def _search_sides(self) -> tuple[DataFrame, DataFrame]:
        return (
            self.users.select("userid", "factors").toDF("query", "vector"),
            self.movies.select("movieid", "factors").toDF("item", "vector"),
        )


def _to_recommendations(matches: DataFrame) -> DataFrame:
    recommendations = matches.toDF("userid", "position", "movieid", "score")
    return recommendations.withColumn("score", F.col("score").cast("float"))


def to_recommendation_arrays(recommendations: DataFrame) -> DataFrame:
    """Collect each user's top-N movie ids into a ``recommended`` array, best first."""
    sorted_movies = F.sort_array(F.collect_list(F.struct("position", "movieid")))
    return recommendations.groupBy("userid").agg(
        sorted_movies["movieid"].alias("recommended")
    )

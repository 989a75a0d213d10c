"""Recommender job that populates the result store's two model tables for a single user."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import parsing
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS, with_titles
from matinee.recommender.evaluation import HoldOut, SplitHistory
from matinee.recommender.model import TOP_N, FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.runtime import materialize, make_temp_path, run_concurrently
from matinee.schemas import RATING_COLUMNS
from matinee.sinks.result_store import ResultStore
from matinee.sources.tables import read_table
from matinee.sources.text_files import read_lines, read_numbered_lines, restore_files

# Default movie id for the rating prediction.
PREDICTED_MOVIE = 2


def read_titles(spark: SparkSession, movies_path: str) -> DataFrame:
    """Read the title lookup table from the catalog files at ``movies_path``."""
    return materialize(
        parsing.parse_titles(read_numbered_lines(spark, movies_path)), "titles"
    )


def unpack_history_and_titles(
    spark: SparkSession, archive_dir: str
) -> tuple[str, DataFrame]:
    """Restore the archived history and catalog files, and return the history path and titles."""
    restore_history = partial(restore_files, spark, archive_dir, "history_file_lines")
    restore_movies = partial(restore_files, spark, archive_dir, "movie_file_lines")
    history_path, titles = run_concurrently(
        spark, [restore_history, lambda: read_titles(spark, restore_movies())]
    )
    return history_path, titles


@dataclass(frozen=True)
class UserRecommender:
    """Recommends the top five movies for ``userid`` and predicts their rating of ``movieid``."""

    titles: DataFrame
    userid: int = DEFAULT_REPORT_SETTINGS.userid
    movieid: int = PREDICTED_MOVIE
    settings: ModelSettings = ModelSettings()

    def hold_out(
        self, ratings: DataFrame, history: SplitHistory | None = None
    ) -> HoldOut:
        return HoldOut(ratings, self.settings, history)

    def scores(self, model: FactorModel) -> DataFrame:
        """Return the user's scores, with ``kind`` set to ``top`` or ``predicted``.

        A user or movie not seen in training produces no rows.
        """
        scores = model.predict_for_user(self.userid).withColumnRenamed(
            "prediction", "score"
        )
        top = scores.orderBy(F.desc("score"), "movieid").limit(TOP_N)
        predicted = scores.filter(F.col("movieid") == self.movieid)
        return _with_kind("top", top).unionByName(_with_kind("predicted", predicted))

    def table_rows(self, scores: DataFrame) -> dict[str, DataFrame]:
        """Convert the output of :meth:`scores` to rows for the two model tables."""
        rows = scores.withColumnRenamed("score", "rating")
        top = with_titles(rows.filter(F.col("kind") == "top"), self.titles, "left")
        # The table is keyed by title, so fall back to the movie id when the title is null.
        title_key = F.coalesce("title", F.concat(F.lit("movie "), "movieid"))
        return {
            "top_n_recommendations": top.withColumn("title", title_key),
            "predict_ratings": rows.filter(F.col("kind") == "predicted"),
        }

    def run(
        self, history_path: str, messages: DataFrame, store: ResultStore
    ) -> DataFrame:
        """Train on 80% of the file and message ratings, upsert the results and return all scores.

        Scores for the held-out 20% are included with kind ``test`` and their ``actual`` rating.
        """
        history = parsing.parse_rating_lines(read_lines(store.spark, history_path))
        live = parsing.ratings_from_messages(messages).select(RATING_COLUMNS)
        holdout = self.hold_out(history.unionByName(live))
        scores = self.scores(holdout.model)
        store.write(self.table_rows(scores))
        test_scores = holdout.scored().withColumnsRenamed(
            {"prediction": "score", "rating": "actual"}
        )
        scores = scores.unionByName(
            _with_kind("test", test_scores), allowMissingColumns=True
        )
        scores_with_titles = with_titles(scores, self.titles, "left")
        return scores_with_titles.select(
            "kind", "userid", "movieid", "title", "score", "actual"
        )


def _with_kind(kind: str, scores: DataFrame) -> DataFrame:
    return scores.withColumn("kind", F.lit(kind))


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings in history files and messages, and populate both model tables.

    Returns the default user's five ``top`` recommendations and one ``predicted`` rating, plus a
    ``test`` score for each held-out rating whose user and movie were seen in training.
    """
    history_path, titles = unpack_history_and_titles(spark, data_dir)
    messages = read_table(spark, data_dir, "topic_messages")
    store = ResultStore(spark, make_temp_path(spark, "store"))
    return UserRecommender(titles).run(history_path, messages, store)

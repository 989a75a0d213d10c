"""The ten standard reports on historical and live ratings, run individually or written to the result store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import reports
from matinee.operators.ranking import add_global_row_number
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS, ReportSettings
from matinee.operators.totals import movie_totals, user_totals
from matinee.runtime import materialize, make_temp_path, scratch_space
from matinee.sinks.result_store import REPORT_TABLES, ResultStore
from matinee.sources.tables import read_movies, read_ratings


def union_history_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of historical and live ratings used for reports and training.

    Rows must have both ids and a finite rating. The result is not deduplicated.
    """
    return read_ratings(spark, data_dir)


def report_max_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's max rating, min rating and distinct user count.

    Shows the rating range and its sample size, sorted by descending user count.
    """
    report = reports.max_min_ratings(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )
    return report.orderBy(F.desc("usercount"), "movieid")


def report_titles_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by year, returning movies whose title contains 1993 at any position."""
    return reports.titles_with_year(read_movies(spark, data_dir))


def report_titles_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose title starts with an uppercase M, numbered in title order for browsing."""
    titles = reports.titles_with_prefix(read_movies(spark, data_dir))
    return add_global_row_number(titles, ["title", "movieid"]).select(
        "position", "movieid", "title"
    )


def report_movies_rated_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the default user's ratings of catalog movies, including duplicates."""
    return reports.movies_rated_by_user(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def report_top_ten_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest individual ratings with titles, breaking ties by lowest movie id."""
    return reports.top_ratings(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def report_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by rating count, breaking ties by lowest user id.

    Ratings of movies missing from the catalog are included.
    """
    return reports.most_active_users(user_totals(read_ratings(spark, data_dir)))


def report_ratings_above_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all likes (ratings above 4) of catalog movies, with titles."""
    return reports.ratings_above(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def report_rated_movies_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's distinct rating values with title and genres, highest rating first."""
    movies = read_movies(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    # Rating has low cardinality, so the id in the sort key spreads each value across many tasks.
    return reports.rated_movies_with_genres(movies, ratings).orderBy(
        reports.rating_desc_order()
    )


def report_liked_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all likes and dislikes (ratings above 4 or below 1), with user and title."""
    return reports.liked_disliked(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def report_zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all zero ratings (the site's sentinel for "not rated"), with user and title."""
    return reports.zero_ratings(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def refresh_reports(
    store: ResultStore,
    movies: DataFrame,
    ratings: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> None:
    """Rebuild the ten report tables from all ratings, e.g. for a backfill."""
    with scratch_space(store.spark):
        rated_movies = materialize(
            movies.join(movie_totals(ratings), "movieid"), "rated-movies"
        )
        store.write(
            reports.table_rows(movies, rated_movies, ratings, settings),
            whole=REPORT_TABLES,
        )


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the ten report tables from all ratings in one batch run, e.g. for a backfill.

    Returns every stored key, with its count as ``amount`` where the table has one.
    """
    store = ResultStore(spark, make_temp_path(spark, "store"))
    refresh_reports(store, read_movies(spark, data_dir), read_ratings(spark, data_dir))
    return store.report_keys()

"""Jobs that upsert incremental loads into keyed tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.times import truncate_to_day
from matinee.operators import parsing, reports
from matinee.operators.leaderboards import (
    most_active_per_period,
    collect_periods,
    top_ratings_per_period,
)
from matinee.operators.totals import user_totals
from matinee.runtime import cached, make_temp_path
from matinee.schemas import MOVIE_SCHEMA, USER_MOVIE_KEYS, RATING_SCHEMA
from matinee.sinks.result_store import REPORT_TABLES, ResultStore
from matinee.sinks.tables import KeyedTable
from matinee.sources.tables import (
    read_history,
    read_live,
    read_movies,
    read_ratings,
    read_table,
)


def upsert_with_changes(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` and return the table with a ``change`` column.

    Each key is labeled ``inserted``, ``updated`` or ``unchanged`` by comparing its stored values
    before and after the upsert.
    """
    values = F.struct(*[name for name in table.schema.names if name not in table.keys])
    before = table.read().select(*table.keys, values.alias("before"))
    table.upsert(rows)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    joined = table.read().join(before, table.keys, "left")
    return joined.select(*table.schema.names, change_type.alias("change"))


def upsert_max_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the max/min report from history, then upsert a version that includes live ratings.

    Returns the stored table, with ``change`` showing how the live ratings affected each movie.
    """
    movies = read_movies(spark, data_dir)
    table = ResultStore(spark, make_temp_path(spark, "store"))["max_min_ratings"]
    table.upsert(reports.max_min_ratings(movies, read_history(spark, data_dir)))
    report = reports.max_min_ratings(movies, read_ratings(spark, data_dir))
    return upsert_with_changes(table, report)


def merge_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from files, then upsert new and corrected movies from the topic.

    A movie's latest message replaces its entire row. Returns the catalog with a ``change`` column.
    """
    table = KeyedTable(
        spark, make_temp_path(spark, "catalog"), MOVIE_SCHEMA, ["movieid"]
    )
    table.upsert(parsing.parse_catalog(read_table(spark, data_dir, "movie_file_lines")))
    updates = parsing.movies_from_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    return upsert_with_changes(
        table, parsing.get_latest_per_movie(updates, "message_id")
    )


def open_dated_table(spark: SparkSession, path: str, report: str) -> KeyedTable:
    """Open a report table with an extra ``last_load`` column, where later dates take precedence."""
    key, schema = REPORT_TABLES[report]
    return KeyedTable(
        spark, path, f"{schema}, last_load date", [key], precedence=["last_load"]
    )


def upsert_daily(
    table: KeyedTable, rows: DataFrame, days: Sequence[date], days_per_write: int = 7
) -> None:
    """Upsert ``rows`` as daily loads, ordered by the date in ``period``.

    The rows are cached so they are computed only once. A backlog is committed in batches of
    ``days_per_write`` loads.
    """
    loads = rows.withColumnRenamed("period", "last_load").select(table.schema.names)
    with cached(loads):
        for start in range(0, len(days), days_per_write):
            batch_days = days[start : start + days_per_write]
            in_batch = F.col("last_load").between(batch_days[0], batch_days[-1])
            table.upsert(
                loads.filter(in_batch), load=f"{batch_days[0]}.{batch_days[-1]}"
            )


def _read_live_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_live(spark, data_dir).withColumn(
        "period", truncate_to_day(F.col("arrived_at"))
    )


def upsert_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's ten most active users, retaining users who drop out of the top ten.

    Each load counts the history plus that day's ratings. ``last_load`` indicates row freshness.
    """
    live = _read_live_by_day(spark, data_dir)
    days = collect_periods(live)
    table = open_dated_table(
        spark, make_temp_path(spark, "active-users"), "activeusers"
    )
    with cached(user_totals(read_history(spark, data_dir))) as history_totals:
        upsert_daily(
            table, most_active_per_period(history_totals, live, periods=live), days
        )
    return table.read()


def upsert_top_ten_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's ten highest ratings, deduplicated by movie, retaining earlier movies.

    Each load ranks the history plus that day's ratings. ``last_load`` indicates row freshness.
    """
    movies = read_movies(spark, data_dir)
    history = read_history(spark, data_dir)
    live = _read_live_by_day(spark, data_dir)
    days = collect_periods(live)
    table = open_dated_table(spark, make_temp_path(spark, "top-movies"), "top10movies")
    upsert_daily(table, top_ratings_per_period(movies, history, live), days)
    return table.read()


def upsert_liked_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one like or dislike per user, first from history and then from each daily load."""
    movies = read_movies(spark, data_dir)
    live = _read_live_by_day(spark, data_dir)
    table = open_dated_table(
        spark, make_temp_path(spark, "opinions"), "mostlikedanddisliked_movies"
    )
    initial_load = reports.liked_disliked(movies, read_history(spark, data_dir))
    table.upsert(initial_load.withColumn("last_load", F.lit(None)), load="history")
    updates = reports.find_likes_and_dislikes(movies, live)
    upsert_daily(
        table,
        updates.withColumnRenamed("rating", "mostlikedanddisliked"),
        collect_periods(live),
    )
    return table.read()


class LatestRatings:
    """Table of the latest rating per user and movie, by event time rather than arrival time.

    Ties are broken by live over historical, then later arrival, then higher rating. This makes
    merges order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RATING_SCHEMA}, rated_at timestamp_ntz, arrival_no bigint"
        self._table = KeyedTable(
            spark, path, schema, USER_MOVIE_KEYS, ["rated_at", "arrival_no", "rating"]
        )

    def merge_history(self, history: DataFrame) -> None:
        self._table.upsert(history.withColumn("arrival_no", F.lit(None)))

    def merge_live(self, live: DataFrame) -> None:
        self._table.upsert(live)

    def read(self) -> DataFrame:
        source = F.when(F.col("arrival_no").isNull(), "history").otherwise("live")
        return self._table.read().withColumn("source", source).drop("arrival_no")


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live ratings into the history, keeping the latest rating per user and movie.

    Precedence is by event time, so a late-arriving record never overwrites a newer rating.
    """
    latest = LatestRatings(spark, make_temp_path(spark, "latest-ratings"))
    latest.merge_history(read_history(spark, data_dir))
    latest.merge_live(read_live(spark, data_dir))
    return latest.read()

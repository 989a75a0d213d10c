"""Single-purpose jobs on the mixed stream of movie and rating messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.lines import (
    MOVIE_FLAG,
    RATING_FLAG,
    ends_with_flag,
    has_misplaced_flag,
)
from matinee.functions.times import slot_number, slot_start
from matinee.operators import parsing
from matinee.operators.joins import lookup
from matinee.runtime import materialize, make_temp_path, run_concurrently
from matinee.schemas import RATING_SCHEMA
from matinee.sinks.tables import AppendTable, KeyedTable, SummaryTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_table, stream_table
from matinee.streaming.jobs import AppendJob, StreamJob


def stream_parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating messages from the mixed stream and append them to a typed table."""
    ratings = parsing.ratings_from_messages(
        stream_table(spark, data_dir, "topic_messages")
    )
    return AppendJob(ratings, make_temp_path(spark, "ratings")).catch_up().read()


def stream_parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movie messages and append them to a typed table, keeping quoted titles intact."""
    movies = parsing.movies_from_messages(
        stream_table(spark, data_dir, "topic_messages")
    )
    return AppendJob(movies, make_temp_path(spark, "movies")).catch_up().read()


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a rejection reason so they do not fail the stream."""
    rejected = parsing.rejected_messages(
        stream_table(spark, data_dir, "topic_messages")
    )
    return AppendJob(rejected, make_temp_path(spark, "quarantine")).catch_up().read()


class TrafficMonitor(StreamJob):
    """Counts messages by flag per topic and ten-second arrival window, including all late data.

    ``stray_flags`` counts messages that would be misrouted if flags were matched in any field.
    """

    def __init__(self, messages: DataFrame, folder: str):
        value = F.coalesce("value", F.lit(""))
        is_movie = ends_with_flag(value, MOVIE_FLAG)
        is_rating = ends_with_flag(value, RATING_FLAG)
        metrics = {
            "messages": F.lit(True),
            "movie_flagged": is_movie,
            "rating_flagged": is_rating,
            "unflagged": ~is_movie & ~is_rating,
            "stray_flags": has_misplaced_flag(value),
        }
        window_start = slot_start(slot_number(F.col("arrived_at"))).alias("slot_start")
        indicators = [
            condition.cast("bigint").alias(name) for name, condition in metrics.items()
        ]
        super().__init__(messages.select(window_start, "topic", *indicators), folder)
        keys = ["slot_start", "topic"]
        sums = {name: F.sum(name) for name in metrics}
        self._table = SummaryTable(
            self.spark, f"{folder}/table", self.stream.schema, keys, sums
        )

    def process(self, batch: DataFrame, load: str) -> None:
        self._table.add(batch, load)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by flag per topic and ten-second window.

    ``stray_flags`` counts those with a flag-like field before the last, such as the title ``r``.
    """
    messages = stream_table(spark, data_dir, "topic_messages")
    return TrafficMonitor(messages, make_temp_path(spark, "traffic")).catch_up().read()


class RatingMatcher(StreamJob):
    """Enriches each rating with the title from its movie's first message, however late it arrives.

    A stream-stream join would keep all ratings for a hot key in one task's state. This job buffers
    only unmatched ratings, in a table, until a message for their movie arrives.
    "First" means the lowest ``message_id``: if a lower one arrives later, matches are updated.
    """

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        rating_schema = f"message_id bigint, {RATING_SCHEMA}"
        movie_schema = "movieid bigint, announced bigint, title string"
        match_schema = f"{rating_schema}, title string, waited boolean"
        aggs = {
            "announced": F.min("announced"),
            "title": F.min_by("title", "announced"),
        }
        self._movies = SummaryTable(
            self.spark, f"{folder}/movies", movie_schema, ["movieid"], aggs
        )
        self._held = AppendTable(self.spark, f"{folder}/held", rating_schema)
        self._matches = KeyedTable(
            self.spark, f"{folder}/table", match_schema, ["message_id"]
        )

    def process(self, batch: DataFrame, load: str) -> None:
        changes = self._record_movies(batch, load)
        is_new_values = {
            is_new for (is_new,) in changes.select("is_new").distinct().collect()
        }
        has_new_movies = True in is_new_values
        has_corrections = False in is_new_values
        pending = parsing.ratings_from_messages(batch)
        if has_new_movies:
            pending = pending.union(self._held.read(before=load))
        if has_corrections:
            stale = self._matches.rows_for(
                changes.filter("NOT is_new"), "movieid", before=load
            )
            pending = pending.union(stale.select(pending.columns))
        pending = materialize(pending, "due")

        movies = materialize(self._movies.rows_for(pending, "movieid"), "movies")
        joined = lookup(pending, movies, "movieid", "left")
        movie_message_id = F.col("announced")
        enriched = joined.withColumn("waited", movie_message_id > F.col("message_id"))
        write_unmatched = self._held.replace if has_new_movies else self._held.append
        writes = [
            partial(
                self._matches.upsert,
                enriched.filter(movie_message_id.isNotNull()),
                load,
            ),
            partial(write_unmatched, joined.filter(movie_message_id.isNull()), load),
        ]
        run_concurrently(self.spark, writes)

    def _record_movies(self, batch: DataFrame, load: str) -> DataFrame:
        """Store the batch's movies; return the new or corrected ids with an ``is_new`` flag."""
        incoming = parsing.movies_from_messages(batch).withColumnRenamed(
            "message_id", "announced"
        )
        incoming = self._movies.add(incoming, load)
        existing = self._movies.rows_for(incoming, "movieid", before=load)
        joined = incoming.join(
            existing.selectExpr("movieid", "announced AS so_far"), "movieid", "left"
        )
        changes = joined.filter("so_far IS NULL OR announced < so_far")
        return materialize(
            changes.selectExpr("movieid", "so_far IS NULL AS is_new"), "changes"
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def waiting(self) -> DataFrame:
        """Return the buffered ratings whose movie has not arrived yet."""
        return self._held.read()


def stream_match_ratings_to_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating and movie streams, buffering ratings that arrive before their movie."""
    replay = Replay.in_order(
        read_table(spark, data_dir, "topic_messages"), F.col("message_id")
    )
    return (
        RatingMatcher(replay.stream, make_temp_path(spark, "matches"))
        .play(replay)
        .read()
    )

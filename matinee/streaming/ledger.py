"""Exactly-once ingestion and running totals for the history files and topic messages."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import parsing
from matinee.operators.totals import (
    MOVIE_TOTALS_SCHEMA,
    movie_totals_merge_exprs,
    partial_totals,
)
from matinee.runtime import run_concurrently
from matinee.schemas import MOVIE_SCHEMA, RATING_SCHEMA
from matinee.sinks.tables import AppendTable, KeyedTable, SummaryTable
from matinee.sources.text_files import read_lines
from matinee.streaming.jobs import DeduplicationJob, find_new_raters


class LedgerEntries(NamedTuple):
    """The rows that one batch added to the tables of a :class:`Ledger`."""

    movies: DataFrame
    ratings: DataFrame
    movie_totals: DataFrame
    user_totals: DataFrame


class Ledger:
    """Routes messages to ``movies``, ``ratings`` and ``bad_messages``, and keeps running totals.

    The history files are ingested once, when the ledger is first opened in its folder. Their
    malformed lines are written to ``bad_lines``. Historical ratings have a null ``message_id``.
    """

    def __init__(self, spark: SparkSession, folder: str, history_path: str):
        self.spark = spark
        self._pairs_folder = f"{folder}/past_pairs"
        self.movies = KeyedTable(
            spark,
            f"{folder}/movies",
            f"message_id bigint, {MOVIE_SCHEMA}",
            ["movieid"],
            ["message_id"],
        )
        self.ratings = AppendTable(
            spark, f"{folder}/ratings", f"message_id bigint, {RATING_SCHEMA}"
        )
        self.bad_lines = AppendTable(
            spark, f"{folder}/bad_lines", "file_name string, line string"
        )
        self.bad_messages = AppendTable(
            spark,
            f"{folder}/bad_messages",
            "message_id bigint, topic string, value string, reason string",
        )
        self.movie_totals = SummaryTable(
            spark,
            f"{folder}/movie_totals",
            MOVIE_TOTALS_SCHEMA,
            ["movieid"],
            movie_totals_merge_exprs(),
        )
        self.user_totals = SummaryTable(
            spark,
            f"{folder}/user_totals",
            "userid bigint, moviescount bigint, live_count bigint, last_message_id bigint",
            keys=["userid"],
            merge={
                "moviescount": F.sum("moviescount"),
                "live_count": F.sum("live_count"),
                "last_message_id": F.max("last_message_id"),
            },
        )
        self._seed(read_lines(spark, history_path))

    def feed(self, messages: DataFrame) -> DataFrame:
        """Build the input stream for :meth:`record`: messages plus new-rater rows with null IDs."""
        history = self.ratings.read().filter(F.col("message_id").isNull())
        new_raters = find_new_raters(
            parsing.ratings_from_messages(messages), history, self._pairs_folder
        )
        return messages.unionByName(new_raters, allowMissingColumns=True)

    def record(self, batch: DataFrame, load: str) -> LedgerEntries:
        """Write one micro-batch from :meth:`feed` without reading previously stored ratings."""
        messages = batch.drop("movieid", "usercount").dropna(subset="message_id")
        ingest_writes = [
            partial(self.movies.upsert, parsing.movies_from_messages(messages), load),
            partial(self.ratings.append, parsing.ratings_from_messages(messages), load),
            partial(
                self.bad_messages.append, parsing.rejected_messages(messages), load
            ),
        ]
        movies, ratings, _ = run_concurrently(self.spark, ingest_writes)
        new_raters = batch.select("movieid", "usercount").dropna()
        movie_partials = partial_totals(
            ratings.unionByName(new_raters, allowMissingColumns=True)
        )
        totals_writes = [
            partial(self.movie_totals.add, movie_partials, load),
            partial(self.user_totals.add, _user_partial_totals(ratings), load),
        ]
        return LedgerEntries(
            movies, ratings, *run_concurrently(self.spark, totals_writes)
        )

    def _seed(self, lines: DataFrame) -> None:
        history = parsing.parse_rating_lines(lines).withColumn(
            "message_id", F.lit(None)
        )
        ingest_writes = [
            partial(self.ratings.seed, history),
            partial(self.bad_lines.seed, parsing.find_malformed_rating_lines(lines)),
        ]
        run_concurrently(self.spark, ingest_writes)
        stored_ratings = self.ratings.read()
        # Historical users are counted later, when feed() streams their user-movie pairs.
        movie_partials = partial_totals(
            stored_ratings.withColumn("usercount", F.lit(0))
        )
        totals_writes = [
            partial(self.movie_totals.seed, movie_partials),
            partial(self.user_totals.seed, _user_partial_totals(stored_ratings)),
        ]
        run_concurrently(self.spark, totals_writes)


def _user_partial_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userid").agg(
        F.count("*").alias("moviescount"),
        F.count("message_id").alias("live_count"),
        F.max("message_id").alias("last_message_id"),
    )


class LedgerConsumer(DeduplicationJob):
    """A consumer that only updates the :class:`Ledger` and writes no reports."""

    def __init__(self, messages: DataFrame, folder: str, history_path: str):
        self.ledger = Ledger(messages.sparkSession, folder, history_path)
        super().__init__(self.ledger.feed(messages), folder)

    def process(self, batch: DataFrame, load: str) -> None:
        self.ledger.record(batch, load)

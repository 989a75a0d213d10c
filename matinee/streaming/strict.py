"""Fail-fast ingestion: a malformed message stops the job until it is quarantined."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.lines import MOVIE_FLAG, RATING_FLAG, ends_with_flag
from matinee.functions.times import slot_number, slot_start
from matinee.operators import parsing
from matinee.runtime import make_temp_path, run_concurrently
from matinee.schemas import MESSAGE_SCHEMA, MOVIE_SCHEMA, RATING_SCHEMA
from matinee.sinks.tables import AppendTable, SummaryTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_table
from matinee.streaming.jobs import StreamJob


class RefusedBatch(ValueError):
    """Raised when a batch contains an invalid message that has not been quarantined."""

    @classmethod
    def caused(cls, exc: StreamingQueryException) -> bool:
        """Return whether this error terminated the query; Spark propagates only the error text."""
        return f"{cls.__name__}: " in str(exc)


class StrictBatchValidator:
    """Rejects a batch containing a null message or a malformed message that ends in a flag.

    ``refused`` holds the invalid messages from the last failed batch. ``set_aside`` holds all
    quarantined messages, which pass validation and are skipped like unflagged messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.refused = AppendTable(spark, f"{folder}/refused", MESSAGE_SCHEMA)
        self.set_aside = AppendTable(spark, f"{folder}/set_aside", MESSAGE_SCHEMA)

    def check(self, messages: DataFrame) -> None:
        value = F.col("value")
        is_flagged = ends_with_flag(value, MOVIE_FLAG) | ends_with_flag(
            value, RATING_FLAG
        )
        invalid = parsing.rejected_messages(
            messages.filter(value.isNull() | is_flagged), "arrived_at"
        )
        unresolved = self._not_set_aside(invalid)
        count, first_bad_id = unresolved.agg(F.count("*"), F.min("message_id")).first()
        if count:
            self.refused.replace(unresolved)
            raise RefusedBatch(
                f"{count} bad messages; the first has the id {first_bad_id}"
            )

    def set_refused_aside(self) -> None:
        """Quarantine the rejected messages so the failed batch passes on retry."""
        self.set_aside.append(self._not_set_aside(self.refused.read()))

    def _not_set_aside(self, messages: DataFrame) -> DataFrame:
        quarantined = self.set_aside.rows_for(messages, "message_id")
        return messages.join(quarantined, "message_id", "left_anti")


class StrictLoader(StreamJob):
    """Appends each batch that passes validation to the ``movies`` and ``ratings`` tables."""

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        self.gate = StrictBatchValidator(self.spark, folder)
        self.movies = AppendTable(
            self.spark, f"{folder}/movies", f"message_id bigint, {MOVIE_SCHEMA}"
        )
        self.ratings = AppendTable(
            self.spark, f"{folder}/ratings", f"message_id bigint, {RATING_SCHEMA}"
        )
        metrics = "messages bad_messages first_bad_id stored_at_stop stored_movies stored_ratings"
        aggs = {name: F.max(name) for name in metrics.split()}
        schema = ", ".join(
            ["slot_start timestamp_ntz", *(f"{name} bigint" for name in aggs)]
        )
        self.log = SummaryTable(
            self.spark, f"{folder}/log", schema, ["slot_start"], aggs
        )

    def process(self, batch: DataFrame, load: str) -> None:
        self.gate.check(batch)
        writes = [
            partial(self.movies.append, parsing.movies_from_messages(batch), load),
            partial(self.ratings.append, parsing.ratings_from_messages(batch), load),
        ]
        run_concurrently(self.spark, writes)
        movie_count, rating_count = self._stored()
        metrics = {
            "stored_movies": movie_count,
            "stored_ratings": rating_count,
            "bad_messages": 0,
        }
        self._note(batch, metrics | {"messages": F.count("*")}, load)

    def recover(self) -> None:
        """Log the failure and quarantine the invalid messages."""
        metrics = {"bad_messages": F.count("*"), "first_bad_id": F.min("message_id")}
        self._note(
            self.gate.refused.read(), metrics | {"stored_at_stop": sum(self._stored())}
        )
        self.gate.set_refused_aside()

    def _stored(self) -> list[int]:
        return run_concurrently(
            self.spark, [self.movies.read().count, self.ratings.read().count]
        )

    def _note(
        self, messages: DataFrame, metrics: dict, load: str | None = None
    ) -> None:
        window_start = slot_start(slot_number(F.col("arrived_at"))).alias("slot_start")
        columns = [
            F.lit(metrics.get(name)).alias(name) for name in self.log.schema.names[1:]
        ]
        self.log.add(messages.groupBy(window_start).agg(*columns), load)


def consume_topics_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies and ratings by window; on invalid messages, fail, quarantine them and restart.

    Returns a log with one row per ten-second window: total and invalid message counts, the first
    invalid message id, and the stored row counts at failure and after success.
    """
    replay = Replay(
        read_table(spark, data_dir, "topic_messages"), slot_number(F.col("arrived_at"))
    )
    loader = StrictLoader(replay.stream, make_temp_path(spark, "strict"))
    while True:
        try:
            return loader.play(replay).log.read()
        except StreamingQueryException as exc:
            if not RefusedBatch.caused(exc):
                raise
        loader.recover()

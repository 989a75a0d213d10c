"""Base classes for streaming jobs: checkpointing, idempotent batch writes and run modes."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.filesystem import escape_glob
from matinee.functions.times import SLOT_SECONDS
from matinee.runtime import default_settings, make_temp_path, scratch_space
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sinks.tables import AppendTable
from matinee.sources.replay import Replay


class StreamJob:
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there.

    Subclasses implement :meth:`process` and pass its ``load`` ID to every table write. After a
    crash Spark retries the unfinished batch with the same ID, and completed writes are skipped.
    Intermediate results that a batch writes to shared storage are deleted when it ends.
    """

    output_mode = "append"
    stream_settings: dict[str, str] = {}

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def process(self, batch: DataFrame, load: str) -> None:
        """Write one micro-batch. ``load`` identifies the batch and is stable across retries."""
        raise NotImplementedError

    def start(self, seconds: int = SLOT_SECONDS) -> StreamingQuery:
        """Run until stopped, triggering a batch at every clock-aligned multiple of ``seconds``."""
        return self._start(processingTime=f"{seconds} seconds")

    def catch_up(self) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    def play(self, replay: Replay) -> Self:
        """Process each remaining chunk of ``replay``, this job's source, as one micro-batch."""
        query = self.start(seconds=0)
        try:
            query.processAllAvailable()
            while replay.release_next():
                query.processAllAvailable()
        finally:
            query.stop()
        return self

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = self._to_sink(writer).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with default_settings(self.spark, self.stream_settings):
            return writer.start()

    def _to_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._deliver)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the load ID also includes the query ID.
        load = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        with scratch_space(self.spark):
            if self.output_mode != "append":
                # The batch must be evaluated exactly once for an aggregation to commit its state.
                batch.write.parquet(staging_path := make_temp_path(self.spark, "batch"))
                batch = self.spark.read.schema(batch.schema).parquet(staging_path)
            self.process(batch, load)


class AppendJob(StreamJob):
    """Appends a stateless stream to a Parquet table, exactly once, through Spark's file sink."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )

    def _to_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")


class DeduplicationJob(StreamJob):
    """A job whose stream uses :func:`deduplicate_stream`. State is stored off-heap in RocksDB."""

    output_mode = "update"
    stream_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. No row is dropped as late.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new when its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_new")
    return timestamped.groupBy(stream.columns).agg(is_new).filter("_new").drop("_new")


def find_new_raters(ratings: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Emit ``movieid`` with a ``usercount`` of 1 whenever a user rates a movie for the first time.

    ``history`` is staged in ``folder`` and unioned into the stream once, in the first batch. Later
    batches only look up their own user-movie pairs in the state store.
    """
    staged = AppendTable(ratings.sparkSession, folder, "userid bigint, movieid bigint")
    staged.seed(history)
    backfill = staged.spark.readStream.schema(staged.schema).parquet(
        f"{escape_glob(folder)}/*"
    )
    pairs = deduplicate_stream(
        backfill.select(USER_MOVIE_KEYS).union(ratings.select(USER_MOVIE_KEYS))
    )
    return pairs.select("movieid", F.lit(1).alias("usercount"))

"""Message topics backed by Kafka or by directories on shared storage.

Both backends return ``message_id``, ``topic``, ``arrived_at`` and ``value``. The ID is unique and
increases in message order: across all directories, or within a single Kafka partition.
"""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.functions.lines import MOVIE_FLAG, ends_with_flag
from matinee.functions.times import to_timestamp_ntz
from matinee.schemas import MESSAGE_SCHEMA
from matinee.sinks.tables import AppendTable
from matinee.sources.tables import stream_files

KAFKA_SCHEME = "kafka://"
# Maximum Kafka records per micro-batch; remaining records are deferred to the next trigger.
RECORDS_PER_BATCH = 100_000_000
_MAX_PARTITIONS_PER_TOPIC = 1 << 16
_IDS_PER_PUBLISH = 1 << 42


def _message_columns(
    message_id: Column, topic: Column, timestamp: Column, value: Column
) -> list[Column]:
    return [
        message_id.alias("message_id"),
        topic.alias("topic"),
        to_timestamp_ntz(timestamp).alias("arrived_at"),
        value.alias("value"),
    ]


def from_kafka_records(records_df: DataFrame, topics: list[str]) -> DataFrame:
    """Convert Kafka records to messages, deriving the ID from offset, topic and partition."""
    topic = F.col("topic")
    value = F.col("value").cast("string")
    sequence_no = (
        F.col("offset") * len(topics)
        + F.array_position(F.lit(sorted(topics)), topic)
        - 1
    )
    message_id = sequence_no * _MAX_PARTITIONS_PER_TOPIC + F.col("partition")
    return records_df.select(
        _message_columns(message_id, topic, F.col("timestamp"), value)
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keying each movie to one partition to preserve order."""
    value = F.col("value")
    key = F.when(ends_with_flag(value, MOVIE_FLAG), F.substring_index(value, ",", 1))
    return messages_df.select(key.alias("key"), value)


@dataclass(frozen=True)
class KafkaBroker:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str

    def send(self, topic: str, messages_df: DataFrame) -> None:
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", topic
        ).save()

    def read(self, topics: list[str]) -> DataFrame:
        return from_kafka_records(
            self._subscribed(self.spark.read, topics).load(), topics
        )

    def stream(self, topics: list[str]) -> DataFrame:
        return self._stream(topics, "earliest")

    def stream_from_newest(self, topics: list[str], job_dir: str) -> DataFrame:
        """Stream from the latest offsets. The checkpoint stores them, so ``job_dir`` is unused."""
        return self._stream(topics, "latest")

    def _stream(self, topics: list[str], starting_offsets: str) -> DataFrame:
        reader = self._subscribed(self.spark.readStream, topics)
        df = reader.load(
            startingOffsets=starting_offsets, maxOffsetsPerTrigger=RECORDS_PER_BATCH
        )
        return from_kafka_records(df, topics)

    def _subscribed(self, reader, topics: list[str]):
        kafka_reader = reader.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return kafka_reader.option("subscribe", ",".join(topics))


@dataclass(frozen=True)
class FolderBroker:
    """Stores each topic as a directory of Parquet files."""

    spark: SparkSession
    root: str

    def send(self, topic: str, messages_df: DataFrame) -> None:
        """Append messages to a topic. Each row needs a unique ``position`` and a ``value``."""
        publish_id = F.lit(
            filesystem.claim_sequence_number(self.spark, f"{self.root}/_sendings")
        )
        message_id = publish_id * _IDS_PER_PUBLISH + F.col("position")
        now = F.timestamp_millis(F.lit(time.time_ns() // 1_000_000))
        columns = _message_columns(message_id, F.lit(topic), now, F.col("value"))
        messages_df.select(columns).write.mode("append").parquet(f"{self.root}/{topic}")

    def read(self, topics: list[str]) -> DataFrame:
        """Read all messages published so far, treating missing topics as empty."""
        topic_dirs = [
            f"{filesystem.escape_glob(self.root)}/{topic}" for topic in set(topics)
        ]
        existing_dirs = [
            path for path in topic_dirs if filesystem.exists(self.spark, path)
        ]
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*existing_dirs)

    def stream(self, topics: list[str]) -> DataFrame:
        pattern = f"{filesystem.escape_glob(self.root)}/{{{','.join(topics)}}}"
        return stream_files(self.spark, MESSAGE_SCHEMA, pattern)

    def stream_from_newest(self, topics: list[str], job_dir: str) -> DataFrame:
        """Stream only the messages published after the job first started.

        The starting offset is saved in ``job_dir``, so a restart does not skip messages sent since.
        """
        offset_table = AppendTable(
            self.spark, f"{job_dir}/starting_point", "message_id bigint"
        )
        max_id_df = self.read(topics).agg(F.max("message_id").alias("message_id"))
        last_skipped_id = (
            offset_table.append(max_id_df, load="first-start").first().message_id
        )
        messages_df = self.stream(topics)
        if last_skipped_id is None:
            return messages_df
        return messages_df.filter(F.col("message_id") > last_skipped_id)


Broker = KafkaBroker | FolderBroker


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Return a KafkaBroker for ``kafka://host:port[,host:port...]``, otherwise a FolderBroker."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(KAFKA_SCHEME))
    return FolderBroker(spark, address)

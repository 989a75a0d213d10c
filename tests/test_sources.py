"""Tests for text file sources, topics, stream replays and the shared working directory."""

from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.operators import parsing
from matinee.plans import ingest
from matinee.runtime import default_settings, materialize, run_concurrently, shared_root
from matinee.schemas import FILE_LINE_SCHEMA
from matinee.sources.replay import Replay
from matinee.sources.tables import stream_table
from matinee.sources.text_files import read_lines, read_numbered_lines, write_text_files
from matinee.sources.topics import (
    FolderBroker,
    KafkaBroker,
    from_kafka_records,
    to_kafka_records,
    open_broker,
)
from matinee.streaming.jobs import AppendJob, StreamJob
from tests.support import rows


def test_lines_are_numbered_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    contents = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "short.csv": ["x"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    actual = rows(read_numbered_lines(spark, str(tmp_path)))
    assert [
        (path.rsplit("/")[-1], line_no, line) for path, line_no, line in actual
    ] == [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_large_file_round_trips_through_multiple_part_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [("007", n, f"{n % 13}" * (n % 3)) for n in range(1, 500)] + [("7", 1, "")]
    output_dir = tmp_path / "files"
    write_text_files(
        spark.createDataFrame(lines[::-1], FILE_LINE_SCHEMA), str(output_dir)
    )
    assert len(list(output_dir.glob("file_name=007/part-*"))) > 1
    assert rows(read_numbered_lines(spark, str(output_dir))) == lines


def test_missing_file_is_logged_and_publishes_nothing(spark, tmp_path, caplog):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    assert not ingest.publish(broker, str(tmp_path / "absent.csv"), "movies", "m")
    assert "absent.csv" in caplog.text
    assert broker.read(["movies"]).isEmpty()


def test_new_job_starts_at_latest_offset_and_resumes_without_data_loss(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    job_dir = str(tmp_path / "job")

    def publish_file(name):
        (tmp_path / name).write_text(f"header\n{name} 1\n{name} 2\n")
        ingest.publish(broker, str(tmp_path / name), "ratings", "r")

    def consume():
        job = AppendJob(
            broker.stream_from_newest(ingest.TOPICS, job_dir), job_dir
        ).catch_up()
        return [value for *_, value in rows(job.read())]

    publish_file("old")
    assert consume() == []
    publish_file("while-stopped")
    publish_file("later")
    assert consume() == [
        "while-stopped 1,r",
        "while-stopped 2,r",
        "later 1,r",
        "later 2,r",
    ]


def test_message_ids_are_unique_and_later_files_take_precedence(spark, tmp_path):
    files = {
        "a.csv": "head\n2,Other,\n1,Old,\n",
        "b.csv": "head\n1,Corrected,\n2,Old,\n",
    }
    for name, text in (files | {"late.txt": "head\n2,Latest,\n"}).items():
        (tmp_path / name).write_text(text)
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    ingest.publish(broker, f"{tmp_path}/*.csv", "movies", "m")
    ingest.publish(broker, f"{tmp_path}/late.txt", "ratings", "m")
    movies = parsing.movies_from_messages(broker.read(ingest.TOPICS))
    assert movies.select("message_id").distinct().count() == 5
    latest = rows(parsing.get_latest_per_movie(movies, "message_id"))
    assert latest == [(1, "Corrected", None), (2, "Latest", None)]


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    assert open_broker(spark, "kafka://a:9092,b:9092") == KafkaBroker(
        spark, "a:9092,b:9092"
    )
    positions = list(product(ingest.TOPICS, (0, 1, 999), (0, 1, 2**20, 2**40)))
    records = spark.createDataFrame(
        [(*position, f"é{index}".encode()) for index, position in enumerate(positions)],
        "topic string, partition int, offset bigint, value binary",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(1500)))
    messages = rows(from_kafka_records(records, ingest.TOPICS))
    assert len({row[0] for row in messages}) == len(positions)
    assert {row[2] for row in messages} == {datetime(1970, 1, 1, 0, 0, 1, 500_000)}
    ordered_by_id = [positions[int(value.removeprefix("é"))] for *_, value in messages]
    assert sorted(ordered_by_id, key=lambda position: position[:2]) == positions


def test_messages_for_same_movie_share_kafka_key(spark):
    messages = spark.createDataFrame(
        [("7,Old,,m",), ("7,New,,m",), ("7,1,5,r",)], "value string"
    )
    assert [key for key, _ in rows(to_kafka_records(messages))] == [None, "7", "7"]


def test_micro_batch_size_limit_defers_remaining_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("matinee.sources.tables.BYTES_PER_BATCH", 1)
    users = spark.range(0, 30, 1, 3).toDF("userid")
    users.write.parquet(str(tmp_path / "target_users.parquet"))
    job = AppendJob(
        stream_table(spark, str(tmp_path), "target_users"), str(tmp_path / "job")
    )
    assert rows(job.catch_up().read()) == rows(users)
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]*"))) == 3


def test_every_history_line_is_loaded_or_quarantined(spark, tmp_path):
    (tmp_path / "past.csv").write_text("userId,movieId,rating\n1,2,3\n\n1,2,3\n")
    lines = read_lines(spark, str(tmp_path / "past.csv"))
    output_dir = tmp_path / "loaded"
    with pytest.raises(ingest.RefusedFile, match="past.csv"):
        ingest.load_history(lines, str(output_dir), strict=True)
    assert not output_dir.exists()
    assert rows(ingest.load_history(lines, str(output_dir))) == [(1, 2, 3.0)] * 2
    quarantined = rows(spark.read.parquet(str(output_dir / "quarantine")))
    assert [(path.rsplit("/")[-1], line) for path, line in quarantined] == [
        ("past.csv", ""),
        ("past.csv", "userId,movieId,rating"),
    ]


def test_replay_delivers_rows_exactly_once_in_order(spark, tmp_path):
    batches = []

    class CollectingJob(StreamJob):
        def process(self, batch, load):
            batches.append(rows(batch))

    replay = Replay.in_order(
        spark.range(-50, 70).repartition(3), F.col("id"), portions=4
    )
    CollectingJob(replay.stream, str(tmp_path)).play(replay)
    assert len(batches) == 4
    assert [row_id for batch in batches for (row_id,) in batch] == list(range(-50, 70))


def test_intermediate_files_are_deleted_after_batch(spark, tmp_path):
    temp_files = []

    class MaterializingJob(StreamJob):
        def process(self, batch, load):
            (materialized,) = run_concurrently(
                spark, [lambda: materialize(batch, "interim")]
            )
            temp_files.extend(materialized.inputFiles())

    replay = Replay(spark.range(5), F.lit(0))
    MaterializingJob(replay.stream, str(tmp_path)).play(replay)
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)


def _make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    session = _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_root(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_shared_root_requires_checkpoint_dir_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_make_fake_session("yarn", {}))
    local_session = _make_fake_session("local[2]", {})
    assert shared_root(local_session) == shared_root(local_session)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    preset = "spark.sql.shuffle.partitions"
    unset = "spark.sql.streaming.noDataMicroBatches.enabled"
    with default_settings(spark, {preset: "99", unset: "false"}):
        assert (spark.conf.get(preset), spark.conf.get(unset)) == ("8", "false")
    assert spark.conf.get(unset) == "true"

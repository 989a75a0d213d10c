"""Ingestion jobs that publish CSV files to topics, validate them and load them into tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.functions.lines import MOVIE_FLAG, RATING_FLAG, append_flag
from matinee.operators import parsing
from matinee.runtime import make_temp_path, run_concurrently, save_new
from matinee.sources.tables import read_table
from matinee.sources.text_files import (
    read_lines,
    read_lines_with_position,
    restore_files,
)
from matinee.sources.topics import Broker, FolderBroker

MOVIES_TOPIC = "movies"
RATINGS_TOPIC = "ratings"
TOPICS = [MOVIES_TOPIC, RATINGS_TOPIC]

log = logging.getLogger(__name__)


class RefusedFile(ValueError):
    """Raised when a strict load encounters a malformed rating line."""


def publish(broker: Broker, path: str, topic: str, flag: str) -> bool:
    """Publish the lines at ``path`` with ``flag`` appended, skipping each file's first line.

    Files are published in name order, so a later file can correct an earlier one. Lines are not
    validated; the consumer quarantines malformed ones. If ``path`` does not exist, logs an error
    and returns ``False`` without publishing.
    """
    if not filesystem.exists(broker.spark, path):
        log.error("nothing published to %s: file not found: %s", topic, path)
        return False
    data_lines = read_lines_with_position(broker.spark, path).filter(
        F.col("line_no") > 1
    )
    value = append_flag(F.col("line"), flag)
    broker.send(topic, data_lines.select("position", value.alias("value")))
    return True


def publish_archived_files(spark: SparkSession, data_dir: str, broker: Broker) -> None:
    """Publish the movie and rating files in ``data_dir`` to their respective topics."""

    def publish_table(table: str, topic: str, flag: str) -> None:
        publish(broker, restore_files(spark, data_dir, table), topic, flag)

    publish_movies = partial(
        publish_table, "movie_file_lines", MOVIES_TOPIC, MOVIE_FLAG
    )
    publish_ratings = partial(
        publish_table, "rating_file_lines", RATINGS_TOPIC, RATING_FLAG
    )
    run_concurrently(spark, [publish_movies, publish_ratings])


def publish_files_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie and rating files without their headers, then read both topics back.

    Each message ends in a flag, ``m`` or ``r``, that identifies its record type for the consumer.
    """
    broker = FolderBroker(spark, make_temp_path(spark, "topics"))
    publish_archived_files(spark, data_dir, broker)
    return broker.read(TOPICS).select("topic", "value")


def _write_with_quarantine(
    rows: DataFrame, name: str, malformed: DataFrame, folder: str
) -> DataFrame:
    writes = [
        partial(save_new, rows, f"{folder}/{name}"),
        partial(save_new, malformed, f"{folder}/quarantine"),
    ]
    stored, _ = run_concurrently(rows.sparkSession, writes)
    return stored


def load_history(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Write parsed ratings to ``folder/ratings`` and malformed lines to ``folder/quarantine``.

    If ``strict``, any malformed line raises :class:`RefusedFile` before the first write.
    """
    malformed = parsing.find_malformed_rating_lines(lines)
    if strict and (bad_row := malformed.first()):
        raise RefusedFile(
            f"{bad_row.file_name} holds a line that is no rating: {bad_row.line!r}"
        )
    return _write_with_quarantine(
        parsing.parse_rating_lines(lines), "ratings", malformed, folder
    )


def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files into a typed table and quarantine malformed lines.

    The files are expected to have no header; any header is quarantined as a malformed line.
    """
    lines = read_lines(spark, restore_files(spark, data_dir, "history_file_lines"))
    return load_history(lines, make_temp_path(spark, "history"))


def validate_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each history file would pass a strict load, and its first malformed line."""
    return parsing.validate_rating_files(
        read_table(spark, data_dir, "history_file_lines")
    )


def load_titles(lines: DataFrame, folder: str) -> DataFrame:
    """Write the title lookup to ``folder/titles`` and malformed lines to ``folder/quarantine``."""
    malformed = parsing.find_malformed_movie_lines(parsing.drop_header_lines(lines))
    return _write_with_quarantine(
        parsing.parse_titles(lines), "titles", malformed, folder
    )


def load_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommender's title lookup table from the catalog files.

    Drops all header lines, including repeated ones, and quarantines malformed lines. Movies are
    deduplicated by keeping their last line, so later files can correct earlier ones.
    """
    return load_titles(
        read_table(spark, data_dir, "movie_file_lines"), make_temp_path(spark, "titles")
    )

"""Parse raw lines and flagged messages into typed ratings, movies and rejected records.

All row-level transformations also support streaming DataFrames. ``keep`` lists input columns to
pass through ahead of the parsed columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import lines as grammar
from matinee.functions.lines import MOVIE_FLAG, RATING_FLAG


def parse_rating_lines(lines: DataFrame, *keep: str) -> DataFrame:
    line = F.col("line")
    return lines.filter(grammar.is_rating_line(line)).select(
        *keep, *grammar.parse_rating_fields(line)
    )


def parse_movie_lines(lines: DataFrame, *keep: str) -> DataFrame:
    line = F.col("line")
    return lines.filter(grammar.is_movie_line(line)).select(
        *keep, *grammar.parse_movie_fields(line)
    )


def find_malformed_rating_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~grammar.is_rating_line(F.col("line")))


def find_malformed_movie_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~grammar.is_movie_line(F.col("line")))


def _extract_flagged_lines(messages: DataFrame, flag: str) -> DataFrame:
    value = F.col("value")
    flagged = messages.filter(grammar.ends_with_flag(value, flag))
    return flagged.withColumn("line", grammar.strip_flag(value))


def ratings_from_messages(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages that end in the rating flag, regardless of topic."""
    return parse_rating_lines(
        _extract_flagged_lines(messages, RATING_FLAG), "message_id"
    )


def movies_from_messages(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages that end in the movie flag, regardless of topic."""
    return parse_movie_lines(_extract_flagged_lines(messages, MOVIE_FLAG), "message_id")


def rejected_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Return raw messages that are neither ratings nor movies, with the rejection ``reason``."""
    reason = grammar.reject_reason(F.col("value")).alias("reason")
    return messages.select(*keep, "message_id", "topic", "value", reason).dropna(
        subset="reason"
    )


def parse_ratings_lenient(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse ratings, accepting the flag in any field of a message."""
    value = F.col("value")
    flagged = messages.filter(grammar.has_flag_anywhere(value, RATING_FLAG))
    return parse_rating_lines(flagged.withColumn("line", value), *keep)


def parse_movies_lenient(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse movies, accepting the flag in any field. Quoting is ignored, so commas truncate titles."""
    value = F.col("value")
    is_valid = grammar.has_flag_anywhere(
        value, MOVIE_FLAG
    ) & grammar.is_plain_movie_line(value)
    return messages.filter(is_valid).select(
        *keep, *grammar.parse_plain_movie_fields(value)
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every numbered line that equals the header (the first line of the first file)."""
    header = lines.orderBy("file_name", "line_no").select("line").limit(1)
    return lines.filter(F.col("line") != header.scalar())


def get_latest_per_movie(
    movies: DataFrame, *order: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each movie's latest row by ``order``, without filling its nulls from earlier rows."""
    latest = F.max(F.struct(*order, "title", "genres")).alias("latest")
    keys = [*within, "movieid"]
    return (
        movies.groupBy(keys).agg(latest).select(*keys, "latest.title", "latest.genres")
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into the movie catalog. Later lines and files override earlier ones."""
    order_cols = ["file_name", "line_no"]
    return get_latest_per_movie(parse_movie_lines(lines, *order_cols), *order_cols)


def parse_titles(lines: DataFrame) -> DataFrame:
    """Build the recommender's title lookup table from the numbered lines of the catalog files."""
    return parse_catalog(drop_header_lines(lines)).select("movieid", "title")


def validate_rating_files(lines: DataFrame) -> DataFrame:
    """Return each file's total and malformed line counts, first bad line and ``accepted`` flag."""
    is_malformed = ~grammar.is_rating_line(F.col("line"))
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    error_stats = (
        lines.filter(is_malformed)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line_no"),
            F.min_by("line", "line_no").alias("first_bad_line"),
        )
    )
    file_stats = line_counts.join(error_stats, "file_name", "left").fillna(
        {"bad_lines": 0}
    )
    return file_stats.withColumn("accepted", F.col("bad_lines") == 0)

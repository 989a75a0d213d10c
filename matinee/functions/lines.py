"""Parsing and validation of rating lines, movie lines and messages with a type flag.

Matching is case-sensitive and whitespace is not trimmed. Parsers never raise on a malformed line,
but their output is only meaningful when the corresponding ``is_*`` predicate is true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MOVIE_FLAG = "m"
RATING_FLAG = "r"

_ID = "-?[0-9]{1,18}"
_RATING = "-?[0-9]{1,9}(?:[.][0-9]+)?"
# One RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on very long titles.
_FIELD = '[^,"]*+|"[^"]*+(?:""[^"]*+)*+"'

_RATING_LINE = rf"\A{_ID},{_ID},{_RATING}(?:,|\z)"
_MOVIE_LINE = rf"\A{_ID},({_FIELD}),({_FIELD})\z"
_PLAIN_MOVIE_LINE = rf"\A{_ID},[^,]*+,"


def is_rating_line(line: Column) -> Column:
    """Check whether a line starts with user id, movie id and rating, ignoring extra fields."""
    return line.rlike(_RATING_LINE)


def parse_rating_fields(line: Column) -> list[Column]:
    fields = F.split(line, ",", 4)
    return [
        F.get(fields, 0).try_cast("bigint").alias("userid"),
        F.get(fields, 1).try_cast("bigint").alias("movieid"),
        F.get(fields, 2).try_cast("double").alias("rating"),
    ]


def is_movie_line(line: Column) -> Column:
    """Check whether a line has exactly three fields: an unquoted movie id, a title and genres."""
    return line.rlike(_MOVIE_LINE)


def parse_movie_fields(line: Column) -> list[Column]:
    """Parse the id, title and genres, unquoting fields and converting empty strings to null."""
    return [
        F.substring_index(line, ",", 1).try_cast("bigint").alias("movieid"),
        _unquote(F.regexp_extract(line, _MOVIE_LINE, 1)).alias("title"),
        _unquote(F.regexp_extract(line, _MOVIE_LINE, 2)).alias("genres"),
    ]


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))


def is_plain_movie_line(line: Column) -> Column:
    """Check whether a line, split on every comma, has a leading id and at least three fields."""
    return line.rlike(_PLAIN_MOVIE_LINE)


def parse_plain_movie_fields(line: Column) -> list[Column]:
    """Parse the first three fields by splitting on commas, including those inside quotes."""
    fields = F.split(line, ",", 4)
    return [
        F.get(fields, 0).try_cast("bigint").alias("movieid"),
        F.get(fields, 1).alias("title"),
        F.get(fields, 2).alias("genres"),
    ]


def append_flag(line: Column, flag: str) -> Column:
    return F.concat(line, F.lit(f",{flag}"))


def strip_flag(value: Column) -> Column:
    """Return the message payload without the trailing comma and one-letter flag."""
    return F.left(value, F.length(value) - 2)


def ends_with_flag(value: Column, flag: str) -> Column:
    return value.endswith(f",{flag}")


def has_flag_anywhere(value: Column, flag: str) -> Column:
    """Check whether any comma-separated field of a message equals ``flag``."""
    return F.concat(F.lit(","), value, F.lit(",")).contains(f",{flag},")


def has_misplaced_flag(value: Column) -> Column:
    """Check whether any field before the last matches a flag, such as the title ``r``."""
    return value.rlike(rf"(?:\A|,)[{MOVIE_FLAG}{RATING_FLAG}],")


def reject_reason(value: Column) -> Column:
    """Return the rejection reason, or null for a well-formed movie or rating message."""
    line = strip_flag(value)
    return (
        F.when(value.isNull() | (value == ""), "empty")
        .when(
            ends_with_flag(value, MOVIE_FLAG), F.when(~is_movie_line(line), "bad_movie")
        )
        .when(
            ends_with_flag(value, RATING_FLAG),
            F.when(~is_rating_line(line), "bad_rating"),
        )
        .otherwise("no_flag")
    )

"""Tests for line parsing and message routing. All lines, valid or malformed, are synthetic."""

import csv
import io
import random

import pytest

from matinee.operators import parsing
from matinee.schemas import FILE_LINE_SCHEMA
from matinee.sources.tables import read_table
from tests.support import rows


@pytest.fixture
def lines(spark):
    return lambda *texts: spark.createDataFrame(
        [("f", line_no, text) for line_no, text in enumerate(texts)], FILE_LINE_SCHEMA
    )


@pytest.fixture
def messages(spark):
    return lambda *values: spark.createDataFrame(
        [(message_id, "any", value) for message_id, value in enumerate(values)],
        "message_id bigint, topic string, value string",
    )


def test_rating_parser_ignores_extra_fields_and_does_not_trim_whitespace(lines):
    valid = ["007,2,4", "1,-2,-1.50,x,y", "999999999999999999,1,0,"]
    malformed = [
        "",
        "userId,movieId,rating",
        "1,2",
        " 1,2,3",
        "1,2,3 ",
        "1,2,NaN",
        "1,2,3.",
        "1,2,3\n",
    ]
    lines_df = lines(*valid, *malformed, "1234567890123456789,1,1")
    assert rows(parsing.parse_rating_lines(lines_df, "line_no")) == [
        (0, 7, 2, 4.0),
        (1, 1, -2, -1.5),
        (2, 999999999999999999, 1, 0.0),
    ]
    assert parsing.find_malformed_rating_lines(lines_df).count() == len(malformed) + 1


def test_movie_lines_round_trip_through_csv_writer(lines):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a ,"\\é|', k=rng.randrange(7))) for _ in range(600)]
    texts += ['"' * 20_000, "x," * 20_000]
    movies = [
        (movie_id, *pair) for movie_id, pair in enumerate(zip(texts[::2], texts[1::2]))
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(movies)
    parsed_df = parsing.parse_movie_lines(lines(*buffer.getvalue().splitlines()))
    assert rows(parsed_df) == [
        (key, title or None, genres or None) for key, title, genres in movies
    ]


def test_malformed_movie_lines_are_rejected(lines):
    lines_df = lines(
        "1,a", "1,a,b,c", '1,"a,b', '1,a"b,c', '1,"a"b,c', '"1",a,b', "x,a,b", ""
    )
    assert parsing.parse_movie_lines(lines_df).isEmpty()
    assert rows(parsing.find_malformed_movie_lines(lines_df)) == rows(lines_df)


def test_messages_are_routed_by_last_field(messages):
    messages_df = messages(
        "5,r,Drama,m", "1,2,3,m,r", None, "", "1,2,3,R", "5,Title,m", "1,2,r"
    )
    assert rows(parsing.movies_from_messages(messages_df)) == [(0, 5, "r", "Drama")]
    assert rows(parsing.ratings_from_messages(messages_df)) == [(1, 1, 2, 3.0)]
    reasons = [reason for *_, reason in rows(parsing.rejected_messages(messages_df))]
    assert reasons == ["empty", "empty", "no_flag", "bad_movie", "bad_rating"]


def test_lenient_routing_accepts_flag_in_any_field_and_ignores_quoting(messages):
    messages_df = messages(
        '1,"Ferry, The",Drama,m', "2,Short,m", "3,,x,m", "4,5,3,r,m", "6,r,Drama,m"
    )
    assert rows(parsing.parse_movies_lenient(messages_df)) == [
        (1, '"Ferry', ' The"'),
        (2, "Short", "m"),
        (3, "", "x"),
        (4, "5", "3"),
        (6, "r", "Drama"),
    ]
    assert rows(parsing.parse_ratings_lenient(messages_df)) == [(4, 5, 3.0)]


def test_each_message_is_routed_to_exactly_one_output(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    routes = [parsing.movies_from_messages, parsing.ratings_from_messages]
    routed_ids = [
        row[0]
        for route in [*routes, parsing.rejected_messages]
        for row in rows(route(messages_df))
    ]
    assert sorted(routed_ids) == [row[0] for row in rows(messages_df)]


def test_repeated_headers_are_dropped_even_if_parseable_as_movies(lines):
    lines_df = lines("1,Header,x", "1,Real,x", "2,First,x", "1,Header,x", "2,,x")
    assert rows(parsing.parse_titles(lines_df)) == [(1, "Real"), (2, None)]

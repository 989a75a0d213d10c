"""Check jobs against hand-computed results on a small synthetic dataset."""

import math
from datetime import date, datetime

import pytest

from matinee.plans import insights, profiling, recommendations, reports, upserts
from matinee.streaming import consumers, live_model, live_reports, messages, strict
from tests.support import assert_no_slow_operators, rows, write_tables

MOON = "Moon (1993)"
MIST = "Mist (2001)"
KITE = "Kite (1993)"
NEW = "9 Lives"
PAST = datetime(2020, 1, 1)
DAY_1 = date(2024, 1, 1)
DAY_8 = date(2024, 1, 8)
SLOT_1 = datetime(2024, 1, 1)
SLOT_2 = datetime(2024, 1, 1, 0, 0, 20)
JAN_8_NOON = datetime(2024, 1, 8, 12)


def _make_raw_line_rows(*lines):
    return [("file.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]


INPUT_TABLES = {
    "movies": [
        (1, MOON, "Drama|War"),
        (2, MIST, "Drama"),
        (3, KITE, "Comedy"),
        (4, NEW, "War"),
    ],
    "ratings_history": [
        (4169, 1, 5.0, PAST),
        (4169, 1, 3.0, PAST),
        (7, 1, 4.0, PAST),
        (7, 2, 0.0, PAST),
        (9, 99, 5.0, PAST),
        (None, 1, 1.0, PAST),
    ],
    "ratings_live": [
        (1, 7, 3, 4.5, SLOT_1, SLOT_1),
        (2, 8, 2, 1.0, JAN_8_NOON, JAN_8_NOON),
        (3, 8, 2, math.nan, JAN_8_NOON, JAN_8_NOON),
    ],
    "target_users": [(8,)],
    "movie_file_lines": _make_raw_line_rows(
        "id,title,genres", "1,Moon,Drama", "2,Mist,"
    ),
    "history_file_lines": _make_raw_line_rows(*["4169,2,3"] * 20, "7,1,4", "broken"),
    "rating_file_lines": _make_raw_line_rows("user,movie,rating", "8,1,2"),
    "topic_messages": [
        (1, "movies", SLOT_1, "1,Moon 1993,Drama,m"),
        (2, "ratings", SLOT_1, "8,1,0,r"),
        (3, "ratings", SLOT_1, "8,3,5,r"),
        (4, "ratings", SLOT_2, "8,r"),
        (5, "movies", SLOT_2, "1,Noon,Drama,m"),
        (6, "movies", SLOT_2, "3,Kite,,m"),
    ],
}

EXPECTED = {
    reports.report_max_min_ratings: [
        (1, MOON, 5.0, 3.0, 2),
        (2, MIST, 1.0, 0.0, 2),
        (3, KITE, 4.5, 4.5, 1),
    ],
    reports.report_titles_with_year: [(1, MOON), (3, KITE)],
    reports.report_titles_sorted: [(1, 2, MIST), (2, 1, MOON)],
    reports.report_movies_rated_by_user: [(4169, 2)],
    reports.report_top_ten_ratings: [
        *[(1, MOON, 3.0), (1, MOON, 4.0), (1, MOON, 5.0)],
        *[(2, MIST, 0.0), (2, MIST, 1.0), (3, KITE, 4.5)],
    ],
    reports.report_active_users: [(7, 3), (8, 1), (9, 1), (4169, 2)],
    reports.report_ratings_above_4: [(1, MOON, 5.0), (3, KITE, 4.5)],
    reports.report_rated_movies_with_genres: [
        *[(1, MOON, rating, "Drama|War") for rating in (3.0, 4.0, 5.0)],
        *[(2, MIST, 0.0, "Drama"), (2, MIST, 1.0, "Drama"), (3, KITE, 4.5, "Comedy")],
    ],
    reports.report_liked_disliked: [(7, KITE, 4.5), (7, MIST, 0.0), (4169, MOON, 5.0)],
    reports.report_zero_ratings: [(7, MIST, 0.0)],
    insights.titles_per_release_year: [
        (None, 1, NEW),
        (1993, 2, KITE),
        (2001, 1, MIST),
    ],
    insights.titles_per_initial: [
        ("#", 1, NEW, NEW),
        ("K", 1, KITE, KITE),
        ("M", 2, MIST, MOON),
    ],
    insights.top_ten_movies_per_user: [
        *[(7, 1, 3, KITE, 4.5), (7, 2, 1, MOON, 4.0), (7, 3, 2, MIST, 0.0)],
        *[(8, 1, 2, MIST, 1.0), (4169, 1, 1, MOON, 5.0)],
    ],
    insights.top_movie_per_genre: [
        ("Comedy", 3, KITE, 4.5, 1),
        ("Drama", 1, MOON, 4.0, 3),
        ("War", 1, MOON, 4.0, 3),
    ],
    insights.most_liked_and_disliked_movies: [
        (1, MOON, 1, 0, True, False),
        (2, MIST, 0, 1, False, True),
        (3, KITE, 1, 0, False, False),
    ],
    insights.movies_unrated_by_user: [(2, MIST), (3, KITE), (4, NEW)],
    insights.movies_rated_above_4: [(1, MOON), (3, KITE)],
    insights.movies_never_rated: [(4, NEW, "War")],
    insights.rating_profile_per_user: [
        (7, 3, 3, 3, 8.5 / 3, 1, 1, "Comedy"),
        (8, 1, 1, 1, 1.0, 0, 0, None),
        (9, 1, 0, 1, 5.0, 1, 0, None),
        (4169, 2, 2, 1, 4.0, 1, 0, "Drama"),
    ],
    insights.genre_rating_summary: [
        ("Comedy", 1, 1, 1, 4.5, 4.5, 4.5),
        ("Drama", 2, 5, 3, 5.0, 0.0, 2.6),
        ("War", 2, 3, 2, 5.0, 3.0, 4.0),
    ],
    profiling.rating_graph_components: [
        *[("movie", movie, 7, 3, 3) for movie in (1, 2, 3)],
        *[("movie", 99, 9, 1, 1), ("user", 7, 7, 3, 3), ("user", 8, 7, 3, 3)],
        *[("user", 9, 9, 1, 1), ("user", 4169, 7, 3, 3)],
    ],
    upserts.upsert_max_min_ratings: [
        (1, MOON, 5.0, 3.0, 2, "unchanged"),
        (2, MIST, 1.0, 0.0, 2, "updated"),
        (3, KITE, 4.5, 4.5, 1, "inserted"),
    ],
    upserts.upsert_active_users: [
        (7, 2, DAY_8),
        (8, 1, DAY_8),
        (9, 1, DAY_8),
        (4169, 2, DAY_8),
    ],
    upserts.upsert_top_ten_movies: [
        (1, MOON, 5.0, DAY_8),
        (2, MIST, 1.0, DAY_8),
        (3, KITE, 4.5, DAY_1),
    ],
    upserts.upsert_liked_disliked: [(7, KITE, 4.5, DAY_1), (4169, MOON, 5.0, None)],
    upserts.merge_movie_catalog: [
        (1, "Noon", "Drama", "updated"),
        (2, "Mist", None, "unchanged"),
        (3, "Kite", None, "inserted"),
    ],
    upserts.merge_latest_ratings: [
        *[
            (7, 1, 4.0, PAST, "history"),
            (7, 2, 0.0, PAST, "history"),
            (7, 3, 4.5, SLOT_1, "live"),
        ],
        *[(8, 2, 1.0, JAN_8_NOON, "live"), (9, 99, 5.0, PAST, "history")],
        (4169, 1, 5.0, PAST, "history"),
    ],
    recommendations.recommend_new_movies_by_genre: [(4169, 1, 4, NEW, math.sqrt(0.5))],
    live_reports.stream_approx_genre_audience: [
        (DAY_1, "Comedy", 1, 1),
        (DAY_8, "Drama", 1, 1),
    ],
    messages.stream_message_counts: [
        (SLOT_1, "movies", 1, 1, 0, 0, 0),
        (SLOT_1, "ratings", 2, 0, 2, 0, 0),
        (SLOT_2, "movies", 2, 2, 0, 0, 0),
        (SLOT_2, "ratings", 1, 0, 1, 0, 0),
    ],
    messages.stream_match_ratings_to_movies: [
        (2, 8, 1, 0.0, "Moon 1993", False),
        (3, 8, 3, 5.0, "Kite", True),
    ],
    consumers.consume_topics_per_batch: [(1, "Noon", 4.0, 4.0, 1)],
    consumers.consume_topics_cumulative: [
        *[("activeusers", 7, 1), ("activeusers", 8, 2), ("activeusers", 4169, 20)],
        *[("max_min_ratings", 1, 2), ("max_min_ratings", 3, 1)],
        ("mostlikedanddisliked_movies", 8, None),
        ("movietitles_above_4_ratings", 3, None),
        ("not_rated_movies", 8, None),
        *[
            ("ratedmovies_base_on_genres", 1, None),
            ("ratedmovies_base_on_genres", 3, None),
        ],
        *[("top10movies", 1, None), ("top10movies", 3, None)],
    ],
    consumers.files_to_result_tables: [
        (1, "Moon", 4.0, 2.0, 2),
        (2, "Mist", 3.0, 3.0, 1),
    ],
    strict.consume_topics_strict: [
        (SLOT_1, 3, 0, None, None, 1, 2),
        (SLOT_2, 3, 1, 4, 3, 3, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    result = job(spark, data_dir)
    assert rows(result) == EXPECTED[job]
    assert_no_slow_operators(result)


def test_logs_holdout_metrics_per_batch(spark, data_dir):
    actual = sorted(consumers.consume_topics_score_holdout(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [(SLOT_1, 23), (SLOT_2, 21)]
    for row in actual:
        assert row.train_count + row.test_count == row.rating_count
        assert 0 < row.scored_count <= row.test_count
        assert row.mae == pytest.approx(row.rmse) and row.rmse < 0.1


def test_model_tables_accumulate_results_for_default_user(spark, data_dir):
    actual = rows(consumers.accumulate_model_tables_per_batch(spark, data_dir))
    top_n_scores = {
        row[1:3]: row[3] for row in actual if row[0] == "top_n_recommendations"
    }
    predictions = [row[1:] for row in actual if row[0] == "predict_ratings"]
    assert top_n_scores.keys() <= {(4169, "Moon"), (4169, "Mist"), (4169, "movie 3")}
    assert top_n_scores[4169, "Mist"] == pytest.approx(3, abs=0.1)
    assert predictions in (
        [(None, None, pytest.approx(3, abs=0.1))] * count for count in (1, 2)
    )


def test_recommendations_start_in_week_of_first_rating(spark, data_dir):
    actual = rows(live_model.stream_retrain_recommender(spark, data_dir))
    assert [(*row[:3], row[5]) for row in actual] == [
        (DAY_8, 8, rank, 7) for rank in (1, 2, 3, 4)
    ]
    scores = {movie: score for *_, movie, score, _ in actual}
    assert scores.keys() == {1, 2, 3, 99} and scores[2] == pytest.approx(1, abs=0.1)

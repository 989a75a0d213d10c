"""Compare each job that can be expressed in SQL against its reference query."""

from functools import partial

import pytest

from matinee.plans import (
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    profiling,
    profiling_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    upserts,
    upserts_sql,
)
from matinee.plans.user_recommender import UserRecommender
from matinee.recommender.settings import ModelSettings
from matinee.streaming import (
    consumers,
    consumers_sql,
    live_reports,
    live_reports_sql,
    messages,
    messages_sql,
    strict,
    strict_sql,
)
from tests.support import assert_matches_sql, assert_no_slow_operators
from tests.test_by_hand import EXPECTED

SQL_BY_JOB = {
    reports.union_history_and_live: reports_sql.ALL_RATINGS,
    reports.report_max_min_ratings: reports_sql.MAX_MIN_RATINGS,
    reports.report_titles_with_year: reports_sql.TITLES_WITH_YEAR,
    reports.report_titles_sorted: reports_sql.TITLES_SORTED,
    reports.report_movies_rated_by_user: reports_sql.MOVIES_RATED_BY_USER,
    reports.report_top_ten_ratings: reports_sql.TOP_RATINGS,
    reports.report_active_users: reports_sql.ACTIVE_USERS,
    reports.report_ratings_above_4: reports_sql.RATINGS_ABOVE_4,
    reports.report_rated_movies_with_genres: reports_sql.RATED_MOVIES_WITH_GENRES,
    reports.report_liked_disliked: reports_sql.LIKED_DISLIKED,
    reports.report_zero_ratings: reports_sql.ZERO_RATINGS,
    reports.refresh_report_tables: reports_sql.REPORT_TABLE_KEYS,
    insights.titles_per_release_year: insights_sql.TITLES_PER_RELEASE_YEAR,
    insights.titles_per_initial: insights_sql.TITLES_PER_INITIAL,
    insights.top_ten_movies_per_user: insights_sql.TOP_MOVIES_PER_USER,
    insights.top_ten_movies_by_mean: insights_sql.TOP_MOVIES_BY_MEAN,
    insights.top_movie_per_genre: insights_sql.TOP_MOVIE_PER_GENRE,
    insights.most_liked_and_disliked_movies: insights_sql.LIKES_AND_DISLIKES,
    insights.movies_unrated_by_user: insights_sql.MOVIES_UNRATED_BY_USER,
    insights.movies_rated_above_4: insights_sql.MOVIES_RATED_ABOVE_4,
    insights.movies_never_rated: insights_sql.MOVIES_NEVER_RATED,
    insights.rating_profile_per_user: insights_sql.USER_PROFILES,
    insights.genre_rating_summary: insights_sql.GENRE_SUMMARY,
    profiling.audit_rating_quality: profiling_sql.RATING_FAULTS,
    profiling.ratings_without_movie: profiling_sql.UNKNOWN_MOVIES,
    profiling.rating_arrival_delays: profiling_sql.ARRIVAL_DELAYS,
    ingest.publish_files_to_topics: ingest_sql.PUBLISHED_MESSAGES,
    ingest.load_history_files: ingest_sql.LOADED_HISTORY,
    ingest.validate_history_files: ingest_sql.HISTORY_FILE_VERDICTS,
    ingest.load_movie_titles: ingest_sql.MOVIE_TITLES,
    upserts.upsert_max_min_ratings: upserts_sql.MERGED_MAX_MIN_RATINGS,
    upserts.upsert_active_users: upserts_sql.STORED_ACTIVE_USERS,
    upserts.upsert_top_ten_movies: upserts_sql.STORED_TOP_MOVIES,
    upserts.upsert_liked_disliked: upserts_sql.STORED_OPINIONS,
    upserts.merge_movie_catalog: upserts_sql.MERGED_CATALOG,
    upserts.merge_latest_ratings: upserts_sql.LATEST_RATINGS,
    recommendations.popular_unseen_movies: recommendations_sql.POPULAR_UNSEEN_MOVIES,
    recommendations.co_liked_movies: recommendations_sql.CO_LIKED_MOVIES,
    recommendations.recommend_new_movies_by_genre: recommendations_sql.NEW_MOVIES_BY_GENRE,
    recommendations.rating_bias_baseline: recommendations_sql.ADJUSTED_MEANS,
    messages.stream_parse_ratings: messages_sql.SENT_RATINGS,
    messages.stream_parse_movies: messages_sql.SENT_MOVIES,
    messages.quarantine_bad_messages: messages_sql.REJECTED_MESSAGES,
    messages.stream_message_counts: messages_sql.TRAFFIC,
    messages.stream_match_ratings_to_movies: messages_sql.MATCHED_RATINGS,
    live_reports.stream_max_min_ratings: reports_sql.MAX_MIN_RATINGS,
    live_reports.stream_current_ratings: live_reports_sql.CURRENT_RATINGS,
    live_reports.stream_active_users: live_reports_sql.DAILY_LEADERBOARDS,
    live_reports.stream_liked_disliked: live_reports_sql.OPINION_FEED,
    live_reports.stream_drop_resent_ratings: live_reports_sql.DEDUPLICATED_RATINGS,
    live_reports.stream_daily_movie_ratings: live_reports_sql.DAILY_RATING_STATS,
    live_reports.stream_trending_movies: live_reports_sql.TRENDING_MOVIES,
    consumers.consume_topics_per_batch: consumers_sql.PER_BATCH_MAX_MIN_RATINGS,
    consumers.consume_topics_cumulative: consumers_sql.CUMULATIVE_REPORT_KEYS,
    consumers.files_to_result_tables: consumers_sql.PUBLISHED_MAX_MIN_RATINGS,
    strict.consume_topics_strict: strict_sql.FAILURES_AND_STORED_ROWS,
}


@pytest.fixture(autouse=True)
def short_training(monkeypatch):
    """Speed up the consumers' per-batch training, which does not affect the compared rows."""
    fast_recommender = partial(
        UserRecommender, settings=ModelSettings(rank=2, iterations=1)
    )
    monkeypatch.setattr(consumers, "UserRecommender", fast_recommender)


parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.mark.parametrize(
    "job",
    [job for job in SQL_BY_JOB if job not in EXPECTED],
    ids=lambda job: job.__name__,
)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    """Jobs in ``EXPECTED`` are excluded because test_by_hand runs them with default settings."""
    result = job(spark, sample_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], sample_dir)
    assert_no_slow_operators(result)


@parametrize_jobs
def test_matches_sql_on_edge_cases_without_broadcast(spark, odd_dir, no_broadcast, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.report_max_min_ratings, "usercount"),
        (reports.report_rated_movies_with_genres, "rating"),
    ],
)
def test_sorted_reports_are_in_descending_order(spark, sample_dir, job, column):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=True)

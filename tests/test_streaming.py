"""Tests that streaming jobs match batch results regardless of batch boundaries or restarts."""

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from matinee.functions.times import slot_number
from matinee.operators import parsing, reports
from matinee.operators.leaderboards import collect_periods
from matinee.operators.totals import movie_totals
from matinee.plans.common_sql import WITH_RATINGS
from matinee.plans.reports import refresh_reports
from matinee.plans.reports_sql import MAX_MIN_RATINGS
from matinee.plans.user_recommender import UserRecommender, unpack_history_and_titles
from matinee.recommender.model import FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.schemas import MESSAGE_SCHEMA, RATING_COLUMNS
from matinee.sinks.result_store import REPORT_TABLES, ResultStore
from matinee.sinks.tables import KeyedTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_history, read_live, read_movies, read_table
from matinee.sources.text_files import restore_files
from matinee.streaming import live_reports, live_reports_sql, messages, messages_sql
from matinee.streaming.consumers import BatchConsumer, BatchTrainer, CumulativeConsumer
from matinee.streaming.consumers_sql import PER_BATCH_MAX_MIN_RATINGS
from matinee.streaming.live_model import WeeklyRetraining
from matinee.streaming.strict import StrictLoader
from tests.support import (
    assert_top_k_matches_brute_force,
    assert_matches_sql,
    rows,
    run_sql,
    vectors,
)

FAST_MODEL_SETTINGS = ModelSettings(rank=3, iterations=2)
PER_USER_REPORTS = {
    "mostlikedanddisliked_movies": reports.liked_disliked,
    "not_rated_movies": reports.zero_ratings,
}
EXACT_GENRE_AUDIENCE_SQL = f"""{WITH_RATINGS}
SELECT arrived_on, genre, count(*) AS rating_count, count(DISTINCT userid) AS approx_usercount
FROM live JOIN movie_genres USING (movieid) GROUP BY ALL
"""


def crash_and_resume(job_factory, replay):
    """Crash a job between writing and committing its second batch, then restart it."""
    job, processed_loads = job_factory(), []
    original_process = job.process

    def process_then_crash(batch, load):
        original_process(batch, load)
        processed_loads.append(load)
        if len(processed_loads) == 2:
            raise RuntimeError("planned crash")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.play(replay)
    return job_factory().play(replay)


@pytest.mark.parametrize(
    ("kind", "static_inputs", "sql"),
    [
        (live_reports.MovieExtremes, [read_movies, read_history], MAX_MIN_RATINGS),
        (live_reports.CurrentRatings, [], live_reports_sql.CURRENT_RATINGS),
        (
            live_reports.DailyLeaderboard,
            [read_history],
            live_reports_sql.DAILY_LEADERBOARDS,
        ),
        (live_reports.OpinionFeed, [read_movies], live_reports_sql.OPINION_FEED),
        (live_reports.ResentFilter, [], live_reports_sql.DEDUPLICATED_RATINGS),
        (live_reports.DailyFigures, [], live_reports_sql.DAILY_RATING_STATS),
        (live_reports.TrendingMovies, [read_movies], live_reports_sql.TRENDING_MOVIES),
        (live_reports.GenreAudience, [read_movies], EXACT_GENRE_AUDIENCE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_handle_out_of_order_ratings(
    spark, odd_dir, tmp_path, kind, static_inputs, sql
):
    replay = Replay(read_live(spark, odd_dir), F.pmod(F.hash("arrival_no"), F.lit(3)))
    static_dfs = [read(spark, odd_dir) for read in static_inputs]
    job = crash_and_resume(
        lambda: kind(replay.stream, str(tmp_path), *static_dfs), replay
    )
    assert_matches_sql(job.read(), sql, odd_dir)


def test_late_undated_and_future_ratings_are_quarantined(spark, odd_dir, tmp_path):
    live = read_live(spark, odd_dir)
    replay = Replay.in_order(live, F.col("arrival_no"), portions=2)
    job = live_reports.DailyFigures(replay.stream, str(tmp_path)).play(replay)
    quarantine_counts = dict(job.set_aside.read().groupBy("reason").count().collect())
    assert set(quarantine_counts) == {"late", "undated", "future"}
    on_time_count = sum(row.rating_count for row in job.read().collect())
    assert on_time_count + sum(quarantine_counts.values()) == live.count()


@pytest.fixture
def sent(spark, odd_dir):
    return read_table(spark, odd_dir, "topic_messages")


@pytest.fixture
def history(spark, odd_dir):
    return parsing.parse_rating_lines(read_table(spark, odd_dir, "history_file_lines"))


@pytest.fixture(scope="module")
def history_path(spark, odd_dir):
    return restore_files(spark, odd_dir, "history_file_lines")


def test_traffic_monitor_counts_messages_weeks_out_of_order(sent, odd_dir, tmp_path):
    shifted = sent.withColumn("arrived_at", F.expr("arrived_at + INTERVAL 30 DAYS"))
    replay = Replay(sent.union(shifted), F.pmod(F.hash("message_id"), F.lit(3)))
    job = crash_and_resume(
        lambda: messages.TrafficMonitor(replay.stream, str(tmp_path)), replay
    )
    counts = run_sql(messages_sql.TRAFFIC, odd_dir)
    expected = [
        (slot + timedelta(days), *rest) for slot, *rest in counts for days in (0, 30)
    ]
    assert rows(job.read()) == sorted(expected)


def test_ratings_join_to_first_movie_message_regardless_of_order(
    sent, odd_dir, tmp_path
):
    replay = Replay(sent, F.pmod(F.hash("message_id"), F.lit(4)))
    job = crash_and_resume(
        lambda: messages.RatingMatcher(replay.stream, str(tmp_path)), replay
    )
    assert_matches_sql(job.read(), messages_sql.MATCHED_RATINGS, odd_dir)
    assert (
        job.read().count() + job.waiting().count()
        == parsing.ratings_from_messages(sent).count()
    )


def test_cumulative_consumer_matches_backfill_after_write_failure(
    spark, sent, history, history_path, odd_dir, tmp_path, monkeypatch
):
    replay = Replay(sent, F.pmod(F.hash("message_id"), F.lit(3)))
    root = str(tmp_path / "streamed")
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args):
        if table.path.endswith("max_min_ratings") and not table.read().isEmpty():
            raise OSError("planned outage")
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        CumulativeConsumer(replay.stream, history_path, ResultStore(spark, root)).play(
            replay
        )
    job = CumulativeConsumer(
        replay.stream, history_path, ResultStore(spark, root)
    ).play(replay)

    movies = parsing.get_latest_per_movie(
        parsing.movies_from_messages(sent), "message_id"
    )
    ratings = history.union(parsing.ratings_from_messages(sent).select(RATING_COLUMNS))
    backfill = ResultStore(spark, str(tmp_path / "backfill"))
    refresh_reports(backfill, movies, ratings)
    assert rows(job.store.report_keys()) == rows(backfill.report_keys())
    for name in REPORT_TABLES.keys() - PER_USER_REPORTS.keys():
        assert rows(job.store[name].read()) == rows(backfill[name].read()), name
    for name, report in PER_USER_REPORTS.items():
        table = job.store[name]
        assert set(rows(table.read())) <= set(
            rows(report(movies, ratings).to(table.schema))
        )
    assert rows(job.ledger.bad_messages.read()) == rows(parsing.rejected_messages(sent))
    rating_pattern = re.compile(r"(-?[0-9]{1,18},){2}-?[0-9]{1,9}([.][0-9]+)?(,.*)?")
    lines = run_sql("SELECT file_name, line FROM history_file_lines", odd_dir)
    malformed = sorted(row for row in lines if not rating_pattern.fullmatch(row[1]))
    assert rows(job.ledger.bad_lines.read()) == malformed != []


def _make_replay(spark, *batches):
    """Build a replay of synthetic messages, with one micro-batch per list of values."""
    arrived_at = datetime(2024, 1, 1)
    data = [
        (100 * batch_id + offset, "any", arrived_at, value)
        for batch_id, values in enumerate(batches)
        for offset, value in enumerate(values)
    ]
    return Replay(
        spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1),
        F.expr("message_id div 100"),
    )


def test_cumulative_model_tables_reflect_only_latest_model(spark, odd_dir, tmp_path):
    history_path, titles = unpack_history_and_titles(spark, odd_dir)
    recommender = UserRecommender(titles, settings=FAST_MODEL_SETTINGS)
    store = ResultStore(spark, str(tmp_path))
    replay = _make_replay(
        spark, ["4169,800,5,r"] * 30, ["4169,800,-9,r", "4169,801,9,r"] * 45
    )
    job = CumulativeConsumer(replay.stream, history_path, store, recommender)
    rating_counts, top_titles = [], []
    while replay.release_next():
        ratings = job.catch_up().ledger.ratings.read()
        latest = recommender.table_rows(
            recommender.scores(recommender.hold_out(ratings).model)
        )
        for name, expected in latest.items():
            assert rows(store[name].read()) == rows(expected.to(store[name].schema))
        rating_counts.append(ratings.count())
        top_titles.append(
            {row.title for row in store["top_n_recommendations"].read().collect()}
        )
    assert (
        len(top_titles[0]) == len(top_titles[1]) == 5 and top_titles[0] != top_titles[1]
    )
    metrics = sorted(job.errors.read().collect())
    assert [row.rating_count for row in metrics] == rating_counts
    assert all(0 < row.mae <= row.rmse for row in metrics)


def test_rows_read_per_batch_do_not_grow_with_history_size(
    spark, tmp_path, monkeypatch
):
    read_parquet = DataFrameReader.parquet

    def count_rows_read(history_size):
        row_counts = []
        csv_path = tmp_path / f"{history_size}.csv"

        def count_and_read(reader, *paths):
            row_counts.extend(pq.read_table(path).num_rows for path in paths)
            return read_parquet(reader, *paths)

        csv_path.write_text(
            "".join(f"{n % 100},{n % 101},{n % 6}\n" for n in range(history_size))
        )
        replay = _make_replay(
            spark, [f"{n},Movie {n},,m" for n in range(99)], ["7,7,5,r"]
        )
        store = ResultStore(spark, str(tmp_path / f"store-{history_size}"))
        job = CumulativeConsumer(replay.stream, str(csv_path), store)
        with monkeypatch.context() as patch:
            while replay.release_next():
                job.catch_up()
                patch.setattr(DataFrameReader, "parquet", count_and_read)
        return sum(row_counts)

    assert 0 < count_rows_read(10_000) <= count_rows_read(1000)


def test_consumer_fails_when_store_is_dropped(spark, history_path, tmp_path):
    replay = _make_replay(spark, ["1,2,3,r"])
    job = BatchTrainer(replay.stream, history_path, ResultStore(spark, str(tmp_path)))
    ResultStore.reset(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="has been dropped"):
        job.play(replay)


def test_malformed_message_fails_batch_until_quarantined(spark, tmp_path):
    replay = _make_replay(
        spark, ["1,2,3,r", "no flag"], ["2,Title,,m", "1,2,r", None, "4,5,1,r"]
    )
    for _ in range(2):
        loader = StrictLoader(replay.stream, str(tmp_path))
        with pytest.raises(
            StreamingQueryException, match="2 bad messages.* the id 101"
        ):
            loader.play(replay)
        assert (rows(loader.movies.read()), rows(loader.ratings.read())) == (
            [],
            [(0, 1, 2, 3.0)],
        )
    loader.gate.set_refused_aside()
    loader.gate.set_refused_aside()
    assert [row[0] for row in rows(loader.play(replay).ratings.read())] == [0, 103]
    assert [row[0] for row in rows(loader.gate.set_aside.read())] == [101, 102]


def test_multi_slot_batches_match_sequential_slot_processing(
    spark, sent, history, history_path, tmp_path
):
    with_period = sent.withColumn("period", slot_number(F.col("arrived_at")))
    sequential = ResultStore(spark, str(tmp_path / "in-turn"))
    for slot in collect_periods(with_period):
        batch = with_period.filter(F.col("period") == slot)
        movie_versions = parsing.parse_movies_lenient(batch, "message_id")
        movies = parsing.get_latest_per_movie(movie_versions, "message_id")
        ratings = history.union(parsing.parse_ratings_lenient(batch))
        rated_movies = movies.join(movie_totals(ratings), "movieid")
        sequential.write(reports.table_rows(movies, rated_movies, ratings))

    replay = Replay.in_order(sent, slot_number(F.col("arrived_at")), portions=2)
    batched = ResultStore(spark, str(tmp_path / "together"))
    job = crash_and_resume(
        lambda: BatchConsumer(replay.stream, history_path, batched), replay
    )
    job.process(sent.limit(0), "empty-batch")
    for name in REPORT_TABLES:
        assert rows(batched[name].read()) == rows(sequential[name].read()) != [], name


def test_slot_spanning_batches_is_fully_aggregated(
    spark, sent, odd_dir, history_path, tmp_path
):
    replay = Replay(sent, F.expr("message_id div 200"))
    store = ResultStore(spark, str(tmp_path))
    BatchConsumer(replay.stream, history_path, store).play(replay)
    assert_matches_sql(
        store["max_min_ratings"].read(), PER_BATCH_MAX_MIN_RATINGS, odd_dir
    )


def test_model_tables_accumulate_results_across_slots(
    spark, sent, history, odd_dir, tmp_path
):
    history_path, titles = unpack_history_and_titles(spark, odd_dir)
    recommender = UserRecommender(titles, settings=FAST_MODEL_SETTINGS)
    store = ResultStore(spark, str(tmp_path))
    slot_col = slot_number(F.col("arrived_at"))
    replay = Replay.in_order(sent, slot_col, portions=2)
    job = BatchTrainer(replay.stream, history_path, store, recommender, 2).play(replay)

    title_by_id = dict(titles.collect())
    expected_top_n = {}
    predictions = []
    rating_counts = []
    for slot in collect_periods(sent.select(slot_col.alias("period")))[::2]:
        live = parsing.parse_ratings_lenient(sent.filter(slot_col == slot))
        model = recommender.hold_out(history.union(live)).model
        user_factors = vectors(model.users)[4169]
        scores = {
            movie: user_factors @ factors
            for movie, factors in vectors(model.movies).items()
        }
        for movie in sorted(scores, key=scores.get)[-5:]:
            expected_top_n[title_by_id.get(movie) or f"movie {movie}"] = scores[movie]
        predictions.append(scores[2])
        rating_counts.append(history.count() + live.count())
    top_n = {
        title: rating
        for _, title, rating in rows(store["top_n_recommendations"].read())
    }
    assert top_n == pytest.approx(expected_top_n, rel=1e-3)
    stored_predictions = [rating for (rating,) in rows(store["predict_ratings"].read())]
    assert stored_predictions == pytest.approx(sorted(predictions), rel=1e-3)
    assert [row[1] for row in rows(job.errors.read())] == rating_counts


def test_retraining_runs_once_per_week_on_cumulative_ratings(spark, odd_dir, tmp_path):
    replay = Replay.in_order(read_live(spark, odd_dir), F.col("arrival_no"))
    args = (
        read_history(spark, odd_dir),
        read_table(spark, odd_dir, "target_users"),
        FAST_MODEL_SETTINGS,
    )
    job = crash_and_resume(
        lambda: WeeklyRetraining(replay.stream, str(tmp_path), *args), replay
    )
    job.close_week()
    job.close_week()

    models = rows(job.models.read())
    recs = rows(job.read())
    assert [week for week, _, _ in models] == [date(2024, 1, day) for day in (1, 8, 22)]
    assert len(list((tmp_path / "factors").iterdir())) == 3
    target_users = {user for (user,) in run_sql("FROM target_users", odd_dir)}
    for week, _, path in models:
        predicate = (
            f"arrived_on IS NULL OR arrived_on < DATE '{week + timedelta(days=7)}'"
        )
        raters = run_sql(
            f"{WITH_RATINGS} SELECT userid FROM ratings WHERE {predicate}", odd_dir
        )
        model, week_recs = FactorModel.load(spark, path), [
            row for row in recs if row[0] == week
        ]
        user_factors = vectors(model.users)
        target_factors = {
            user: user_factors[user] for (user,) in raters if user in target_users
        }
        assert_top_k_matches_brute_force(
            [row[1:5] for row in week_recs], target_factors, vectors(model.movies), 5
        )
        assert {row[5] for row in week_recs} == {len(raters)}

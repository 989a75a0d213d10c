"""Check shuffle, storage and memory usage, and that optimizations do not change results."""

import tracemalloc
import uuid
from contextlib import contextmanager
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from matinee import filesystem
from matinee.kernels.overlap import count_common_fans
from matinee.operators.insights import genre_summary, top_movies_per_user
from matinee.operators.reports import max_min_ratings, table_rows
from matinee.operators.split import split_ratings
from matinee.operators.totals import movie_totals
from matinee.recommender.biases import fit_biases
from matinee.recommender.blocks import PastRatings
from matinee.recommender.census import Census
from matinee.recommender.explanations import explain_recommendations
from matinee.recommender.neighbours import find_nearest_neighbours
from matinee.recommender.search import find_top_k_matches
from matinee.recommender.serving import lists_with_fallback
from matinee.recommender.settings import ModelSettings
from matinee.recommender.training import Trainer, train, train_warm_start
from matinee.runtime import materialize, working_in
from matinee.sizes import stored_bytes
from tests.support import physical_plan, rows


@pytest.fixture(scope="module")
def ratings(spark):
    cardinalities = {"userid": 300, "movieid": 200, "stars": 11}
    columns = [
        f"pmod(xxhash64(id, {n}), {n}) {name}" for name, n in cardinalities.items()
    ]
    df = spark.range(0, 12_000, 1, 1).selectExpr(*columns)
    return materialize(
        df.selectExpr("userid", "movieid", "stars / 2 rating"), "ratings"
    )


@contextmanager
def _measure_shuffle_bytes(spark):
    """Yield metrics whose ``shuffled`` field is set to the block's shuffle write bytes on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    # Ignore missing stages: long sessions evict skipped stages first, and those wrote no data.
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stages)
    )
    metrics.shuffled = sum(attempt.shuffleWriteBytes() for attempt in attempts)


def test_shuffle_size_does_not_grow_with_iterations(spark, ratings):
    trainer = Trainer(ratings, ratings_per_block=3000)
    with _measure_shuffle_bytes(spark) as one_iteration:
        trainer.train(ModelSettings(iterations=1))
    with _measure_shuffle_bytes(spark) as three_iterations:
        trainer.train(ModelSettings(iterations=3))
    assert 0 < three_iterations.shuffled < 1.1 * one_iteration.shuffled


def test_file_based_vector_exchange_gives_same_model_and_cleans_up(
    ratings, tmp_path, monkeypatch
):
    hot_user = "if(rating < 1, -1, userid)"
    hot_movie = "if(userid % 4 = 0, -1, movieid)"
    skewed = ratings.selectExpr(f"{hot_user} userid", f"{hot_movie} movieid", "rating")
    settings = ModelSettings(rank=3, iterations=2)
    trainer = Trainer(skewed, 3000)
    with working_in(f"{tmp_path}/work 100%"):
        saved_model = trainer.train(settings, f"{tmp_path}/model")
    assert list((tmp_path / "work 100%").iterdir()) == []
    monkeypatch.setattr("matinee.runtime.can_open", lambda uri: False)
    assert rows(saved_model.factors()) == rows(
        Trainer(skewed, 3000).train(settings).factors()
    )


@pytest.fixture(scope="module")
def model(ratings):
    return train(ratings, settings=ModelSettings(iterations=1))


@pytest.mark.parametrize("drop_untrained", [False, True])
def test_bulk_scoring_does_not_shuffle(
    spark, model, configure, monkeypatch, drop_untrained
):
    ids = "nullif(id % 310, 7) userid", "nullif(id * 7 % 205, 9) movieid"
    pairs = materialize(spark.range(0, 5000, 1, 2).selectExpr("id", *ids), "pairs")
    expected = rows(model.predict(pairs, drop_untrained))
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr("matinee.operators.joins._FACTS_PER_SCAN", 1000, raising=False)
    with _measure_shuffle_bytes(spark) as metrics:
        assert rows(model.predict(pairs, drop_untrained)) == expected
    assert metrics.shuffled == 0


def test_explanations_shuffle_less_than_one_vector_per_rating(
    spark, model, ratings, configure
):
    expected = [
        pytest.approx(row) for row in rows(explain_recommendations(model, ratings))
    ]
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    with _measure_shuffle_bytes(spark) as metrics:
        assert (
            rows(explain_recommendations(model, ratings, ratings_per_part=55))
            == expected
        )
    assert 0 < metrics.shuffled < 4 * model.settings.rank * ratings.count()


def test_bias_sweep_aggregates_by_id_before_shuffle(spark, ratings, configure):
    expected = [
        pytest.approx(row, abs=1e-12) for row in rows(fit_biases(ratings, sweeps=2))
    ]
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with _measure_shuffle_bytes(spark) as one_sweep:
        fit_biases(ratings, sweeps=1).collect()
    with _measure_shuffle_bytes(spark) as two_sweeps:
        assert rows(fit_biases(ratings, sweeps=2)) == expected
    assert 0 < two_sweeps.shuffled - one_sweep.shuffled < 60 * len(expected)


def test_co_like_counting_has_bounded_peak_memory():
    rng, count = np.random.default_rng(0), 80_000
    liked = np.concatenate(
        [rng.choice(20_000, 50, replace=False) for _ in range(count // 50)]
    )
    users = np.arange(count) // 50
    all_true = np.ones(count, bool)
    fans = np.bincount(liked)
    likes = pa.table(
        {
            "userid": users,
            "movieid": liked,
            "fans": fans[liked],
            "heavy_fans": 0 * liked,
        }
        | dict.fromkeys(["is_left", "is_right", "complete"], all_true)
    )
    tracemalloc.start()
    actual = count_common_fans(likes, k=2, at_least=2)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * 50 * count

    for movie in np.unique(liked)[::100]:
        shared = np.bincount(liked[np.isin(users, users[liked == movie])])
        others = [other for other in np.flatnonzero(shared >= 2) if other != movie]
        others.sort(
            key=lambda other: -shared[other]
            / (fans[movie] + fans[other] - shared[other])
        )
        similar_ids = actual["similar_movieid"].to_numpy()[
            actual["movieid"].to_numpy() == movie
        ]
        assert similar_ids.tolist() == others[:2]


def _assert_aggregates_in_bounded_partitions(report, ratings, monkeypatch):
    columns = "id movieid", "hex(id) title", "concat(id % 3, '|', id % 5) genres"
    movies = ratings.sparkSession.range(190).selectExpr(*columns)
    expected = rows(report(movies, ratings))
    monkeypatch.setattr("matinee.sizes._BYTES_PER_SHARE", 4000, raising=False)
    repartitioned = report(movies, ratings)
    scan_stage = (
        physical_plan(repartitioned).split("FileScan")[0].rpartition("Exchange hash")[2]
    )
    assert "Aggregate" not in scan_stage
    assert rows(repartitioned) == expected


def test_genre_summary_repartitions_before_aggregating(ratings, monkeypatch):
    _assert_aggregates_in_bounded_partitions(genre_summary, ratings, monkeypatch)


def test_max_min_ratings_repartitions_before_aggregating(ratings, monkeypatch):
    _assert_aggregates_in_bounded_partitions(max_min_ratings, ratings, monkeypatch)


def test_top_movies_per_user_repartitions_before_aggregating(ratings, monkeypatch):
    _assert_aggregates_in_bounded_partitions(top_movies_per_user, ratings, monkeypatch)


def _make_vectors_df(spark, id_col, count):
    values = np.random.default_rng(count).normal(size=(count, 20))
    records = list(
        enumerate((values / np.linalg.norm(values, axis=1, keepdims=True)).tolist())
    )
    df = spark.createDataFrame(records, f"{id_col} bigint, vector array<double>")
    return materialize(df.coalesce(1), "directions")


def test_neighbour_search_does_not_shuffle_items_to_every_shard(spark, monkeypatch):
    items = _make_vectors_df(spark, "item", 1200)
    with _measure_shuffle_bytes(spark) as metrics:
        actual = rows(find_nearest_neighbours(items, 5, shelf_size=400))
    assert 0 < metrics.shuffled < 2 * 1200 * 20 * 8
    monkeypatch.setattr("matinee.runtime.can_open", lambda uri: False)
    assert actual == [
        pytest.approx(row) for row in rows(find_nearest_neighbours(items, 5, 400))
    ]


def test_top_k_search_does_not_shuffle_queries_to_every_shard(spark, monkeypatch):
    inputs = _make_vectors_df(spark, "query", 400), _make_vectors_df(
        spark, "item", 1600
    )
    excluded = spark.range(0, 2000, 1, 1).selectExpr(
        "id % 410 query", "nullif(id % 1700, 3) item"
    )
    with _measure_shuffle_bytes(spark) as metrics:
        actual = rows(find_top_k_matches(*inputs, 20, 5, excluded, shelf_size=200))
    assert 0 < metrics.shuffled < 2 * (400 + 1600) * 20 * 8
    monkeypatch.setattr("matinee.runtime.can_open", lambda uri: False)
    assert actual == [
        pytest.approx(row)
        for row in rows(find_top_k_matches(*inputs, 20, 5, excluded, 200))
    ]


def test_half_iteration_files_are_smaller_than_raw_vectors(
    spark, tmp_path, monkeypatch
):
    columns = "id % 8000 userid", "id % 8001 movieid", "id % 11 / 2 rating"
    trainer = Trainer(
        spark.range(0, 24_000, 1, 1).selectExpr(*columns), ratings_per_block=12_000
    )
    step_sizes = []
    original_remove = filesystem.remove_own_folder

    def record_sizes_and_remove(spark, folder):
        for step_dir in tmp_path.glob("mail-*/*"):
            step_sizes.append(
                sum(file.stat().st_size for file in step_dir.glob("*.parquet"))
            )
        original_remove(spark, folder)

    monkeypatch.setattr(filesystem, "remove_own_folder", record_sizes_and_remove)
    with working_in(str(tmp_path)):
        trainer.train(ModelSettings(iterations=1))
    assert 0 < max(step_sizes) < 0.9 * 8000 * 20 * 4


def test_block_partitioning_shuffles_few_bytes_per_rating(spark, ratings):
    with _measure_shuffle_bytes(spark) as metrics:
        Trainer(ratings, ratings_per_block=3000)
    assert 0 < metrics.shuffled < 8 * ratings.count()


def test_training_cleans_up_intermediate_files(ratings, tmp_path):
    with working_in(str(tmp_path)):
        first = train(ratings, settings=ModelSettings(rank=3, iterations=1))
        second = train_warm_start(first, ratings, iterations=1)
    assert [folder.name.split("-")[0] for folder in tmp_path.iterdir()] == [
        "model",
        "model",
    ]
    assert first.factors().count() == second.factors().count() == 500


def test_incremental_split_matches_full_split_without_shuffling_history(spark, ratings):
    copies = ratings.filter("userid < 3").selectExpr(
        "userid", "movieid", "-(0 - rating) rating"
    )
    added = materialize(
        copies.union(copies.selectExpr("-userid", "movieid", "rating")), "added"
    )
    with _measure_shuffle_bytes(spark) as baseline:
        expected = rows(split_ratings(ratings.union(added)))
    with _measure_shuffle_bytes(spark) as metrics:
        actual = rows(split_ratings(added, copies_per_task=1, after=ratings))
    assert sorted(actual + rows(split_ratings(ratings))) == expected
    assert 0 < metrics.shuffled < baseline.shuffled / 4


@pytest.mark.parametrize(
    ("count", "movieid", "fits"),
    [
        (3, "-1L", True),
        (400, "id % 230 - 1", True),
        (1000, "5L", False),
        (4000, "id", False),
    ],
)
def test_history_blocks_are_reused_when_new_ratings_fit(
    spark, ratings, count, movieid, fits
):
    history = ratings.selectExpr(
        "userid", "if(userid % 9 = 0, -1, movieid) movieid", "rating"
    )
    columns = "id % 320 userid", f"{movieid} movieid", "id % 11 / 2 rating"
    added = materialize(spark.range(0, count, 1, 1).selectExpr(*columns), "added")
    past_ratings = PastRatings(history, 6000)
    settings = ModelSettings(rank=3, iterations=1)
    with _measure_shuffle_bytes(spark) as baseline:
        full_trainer = Trainer(history.union(added), 6000)
    with _measure_shuffle_bytes(spark) as metrics:
        incremental_trainer = Trainer(added, 6000, past_ratings)
    assert (metrics.shuffled < baseline.shuffled / 2) == fits
    expected = rows(full_trainer.train(settings).factors())
    expected = [(*row[:3], pytest.approx(row[3], abs=1e-6)) for row in expected]
    assert rows(incremental_trainer.train(settings).factors()) == expected


def test_random_initialization_does_not_shuffle_vectors(spark):
    columns = "id userid", "id % 100 movieid", "id % 11 / 2 rating"
    trainer = Trainer(
        spark.range(0, 8000, 1, 1).selectExpr(*columns), ratings_per_block=4000
    )
    with _measure_shuffle_bytes(spark) as metrics:
        trainer.train(ModelSettings(iterations=1))
    assert 0 < metrics.shuffled < 8000 * 20 * 4 / 3


def test_scoring_does_not_copy_saved_model(model, ratings, configure, tmp_path):
    expected = rows(model.predict(ratings))
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    with working_in(str(tmp_path)):
        assert rows(model.predict(ratings)) == expected
    assert list(tmp_path.iterdir()) == []
    filtered_model = replace(model, users=model.users.filter("userid = 7"))
    assert rows(filtered_model.predict(ratings, True)) == [
        row for row in expected if row[0] == 7
    ]


@pytest.mark.parametrize("table", ["mostlikedanddisliked_movies", "not_rated_movies"])
def test_report_partitions_stay_bounded_under_movie_skew(
    spark, ratings, monkeypatch, table
):
    movies = spark.range(190).selectExpr(
        "id movieid", "hex(id) title", "'Drama' genres"
    )
    skewed = ratings.selectExpr(
        "userid", "if(userid % 2 = 0, 1, movieid) movieid", "rating"
    )
    rated_movies = movies.join(movie_totals(skewed), "movieid")
    expected = rows(table_rows(movies, rated_movies, skewed)[table])
    monkeypatch.setattr("matinee.sizes._BYTES_PER_SHARE", 2000)
    actual = table_rows(movies, rated_movies, skewed)[table]
    assert max(actual.rdd.glom().map(len).collect()) < len(expected) / 4
    assert rows(actual) == expected


def _make_sparse_ratings_df(spark, users, movies):
    rating_expr = "pmod(xxhash64(id, 1), 11) / 2 rating"
    columns = (
        f"id % {users} userid",
        f"pmod(xxhash64(id), {movies}) movieid",
        rating_expr,
    )
    return materialize(spark.range(0, 24_000, 1, 2).selectExpr(*columns), "ratings")


def test_warm_start_shuffles_each_vector_once(spark, configure):
    trainer = Trainer(
        _make_sparse_ratings_df(spark, users=8000, movies=100), ratings_per_block=12_000
    )
    first, expected = (
        trainer.train(ModelSettings(iterations=count)) for count in (1, 2)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    with _measure_shuffle_bytes(spark) as metrics:
        second = trainer.train(first.settings, start=first)
    assert 0 < metrics.shuffled < 1.75 * 8000 * 20 * 4
    assert rows(second.factors()) == rows(expected.factors())


def test_small_query_set_does_not_shuffle_or_write_items(spark, configure, tmp_path):
    inputs = _make_vectors_df(spark, "query", 5), _make_vectors_df(spark, "item", 1600)
    expected = [pytest.approx(row) for row in rows(find_top_k_matches(*inputs, 20, 5))]
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    with working_in(str(tmp_path)), _measure_shuffle_bytes(spark) as metrics:
        assert rows(find_top_k_matches(*inputs, 20, 5, shelf_size=400)) == expected
    assert metrics.shuffled < 1600 * 8
    assert list(tmp_path.iterdir()) == []


def test_high_cardinality_counts_match_baseline_with_less_shuffle(spark, monkeypatch):
    ratings = _make_sparse_ratings_df(spark, users=8000, movies=8000)
    with _measure_shuffle_bytes(spark) as baseline:
        expected = Census.take(ratings)
    monkeypatch.setattr("matinee.sizes._BYTES_PER_SHARE", stored_bytes(ratings) / 2.5)
    with _measure_shuffle_bytes(spark) as metrics:
        actual = Census.take(ratings)
    assert 0 < metrics.shuffled < baseline.shuffled / 3
    assert (actual.total, rows(actual.ids)) == (24_000, rows(expected.ids))
    history_counts = Census.take(ratings.filter("rating < 4"))
    assert rows(Census.take(ratings.filter("rating >= 4"), history_counts).ids) == rows(
        expected.ids
    )


def test_fallback_recommendations_filter_users_without_shuffling_ratings(
    spark, model, configure
):
    pair = "id % 12000"
    ids = (
        f"pmod(xxhash64({pair}), 310) userid",
        f"pmod(xxhash64({pair}, 1), 205) movieid",
    )
    df = spark.range(0, 240_000, 1, 1).selectExpr(*ids, f"{pair} % 11 / 2 rating")
    ratings = materialize(df, "ratings")
    movies = spark.range(0, 190, 1, 1).selectExpr("id movieid", "hex(id) title")
    users = spark.range(0, 640, 1, 1).selectExpr("nullif(id % 320, 7) userid")
    expected = rows(lists_with_fallback(model, movies, ratings, users))
    assert {source for *_, source in expected} == {"model", "fold_in", "popular"}
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    with _measure_shuffle_bytes(spark) as metrics:
        assert rows(lists_with_fallback(model, movies, ratings, users)) == expected
    assert 0 < metrics.shuffled < 2 * 240_000


def test_large_split_matches_baseline_with_less_shuffle(spark, monkeypatch):
    edge_case_rating = "array(-0D, 0D, double('NaN'), NULL, -1D)[int(movieid % 5)]"
    skewed = _make_sparse_ratings_df(spark, users=600, movies=3000).selectExpr(
        f"if(userid < 200, {-(2**63)}L, nullif(userid, 300)) userid",
        f"if(movieid < 300, {2**63 - 1}L, nullif(movieid, 300)) movieid",
        f"if(rating = 0, {edge_case_rating}, rating) rating",
    )
    ratings = materialize(skewed, "ratings")
    columns = "userid", "movieid", "string(rating)", "side"
    with _measure_shuffle_bytes(spark) as baseline:
        expected = rows(split_ratings(ratings).selectExpr(*columns))
    monkeypatch.setattr("matinee.sizes._BYTES_PER_SHARE", stored_bytes(ratings) / 5.5)
    with _measure_shuffle_bytes(spark) as metrics:
        actual = split_ratings(ratings, copies_per_task=50)
        assert rows(actual.selectExpr(*columns)) == expected
    assert 0 < metrics.shuffled < baseline.shuffled / 2
    assert max(actual.filter("userid < 0").rdd.glom().map(len).collect()) < 8000 / 2


def test_saving_model_does_not_shuffle_movie_vectors(spark):
    trainer = Trainer(
        _make_sparse_ratings_df(spark, users=100, movies=8000), ratings_per_block=12_000
    )
    with _measure_shuffle_bytes(spark) as metrics:
        trained_model = trainer.train(ModelSettings(iterations=1))
    assert 0 < metrics.shuffled < trained_model.movies.count()


def test_exclusions_shuffle_few_bytes_per_pair(spark):
    inputs = _make_vectors_df(spark, "query", 100), _make_vectors_df(
        spark, "item", 1600
    )
    columns = "pmod(xxhash64(id), 100) query", "pmod(xxhash64(id, 1), 1600) item"
    excluded = spark.range(0, 100_000, 1, 1).selectExpr(*columns)
    expected = [
        pytest.approx(row) for row in rows(find_top_k_matches(*inputs, 20, 5, excluded))
    ]
    with _measure_shuffle_bytes(spark) as baseline:
        find_top_k_matches(*inputs, 20, 5, shelf_size=400).collect()
    with _measure_shuffle_bytes(spark) as metrics:
        assert (
            rows(find_top_k_matches(*inputs, 20, 5, excluded, shelf_size=400))
            == expected
        )
    assert 0 < metrics.shuffled - baseline.shuffled < 2 * 100_000


def test_sharding_items_does_not_shuffle_vectors(spark, tmp_path):
    items = _make_vectors_df(spark, "item", 1600)
    zero_vectors = items.selectExpr("-1 - item item", "array_repeat(0D, 20) vector")
    inputs = _make_vectors_df(spark, "query", 50), items.union(zero_vectors)
    expected = [pytest.approx(row) for row in rows(find_top_k_matches(*inputs, 20, 5))]
    with working_in(str(tmp_path)), _measure_shuffle_bytes(spark) as metrics:
        assert rows(find_top_k_matches(*inputs, 20, 5, shelf_size=640)) == expected
    assert 0 < metrics.shuffled < 1600 * 20 * 8 / 2
    (shards_dir,) = tmp_path.glob("shelves-*")
    shard_sizes = spark.read.parquet(str(shards_dir)).groupBy("shelf").count()
    assert rows(shard_sizes) == [(shard, 640) for shard in range(5)]


def test_fold_in_shuffles_only_movies_rated_by_new_users(spark, model):
    unrated = _make_vectors_df(spark, "item", 4000).selectExpr(
        "item + 1000 movieid", "1L rating_count", "CAST(vector AS array<float>) factors"
    )
    larger_model = replace(model, movies=model.movies.union(unrated))
    live = spark.range(0, 100, 1, 1).selectExpr(
        "id % 9 + 295 userid", "id movieid", "3.5D rating"
    )
    with _measure_shuffle_bytes(spark) as metrics:
        actual = larger_model.fold_in(live)
    assert 0 < metrics.shuffled < 4000 * 20 * 4 / 4
    assert rows(actual.users) == rows(model.fold_in(live).users) != []


def test_parallelizing_training_over_idle_cores_does_not_replicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr("matinee.recommender.blocks._FEWEST_PER_BLOCK", 8000)
    trainer = Trainer(
        _make_sparse_ratings_df(spark, users=4000, movies=4000),
        ratings_per_block=30_000,
    )
    with _measure_shuffle_bytes(spark) as metrics:
        trainer.train(ModelSettings(iterations=2))
    assert 0 < metrics.shuffled < 4000 * 20 * 4

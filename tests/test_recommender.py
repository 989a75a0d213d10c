"""Tests for the model jobs against their saved factors and held-out ratings."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from matinee.plans import recommendations as jobs
from matinee.plans import user_recommender
from matinee.plans.common_sql import WITH_RATINGS
from matinee.plans.ingest_sql import MOVIE_TITLES
from matinee.plans.recommendations_sql import POPULAR_UNSEEN_MOVIES
from matinee.recommender.explanations import explain_recommendations
from matinee.recommender.model import FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.recommender.training import train
from matinee.runtime import save_new
from matinee.sources.tables import read_ratings
from matinee.streaming import consumers, live_model
from tests.support import (
    assert_top_k_matches_brute_force,
    ridge,
    rows,
    run_sql,
    read_usable_ratings,
    vectors,
    write_tables,
)


@pytest.fixture(scope="module")
def model_paths():
    """Cache model paths so that jobs using the same ratings only train once."""
    return {}


@pytest.fixture
def saved(spark, monkeypatch, model_paths):
    """Return a function that loads the user and movie factors of the last model a job saved."""
    paths = []

    def train_cached(ratings_df):
        cache_key = ratings_df.semanticHash(), *ratings_df.inputFiles()
        if cache_key not in model_paths:
            train(ratings_df)
            model_paths[cache_key] = paths[-1]
        paths.append(model_paths[cache_key])
        return FactorModel.load(spark, paths[-1])

    def record_path_and_save(df, path, *args):
        if path.endswith("/users"):
            paths.append(path.removesuffix("/users"))
        return save_new(df, path, *args)

    def read_factors():
        model = FactorModel.load(spark, paths[-1])
        return vectors(model.users), vectors(model.movies)

    for module in ("blocks", "model"):
        monkeypatch.setattr(
            f"matinee.recommender.{module}.save_new", record_path_and_save
        )
    monkeypatch.setattr(jobs, "train", train_cached)
    return read_factors


def _rmse(pairs):
    return float(
        np.sqrt(np.mean([(predicted - actual) ** 2 for predicted, actual in pairs]))
    )


def _assert_user_factors_match_ridge(users, movies, ratings, reg_param=0.01):
    observed = defaultdict(list)
    for user, movie, rating in ratings:
        observed[user].append((movies[movie], rating))
    assert set(users) == set(observed)
    for user, pairs in observed.items():
        expected = ridge(pairs, reg_param)
        assert np.linalg.norm(users[user] - expected) <= 0.001 * np.linalg.norm(
            expected
        )


def _split_user_movie_factors(factor_rows):
    return [
        {row.id: np.array(row.factors) for row in factor_rows if row.side == side}
        for side in ("user", "movie")
    ]


def _titles(data_dir):
    return dict(run_sql("SELECT movieid, title FROM movies", data_dir))


def test_training_covers_all_ids_including_64_bit(spark, odd_dir):
    ratings = read_usable_ratings(odd_dir)
    result = jobs.als_train_factors(spark, odd_dir).collect()
    counts = Counter(
        node for u, m, _ in ratings for node in (("user", u), ("movie", m))
    )
    assert sorted(row[:3] for row in result) == sorted(
        (*node, n) for node, n in counts.items()
    )
    assert {len(row.factors) for row in result} == {20}
    _assert_user_factors_match_ridge(*_split_user_movie_factors(result), ratings)


def test_hot_movie_exceeding_block_size_trains_with_salted_sums(
    spark, sample_dir, no_broadcast
):
    settings = ModelSettings(rank=6, iterations=4, penalty=0.05)
    model = train(
        read_ratings(spark, sample_dir), settings=settings, ratings_per_block=100
    )
    ratings = read_usable_ratings(sample_dir)
    users = vectors(model.users)
    movies = vectors(model.movies)
    assert model.settings == settings
    assert dict(row[:2] for row in model.movies.collect()) == Counter(
        m for _, m, _ in ratings
    )
    _assert_user_factors_match_ridge(users, movies, ratings, settings.penalty)
    rmse = _rmse(
        (users[user] @ movies[movie], rating) for user, movie, rating in ratings
    )
    assert rmse < 0.5 * np.std([rating for *_, rating in ratings])


def test_seeded_training_is_independent_of_partitioning(spark, sample_dir):
    ratings_df = read_ratings(spark, sample_dir)
    settings = ModelSettings(rank=3, iterations=2)
    expected = vectors(train(ratings_df, settings=settings).movies)
    result = vectors(train(ratings_df.repartition(5), settings=settings).movies)
    for movie, factors in expected.items():
        assert result[movie] == pytest.approx(factors, abs=1e-4)


def test_target_users_get_top_five_movies_with_titles(spark, odd_dir, saved):
    result = rows(jobs.als_top_five_target_users(spark, odd_dir))
    users, movies = saved()
    target_rows = run_sql("FROM target_users", odd_dir)
    targets = {user: users[user] for (user,) in target_rows if user in users}
    assert len(targets) == 3
    assert_top_k_matches_brute_force(
        [(*row[:3], row[4]) for row in result], targets, movies, 5
    )
    assert [row[3] for row in result] == list(
        map(_titles(odd_dir).get, [row[2] for row in result])
    )


def test_unseen_recommendations_exclude_rated_movies(
    spark, odd_dir, saved, no_broadcast
):
    result = rows(jobs.als_top_five_unseen_all_users(spark, odd_dir))
    assert_top_k_matches_brute_force(
        result,
        *saved(),
        5,
        banned={rating[:2] for rating in read_usable_ratings(odd_dir)},
    )


def test_approximate_recommendations_reach_90_percent_recall(spark, tmp_path, saved):
    rng = np.random.default_rng(6)
    ratings = 3 + rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 900)) / 2
    pairs = rng.integers((1500, 900), size=(40_000, 2)).tolist()
    data_dir = write_tables(
        tmp_path, ratings_history=[(u, m, ratings[u, m], None) for u, m in pairs]
    )
    result = rows(jobs.approx_top_five_all_users(spark, data_dir))
    users, movies = saved()
    movie_matrix = np.array(list(movies.values()))
    fifth_best = {
        user: np.sort(movie_matrix @ factors)[-5] for user, factors in users.items()
    }
    assert (
        len({(user, movie) for user, _, movie, _ in result}) == len(result) == 5 * 1500
    )
    assert np.allclose(
        [row[3] for row in result], [users[row[0]] @ movies[row[2]] for row in result]
    )
    assert (
        np.mean([score >= fifth_best[user] - 1e-5 for user, _, _, score in result])
        >= 0.9
    )


def test_model_captures_movie_quality_and_genre_similarity(spark, larger_dir):
    model = train(read_ratings(spark, larger_dir))
    build_movie_query = f"{WITH_RATINGS} SELECT movieid, {{}} GROUP BY ALL".format
    means = dict(run_sql(build_movie_query("avg(rating) FROM ratings"), larger_dir))
    genres = dict(
        run_sql(build_movie_query("list(genre) FROM movie_genres"), larger_dir)
    )

    def genre_overlap_rate(pairs):
        return np.mean(
            [not {*genres.get(a, [])}.isdisjoint(genres.get(b, [])) for a, b in pairs]
        )

    recommended_means = [means[row.movieid] for row in model.recommend().collect()]
    assert np.mean(recommended_means) >= np.mean(list(means.values())) + 0.2
    scores = [
        (score, means[movie]) for _, movie, score in rows(model.predict_for_user(4169))
    ]
    assert np.corrcoef(np.transpose(scores))[0, 1] > 0
    neighbours = rows(model.similar_movies().select("movieid", "similar_movieid"))
    assert genre_overlap_rate(neighbours) > genre_overlap_rate(combinations(means, 2))


def test_contribution_equals_score_drop_when_rating_is_zeroed(
    spark, odd_dir, saved, no_broadcast
):
    result = rows(jobs.als_explain_recommendations(spark, odd_dir))
    (users, movies), ratings = saved(), read_usable_ratings(odd_dir)
    top_rows = [
        (user, 1, movie, score) for user, rank, movie, score, *_ in result if rank == 1
    ]
    assert_top_k_matches_brute_force(
        top_rows, users, movies, 1, banned={rating[:2] for rating in ratings}
    )
    for user, _, target, _ in top_rows:
        user_ratings, score_drops = [
            rating[1:] for rating in ratings if rating[0] == user
        ], {}
        for zeroed in {movie for movie, _ in user_ratings}:
            refitted = ridge(
                [(movies[m], rating * (m != zeroed)) for m, rating in user_ratings],
                0.01,
            )
            score_drops[zeroed] = (users[user] - refitted) @ movies[target]
        contributions = dict(row[4:] for row in result if row[0] == user)
        assert contributions == pytest.approx(
            {movie: score_drops[movie] for movie in contributions}, abs=1e-3
        )
        largest_drops = sorted(score_drops.values(), reverse=True)[:3]
        assert list(contributions.values()) == pytest.approx(largest_drops, abs=1e-3)


def test_contributions_sum_to_score_across_rating_chunks(spark, odd_dir):
    ratings_df = read_ratings(spark, odd_dir)
    model = train(ratings_df, settings=ModelSettings(rank=3, iterations=1))
    explained_df = explain_recommendations(
        model, ratings_df, reasons=100, ratings_per_part=5
    )
    _, scores, sums = zip(
        *rows(explained_df.groupBy("userid", "score").sum("contribution"))
    )
    assert sums == pytest.approx(scores, abs=1e-4)


def test_similar_movies_are_nearest_by_cosine_similarity(spark, odd_dir, saved):
    result = rows(jobs.als_similar_movies(spark, odd_dir))
    _, movies = saved()
    assert any(not factors.any() for factors in movies.values())
    unit_vectors = {
        movie: factors / (np.linalg.norm(factors) or 1)
        for movie, factors in movies.items()
    }
    assert_top_k_matches_brute_force(
        result,
        unit_vectors,
        unit_vectors,
        5,
        banned={(movie, movie) for movie in movies},
    )


def _expected_score(users, movies, user, movie):
    if user in users and movie in movies:
        return True, pytest.approx(users[user] @ movies[movie], abs=1e-5)
    return False, None


def test_predict_pairs_returns_one_row_per_request(spark, odd_dir, saved):
    result = rows(jobs.als_predict_pairs(spark, odd_dir))
    factors = saved()
    requests = run_sql("FROM score_requests ORDER BY request_id", odd_dir)
    assert result == [
        (*request, *_expected_score(*factors, *request[1:])) for request in requests
    ]


def test_live_ratings_are_scored_by_model_trained_on_history(spark, sample_dir, saved):
    result = rows(live_model.stream_score_live_ratings(spark, sample_dir))
    users, movies = saved()
    history = read_usable_ratings(sample_dir, "history")
    assert set(users) == {user for user, _, _ in history}
    assert sorted(row[1:4] for row in result) == sorted(
        read_usable_ratings(sample_dir, "live")
    )
    assert [row[4:] for row in result] == [
        _expected_score(users, movies, *r[1:3]) for r in result
    ]
    scored = [row for row in result if row[4]]
    mean = np.mean([rating for *_, rating in history])
    assert _rmse((r[3], r[5]) for r in scored) < 0.8 * _rmse(
        (r[3], mean) for r in scored
    )


def test_predicts_all_unrated_movies_for_one_user(spark, sample_dir, saved):
    result = rows(jobs.als_predict_unrated(spark, sample_dir))
    users, movies = saved()
    rated = {
        movie for user, movie, _ in read_usable_ratings(sample_dir) if user == 4169
    }
    assert result == [
        (4169, movie, title, pytest.approx(users[4169] @ movies[movie], abs=1e-5))
        for movie, title in sorted(_titles(sample_dir).items())
        if movie in movies and movie not in rated
    ]


def test_holdout_scores_only_test_rows_with_known_ids(spark, odd_dir, saved):
    result = rows(jobs.als_holdout_predictions(spark, odd_dir))
    users, movies = saved()
    assert [row[:4] for row in result] == rows(jobs.split_train_test(spark, odd_dir))
    assert [row[:3] for row in result] == sorted(read_usable_ratings(odd_dir))
    _assert_user_factors_match_ridge(
        users, movies, [row[:3] for row in result if row[3] == "train"]
    )
    for user, movie, _, split_label, prediction in result:
        _, score = _expected_score(users, movies, user, movie)
        assert prediction == (score if split_label == "test" else None)


def test_model_beats_mean_baseline_on_holdout(spark, sample_dir, saved):
    (metrics,) = jobs.als_holdout_error(spark, sample_dir).collect()
    users, movies = saved()
    split = rows(jobs.split_train_test(spark, sample_dir))
    training = [rating for _, _, rating, split_label in split if split_label == "train"]
    scored = [
        (users[user] @ movies[movie], rating)
        for user, movie, rating, split_label in split
        if split_label == "test" and user in users and movie in movies
    ]
    mae = np.mean([abs(score - rating) for score, rating in scored])
    baseline_rmse = _rmse((np.mean(training), rating) for _, rating in scored)
    assert metrics[:4] == (
        len(split),
        len(training),
        len(split) - len(training),
        len(scored),
    )
    assert metrics[4:] == pytest.approx((_rmse(scored), mae, baseline_rmse))
    assert 0.25 < metrics.rmse / metrics.baseline_rmse < 0.8


def test_tuning_flags_and_saves_best_model(spark, sample_dir, saved):
    result = jobs.als_tune_settings(spark, sample_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (r, p) for r in (5, 10, 20) for p in (0.01, 0.1)
    ]
    assert all(0.25 < row.rmse / row.baseline_rmse < 0.8 for row in result)
    (best,) = [row for row in result if row.best]
    assert best.rmse == min(row.rmse for row in result)
    users, movies = saved()
    test_set = [
        r
        for r in read_usable_ratings(sample_dir, "live")
        if r[0] in users and r[1] in movies
    ]
    assert best.scored_count == len(test_set)
    assert best.rmse == pytest.approx(
        _rmse((users[u] @ movies[m], r) for u, m, r in test_set)
    )


def test_training_loss_decreases_monotonically(spark, sample_dir):
    iterations, counts, errors, losses = zip(
        *rows(jobs.als_convergence(spark, sample_dir))
    )
    ratings = [rating for *_, rating in read_usable_ratings(sample_dir)]
    assert (iterations, set(counts)) == ((1, 2, 5, 10), {len(ratings)})
    assert list(losses) == sorted(losses, reverse=True)
    assert errors[-1] < 0.5 * np.std(ratings)


def _flatten_recommendations(user_rows, users, movies):
    return [
        (row.userid, position, movie, users[row.userid] @ movies[movie])
        for row in user_rows
        for position, movie in enumerate(row.recommended, start=1)
    ]


def test_ranking_metrics_treat_later_likes_of_unseen_movies_as_relevant(
    spark, sample_dir, saved
):
    result = jobs.als_ranking_quality(spark, sample_dir).collect()
    users, movies = saved()
    seen = {rating[:2] for rating in read_usable_ratings(sample_dir, "history")}
    relevant = defaultdict(set)
    for user, movie, rating in read_usable_ratings(sample_dir, "live"):
        if (
            rating > 4
            and user in users
            and movie in movies
            and (user, movie) not in seen
        ):
            relevant[user].add(movie)
    eval_users = {user: users[user] for user in relevant}
    assert_top_k_matches_brute_force(
        _flatten_recommendations(result, users, movies), eval_users, movies, 5, seen
    )
    for user, count, recommended, *metrics in result:
        hits = len(relevant[user].intersection(recommended))
        assert [count, *metrics] == [len(relevant[user]), hits, hits / 5, hits / count]


def test_fold_in_fits_new_users_to_fixed_movie_factors(spark, odd_dir, saved):
    result = jobs.als_fold_in_new_users(spark, odd_dir).collect()
    known_users, movies = saved()
    new_ratings = [
        r
        for r in read_usable_ratings(odd_dir, "live")
        if r[0] not in known_users and r[1] in movies
    ]
    users = {row.userid: np.array(row.factors) for row in result}
    assert (
        {row.userid: row.rating_count for row in result}
        == Counter(r[0] for r in new_ratings)
        != {}
    )
    _assert_user_factors_match_ridge(users, movies, new_ratings)
    assert_top_k_matches_brute_force(
        _flatten_recommendations(result, users, movies),
        users,
        movies,
        5,
        {r[:2] for r in new_ratings},
    )


def test_warm_start_fits_all_ratings_and_stays_close_to_previous_model(
    spark, sample_dir, saved
):
    result = jobs.als_warm_start_factors(spark, sample_dir).collect()
    ratings = read_usable_ratings(sample_dir)
    users, movies = _split_user_movie_factors(result)
    _assert_user_factors_match_ridge(users, movies, ratings)
    rmse = _rmse(
        (users[user] @ movies[movie], rating) for user, movie, rating in ratings
    )
    assert rmse < 0.5 * np.std([rating for *_, rating in ratings])
    prev_users, _ = saved()
    drifts = [
        np.linalg.norm(users[u] - old) / np.linalg.norm(old)
        for u, old in prev_users.items()
    ]
    assert np.median(drifts) < 0.5


def test_errors_are_bucketed_by_training_support(spark, odd_dir, saved):
    result = rows(jobs.als_error_by_support(spark, odd_dir))
    (users, movies), history = saved(), read_usable_ratings(odd_dir, "history")
    support = Counter(
        node for u, m, _ in history for node in (("user", u), ("movie", m))
    )
    mean = np.mean([rating for *_, rating in history])
    buckets = defaultdict(list)
    for user, movie, rating in read_usable_ratings(odd_dir, "live"):
        if user in users and movie in movies:
            for side, entity_id in (("user", user), ("movie", movie)):
                bucket = 2 ** int(np.log2(support[side, entity_id]))
                buckets[side, bucket].append((users[user] @ movies[movie], rating))
    assert [row[:3] for row in result] == sorted(
        (*key, len(buckets[key])) for key in buckets
    )
    for side, bucket, _, rmse, _, baseline_rmse in result:
        assert rmse == pytest.approx(_rmse(buckets[side, bucket]), abs=1e-5)
        assert baseline_rmse == pytest.approx(
            _rmse((mean, rating) for _, rating in buckets[side, bucket])
        )


def test_recommendations_fall_back_to_fold_in_then_popularity(spark, tmp_path, saved):
    rng = random.Random(4)
    history = [
        (rng.randrange(30), rng.randrange(40), rng.randrange(11) / 2)
        for _ in range(400)
    ]
    live = [(1, 7, 2.0), (2**40, 3, 5.0), (2**40, 9, 1.0), (77, 999, 5.0), (78, 5, 4.0)]
    arrived_at = datetime(2024, 1, 1)
    data_dir = write_tables(
        tmp_path,
        movies=[
            (movie, f"Movie {movie}" if movie % 9 else None, None)
            for movie in range(4, 45)
        ],
        ratings_history=[(*rating, None) for rating in history],
        ratings_live=[(i, *rating, None, arrived_at) for i, rating in enumerate(live)],
        score_requests=[
            (n, user, None) for n, user in enumerate([1, 1, 2, 2**40, 77, -5, None])
        ],
    )
    result = rows(jobs.recommend_with_fallback(spark, data_dir))
    sources = {1: "model", 2: "model", 2**40: "fold_in", 77: "popular", -5: "popular"}
    assert Counter((row[0], row[4]) for row in result) == dict.fromkeys(
        sources.items(), 5
    )
    assert [row[3] for row in result] == [_titles(data_dir)[row[2]] for row in result]

    (users, movies), seen = saved(), {rating[:2] for rating in history + live}
    user_factors = {
        1: users[1],
        2: users[2],
        2**40: ridge([(movies[3], 5.0), (movies[9], 1.0)], 0.01),
    }
    personalized = [
        (*row[:3], user_factors[row[0]] @ movies[row[2]])
        for row in result
        if row[0] in user_factors
    ]
    assert_top_k_matches_brute_force(
        personalized, user_factors, {m: movies[m] for m in movies if m >= 4}, 5, seen
    )
    popular = [
        row[:4]
        for row in run_sql(POPULAR_UNSEEN_MOVIES, data_dir)
        if row[0] not in user_factors
    ]
    assert [row[:4] for row in result if row[0] not in user_factors] == sorted(popular)


def test_file_recommender_scores_top_predicted_and_test_rows(spark, larger_dir, saved):
    result = user_recommender.recommend_from_files(spark, larger_dir).collect()
    users, movies = saved()
    titles = dict(run_sql(MOVIE_TITLES, larger_dir))
    by_kind = defaultdict(list)
    for row in result:
        assert row.score == pytest.approx(
            users[row.userid] @ movies[row.movieid], abs=1e-5
        )
        assert row.title == titles.get(row.movieid)
        assert (row.actual is None) == (row.kind != "test")
        by_kind[row.kind].append(row)
    top_five = sorted(movies, key=lambda movie: -users[4169] @ movies[movie])[:5]
    assert sorted(row[1:3] for row in by_kind["top"]) == [
        (4169, movie) for movie in sorted(top_five)
    ]
    assert [row[1:3] for row in by_kind["predicted"]] == [(4169, 2)]
    test_pairs = [(row.score, row.actual) for row in by_kind["test"]]
    assert _rmse(test_pairs) < np.std([actual for _, actual in test_pairs])


@pytest.mark.parametrize(
    "job",
    [
        jobs.als_train_factors,
        jobs.als_top_five_target_users,
        jobs.als_top_five_unseen_all_users,
        jobs.approx_top_five_all_users,
        jobs.als_predict_pairs,
        jobs.als_predict_unrated,
        jobs.als_holdout_predictions,
        jobs.als_ranking_quality,
        jobs.als_similar_movies,
        jobs.als_explain_recommendations,
        jobs.als_fold_in_new_users,
        jobs.als_warm_start_factors,
        jobs.als_error_by_support,
        jobs.recommend_with_fallback,
        user_recommender.recommend_from_files,
        consumers.accumulate_model_tables_per_batch,
        consumers.consume_topics_score_holdout,
        live_model.stream_score_live_ratings,
        live_model.stream_retrain_recommender,
    ],
)
def test_jobs_return_no_rows_for_empty_input(spark, empty_dir, saved, job):
    assert rows(job(spark, empty_dir)) == []


def test_error_metrics_are_null_for_empty_input(spark, empty_dir):
    assert rows(jobs.als_holdout_error(spark, empty_dir)) == [
        (0, 0, 0, 0, None, None, None)
    ]
    assert rows(jobs.als_convergence(spark, empty_dir))[0] == (1, 0, None, None)

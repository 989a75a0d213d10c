"""Tests for the distributed and skew-handling operators against brute-force results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.operators.components import component_labels, rating_components
from matinee.operators.insights import top_movies_per_user
from matinee.operators.joins import SALT_COLUMN, HotKeys, lookup
from matinee.operators.ranking import add_global_row_number, top_per_group
from matinee.operators.sieve import KeyBloomFilter
from matinee.operators.sketches import find_frequent_values
from matinee.operators.split import split_ratings
from matinee.plans import profiling, reports
from matinee.plans.recommendations_sql import (
    CO_LIKED_MOVIES,
    NEW_MOVIES_BY_GENRE,
    POPULAR_UNSEEN_MOVIES,
)
from matinee.recommender.co_likes import find_co_liked_movies
from matinee.recommender.cold_start import new_movies_by_genre
from matinee.recommender.popularity import recommend_popular_unseen
from matinee.runtime import materialize
from matinee.schemas import RATING_SCHEMA
from matinee.sinks.audiences import AudienceSketches
from matinee.sources.tables import read_movies, read_ratings, read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    rows,
    read_usable_ratings,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -7).when(row_id % 6 != 1, row_id % 500)
    value = F.when(row_id % 3 != 0, row_id)
    return spark.range(0, 6000, 1, 12).select(key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    dim_df = spark.range(-10, 300).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = lookup(skewed, dim_df, "key", how)
    assert SALT_COLUMN in physical_plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(dim_df, "key", how))


def test_salting_splits_hot_keys_null_keys_and_duplicate_rows(skewed):
    counts_df = (
        HotKeys.find(skewed, "key").scatter(skewed).groupBy("key", SALT_COLUMN).count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 6000 / 8


def test_more_shuffle_partitions_lower_hot_key_threshold(skewed, configure):
    assert HotKeys.find(skewed, "key").by_salts == {16: [-7]}
    configure("spark.sql.shuffle.partitions", "2000")
    hot_keys = HotKeys.find(skewed, "key").by_salts
    assert hot_keys.pop(4096) == [-7]
    assert sorted(key for keys in hot_keys.values() for key in keys) == list(range(500))


@pytest.mark.parametrize(("most_words", "slip_share"), [(1 << 22, 0.05), (3, 1.0)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_words, slip_share
):
    monkeypatch.setattr("matinee.operators.sieve._MOST_WORDS", most_words)
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 9, 0) AS a", "id * 7919 AS b"
    )
    bloom_filter = KeyBloomFilter(df.filter("id < 1000"), ["a", "b"])
    candidates = rows(bloom_filter.candidates(df))
    unmatched = rows(bloom_filter.others(df))
    assert sorted(row[0] for row in candidates + unmatched) == list(range(20_000))
    assert [row[0] for row in candidates[:1000]] == list(range(1000))
    assert len(candidates) - 1000 <= slip_share * 19_000


def test_small_dimension_is_broadcast_without_shuffle(spark, sample_dir):
    plan = physical_plan(reports.report_ratings_above_4(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "rated_at" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_does_not_shuffle_large_dimension(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "5000")
    dim_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "hex(id) AS name"), "names"
    )
    batch_df = spark.range(-2, 8).selectExpr("nullif(id, 3) AS key")
    joined_df = lookup(batch_df, dim_df, "key", how)
    scan_stage_plan = (
        physical_plan(joined_df).split("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "BroadcastHashJoin" in scan_stage_plan and "LeftSemi" in scan_stage_plan
    assert rows(joined_df) == rows(batch_df.join(dim_df, "key", how))


def test_hot_key_detection_runs_once_on_base_table(
    spark, odd_dir, no_broadcast, monkeypatch
):
    scanned_dfs = []
    ratings_df = read_ratings(spark, odd_dir)

    def fake_find(df, key):
        scanned_dfs.append(df)
        return HotKeys(key, {}, 8)

    monkeypatch.setattr(HotKeys, "find", fake_find)
    top_movies_per_user(read_movies(spark, odd_dir), ratings_df)
    assert scanned_dfs == [ratings_df]


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_per_group(skewed, "key", ["value"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_global_row_numbers_are_consecutive_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = rows(
        add_global_row_number(skewed, ["key", "value"]).select(
            "position", "key", "value"
        )
    )
    assert numbered == [(n, *row) for n, row in enumerate(rows(skewed), start=1)]


def _assert_train_fraction(labels, expected=0.8):
    assert abs(labels.count("train") / len(labels) - expected) <= 0.01 + 4 / math.sqrt(
        len(labels)
    )


def test_split_preserves_all_ratings_and_assigns_duplicates_independently(spark):
    ratings = [(1, 1, 5.0)] * 10_000 + [
        (n % 97, n % 389, n % 11 / 2) for n in range(20_000)
    ]
    ratings_df = spark.createDataFrame(ratings, RATING_SCHEMA)
    split = rows(split_ratings(ratings_df))
    assert [row[:3] for row in split] == sorted(ratings)
    _assert_train_fraction([label for *_, label in split])
    _assert_train_fraction([label for *rating, label in split if rating == [1, 1, 5.0]])
    assert rows(split_ratings(ratings_df.repartition(5), copies_per_task=777)) == split
    assert rows(split_ratings(ratings_df, seed=1)) != split


def _find_connected_components(edges):
    """Return the connected components, computed by merging node sets."""
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_component_labels_handle_long_paths_and_disconnected_subgraphs(spark):
    nodes = random.Random(2).sample(range(-5000, 5000), 700)
    edges = [
        pair for n, pair in enumerate(zip(nodes, nodes[1:])) if n not in (1, 3, 50, 400)
    ]
    edges += [(9000, 9000), *[(9001, leaf) for leaf in range(9002, 9100)]]
    labels_df = component_labels(
        spark.createDataFrame(edges, "a bigint, b bigint"), last_edges=40
    )
    result = labels_df.groupBy("label").agg(F.collect_list("node")).collect()
    assert {frozenset(members) for _, members in result} == _find_connected_components(
        edges
    )


def test_components_distinguish_users_and_movies_with_same_id(
    spark, odd_dir, no_broadcast
):
    chain = [(1000 + n + step, 2000 - n, 3.0) for n in range(60) for step in (0, 1)]
    ratings = (
        read_usable_ratings(odd_dir) + chain + [(600, 500, 1.0), (1990, 1010, 2.0)]
    )
    expected = []
    for component in _find_connected_components(
        (("user", user), ("movie", movie)) for user, movie, _ in ratings
    ):
        users = [node_id for node_type, node_id in component if node_type == "user"]
        expected += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    assert rows(
        rating_components(spark.createDataFrame(ratings, RATING_SCHEMA))
    ) == sorted(expected)


@pytest.fixture(scope="module")
def fan_dir(tmp_path_factory):
    """Write skewed data: a few users like almost every movie, and almost all like two movies."""
    rng = random.Random(3)
    likes = [(rng.randrange(120), rng.randrange(200)) for _ in range(900)]
    likes += [
        (user, movie)
        for user in (1, 2, 3)
        for movie in range(200)
        if movie % 61 != user
    ]
    likes += [
        (user, movie) for user in range(400) for movie in (7, 8) if user % 50 != movie
    ]
    likes += [(4, movie) for movie in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("fans"),
        ratings_history=[(user, movie, 5.0, None) for user, movie in likes],
        movies=[(movie, f"Movie {movie}", None) for movie in range(5, 210)],
        score_requests=[(user, user, None) for user in range(-2, 40)],
    )


@pytest.mark.parametrize("tile_size", [300, 10**6])
def test_co_likes_are_independent_of_tile_size(spark, fan_dir, tile_size):
    result_df = find_co_liked_movies(read_ratings(spark, fan_dir), tile_size=tile_size)
    assert_matches_sql(result_df, CO_LIKED_MOVIES, fan_dir)


def test_co_likes_avoid_pair_explosion_for_one_hot_user(spark):
    """Also covers movie 0's sliced tile, where this user alone would produce billions of pairs."""
    hot_user_df = spark.range(100_000).selectExpr("-1L userid", "id movieid")
    single_likes_df = spark.range(100_000).selectExpr("id userid", "id movieid")
    hot_movie_df = spark.range(100_000, 700_000).selectExpr("id userid", "0L movieid")
    co_like_df = spark.range(2).selectExpr("-2L userid", "id movieid")
    likes_df = hot_user_df.union(single_likes_df).union(hot_movie_df).union(co_like_df)
    result_df = find_co_liked_movies(
        likes_df.withColumn("rating", F.lit(5.0)), tile_size=500_000
    )
    assert rows(result_df) == [(0, 1, 1, 2, 2 / 600_004), (1, 1, 0, 2, 2 / 600_004)]


def test_co_likes_avoid_pair_explosion_for_multiple_hot_users(spark):
    """Three users like the same 100,000 movies, so five billion pairs have three co-likes each."""
    hot_users_df = spark.range(300_000).selectExpr(
        "-1 - id % 3 userid", "id div 3 movieid"
    )
    co_like_df = spark.range(2).selectExpr("7L userid", "id movieid")
    result_df = find_co_liked_movies(
        hot_users_df.union(co_like_df).withColumn("rating", F.lit(5.0)), n=2
    ).cache()
    assert result_df.count() == 200_000
    assert rows(result_df.filter("movieid IN (0, 2, 99999)")) == [
        *[(0, 1, 1, 4, 1.0), (0, 2, 2, 3, 0.75)],
        *[(2, 1, 3, 3, 1.0), (2, 2, 4, 3, 1.0)],
        *[(99999, 1, 2, 3, 1.0), (99999, 2, 3, 3, 1.0)],
    ]


@pytest.mark.parametrize("kinds_per_block", [20, 1000])
def test_new_movie_ties_are_exact_for_any_block_size(spark, tmp_path, kinds_per_block):
    rng = random.Random(8)
    movies = [
        (n, None, "|".join(rng.sample("abcdefghi", rng.randrange(10))))
        for n in range(99)
    ]
    likes = [
        (rng.randrange(60), rng.randrange(0, 99, 3), 4.5, None) for _ in range(150)
    ]
    data_dir = write_tables(tmp_path, movies=movies, ratings_history=likes * 2)
    input_dfs = read_movies(spark, data_dir), read_ratings(spark, data_dir)
    result_df = new_movies_by_genre(*input_dfs, kinds_per_block=kinds_per_block)
    assert_matches_sql(result_df, NEW_MOVIES_BY_GENRE, data_dir)


def test_popular_unseen_movies_are_found_at_any_popularity_rank(spark, fan_dir):
    users_df = read_table(spark, fan_dir, "score_requests")
    result_df = recommend_popular_unseen(
        read_movies(spark, fan_dir), read_ratings(spark, fan_dir), users_df
    )
    assert_matches_sql(result_df, POPULAR_UNSEEN_MOVIES, fan_dir)


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    row_id, total = F.col("id"), 300_000
    value = F.when(row_id % 2 == 0, F.floor(F.sqrt(row_id) / 2)).otherwise(
        1000 + row_id
    )
    values_df = spark.range(0, total, 1, 3).select(value.alias("value"))
    exact = dict(values_df.groupBy("value").count().filter("count > 1").collect())
    result = rows(find_frequent_values(values_df, "value", share=0.001))
    assert {v for v, count in exact.items() if count >= 300} <= {
        v for v, _, _ in result
    }
    for v, estimate, reported_total in result:
        assert exact[v] >= 150
        assert abs(estimate - exact[v]) <= 150
        assert reported_total == total


def test_frequent_values_handle_empty_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert rows(find_frequent_values(spark.range(5, 6, 1, 4), "id", share=0.5)) == [
        (5, 1, 1)
    ]


def test_most_rated_movies_are_all_reported(spark, larger_dir):
    exact = Counter(movie for _, movie, _ in read_usable_ratings(larger_dir))
    result = rows(profiling.approx_most_rated_movies(spark, larger_dir))
    tolerance = 0.0005 * exact.total()
    assert {movie for movie, n in exact.items() if n >= 2 * tolerance} <= {
        row[0] for row in result
    }
    for movie, estimate, total in result:
        assert exact[movie] >= tolerance >= abs(estimate - exact[movie])
        assert total == exact.total()


def test_activity_quantiles_are_within_rank_error(spark, larger_dir):
    users, movies, _ = zip(*read_usable_ratings(larger_dir))
    counts = {"user": Counter(users), "movie": Counter(movies)}
    result = rows(profiling.approx_activity_quantiles(spark, larger_dir))
    assert [row[1] for row in result] == [10, 25, 50, 75, 90, 99] * 2
    for side, percentile, value in result:
        rating_counts = np.array(list(counts[side].values()))
        assert value in rating_counts
        assert (rating_counts < value).mean() - 0.005 <= percentile / 100
        assert (rating_counts <= value).mean() + 0.005 >= percentile / 100


def test_merged_sketches_deduplicate_users_across_batches(spark, tmp_path):
    sketches = AudienceSketches(spark, str(tmp_path), "movieid bigint")
    for start in (0, 40_000):
        sketches.add(
            spark.range(start, start + 60_000).selectExpr("id AS userid", "7L movieid")
        )
    assert rows(sketches.estimates()) == [
        (7, 120_000, pytest.approx(100_000, rel=0.05))
    ]


def test_approx_rater_counts_are_close_to_exact_counts(spark, larger_dir):
    ratings = read_usable_ratings(larger_dir)
    rater_counts = Counter(movie for _, movie in {rating[:2] for rating in ratings})
    rating_counts = Counter(movie for _, movie, _ in ratings)
    assert rows(profiling.approx_raters_per_movie(spark, larger_dir)) == [
        (
            movie,
            rating_counts[movie],
            pytest.approx(rater_counts[movie], rel=0.05, abs=2),
        )
        for movie in sorted(rating_counts)
    ]


@pytest.mark.parametrize(
    "job",
    [
        profiling.rating_graph_components,
        profiling.approx_raters_per_movie,
        profiling.approx_most_rated_movies,
        profiling.approx_activity_quantiles,
    ],
)
def test_profiling_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []

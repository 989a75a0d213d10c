"""Tests for top-k search against brute-force scoring of every pair."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.kernels.arrays import to_list_array
from matinee.kernels.search import UnitVectorShard
from matinee.recommender.neighbours import find_nearest_neighbours
from matinee.recommender.search import find_approximate_matches, find_top_k_matches
from tests.support import assert_top_k_matches_brute_force, physical_plan, rows

RANK = 4


def _make_random_vectors(seed, count):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(count, RANK)) * rng.lognormal(sigma=0.5, size=(count, 1))
    values[0], values[1] = 0, values[2]
    ids = rng.permutation(count) * 2**33 - 5
    return dict(zip(ids.tolist(), values.astype(np.float32).astype(float)))


def _make_vectors_df(spark, id_col, vectors):
    records = [(key, vector.tolist()) for key, vector in vectors.items()]
    return spark.createDataFrame(
        records, f"{id_col} bigint, vector array<float>"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("query_count", "item_count", "shelf_size"),
    [(40, 2500, 10_000), (600, 30, 10_000), (70, 200, 32), (9, 20, 3), (5, 3, 10_000)],
)
def test_top_k_with_exclusions_matches_brute_force(
    spark, query_count, item_count, shelf_size
):
    queries = _make_random_vectors(1, query_count)
    items = _make_random_vectors(2, item_count)
    _, no_items_query, two_items_query, *other_queries = queries
    items_by_norm = sorted(items, key=lambda item: np.linalg.norm(items[item]))
    excluded = {(no_items_query, item) for item in items} | {
        (two_items_query, item) for item in items_by_norm[2:]
    }
    excluded |= {
        (query, max(items, key=lambda i: items[i] @ queries[query]))
        for query in other_queries[1:]
    }
    excluded |= {(two_items_query, 12345), (12345, items_by_norm[-1])}
    result_df = find_top_k_matches(
        _make_vectors_df(spark, "query", queries),
        _make_vectors_df(spark, "item", items),
        RANK,
        k=5,
        banned=spark.createDataFrame(list(excluded) * 2, "query bigint, item bigint"),
        shelf_size=shelf_size,
    )
    assert_top_k_matches_brute_force(rows(result_df), queries, items, 5, excluded)
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def test_top_k_finds_lowest_norm_items_when_scores_are_negative(spark):
    items = {item_id: np.full(RANK, float(item_id)) for item_id in range(1, 13)}
    queries = {1: np.full(RANK, -1.0)}
    input_dfs = _make_vectors_df(spark, "query", queries), _make_vectors_df(
        spark, "item", items
    )
    assert rows(find_top_k_matches(*input_dfs, RANK, k=2, shelf_size=4)) == [
        (1, 1, 1, -4),
        (1, 2, 2, -8),
    ]


def test_approximate_search_reaches_90_percent_recall_with_exact_scores(spark):
    queries = _make_random_vectors(3, 3000)
    items = _make_random_vectors(4, 2000)
    input_dfs = _make_vectors_df(spark, "query", queries), _make_vectors_df(
        spark, "item", items
    )
    result = rows(find_approximate_matches(*input_dfs, RANK, k=5, first_sample=4))
    item_matrix = np.array(list(items.values()))
    fifth_best = {
        query: np.sort(item_matrix @ vector)[-5] for query, vector in queries.items()
    }
    assert (
        len({(query, item) for query, _, item, _ in result})
        == len(result)
        == 5 * len(queries)
    )
    assert [row[3] for row in result] == pytest.approx(
        [queries[r[0]] @ items[r[2]] for r in result]
    )
    assert (
        np.mean([score >= fifth_best[query] - 1e-9 for query, _, _, score in result])
        >= 0.9
    )


def _make_vectors_with_ties(count):
    """Return normalized vectors, of which about a third are identical and a tenth are zero."""
    vectors = _make_random_vectors(5, count)
    ids = list(vectors)
    vectors |= dict.fromkeys(ids[::3], vectors[ids[1]]) | dict.fromkeys(
        ids[::10], np.zeros(RANK)
    )
    return {
        item: vector / (np.linalg.norm(vector) or 1) for item, vector in vectors.items()
    }


@pytest.mark.parametrize(
    ("count", "shelf_size"), [(1500, 10_000), (600, 40), (7, 2), (3, 10_000)]
)
def test_nearest_neighbours_match_brute_force_and_exclude_self(
    spark, count, shelf_size
):
    unit_vectors = _make_vectors_with_ties(count)
    records = [(item, vector.tolist()) for item, vector in unit_vectors.items()]
    items_df = spark.createDataFrame(
        records, "item bigint, vector array<double>"
    ).coalesce(2)
    result = rows(find_nearest_neighbours(items_df, 5, shelf_size))
    assert_top_k_matches_brute_force(
        result, unit_vectors, unit_vectors, 5, {(item, item) for item in unit_vectors}
    )


def test_fraction_of_pairs_scored_decreases_with_shard_size():
    class CountingShard(UnitVectorShard):
        scored = 0

        def _stretches(self, vectors, top_k):
            for start, end, active_mask in super()._stretches(vectors, top_k):
                self.scored += (end - start) * active_mask.sum()
                yield start, end, active_mask

    def measure_scored_fraction(count):
        vectors = np.random.default_rng(6).normal(size=(count, 8))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        ids = np.arange(count)
        min_scores = np.full(count, -np.inf)
        shard = CountingShard(pa.table({"item": ids, "vector": to_list_array(vectors)}))
        queries = pa.record_batch(
            {
                "query": ids,
                "vector": to_list_array(vectors),
                "floor": min_scores,
                "banned": to_list_array(ids[:, None]),
            }
        )
        scores = pa.Table.from_batches(shard.search([queries], 5))["score"].to_numpy()
        assert np.allclose(
            scores.reshape(-1, 5), np.sort(vectors @ vectors.T)[:, -2:-7:-1]
        )
        return shard.scored / count**2

    assert measure_scored_fraction(4000) < measure_scored_fraction(400) / 2

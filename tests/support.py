"""Helpers for building test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from matinee.plans.common_sql import WITH_RATINGS
from matinee.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in INPUT_TABLES.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).fetchall()


def read_usable_ratings(
    data_dir: str, source: str = "ratings"
) -> list[tuple[int, int, float]]:
    """Return the valid ratings from ``source``: ``ratings``, ``history`` or ``live``."""
    return run_sql(
        f"{WITH_RATINGS} SELECT userid, movieid, rating FROM {source}", data_dir
    )


def _null_safe_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, 0 if value is None else value) for value in row)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_null_safe_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == [
        column[:2] for column in run_sql(f"DESCRIBE ({sql})", data_dir)
    ]
    actual = rows(df)
    expected = sorted(run_sql(sql, data_dir), key=_null_safe_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_slow_operators(df: DataFrame) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(df)


def vectors(factors_df: DataFrame) -> dict[int, np.ndarray]:
    """Collect a model's user or movie factors into a dict keyed by ID."""
    return {row[0]: np.array(row.factors) for row in factors_df.collect()}


def ridge(observations: list[tuple[np.ndarray, float]], reg_param: float) -> np.ndarray:
    """Solve ridge regression on (factors, rating) pairs, scaling the L2 penalty by their count."""
    factors, ratings = map(np.array, zip(*observations))
    normal_matrix = factors.T @ factors + reg_param * len(ratings) * np.eye(
        factors.shape[1]
    )
    return np.linalg.solve(normal_matrix, factors.T @ ratings)


def assert_top_k_matches_brute_force(
    actual, queries, items, k, banned=frozenset()
) -> None:
    """Assert that (query, rank, item, score) rows match a brute-force top-k search."""
    results_by_query = {query: [] for query in queries}
    for query, rank, item, score in sorted(actual):
        assert rank == len(results_by_query[query]) + 1
        assert (query, item) not in banned
        assert score == pytest.approx(queries[query] @ items[item], abs=1e-5)
        results_by_query[query].append((item, score))
    for query, vector in queries.items():
        candidate_scores = [
            vector @ items[item] for item in items if (query, item) not in banned
        ]
        top_scores = sorted(candidate_scores, reverse=True)[:k]
        assert [score for _, score in results_by_query[query]] == pytest.approx(
            top_scores, abs=1e-5
        )
        assert (
            max(
                Counter(item for item, _ in results_by_query[query]).values(), default=1
            )
            == 1
        )

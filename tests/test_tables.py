"""Tests for the table sinks, the result store and the rating archive."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matinee.plans.upserts import LatestRatings
from matinee.plans.upserts_sql import LATEST_RATINGS
from matinee.schemas import INPUT_TABLES
from matinee.sinks import tables
from matinee.sinks.archive import RatingArchive
from matinee.sinks.result_store import StaleStoreError, ResultStore
from matinee.sinks.tables import AppendTable, KeyedTable, SummaryTable
from matinee.sources.tables import read_history, read_live
from tests.support import assert_matches_sql, physical_plan, rows

SCHEMA = "id bigint, name string, amount int"


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_upsert_overwrites_entire_row_and_preserves_other_keys(keyed, frame):
    assert rows(keyed.read()) == []
    keyed.upsert(frame((1, "old", 9), (2, "kept", 2)))
    keyed.upsert(frame((1, None, 1), (3, "new", None)))
    assert rows(keyed.read()) == [(1, None, 1), (2, "kept", 2), (3, "new", None)]


def test_upsert_deduplicates_keys_without_mixing_row_values(keyed, frame):
    upserted = keyed.upsert(frame((1, "a", 9), (1, "b", 1)))
    assert rows(upserted) == rows(keyed.read()) == [(1, "b", 1)]


def test_upsert_with_order_column_keeps_latest_row(keyed, frame):
    updates = frame((1, "z", 1), (1, "a", 2)).withColumn("turn", F.col("amount"))
    keyed.upsert(updates, order="turn")
    assert rows(keyed.read()) == [(1, "a", 2)]


def test_precedence_columns_override_write_order(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], precedence=["amount"])
    table.upsert(frame((1, "high", 5), (2, "none", None)))
    table.upsert(frame((1, "low", 4), (2, "some", -1)))
    assert rows(table.read()) == [(1, "high", 5), (2, "some", -1)]


def test_loads_are_idempotent_across_writers(spark, tmp_path, frame):
    for _ in range(2):
        table = AppendTable(spark, str(tmp_path), SCHEMA)
        table.seed(frame((0, "seed", 0)))
        assert rows(table.append(frame((1, "a", 1)), load="first_load")) == [
            (1, "a", 1)
        ]
        assert rows(table.read()) == [(0, "seed", 0), (1, "a", 1)]
        assert rows(table.read(before="first_load")) == [(0, "seed", 0)]


def test_load_name_with_path_traversal_is_rejected(keyed, frame):
    with pytest.raises(ValueError):
        keyed.upsert(frame((1, "a", 1)), load="../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(keyed, frame):
    keyed.upsert(frame((1, "a", 1)))
    failing_df = frame((1, "b", 2)).withColumn(
        "name", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(PySparkException):
        keyed.upsert(failing_df, load="second")
    assert rows(keyed.read()) == [(1, "a", 1)]
    keyed.upsert(frame((1, "b", 2)), load="second")
    assert rows(keyed.read()) == [(1, "b", 2)]


def test_directory_without_success_marker_is_ignored(keyed, frame, tmp_path):
    keyed.upsert(frame((1, "a", 1)))
    keyed.upsert(frame((1, "b", 2)), load="cut-short")
    next(tmp_path.glob("*cut-short/_SUCCESS")).unlink()
    assert rows(keyed.read()) == [(1, "a", 1)]


def test_compaction_limits_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AT", 3)
    table = SummaryTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], {"n": F.sum("n")}
    )
    for load_id in range(1, 12):
        table.add(
            spark.range(0, 2, 1, 1).withColumn("n", F.lit(load_id)), load=str(load_id)
        )
        previous_total = sum(range(load_id))
        assert (
            sum(row.n for row in table.read(before=str(load_id)).collect())
            == 2 * previous_total
        )
    assert rows(table.read()) == [(0, 66), (1, 66)]
    assert len(list(tmp_path.iterdir())) == 3


def test_writer_deletes_only_its_own_directories(spark, keyed, frame, tmp_path):
    keyed.upsert(frame((1, "theirs", 1)))
    (first_writer_dir,) = tmp_path.iterdir()
    second_writer = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for amount in range(4):
        second_writer.replace(frame((2, "mine", amount)))
    assert rows(second_writer.read()) == [(2, "mine", 3)]
    assert first_writer_dir.exists()
    assert len(list(tmp_path.iterdir())) == 3


def test_store_downcasts_values_to_table_schema(spark, tmp_path):
    table = ResultStore(spark, str(tmp_path))["max_min_ratings"]
    input_schema = (
        "usercount bigint, movieid bigint, title string, maxrate double, minrate double"
    )
    table.upsert(spark.createDataFrame([(3, 2**40, "t", 3.7, 0.5)], input_schema))
    assert rows(table.read()) == [
        (2**40, "t", pytest.approx(3.70000005, abs=1e-8), 0.5, 3)
    ]


def test_reset_leaves_twelve_empty_tables_with_primary_keys(spark, tmp_path):
    root = str(tmp_path)
    active_users = spark.createDataFrame([(1, 5)], "userid bigint, moviescount int")
    ResultStore(spark, root)["activeusers"].upsert(active_users)
    metadata = rows(ResultStore.reset(spark, root).describe())
    ResultStore.reset(spark, root)
    assert rows(ResultStore(spark, root).describe()) == metadata
    keys = {table: column for table, column, _, _, is_key, _ in metadata if is_key}
    assert len(keys) == sum(row[4] for row in metadata) == 12
    assert (keys["top_n_recommendations"], keys["predict_ratings"]) == (
        "title",
        "rating",
    )
    assert [row for row in metadata if row[0] == "activeusers"] == [
        ("activeusers", "moviescount", 2, "int", False, 0),
        ("activeusers", "userid", 1, "bigint", True, 0),
    ]


def test_stale_handle_rejects_reads_and_writes_after_reset(spark, tmp_path):
    df = spark.createDataFrame([(1, 5)], "userid bigint, moviescount int")
    table = ResultStore(spark, str(tmp_path))["activeusers"]
    table.upsert(df)
    ResultStore.reset(spark, str(tmp_path))
    for operation in (table.read, lambda: table.upsert(df), lambda: table.replace(df)):
        with pytest.raises(StaleStoreError):
            operation()


def test_key_lookup_applies_same_merge_as_full_read(keyed, frame):
    lookup_keys = frame((1, None, None), (1, None, None), (9, None, None))
    assert rows(keyed.rows_for(lookup_keys, "id")) == []
    keyed.upsert(frame((1, "old", 9), (2, "other", 2)))
    keyed.upsert(frame((1, "new", 1)), load="second")
    assert rows(keyed.rows_for(lookup_keys, "id")) == [(1, "new", 1)]
    assert rows(keyed.rows_for(lookup_keys, "id", before="second")) == [(1, "old", 9)]


def test_latest_ratings_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    live = read_live(spark, odd_dir)
    latest = LatestRatings(spark, str(tmp_path))
    latest.merge_live(live.filter("arrival_no > 700"))
    latest.merge_live(live.filter("arrival_no < 900"))
    latest.merge_history(read_history(spark, odd_dir))
    latest.merge_live(live.filter("arrival_no < 0"))
    assert_matches_sql(latest.read(), LATEST_RATINGS, odd_dir)


def test_archive_deduplicates_arrivals_and_partitions_by_year(spark, tmp_path):
    old = datetime(2015, 12, 31, 23, 59)
    new = datetime(2024, 1, 1)
    history = spark.createDataFrame(
        [(1, 1, 1.0, old)] * 2, INPUT_TABLES["ratings_history"]
    )
    arrivals = [
        (1, 1, 1, 4.0, old),
        (2, 1, 1, 3.0, new),
        (3, 1, 1, 3.0, new),
        (4, 1, 1, 5.0, None),
    ]
    live = spark.createDataFrame(
        [(*row, new) for row in arrivals], INPUT_TABLES["ratings_live"]
    )
    path = str(tmp_path / "archive")
    for predicate in ("arrival_no < 3", "arrival_no > 1", "arrival_no > 9", "true"):
        archive = RatingArchive.open(history, path)
        archive.append(live.union(live).filter(predicate))
    assert rows(archive.yearly_summary()) == [
        (None, 1, 1, 5.0),
        (2015, 3, 1, 2.0),
        (2024, 2, 2, 3.0),
    ]
    assert {"rated_year=2015", "rated_year=2024"} < {
        entry.name for entry in Path(path).iterdir()
    }


def test_large_table_skips_merge_for_unchanged_keys(spark, tmp_path, no_broadcast):
    table = SummaryTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], {"n": F.sum("n")}
    )
    for start, end in ((0, 30_000), (-5, 40), (30, 50)):
        table.add(spark.range(start, end).selectExpr("nullif(id, 7) AS id", "1 AS n"))
    expected = Counter([*range(30_000), *range(-5, 40), *range(30, 50)])
    assert "LeftAnti" in physical_plan(table.read())
    assert rows(table.read()) == [(None, expected.pop(7)), *sorted(expected.items())]

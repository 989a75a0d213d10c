"""Tests for every job on empty tables and on tables with nulls, duplicates and very long text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matinee.llm import queries
from matinee.llm.__main__ import TABLE_JOBS
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text

LONG_TEXT = generate_text(1, 60_000)
TABLES = {
    "documents": {
        "doc_id": pa.array([None, 1, 1, 2]),
        "text": pa.array([None, "twice", "twice", LONG_TEXT]),
        "lang": pa.array([None, None, None, "en"]),
    },
    "pages": {
        "page_id": pa.array([None, 1, 1, 2]),
        "url": pa.array([None, "", "", f"://{LONG_TEXT}"]),
    },
    "labels": {"doc_id": pa.array([None, 2]), "quality": pa.array([1, None])},
    "benchmark": {"item_id": pa.array([None, 1]), "text": pa.array(["twice", None])},
}
# Jobs not listed here are expected to return every input id.
EXPECTED_IDS = {queries.find_benchmark_leaks: {1}, corpus_pipeline.run: {2}}


def _write(folder, num_rows):
    for name, columns in TABLES.items():
        extras = dict.fromkeys(CONFLICTING_COLUMN_NAMES, next(iter(columns.values())))
        pq.write_table(
            pa.table(columns | extras).slice(0, num_rows), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, _write(tmp_path, 0)).collect() == []


@pytest.mark.parametrize(
    "job", [*TABLE_JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_edge_case_input_returns_expected_ids(spark, tmp_path, job):
    actual_ids = {row[0] for row in job(spark, _write(tmp_path, None)).collect()}
    assert actual_ids == EXPECTED_IDS.get(job, {None, 1, 2})

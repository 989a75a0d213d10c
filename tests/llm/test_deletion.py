"""Tests for deletion lists against an equivalent DataFrame filter."""

import pyarrow as pa
import pytest

from matinee.llm.deletion import KeyedCorpus
from matinee.llm.kernels.storage import lookup_membership
from matinee.runtime import materialize
from tests.support import physical_plan, rows


@pytest.mark.parametrize("is_stored", [True, False])
def test_drops_listed_rows_without_shuffle(spark, monkeypatch, is_stored):
    monkeypatch.setattr("matinee.llm.deletion.STRETCH_ROWS", 100)
    docs = spark.range(0, 1000, 1, 3).selectExpr(
        "id", "string(id % 7) body", "'other' _metadata"
    )
    corpus = KeyedCorpus(materialize(docs, "docs") if is_stored else docs, "id", "body")
    delete_condition = "id % 3 = 0 AND id < 450"
    deletion_list = corpus.docs.filter(delete_condition).select(
        corpus.mark.alias("mark")
    )
    remaining = corpus.docs.filter(~corpus.is_among(deletion_list))
    assert rows(remaining) == rows(docs.filter(f"NOT ({delete_condition})"))
    assert "Exchange" not in physical_plan(remaining)


def test_lookup_raises_when_deletion_list_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError):
        lookup_membership(str(tmp_path / "elsewhere"), 4, pa.array([1]), pa.array([2]))

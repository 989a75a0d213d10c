"""Test that each pipeline stage affects only the documents it targets. All data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matinee.llm.rows import read_corpus_table
from matinee.runtime import materialize
from tests.llm.corpus import generate_text, token_ids, with_conflicting_columns
from tests.support import rows

BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_DOCS = {n: generate_text(n, 60 + 40 * n, ("en", "fi")[n % 2]) for n in range(40)}
DIRTY_DOCS = {
    100: None,
    101: "12 + 34",
    102: CLEAN_DOCS[3],
    103: f"{CLEAN_DOCS[38]} thing",
    104: f"{generate_text(104, 50)} {BENCHMARK_ITEM} {generate_text(-5, 50)}",
    105: f"{generate_text(105, 50)} ann@example.org",
}


def _write(data_dir, texts):
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.array(
            [("en", "fi")[n % 2] if n < 30 else None for n in texts], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts.values()], pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir, texts = _write(tmp_path, CLEAN_DOCS | DIRTY_DOCS), CLEAN_DOCS | DIRTY_DOCS
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [(100, 101), (102, 103), (104,), ()], strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "pii":
            texts[105] = f"{generate_text(105, 50)} [EMAIL]"
        assert docs.dtypes == input_dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert rows(docs.select("doc_id", "text", "n_chars")) == expected, name
    packed = rows(pack(spark, docs, data_dir).groupBy("doc_id").sum("length"))
    assert packed == [
        (doc_id, len(token_ids(text)) + 1) for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    "texts", [{}, {1: CLEAN_DOCS[1], 3: CLEAN_DOCS[1], 5: ""}], ids=["empty", "copies"]
)
def test_run_applies_all_stages(spark, tmp_path, texts):
    packed = corpus_pipeline.run(spark, _write(tmp_path, texts))
    assert (
        rows(packed.select("doc_id", "sequence_id", "offset"))
        == [(1, 0, 0)][: len(texts)]
    )

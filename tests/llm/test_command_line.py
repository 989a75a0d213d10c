"""Tests for the corpus jobs' command-line interface."""

import gzip

import pytest

from matinee.llm.__main__ import TABLE_JOBS, main
from tests.support import rows


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["find_benchmark_leaks", sample_dir, str(tmp_path / "leaks")])
    assert spark.read.parquet(str(tmp_path / "leaks")).count() > 0


def test_normalise_archives_writes_report(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(3 * record))
    main(
        [
            "normalise_archives",
            *(str(tmp_path / name) for name in ("*.gz", "split", "report")),
        ]
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report.select("records", "error")) == [(3, None)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in TABLE_JOBS)

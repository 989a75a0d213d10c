"""Test WARC archives against the stdlib gzip module, using synthetic valid and corrupt records."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from matinee.llm import warc
from matinee.llm.kernels.warc_files import INDEX_SUFFIX, normalise_archive
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"


def _make_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"\r\n\r\n",
    _make_record(9, b"inner"),
    random.Random(1).randbytes(3_000_000),
    b"\xff",
]
RECORDS = [_make_record(record_id, block) for record_id, block in enumerate(BLOCKS)]
WARC_BYTES = b"".join(RECORDS)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    "cut", [0, 100], ids=["one stream", "members that ignore records"]
)
def test_writes_one_indexed_gzip_member_per_record(tmp_path, cut):
    source = tmp_path / "crawl.warc.gz"
    parts = (WARC_BYTES[:cut], WARC_BYTES[cut:])
    source.write_bytes(b"".join(gzip.compress(part, 1) for part in parts if part))
    result = normalise_archive(str(source), str(tmp_path / "out"), level=1)
    compressed = Path(result["archive"]).read_bytes()
    entries = map(
        json.loads, Path(result["archive"] + INDEX_SUFFIX).read_text().splitlines()
    )
    members = {
        e["record_id"]: compressed[e["offset"] : e["offset"] + e["length"]]
        for e in entries
    }
    assert list(members) == [
        f"<urn:test:{record_id}>" for record_id in range(result["records"])
    ]
    assert list(map(gzip.decompress, members.values())) == RECORDS
    assert b"".join(members.values()) == compressed


def test_reports_corrupt_archives_and_processes_valid_ones(spark, tmp_path):
    contents = {
        "a/whole": gzip.compress(WARC_BYTES, 1),
        "b/whole": gzip.compress(RECORDS[0]),
        "b/empty": gzip.compress(b""),
        "b/cut stream": gzip.compress(WARC_BYTES, 1)[:-2000],
        "b/cut record": gzip.compress(WARC_BYTES[:-2000], 1),
        "b/no length": gzip.compress(b"WARC/1.0\r\n\r\n"),
        "b/no warc": gzip.compress(b"hello\n\n"),
        "b/no gzip": RECORDS[0],
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    archives = warc.list_archives(spark, f"{tmp_path}/*/*.gz")
    output_dir = str(tmp_path / "out put")
    with_duplicates_and_null = archives.union(archives).union(
        spark.createDataFrame([(None,)], "path string")
    )
    results = warc.normalise_archives(with_duplicates_and_null, output_dir).collect()
    assert sorted(row.records for row in results if row.error is None) == [0, 1, 5]
    assert sum(row.archive is None and bool(row.error) for row in results) == 5
    assert len(list(Path(output_dir).iterdir())) == 6
    index = warc.read_index(spark, output_dir)
    payloads = [row.payload for row in warc.read_records(index).collect()]
    assert sorted(payloads) == sorted([b"", *BLOCKS])
    (record,) = warc.read_records(index.filter("record_id = '<urn:test:4>'")).collect()
    assert (record.record_type, record.payload) == ("resource", b"\xff")


def _round_trip(spark, tmp_path, pages, **options):
    df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2))
    archives = warc.write_archives(df, str(tmp_path / "whole"), **options)
    warc.normalise_archives(archives, str(tmp_path / "split"))
    return warc.read_records(warc.read_index(spark, str(tmp_path / "split")))


def test_pages_round_trip_with_duplicate_payloads_as_revisit_records(
    spark, tmp_path, no_broadcast
):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n"
    long_html = "<p>long</p>" * 500_000
    pages = [
        (7, "http://a/", edge_case_html),
        (-3, "http://b/\r\nWARC-Type: x", edge_case_html),
    ]
    pages += [
        (None, "", edge_case_html),
        (5, None, None),
        (4, "http://c/", ""),
        (2**40, "http://d/", long_html),
    ]
    pages += [(8, "http://e/", "twice")] * 2
    records = _round_trip(spark, tmp_path, pages)
    assert rows(warc.page_inventory(records)) == [
        (None, 20, _digest(edge_case_html), "revisit", -3, ""),
        (
            -3,
            20,
            _digest(edge_case_html),
            "response",
            None,
            "http://b/%0D%0AWARC-Type:%20x",
        ),
        (4, 0, _digest(""), "response", None, "http://c/"),
        (5, 0, _digest(None), "revisit", 4, None),
        (7, 20, _digest(edge_case_html), "revisit", -3, "http://a/"),
        *[(8, 5, _digest("twice"), "response", None, "http://e/")] * 2,
        (2**40, len(long_html), _digest(long_html), "response", None, "http://d/"),
    ]
    payloads = [
        payload.decode() for (payload,) in rows(records.select("payload").dropna())
    ]
    assert payloads == ["", long_html, "twice", "twice", edge_case_html]


def test_min_revisit_bytes_exempts_small_payloads_and_reused_output_dir_raises(
    spark, tmp_path
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    inventory = warc.page_inventory(
        _round_trip(spark, tmp_path, pages, min_revisit_bytes=3)
    )
    assert [row[4] for row in rows(inventory)] == [None, None, None, 3]
    with pytest.raises(FileExistsError):
        _round_trip(spark, tmp_path, pages)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.page_inventory(_round_trip(spark, tmp_path, [])).isEmpty()

"""Write WARC archives, convert single-stream gzip archives to a splittable form, and read by index.

An archive compressed as a single gzip stream must be read sequentially by one task.
:func:`normalise_archives` does this once, writing each record as a separate gzip member along with
a sidecar offset index, so that later reads can run in parallel.

Tasks open the files directly, so folders must be on storage that PyArrow can access from every
executor: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import filesystem
from matinee.llm.columns import limit_arrow_batches, text_or_empty
from matinee.llm.kernels.warc_files import (
    INDEX_SUFFIX,
    PAGE_URN,
    normalise_archive,
    read_members,
    write_stream,
)
from matinee.operators.joins import lookup
from matinee.runtime import materialize, empty_dataframe, task_count

_OUTCOME_SCHEMA = "source string, archive string, records long, error string"
_METADATA_SCHEMA = "record_id string, record_type string, url string"
_INDEX_ENTRY_SCHEMA = f"archive string, offset long, length long, {_METADATA_SCHEMA}"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, refers_to string, payload binary, payload_bytes long, payload_digest string"


def write_archives(
    pages: DataFrame,
    folder: str,
    warc_date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder, as one gzip stream per partition.

    Returns each archive's ``path``. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    pages with the smallest id become response records, and the rest become revisit records. Null
    html is written as an empty payload, null urls are omitted, and whitespace in urls is escaped.
    A null id is never a revisit target. Each row produces one record; empty input writes no archive.
    """
    if filesystem.exists(pages.sparkSession, f"{filesystem.escape_glob(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        if write_stream(batches, path, warc_date):
            yield pa.record_batch({"path": [path]})

    limit_arrow_batches(pages.sparkSession)
    records = _with_revisit_targets(pages, min_revisit_bytes)
    return materialize(records.mapInArrow(write_partition, "path string"), "archives")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, pointing each duplicate to the lowest page id with the same payload.

    Groups by digest rather than by payload. The join key is a 64-bit hash so hot keys can be salted.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("short", F.xxhash64("payload"))
    digest = F.sha2("payload", 256)
    duplicates = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("short", digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .groupBy("short")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("digest", "first"))).alias(
                "firsts"
            )
        )
    )
    joined = lookup(
        hashed, materialize(duplicates, "repeated-payloads"), "short", "left"
    )
    refers_to = F.nullif(F.col("firsts")[digest], F.col("page_id")).alias("refers_to")
    return joined.select("page_id", "url", "payload", refers_to)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each non-empty file in a folder or matching a glob, without opening it."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, with one gzip member per record.

    Headers and blocks are preserved byte for byte, and each archive gets a JSON Lines sidecar index.
    Returns ``source``, the new ``archive`` and its number of ``records``. A corrupt archive produces
    no files and reports an ``error`` without failing the others. Null paths are ignored, duplicate
    paths are processed once, and reruns are idempotent.
    """
    sources = materialize(archives.select("path").dropna().distinct(), "sources")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_OUTCOME_SCHEMA))

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                normalise_archive(path, folder, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(outcomes, arrow_schema)

    partitioned = sources.repartitionByRange(max(sources.count(), 1), "path")
    return materialize(
        partitioned.mapInArrow(normalise_partition, _OUTCOME_SCHEMA), "normalised"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive``, ``offset``, ``length``, id, type and url of each normalised record."""
    pattern = f"{filesystem.escape_glob(folder)}/*{INDEX_SUFFIX}"
    if not filesystem.exists(spark, pattern):
        return empty_dataframe(spark, _INDEX_ENTRY_SCHEMA)
    entries = spark.read.schema(_INDEX_ENTRY_SCHEMA).json(pattern, mode="FAILFAST")
    return entries.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records for the given :func:`read_index` entries, distributed evenly across tasks.

    ``payload_bytes`` and the base32 SHA-1 ``payload_digest`` are computed from ``payload``. Revisit
    records have no payload, so their values come from the headers describing the original payload.
    """
    byte_ranges = entries.select("archive", "offset", "length").dropna()
    total_bytes = byte_ranges.agg(F.sum("length")).first()[0] or 0
    num_tasks = task_count(
        entries.sparkSession, total_bytes, least=1 << 20, most=1 << 27
    )
    partitioned = byte_ranges.repartitionByRange(num_tasks, "archive", "offset")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        lambda batches: read_members(batches, arrow_schema), _RECORD_SCHEMA
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Return the ``page_id`` and metadata of each :func:`write_archives` record, without payloads."""
    page_id, refers_to = (
        F.regexp_extract(name, f"<{PAGE_URN}(.*)>", 1).try_cast("long")
        for name in ("record_id", "refers_to")
    )
    return records.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
        "url",
    )

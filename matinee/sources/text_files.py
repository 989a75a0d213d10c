"""Read and write CSV files as DataFrames of raw lines.

A path may be a file, a directory or a glob pattern. A file too large for one writer is stored as
a ``file_name=<name>`` directory of numbered part files, which the readers treat as a single file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.runtime import materialize, make_temp_path
from matinee.sources.tables import read_table

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def _scan(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path)
    file_name = F.col("_metadata.file_path")
    if "file_name" in text_df.columns:
        # An explicit schema prevents a name such as 007 from being inferred as a number.
        text_df = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
        file_name = F.coalesce("file_name", F.lit(""))
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_name").alias("piece"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line, including empty ones, in a single scan."""
    return _scan(spark, path).select("file_name", "line")


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_numbered_lines`, plus a global 1-based ``position`` in file name order.

    A lightweight first pass counts the lines in each input split. The second scan offsets its row
    numbers by the line counts of the preceding splits, so the lines are never copied or sorted.
    """
    # Both scans must use the same input splits, even if executors are added or removed in between.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    split_keys = ["file_name", "piece", "offset"]
    df = _scan(spark, path).withColumn("serial", F.monotonically_increasing_id())
    splits_df = df.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )

    def get_row_offset(*cols: str) -> Column:
        window = Window.partitionBy(*cols).orderBy(
            "file_name", F.length("piece"), *split_keys[1:]
        )
        return F.sum("size").over(window) - F.col("last")

    row_offsets = {"line_no": get_row_offset("file_name"), "position": get_row_offset()}
    joined_df = df.join(
        materialize(splits_df.withColumns(row_offsets), "splits"), split_keys
    )
    line_no, position = (
        (F.col("serial") + F.col(name)).alias(name) for name in row_offsets
    )
    return joined_df.select("file_name", line_no, "line", position)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line`` for every line."""
    return read_lines_with_position(spark, path).drop("position")


def write_text_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write numbered lines as text files, splitting large ones into multiple part files."""
    sorted_df = lines_df.orderBy("file_name", "line_no").select("file_name", "line")
    sorted_df.write.partitionBy("file_name").text(output_dir)


def restore_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore text files from a table of archived lines and return the output directory."""
    output_dir = make_temp_path(spark, table)
    write_text_files(read_table(spark, data_dir, table), output_dir)
    return output_dir

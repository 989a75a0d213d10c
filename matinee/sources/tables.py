"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matinee.filesystem import escape_glob
from matinee.functions.ratings import is_valid_rating
from matinee.schemas import INPUT_TABLES, RATING_COLUMNS

# Maximum total file size per micro-batch; remaining files are deferred to the next trigger.
BYTES_PER_BATCH = 1 << 32


def stream_files(spark: SparkSession, schema: str, pattern: str) -> DataFrame:
    """Stream Parquet files in size-limited micro-batches, oldest files first."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream: existing files first, then new files as they arrive."""
    # The file stream source only accepts a single-file table if its path is a glob pattern.
    pattern = f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    return stream_files(spark, INPUT_TABLES[name], pattern)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid historical ratings."""
    return read_table(spark, data_dir, "ratings_history").filter(is_valid_rating())


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings that arrived after the end of the historical data."""
    return read_table(spark, data_dir, "ratings_live").filter(is_valid_rating())


def stream_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ratings_live").filter(is_valid_rating())


def read_ratings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read all valid historical and live ratings, without deduplicating."""
    columns = [*RATING_COLUMNS, *extra_columns]
    history_df = read_history(spark, data_dir).select(columns)
    return history_df.unionByName(read_live(spark, data_dir).select(columns))

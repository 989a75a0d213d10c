"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null composite key that identifies documents even with null or duplicate ids."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text_hash"))

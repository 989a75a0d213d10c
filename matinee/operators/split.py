"""Deterministic hash-based train/test split that depends only on the ratings and the seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import HotKeys
from matinee.operators.sieve import KeyBloomFilter
from matinee.operators.tallies import sum_duplicate_counts, get_count_partitions
from matinee.schemas import RATING_COLUMNS

_HASH_BUCKETS = 1 << 30


def split_ratings(
    ratings: DataFrame,
    train_fraction: float = 0.8,
    seed: int = 0,
    copies_per_task: int = 100_000,
    after: DataFrame | None = None,
) -> DataFrame:
    """Label each rating as ``train`` or ``test`` in a ``side`` column.

    ``randomSplit`` depends on partitioning, and a plain row hash would put all duplicates in the
    same split. Instead, duplicates are counted and each is assigned by a hash of the rating and
    its copy index. Heavily duplicated ratings are exploded in chunks across multiple tasks.

    If ``after`` holds earlier ratings, copy indexes continue from theirs, so splitting the two
    separately equals splitting their union. The earlier ratings are scanned but not returned.
    """
    counts = _with_duplicate_counts(ratings.select(RATING_COLUMNS), after)
    copies = F.col("copies")
    num_partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unchunked = counts.filter(copies <= copies_per_task).withColumn("first", F.lit(1))
    chunks = (
        counts.filter(copies > copies_per_task)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), copies, F.lit(copies_per_task)))
        )
        .repartition(num_partitions, *RATING_COLUMNS, "first")
    )
    chunk_end = F.least(copies, F.col("first") + (copies_per_task - 1))
    exploded = unchunked.unionByName(chunks).withColumn(
        "copy", F.explode(F.sequence("first", chunk_end))
    )
    copy_index = F.col("earlier") + F.col("copy")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), *RATING_COLUMNS, copy_index), F.lit(_HASH_BUCKETS)
    )
    side = F.when(bucket < train_fraction * _HASH_BUCKETS, "train").otherwise("test")
    return exploded.select(*RATING_COLUMNS, side.alias("side"))


def _with_duplicate_counts(ratings: DataFrame, after: DataFrame | None) -> DataFrame:
    """Return distinct ratings with their count (``copies``) and count in ``after`` (``earlier``)."""
    if after is None:
        return _count_duplicates(ratings).withColumn("earlier", F.lit(0))
    existing = KeyBloomFilter(ratings, RATING_COLUMNS).candidates(
        after.select(RATING_COLUMNS)
    )
    flagged = ratings.withColumn("new", F.lit(True)).union(
        existing.withColumn("new", F.lit(False))
    )
    count_exprs = F.count_if("new").alias("copies"), F.count_if(~F.col("new")).alias(
        "earlier"
    )
    return flagged.groupBy(RATING_COLUMNS).agg(*count_exprs).filter("copies > 0")


def _count_duplicates(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct rating.

    Large tables are partitioned by user, with hot keys salted, because a user's ratings compress
    better when colocated.
    """
    partition_cols = ["userid"]
    if num_partitions := get_count_partitions(ratings):
        partition_cols.append(
            HotKeys.find(ratings, "userid", num_partitions).salt("movieid", "rating")
        )
    return sum_duplicate_counts(ratings.selectExpr("*", "1L copies"), *partition_cols)

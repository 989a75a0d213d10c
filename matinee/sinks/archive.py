"""Long-term rating archive, stored as Parquet and partitioned by rating year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.schemas import RATING_SCHEMA, RATING_COLUMNS

_ARCHIVE_SCHEMA = (
    f"{RATING_SCHEMA}, rated_at timestamp_ntz, arrival_no bigint, rated_year int"
)


class RatingArchive:
    """Stores historical ratings (null ``arrival_no``) and live ratings exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def open(cls, history_df: DataFrame, path: str) -> "RatingArchive":
        """Open the archive at ``path``, initializing it from ``history_df`` if it does not exist.

        Fails if the directory contains anything else, such as an interrupted initial load.
        """
        spark = history_df.sparkSession
        archive = cls(spark, path)
        if not filesystem.has_success_marker(spark, path):
            archive._write(
                history_df.withColumn("arrival_no", F.lit(None).cast("bigint")), "error"
            )
            filesystem.write_success_marker(spark, path)
        return archive

    def read(self) -> DataFrame:
        return self._spark.read.schema(_ARCHIVE_SCHEMA).parquet(self._path)

    def append(self, live_df: DataFrame) -> None:
        """Append the ratings whose ``arrival_no`` is not yet archived.

        Batches may overlap or repeat, and a partial write is completed by the next run.
        Parquet statistics are used to skip files outside the batch's ``arrival_no`` range.
        """
        min_arrival, max_arrival = live_df.agg(
            F.min("arrival_no"), F.max("arrival_no")
        ).first()
        if min_arrival is None:
            return
        existing_df = self.read().filter(
            F.col("arrival_no").between(min_arrival, max_arrival)
        )
        new_df = live_df.join(existing_df, "arrival_no", "left_anti").dropDuplicates(
            ["arrival_no"]
        )
        self._write(new_df, "append")

    def yearly_summary(self) -> DataFrame:
        return (
            self.read()
            .groupBy("rated_year")
            .agg(
                F.count("*").alias("rating_count"),
                F.count("arrival_no").alias("live_count"),
                F.avg("rating").alias("mean_rating"),
            )
        )

    def _write(self, ratings_df: DataFrame, mode: str) -> None:
        # Each task writes its own files for each year, so a skewed year needs no shuffle.
        output_df = ratings_df.select(
            *RATING_COLUMNS,
            "rated_at",
            "arrival_no",
            F.year("rated_at").alias("rated_year"),
        )
        output_df.write.mode(mode).partitionBy("rated_year").parquet(self._path)

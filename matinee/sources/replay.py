"""Replay archived rows as a stream in their original order, for backfills."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.runtime import make_temp_path
from matinee.sizes import estimate_size_bytes
from matinee.sources.tables import BYTES_PER_BATCH


class Replay:
    """Splits rows into numbered batches and releases them to a file stream one at a time.

    Each batch is a directory that can hold multiple files, so a micro-batch is read in parallel.
    """

    def __init__(self, rows: DataFrame, batch_id: Column):
        self._spark = rows.sparkSession
        temp_dir = make_temp_path(self._spark, "replay")
        self._waiting = f"{temp_dir}/waiting"
        self._released = f"{temp_dir}/released"
        batched_df = rows.withColumn("portion", batch_id)
        batched_df.write.partitionBy("portion").parquet(self._waiting)
        partition_dirs = filesystem.list_subfolders(self._spark, self._waiting)
        self._queue = sorted(
            int(name.removeprefix("portion=")) for name in partition_dirs
        )
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            f"{self._released}/*"
        )

    @classmethod
    def in_order(cls, rows: DataFrame, order: Column, portions: int = 3) -> "Replay":
        """Split ``rows`` into roughly equal batches by the numeric expression ``order``.

        Uses more than ``portions`` batches if they would exceed the micro-batch size limit.
        """
        portions = max(portions, math.ceil(estimate_size_bytes(rows) / BYTES_PER_BATCH))
        quantiles = [i / portions for i in range(1, portions)]
        bounds = rows.select(order.alias("order")).approxQuantile(
            "order", quantiles, 0.03 / portions
        )
        return cls(
            rows, sum(((order > bound).cast("int") for bound in bounds), F.lit(0))
        )

    def release_next(self) -> bool:
        """Release the next batch to the stream. Return False if no batches remain."""
        if not self._queue:
            return False
        batch_id = self._queue.pop(0)
        filesystem.move(
            self._spark,
            f"{self._waiting}/portion={batch_id}",
            f"{self._released}/{batch_id}",
        )
        return True

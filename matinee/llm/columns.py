"""Helpers for building column expressions over whole texts."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matinee.llm.kernels.texts import portions

# Kernels use up to 100x their input size in memory, and are fastest when that fits in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Text data fills the default 64 MB batches, and each task holds several off-heap copies of one.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def apply_text_kernel(
    texts: Column,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    chunk_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply a kernel to each text in an Arrow UDF, calling ``kernel_factory`` once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in filter(len, batches):
            yield pa.concat_arrays(
                [kernel(chunk) for chunk in portions(batch, chunk_bytes)]
            )
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply, result_type)(texts)


class _PortablePickle:
    """A wrapper that unpickles to ``value`` even where the kernel classes cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a kernel's ``model``. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` references it.

    The optimiser would otherwise inline it, even into a function that runs per array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan under an associative ``combine``, in log2(size) passes."""

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), items, run_pass
        )

    def run_pass(totals: Column, stride: Column) -> Column:
        def combine_with_previous(current: Column, index: Column) -> Column:
            previous = F.get(totals, index - stride)
            return F.when(index < stride, current).otherwise(combine(previous, current))

        return F.transform(totals, combine_with_previous)

    return bind(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the given columns to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5

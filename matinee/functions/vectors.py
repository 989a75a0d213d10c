"""Vector operations on short, fixed-length float array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    """Compute the double-precision dot product of two array columns.

    The sum is unrolled so that Spark can use codegen; higher-order functions are interpreted.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def norm(vector: str, length: int) -> Column:
    return F.sqrt(dot(vector, vector, length))

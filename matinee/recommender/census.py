"""Rating counts per user and movie, used to choose the partitioning for training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import explode_user_and_movie
from matinee.operators.tallies import sum_duplicate_counts
from matinee.runtime import materialize
from matinee.schemas import RATING_COLUMNS
from matinee.sizes import coalesce_if_tiny


@dataclass(frozen=True)
class Census:
    """Statistics for ``ratings``. ``ids`` holds the ``rating_count`` per ``side`` and ``id``."""

    ratings: DataFrame
    ids: DataFrame
    total: int

    @classmethod
    def take(cls, ratings: DataFrame, past: "Census | None" = None) -> "Census":
        """Count ``ratings`` per user and movie, merging in the ``past`` ratings and counts if given."""
        ratings = ratings.select(RATING_COLUMNS)
        counts = ratings.select(
            explode_user_and_movie(), F.lit(1).alias("rating_count")
        )
        if past:
            ratings = past.ratings.union(ratings)
            counts = past.ids.union(counts)
        encode_exprs = (
            "bigint(side = 'user') is_user",
            "id",
            "bigint(rating_count) copies",
        )
        decode_exprs = (
            "if(is_user = 1, 'user', 'movie') side",
            "id",
            "copies rating_count",
        )
        summed = sum_duplicate_counts(
            counts.selectExpr(*encode_exprs), "id"
        ).selectExpr(*decode_exprs)
        id_counts = materialize(summed, "census")
        (total,) = (
            coalesce_if_tiny(id_counts).selectExpr("sum(rating_count) div 2").first()
        )
        return cls(ratings, id_counts, total or 0)

    def side(self, side: str) -> DataFrame:
        """Return one side's rating counts, keyed by ``userid`` or ``movieid``."""
        return self.ids.filter(f"side = '{side}'").selectExpr(
            f"id AS {side}id", "rating_count"
        )

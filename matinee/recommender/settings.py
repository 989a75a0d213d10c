"""Hyperparameters for training a factor model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from matinee.kernels.fitting import RidgeSolver


@dataclass(frozen=True)
class ModelSettings:
    """Explicit-feedback ALS hyperparameters. The L2 penalty is scaled by each id's rating count."""

    rank: int = 20
    iterations: int = 10
    penalty: float = 0.01
    seed: int = 0

    @property
    def ridge(self) -> RidgeSolver:
        return RidgeSolver(self.rank, self.penalty)

    def noted_in(self, factor_table: DataFrame) -> DataFrame:
        """Attach these settings as ``factors`` column metadata so they are saved with the table."""
        return factor_table.withMetadata("factors", asdict(self))

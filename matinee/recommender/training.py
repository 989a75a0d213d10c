"""Alternating least squares (ALS) training for ratings with 64-bit ids.

MLlib's ALS holds all ratings for an id in one task, only supports 32-bit ids and cannot warm-start,
so the iterations run on :class:`RatingBlocks` instead. The model depends only on the ratings and
the settings, not on the size or number of blocks.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from matinee.recommender.blocks import RATINGS_PER_BLOCK, PastRatings, RatingBlocks
from matinee.recommender.model import FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.runtime import make_temp_path, run_concurrently, scratch_space

# At most this many iterations are recomputed after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 10


class Trainer:
    """Partitions ratings into blocks once and reuses them to train multiple models."""

    def __init__(
        self,
        ratings: DataFrame,
        ratings_per_block: int = RATINGS_PER_BLOCK,
        past: PastRatings | None = None,
    ):
        self._blocks = RatingBlocks(ratings, ratings_per_block, past)
        self._spark, self._census = ratings.sparkSession, self._blocks.census

    def train(
        self,
        settings: ModelSettings,
        path: str | None = None,
        start: FactorModel | None = None,
    ) -> FactorModel:
        """Train a model, write it to an unused ``path`` and return the saved model.

        User factors are initialized from ``start`` where available, otherwise randomly. Each
        iteration fits the movie factors and then the user factors.
        """
        training_users = self._census.side("user")
        users = training_users.selectExpr(
            "userid", "CAST(NULL AS array<float>) AS factors"
        )
        if start is not None:
            users = users.union(
                start.for_users(training_users).users.select("userid", "factors")
            )

        fit = partial(self._blocks.alternate, settings=settings)
        remaining = settings.iterations
        while remaining > _ITERATIONS_PER_CHECKPOINT:
            (users,) = fit(users, turns=2 * _ITERATIONS_PER_CHECKPOINT)
            remaining -= _ITERATIONS_PER_CHECKPOINT
        path = path or make_temp_path(self._spark, "model")
        movies, users = fit(
            users, turns=2 * remaining, paths=[f"{path}/movies", f"{path}/users"]
        )
        return FactorModel(users, movies, settings).found_at(path)

    def train_several(self, candidates: Sequence[ModelSettings]) -> list[FactorModel]:
        training_jobs = [partial(self.train, settings) for settings in candidates]
        return run_concurrently(self._spark, training_jobs, at_once=4)

    def snapshots(
        self, settings: ModelSettings, iterations: Sequence[int]
    ) -> list[FactorModel]:
        """Return snapshots of one training run at the given ascending ``iterations``."""
        models, model, completed = [], None, 0
        for count in iterations:
            model = self.train(
                replace(settings, iterations=count - completed), start=model
            )
            completed = count
            models.append(replace(model, settings=replace(settings, iterations=count)))
        return models


def train(
    ratings: DataFrame,
    path: str | None = None,
    settings: ModelSettings = ModelSettings(),
    ratings_per_block: int = RATINGS_PER_BLOCK,
    past: PastRatings | None = None,
) -> FactorModel:
    """Train on ``ratings`` and ``past`` ratings, and return the model saved at an unused ``path``.

    Intermediate files are removed from shared storage. If there are no ratings, the result is an
    empty model with no users or movies.
    """
    path = path or make_temp_path(ratings.sparkSession, "model")
    with scratch_space(ratings.sparkSession):
        return Trainer(ratings, ratings_per_block, past).train(settings, path)


def train_warm_start(
    model: FactorModel, ratings: DataFrame, path: str | None = None, iterations: int = 3
) -> FactorModel:
    """Like :func:`train`, but warm-start from ``model`` so that a few iterations are enough.

    ``ratings`` must include both old and new ratings. Ids missing from the model are initialized
    randomly.
    """
    settings = replace(model.settings, iterations=iterations)
    path = path or make_temp_path(ratings.sparkSession, "model")
    with scratch_space(ratings.sparkSession):
        return Trainer(ratings).train(settings, path, start=model)

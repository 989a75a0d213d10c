"""Streaming jobs that score valid live ratings and retrain the factor model on them."""

import uuid
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.times import epoch_seconds, truncate_to_week
from matinee.recommender.model import FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.recommender.training import train
from matinee.runtime import make_temp_path, run_concurrently
from matinee.schemas import RATING_SCHEMA, RATING_COLUMNS
from matinee.sinks.tables import AppendTable, KeyedTable, SummaryTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_history, read_live, read_table, stream_live
from matinee.streaming.jobs import StreamJob


class LiveScoring(StreamJob):
    """Appends each rating with a saved model's prediction, for monitoring prediction error."""

    def __init__(self, ratings: DataFrame, folder: str, model_path: str):
        super().__init__(ratings.select("arrival_no", *RATING_COLUMNS), folder)
        self._model = FactorModel.load(self.spark, model_path)
        schema = f"arrival_no bigint, {RATING_SCHEMA}, scored boolean, prediction float"
        self._table = AppendTable(self.spark, f"{folder}/table", schema)

    def process(self, batch: DataFrame, load: str) -> None:
        self._table.append(self._model.score(batch), load)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_score_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming ratings with a saved model trained on the history, to monitor its error."""
    model_path = make_temp_path(spark, "model")
    train(read_history(spark, data_dir), model_path)
    job = LiveScoring(
        stream_live(spark, data_dir), make_temp_path(spark, "scoring"), model_path
    )
    return job.catch_up().read()


class WeeklyRetraining(StreamJob):
    """Trains a model per arrival week, on the history and all live ratings through that week.

    A week's model is trained when data for a later week arrives, or by :meth:`close_week`.
    ``models`` records each model's path and the number of live ratings it was trained on, so a
    restart skips completed weeks, while a week that receives late ratings is retrained.
    """

    def __init__(
        self,
        ratings: DataFrame,
        folder: str,
        history: DataFrame,
        target_users: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ):
        week = truncate_to_week(F.col("arrived_at")).alias("week_start")
        super().__init__(ratings.select(week, *RATING_COLUMNS), folder)
        self._history = history.select(RATING_COLUMNS)
        self._target_users = target_users
        self._settings = settings
        self._live = AppendTable(self.spark, f"{folder}/live", self.stream.schema)
        week_schema = "week_start date, live_count bigint"
        merge_exprs = {"live_count": F.sum("live_count")}
        self._weeks = SummaryTable(
            self.spark, f"{folder}/weeks", week_schema, ["week_start"], merge_exprs
        )
        self.models = KeyedTable(
            self.spark,
            f"{folder}/models",
            f"{week_schema}, path string",
            ["week_start"],
        )
        self._lists = KeyedTable(
            self.spark,
            f"{folder}/table",
            "week_start date, userid bigint, position int, movieid bigint, score float,"
            " trained_on bigint",
            keys=["week_start", "userid", "position"],
        )

    def process(self, batch: DataFrame, load: str) -> None:
        writes = [
            partial(self._live.append, batch, load),
            partial(self._weeks.add, batch.withColumn("live_count", F.lit(1)), load),
        ]
        run_concurrently(self.spark, writes)
        self._train_outdated(self._live_counts()[:-1])

    def close_week(self) -> None:
        """Train all pending weeks, including the latest, on the ratings received so far."""
        self._train_outdated(self._live_counts())

    def read(self) -> DataFrame:
        return self._lists.read()

    def _live_counts(self) -> list[tuple[date, int]]:
        """Return each week with its cumulative count of live ratings."""
        weeks = sorted(self._weeks.read().collect())
        return list(
            zip([week for week, _ in weeks], accumulate(count for _, count in weeks))
        )

    def _train_outdated(self, cumulative_counts: list[tuple[date, int]]) -> None:
        trained = {
            (week, live_count) for week, live_count, _ in self.models.read().collect()
        }
        for week, live_count in cumulative_counts:
            if (week, live_count) not in trained:
                self._train(week, live_count)

    def _train(self, week: date, live_count: int) -> None:
        live_ratings = (
            self._live.read().filter(F.col("week_start") <= week).select(RATING_COLUMNS)
        )
        path = f"{self.folder}/factors/{week}-{uuid.uuid4().hex}"
        model = train(self._history.unionByName(live_ratings), path, self._settings)
        train_count = model.users.agg(F.sum("rating_count")).scalar()
        recs = model.for_users(self._target_users).recommend()
        self._lists.upsert(
            recs.withColumns({"week_start": F.lit(week), "trained_on": train_count})
        )
        metadata = {
            "week_start": F.lit(week),
            "live_count": F.lit(live_count),
            "path": F.lit(path),
        }
        self.models.upsert(self.spark.range(0, 1, 1, 1).withColumns(metadata))


def stream_retrain_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain weekly as live ratings accumulate, and refresh the target users' recommendations."""
    replay = Replay.in_order(
        read_live(spark, data_dir), epoch_seconds(F.col("arrived_at"))
    )
    history = read_history(spark, data_dir)
    users = read_table(spark, data_dir, "target_users")
    job = WeeklyRetraining(
        replay.stream, make_temp_path(spark, "retraining"), history, users
    )
    job.play(replay).close_week()
    return job.read()

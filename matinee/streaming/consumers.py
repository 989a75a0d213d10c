"""Streaming consumers that update all twelve result tables from the two topics."""

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.times import slot_number, slot_start
from matinee.operators import parsing
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS, ReportSettings
from matinee.operators.slot_reports import SlotReports
from matinee.plans.ingest import TOPICS, publish_archived_files
from matinee.plans.user_recommender import UserRecommender, unpack_history_and_titles
from matinee.recommender.evaluation import HOLD_OUT_SUMMARY, HoldOut, SplitHistory
from matinee.recommender.settings import ModelSettings
from matinee.runtime import materialize, make_temp_path, run_concurrently, scratch_space
from matinee.schemas import RATING_SCHEMA, RATING_COLUMNS
from matinee.sinks.result_store import MODEL_TABLES, ResultStore
from matinee.sinks.tables import AppendTable, KeyedTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_table
from matinee.sources.text_files import read_lines, restore_files
from matinee.sources.topics import FolderBroker
from matinee.streaming.jobs import DeduplicationJob, StreamJob
from matinee.streaming.ledger import Ledger
from matinee.streaming.running_reports import IncrementalReports
from matinee.streaming.strict import StrictBatchValidator

# Maximum number of slots that a lagging consumer trains concurrently.
_MAX_CONCURRENT_SLOTS = 4


class Consumer(StreamJob, ABC):
    """Reads ``messages`` and the history files, and writes to ``store`` after every micro-batch.

    If given, ``recommender`` is retrained every ``retrain_every`` batches, and each model's holdout
    error is written to the ``errors`` table. In ``strict`` mode, a batch that fails validation by
    ``gate`` stops the consumer before any of its rows are stored.
    """

    name: str
    # Name and type of the key column of ``errors``, as a DDL string.
    _training_key: str

    def __init__(
        self,
        messages: DataFrame,
        history_path: str,
        store: ResultStore,
        recommender: UserRecommender | None = None,
        retrain_every: int = 1,
        settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
        strict: bool = False,
    ):
        super().__init__(messages, self.folder_in(store))
        self.store = store
        self.recommender = recommender
        self.settings = settings
        self.gate = StrictBatchValidator(self.spark, self.folder)
        self._is_strict = strict
        schema = f"{self._training_key}, {HOLD_OUT_SUMMARY}"
        keys = self._training_key.split()[:1]
        self.errors = KeyedTable(self.spark, f"{self.folder}/errors", schema, keys)
        self._retrain_every = retrain_every if recommender else 0
        self._batches_seen = 0
        self._prepare(history_path)

    @classmethod
    def folder_in(cls, store: ResultStore) -> str:
        return f"{store.folder}/{cls.name}"

    def process(self, batch: DataFrame, load: str) -> None:
        self.store.require_live()
        if self._is_strict:
            self.gate.check(batch.dropna(subset="message_id"))
        self._consume(batch, load)

    @abstractmethod
    def _prepare(self, history_path: str) -> None:
        """Load the historical ratings. Called once each time the job starts."""

    @abstractmethod
    def _consume(self, batch: DataFrame, load: str) -> None:
        """Write the reports for a batch and retrain the model if due."""

    def _next_batch_trains(self) -> bool:
        batch_index, self._batches_seen = self._batches_seen, self._batches_seen + 1
        return self._retrain_every > 0 and batch_index % self._retrain_every == 0

    def _trained_on(
        self, ratings: DataFrame, history: SplitHistory | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Train a new model and return the recommender's scores and the holdout error."""
        holdout = self.recommender.hold_out(ratings, history)
        return self.recommender.scores(holdout.model), holdout.summary(holdout.scored())


class BatchConsumer(Consumer):
    """Processes each ten-second slot independently: its own movies and ratings, plus the history.

    Messages are split on every comma and routed by a flag in any field. Keys are never deleted, so
    each holds the value from the latest slot that wrote it. Recommendations (keyed by title) and
    predictions (keyed by value) accumulate. A lagging consumer processes several slots at once,
    and a slot that spans micro-batches is reprocessed in full by the later batch.
    """

    name = "batch_consumer"
    _training_key = "slot_start timestamp_ntz"

    def _prepare(self, history_path: str) -> None:
        self._history = _materialize_history(self.spark, history_path)
        self._reports = self._open_reports()
        if self._retrain_every:
            self._split_history = SplitHistory(self._history, self.recommender.settings)
        schema = "period bigint, message_id bigint, value string"
        self._newest = AppendTable(self.spark, f"{self.folder}/newest_messages", schema)

    def _open_reports(self) -> SlotReports | None:
        return SlotReports(self._history, self.settings)

    def _consume(self, batch: DataFrame, load: str) -> None:
        new_rows = batch.withColumn("period", _arrival_slot()).select(
            self._newest.schema.names
        )
        slots = materialize(new_rows.select("period").distinct(), "slots")
        if slots.isEmpty():
            return
        prior_rows = self._newest.rows_for(slots, "period", before=load)
        messages = self._newest.replace(new_rows.unionByName(prior_rows), load)
        ratings = parsing.parse_ratings_lenient(messages, "period")
        if self._reports:
            movie_updates = parsing.parse_movies_lenient(
                messages, "period", "message_id"
            )
            movies = parsing.get_latest_per_movie(
                movie_updates, "message_id", within=["period"]
            )
            report_rows = self._reports.table_rows(
                materialize(movies, "movies"), ratings, slots
            )
            self.store.write(report_rows, load, order="period")
        pending = slots
        while chunk := [
            slot for (slot,) in pending.orderBy("period").take(_MAX_CONCURRENT_SLOTS)
        ]:
            if slots_to_train := [slot for slot in chunk if self._next_batch_trains()]:
                with scratch_space(self.spark):
                    self._train(ratings, slots_to_train, f"{load}.{chunk[0]}")
            pending = slots.filter(F.col("period") > chunk[-1])

    def _train(self, live_ratings: DataFrame, slots: list[int], load: str) -> None:
        def train_slot(slot: int) -> list[DataFrame]:
            slot_ratings = live_ratings.filter(F.col("period") == slot).drop("period")
            results = self._trained_on(slot_ratings, self._split_history)
            return [df.withColumn("period", F.lit(slot)) for df in results]

        slot_results = run_concurrently(
            self.spark, [partial(train_slot, slot) for slot in slots]
        )
        scores, errors = (reduce(DataFrame.union, dfs) for dfs in zip(*slot_results))
        errors = errors.withColumn("slot_start", slot_start(F.col("period")))
        writes = [
            partial(
                self.store.write,
                self.recommender.table_rows(scores),
                load,
                order="period",
            ),
            partial(self.errors.upsert, errors, load),
        ]
        run_concurrently(self.spark, writes)


class BatchTrainer(BatchConsumer):
    """A :class:`BatchConsumer` that only updates the two model tables."""

    name = "batch_trainer"

    def _open_reports(self) -> None:
        """Skip the reports; a separate job writes them so that training cannot block them."""


class CumulativeConsumer(Consumer, DeduplicationJob):
    """Maintains the tables over the history and all valid messages, regardless of batch boundaries.

    Stale keys are deleted, so the two model tables only contain the latest model's output.
    """

    name = "cumulative_consumer"
    _training_key = "batch string"

    def _prepare(self, history_path: str) -> None:
        self.ledger = Ledger(self.spark, self.folder, history_path)
        self.stream = self.ledger.feed(self.stream)
        self._reports = IncrementalReports(
            self.ledger, self.store, self.folder, self.settings
        )

    def _consume(self, batch: DataFrame, load: str) -> None:
        tasks = [partial(self._reports.update, self.ledger.record(batch, load), load)]
        if self._next_batch_trains():
            tasks.append(partial(self._train, load))
        run_concurrently(self.spark, tasks)

    def _train(self, load: str) -> None:
        scores, errors = self._trained_on(self.ledger.ratings.read())
        writes = [
            partial(
                self.store.write,
                self.recommender.table_rows(scores),
                load,
                MODEL_TABLES,
            ),
            partial(self.errors.upsert, errors.withColumn("batch", F.lit(load)), load),
        ]
        run_concurrently(self.spark, writes)


class HoldOutMonitor(StreamJob):
    """Trains and evaluates a model per batch, using the history and that batch's valid ratings.

    Appends the scored test set to ``scored`` and a summary row to ``errors``, both tagged with the
    batch's first slot.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        history_path: str,
        settings: ModelSettings = ModelSettings(),
    ):
        super().__init__(messages, folder)
        self._history = SplitHistory(
            _materialize_history(self.spark, history_path), settings
        )
        self._settings = settings
        scored_schema = f"slot_start timestamp_ntz, {RATING_SCHEMA}, prediction float"
        errors_schema = f"slot_start timestamp_ntz, {HOLD_OUT_SUMMARY}"
        self.scored = AppendTable(self.spark, f"{folder}/scored", scored_schema)
        self.errors = AppendTable(self.spark, f"{folder}/errors", errors_schema)

    def process(self, batch: DataFrame, load: str) -> None:
        (slot,) = batch.agg(F.min(_arrival_slot())).first()
        if slot is None:
            return
        ratings = parsing.ratings_from_messages(batch).select(RATING_COLUMNS)
        holdout = HoldOut(ratings, self._settings, self._history)
        start = slot_start(F.lit(slot))
        scored = self.scored.append(
            holdout.scored().withColumn("slot_start", start), load
        )
        self.errors.append(
            holdout.summary(scored).withColumn("slot_start", start), load
        )


def _arrival_slot() -> Column:
    return slot_number(F.col("arrived_at"))


def _materialize_history(spark: SparkSession, path: str) -> DataFrame:
    return materialize(parsing.parse_rating_lines(read_lines(spark, path)), "history")


def _replay_archive(
    spark: SparkSession, archive_dir: str, kind: type[Consumer], order: Column
) -> ResultStore:
    """Replay archived messages through a consumer into a new store, batched in ``order``."""
    setup_tasks = [
        partial(
            Replay.in_order, read_table(spark, archive_dir, "topic_messages"), order
        ),
        partial(unpack_history_and_titles, spark, archive_dir),
    ]
    replay, (history_path, titles) = run_concurrently(spark, setup_tasks)
    store = ResultStore(spark, make_temp_path(spark, "store"))
    kind(replay.stream, history_path, store, UserRecommender(titles)).play(replay)
    return store


def consume_topics_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the twelve tables from the messages, processing each ten-second slot independently.

    A model is trained per slot. Returns the stored ``max_min_ratings``, where each movie's row
    comes from the latest slot that contained the movie.
    """
    store = _replay_archive(spark, data_dir, BatchConsumer, _arrival_slot())
    return store["max_min_ratings"].read()


def accumulate_model_tables_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from scratch in every ten-second slot and upsert the default user's results.

    Returns the union of both model tables, tagged with ``table_name``. They are keyed by title and
    by value, so they show how much the recommendations vary between training runs.
    """
    store = _replay_archive(spark, data_dir, BatchTrainer, _arrival_slot())
    recommendations, predictions = (
        store[name].read().select(F.lit(name).alias("table_name"), "*")
        for name in MODEL_TABLES
    )
    return recommendations.unionByName(predictions, allowMissingColumns=True)


def consume_topics_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the twelve tables over the history and all messages received so far.

    A new model is trained per batch. Returns every key of the ten report tables, with its count as
    ``amount`` where applicable.
    """
    return _replay_archive(
        spark, data_dir, CumulativeConsumer, F.col("message_id")
    ).report_keys()


def consume_topics_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ten-second slot's model on a 20% holdout set and log the error.

    The log shows whether a running consumer's models keep outperforming a mean baseline.
    """
    replay = Replay(read_table(spark, data_dir, "topic_messages"), _arrival_slot())
    history_path = restore_files(spark, data_dir, "history_file_lines")
    monitor = HoldOutMonitor(
        replay.stream, make_temp_path(spark, "hold-out"), history_path
    )
    return monitor.play(replay).errors.read()


def files_to_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the store, publish and consume the files, and return ``max_min_ratings``."""
    broker = FolderBroker(spark, make_temp_path(spark, "topics"))
    setup_tasks = [
        partial(ResultStore.reset, spark, make_temp_path(spark, "store")),
        partial(restore_files, spark, data_dir, "history_file_lines"),
        partial(publish_archived_files, spark, data_dir, broker),
    ]
    store, history_path, _ = run_concurrently(spark, setup_tasks)
    CumulativeConsumer(broker.stream(TOPICS), history_path, store).catch_up()
    return store["max_min_ratings"].read()

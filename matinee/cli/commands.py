"""CLI command handlers. Each returns an exit code, or None on success."""

import argparse
import inspect
import sys
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.parsing import validate_rating_files
from matinee.operators.reports import ReportSettings
from matinee.plans import (
    ingest,
    insights,
    profiling,
    recommendations,
    reports,
    upserts,
    user_recommender,
)
from matinee.plans.user_recommender import UserRecommender, read_titles
from matinee.recommender.model import FactorModel
from matinee.recommender.settings import ModelSettings
from matinee.recommender.training import train, train_warm_start
from matinee.runtime import cached, shared_root, working_in
from matinee.sinks.archive import RatingArchive
from matinee.sinks.outside import OutsideSink
from matinee.sinks.result_store import ResultStore
from matinee.sources.tables import (
    read_history,
    read_live,
    read_movies,
    read_ratings,
    stream_live,
)
from matinee.sources.text_files import read_lines, read_numbered_lines
from matinee.sources.topics import open_broker
from matinee.streaming import consumers, live_model, live_reports, messages, strict

_JOB_MODULES = [
    ingest,
    reports,
    insights,
    profiling,
    upserts,
    recommendations,
    user_recommender,
    messages,
    consumers,
    strict,
    live_reports,
    live_model,
]
SCOPES = {"cumulative": consumers.CumulativeConsumer, "batch": consumers.BatchConsumer}
# Streaming jobs over the live ratings, each paired with the readers for its static inputs.
LIVE_REPORTS = {
    "extremes": (live_reports.MovieExtremes, [read_movies, read_history]),
    "current-ratings": (live_reports.CurrentRatings, []),
    "leaderboard": (live_reports.DailyLeaderboard, [read_history]),
    "opinions": (live_reports.OpinionFeed, [read_movies]),
    "first-copies": (live_reports.ResentFilter, []),
    "daily-figures": (live_reports.DailyFigures, []),
    "trending": (live_reports.TrendingMovies, [read_movies]),
    "genre-audience": (live_reports.GenreAudience, [read_movies]),
}


def table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public jobs with a ``(spark, data_dir)`` signature, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def _open_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    mirror = OutsideSink(args.mirror, dict(args.mirror_option)) if args.mirror else None
    return ResultStore(
        spark, args.store or f"{shared_root(spark)}/result-store", mirror=mirror
    )


def _report_settings(args: argparse.Namespace) -> ReportSettings:
    return ReportSettings(year=args.year, prefix=args.prefix, userid=args.report_user)


def _deliver(name: str, df: DataFrame, args: argparse.Namespace) -> None:
    options = dict(args.option) | ({"path": args.output} if args.output else {})
    if options:
        OutsideSink(args.format, options).append(name, df)
    else:
        df.show(args.rows, truncate=60)


def create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the result store and recreate it with twelve empty tables."""
    print(f"created {ResultStore.reset(spark, args.store).folder}")


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish a CSV file's lines to a topic, skipping the header and appending a type flag."""
    broker = open_broker(spark, args.destination)
    return 0 if ingest.publish(broker, args.file, args.topic, args.flag) else 2


def consume(spark: SparkSession, args: argparse.Namespace) -> int:
    """Consume the movie and rating topics and update the result tables."""
    store = _open_store(spark, args)
    consumer_cls = SCOPES[args.scope]
    broker = open_broker(spark, args.source)
    topics = [args.movies_topic, args.ratings_topic]
    if args.from_newest:
        stream = broker.stream_from_newest(topics, consumer_cls.folder_in(store))
    else:
        stream = broker.stream(topics)
    recommender = UserRecommender(
        read_titles(spark, args.movies), args.user, args.movie
    )
    options = args.retrain_every, _report_settings(args), args.strict
    consumer = consumer_cls(stream, args.history, store, recommender, *options)
    if args.set_aside:
        consumer.gate.set_refused_aside()
    try:
        if args.once:
            consumer.catch_up()
        else:
            consumer.start().awaitTermination()
    except StreamingQueryException as exc:
        if not strict.RefusedBatch.caused(exc):
            raise
        print("stopped at these messages; go on with --set-aside", file=sys.stderr)
        consumer.gate.refused.read().orderBy("message_id").show(truncate=60)
        return 2
    return 0


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on history files and a topic, then store a user's top five and one prediction."""
    recommender = UserRecommender(
        read_titles(spark, args.movies), args.user, args.movie
    )
    rating_messages = open_broker(spark, args.source).read([args.ratings_topic])
    scores = recommender.run(args.history, rating_messages, _open_store(spark, args))
    scores.filter(F.col("kind") != "test").show(truncate=60)
    scores.filter(F.col("kind") == "test").show(2, truncate=60)


def check_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the history files that fail strict validation."""
    validation_results = validate_rating_files(read_numbered_lines(spark, args.files))
    with cached(validation_results.filter(~F.col("accepted"))) as rejected_files:
        rejected_files.show(truncate=False)
        return 0 if rejected_files.isEmpty() else 2


def load_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load history files into a typed table and quarantine malformed lines."""
    try:
        ingest.load_history(read_lines(spark, args.files), args.folder, args.strict)
    except ingest.RefusedFile as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


def load_titles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the title lookup from catalog files and quarantine malformed lines."""
    ingest.load_titles(read_numbered_lines(spark, args.files), args.folder)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the ten report tables from a data directory."""
    movies = read_movies(spark, args.data_dir)
    ratings = read_ratings(spark, args.data_dir)
    reports.refresh_reports(
        _open_store(spark, args), movies, ratings, _report_settings(args)
    )


def archive_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new live ratings to the archive, which is initialized from the rating history."""
    archive = RatingArchive.open(read_history(spark, args.data_dir), args.archive)
    archive.append(read_live(spark, args.data_dir))
    archive.yearly_summary().orderBy("rated_year").show(100)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming report over a data directory, resuming from its last checkpoint."""
    job_cls, readers = LIVE_REPORTS[args.report]
    static_inputs = [read(spark, args.data_dir) for read in readers]
    job = job_cls(stream_live(spark, args.data_dir), args.folder, *static_inputs)
    if args.once:
        _deliver(args.report, job.catch_up().read(), args)
    else:
        job.start().awaitTermination()


def train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the factor model on the ratings in a data directory and save it."""
    ratings = read_ratings(spark, args.data_dir)
    if args.start_from:
        initial_model = FactorModel.load(spark, args.start_from)
        train_warm_start(initial_model, ratings, args.model, args.iterations)
    else:
        train(
            ratings, args.model, ModelSettings(args.rank, args.iterations, args.penalty)
        )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a rating for each (userid, movieid) pair in a Parquet table using a saved model."""
    predictions = FactorModel.load(spark, args.model).score(
        spark.read.parquet(args.pairs)
    )
    _deliver("predictions", predictions, args)


def top_movies(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the top-N movie recommendations for each user using a saved model."""
    model = FactorModel.load(spark, args.model)
    if args.users:
        model = model.for_users(spark.read.parquet(args.users))
    seen = read_ratings(spark, args.unseen_in) if args.unseen_in else None
    _deliver("top_movies", model.recommend(args.count, seen), args)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a result table, or append it to any Spark data source."""
    _deliver(args.table, ResultStore(spark, args.store)[args.table].read(), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over the tables in a data directory."""
    with working_in(args.keep_in) if args.keep_in else nullcontext():
        _deliver(args.job, table_jobs()[args.job](spark, args.data_dir), args)

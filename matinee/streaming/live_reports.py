"""Reports updated incrementally from a stream of valid live ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ratings import is_like
from matinee.functions.times import truncate_to_day, epoch_seconds
from matinee.operators import reports
from matinee.operators.insights import explode_ratings_by_genre
from matinee.operators.joins import semi_join
from matinee.operators.leaderboards import most_active_cumulative, collect_periods
from matinee.operators.ranking import top_per_group
from matinee.operators.totals import (
    MOVIE_TOTALS_SCHEMA,
    movie_totals_merge_exprs,
    partial_totals,
    user_totals,
)
from matinee.runtime import make_temp_path, run_concurrently
from matinee.schemas import USER_MOVIE_KEYS, RATING_SCHEMA, RATING_COLUMNS
from matinee.sinks.audiences import AudienceSketches
from matinee.sinks.tables import AppendTable, KeyedTable, SummaryTable
from matinee.sources.replay import Replay
from matinee.sources.tables import read_history, read_live, read_movies, stream_live
from matinee.streaming.jobs import (
    DeduplicationJob,
    StreamJob,
    deduplicate_stream,
    find_new_raters,
)


class MovieExtremes(DeduplicationJob):
    """Tracks max rating, min rating and exact user count per movie, over history and stream.

    Each batch merges its ratings and new raters into the stored totals, and upserts only the
    affected movies. Historical ratings are not read again after the first batch.
    """

    def __init__(
        self, ratings: DataFrame, folder: str, movies: DataFrame, history: DataFrame
    ):
        new_raters = find_new_raters(ratings, history, f"{folder}/past_pairs")
        movie_ratings = ratings.select("movieid", "rating")
        super().__init__(
            movie_ratings.unionByName(new_raters, allowMissingColumns=True), folder
        )
        self._titles = movies.select("movieid", "title")
        self._totals = SummaryTable(
            self.spark,
            f"{folder}/totals",
            MOVIE_TOTALS_SCHEMA,
            ["movieid"],
            movie_totals_merge_exprs(),
        )
        schema = "movieid bigint, title string, maxrate double, minrate double, usercount bigint"
        self._report = KeyedTable(self.spark, f"{folder}/table", schema, ["movieid"])
        self._totals.seed(partial_totals(history.withColumn("usercount", F.lit(0))))

    def process(self, batch: DataFrame, load: str) -> None:
        updates = self._totals.add(partial_totals(batch), load)
        titles = semi_join(self._titles, updates, "movieid")
        self._report.upsert(
            self._totals.rows_for(updates, "movieid").join(titles, "movieid"), load
        )

    def read(self) -> DataFrame:
        return self._report.read()


def stream_max_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's max rating, min rating and user count as live ratings arrive."""
    movies = read_movies(spark, data_dir)
    history = read_history(spark, data_dir)
    folder = make_temp_path(spark, "extremes")
    return (
        MovieExtremes(stream_live(spark, data_dir), folder, movies, history)
        .catch_up()
        .read()
    )


class CurrentRatings(StreamJob):
    """Tracks the latest rating, by arrival order, and the rating count per user and movie.

    There are almost as many keys as ratings, so batches are merged in the table and the job
    itself is stateless.
    """

    def __init__(self, ratings: DataFrame, folder: str):
        super().__init__(ratings.withColumn("times_rated", F.lit(1)), folder)
        self._table = SummaryTable(
            self.spark,
            f"{folder}/table",
            f"{RATING_SCHEMA}, arrival_no bigint, times_rated bigint",
            keys=USER_MOVIE_KEYS,
            merge={
                "rating": F.max_by("rating", "arrival_no"),
                "arrival_no": F.max("arrival_no"),
                "times_rated": F.sum("times_rated"),
            },
        )

    def process(self, batch: DataFrame, load: str) -> None:
        self._table.add(batch, load)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating, by arrival order, and the rating count per user and movie."""
    job = CurrentRatings(
        stream_live(spark, data_dir), make_temp_path(spark, "current-ratings")
    )
    return job.catch_up().read()


class DailyLeaderboard(StreamJob):
    """Ranks the most active users as of each arrival date, including historical ratings.

    Counts never decrease, so only users in the current batch can move up. They are ranked against
    previous leaders, and the leaderboards from the batch's earliest date onward are rewritten.
    """

    def __init__(
        self, ratings: DataFrame, folder: str, history: DataFrame, top_n: int = 10
    ):
        super().__init__(ratings, folder)
        self._top = top_n
        self._activity = SummaryTable(
            self.spark,
            f"{folder}/activity",
            "userid bigint, period date, moviescount bigint",
            keys=["userid", "period"],
            merge={"moviescount": F.sum("moviescount")},
        )
        schema = "as_of date, position int, userid bigint, moviescount bigint"
        self._boards = KeyedTable(
            self.spark, f"{folder}/table", schema, ["as_of", "position"]
        )
        self._past_leaders = AppendTable(
            self.spark, f"{folder}/past_leaders", "userid bigint"
        )
        self._activity.seed(user_totals(history).withColumn("period", F.lit(None)))
        self._past_leaders.seed(reports.most_active_users(self._activity.read(), top_n))

    def process(self, batch: DataFrame, load: str) -> None:
        day = truncate_to_day(F.col("arrived_at")).alias("period")
        updates = self._activity.add(user_totals(batch, day), load)
        batch_days = collect_periods(updates)
        if not batch_days:
            return
        rankings = self._boards.read(before=load)
        days = sorted(
            {
                *batch_days,
                *collect_periods(
                    rankings.filter(F.col("as_of") > batch_days[0]), "as_of"
                ),
            }
        )
        leaders = self._past_leaders.read().union(rankings.select("userid"))
        activity = self._activity.rows_for(
            leaders.union(updates.select("userid")), "userid"
        )
        self._boards.upsert(most_active_cumulative(activity, days, self._top), load)

    def read(self) -> DataFrame:
        return self._boards.read()


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most active users as of each day, over historical and live ratings."""
    replay = Replay.in_order(
        read_live(spark, data_dir), epoch_seconds(F.col("arrived_at"))
    )
    folder = make_temp_path(spark, "leaderboard")
    history = read_history(spark, data_dir)
    return DailyLeaderboard(replay.stream, folder, history).play(replay).read()


class OpinionFeed(StreamJob):
    """Appends every strong like and dislike of a catalog movie to a feed table."""

    def __init__(self, ratings: DataFrame, folder: str, movies: DataFrame):
        super().__init__(ratings, folder)
        self._movies = movies
        schema = "arrival_no bigint, userid bigint, title string, rating double, verdict string"
        self._feed = AppendTable(self.spark, f"{folder}/table", schema)

    def process(self, batch: DataFrame, load: str) -> None:
        verdict = F.when(is_like(), "liked").otherwise("disliked")
        likes_and_dislikes = reports.find_likes_and_dislikes(self._movies, batch)
        self._feed.append(likes_and_dislikes.withColumn("verdict", verdict), load)

    def read(self) -> DataFrame:
        return self._feed.read()


def stream_liked_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a live feed of strong likes and dislikes, with movie titles."""
    ratings = stream_live(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return (
        OpinionFeed(ratings, make_temp_path(spark, "opinions"), movies)
        .catch_up()
        .read()
    )


class ResentFilter(DeduplicationJob):
    """Keeps the first occurrence of each rating, no matter how late its duplicates arrive.

    With no bound on that delay, state is never evicted: it holds one entry per distinct rating.
    """

    def __init__(self, ratings: DataFrame, folder: str):
        super().__init__(
            deduplicate_stream(ratings.select(*RATING_COLUMNS, "rated_at")), folder
        )
        self._table = AppendTable(self.spark, f"{folder}/table", self.stream.schema)

    def process(self, batch: DataFrame, load: str) -> None:
        self._table.append(batch, load)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_drop_resent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent ratings so that they do not inflate counts."""
    job = ResentFilter(
        stream_live(spark, data_dir), make_temp_path(spark, "first-copies")
    )
    return job.catch_up().read()


class DailyFigures(StreamJob):
    """Aggregates the ratings that arrive within ``grace_hours``, per movie and rating date.

    Lateness is based on each row's event time and arrival time rather than a watermark, so batch
    boundaries and future-dated ratings cannot make other rows late. Late, undated and future-dated
    ratings are quarantined in the ``set_aside`` table.
    """

    def __init__(self, ratings: DataFrame, folder: str, grace_hours: int = 24):
        delay = F.col("arrived_at") - F.col("rated_at")
        reason = (
            F.when(delay.isNull(), "undated")
            .when(F.col("rated_at") > F.col("arrived_at"), "future")
            .when(delay > F.make_dt_interval(hours=F.lit(grace_hours)), "late")
        )
        super().__init__(ratings.withColumn("reason", reason), folder)
        self.set_aside = AppendTable(
            self.spark, f"{folder}/set_aside", self.stream.schema
        )
        self._figures = SummaryTable(
            self.spark,
            f"{folder}/table",
            "rated_on date, movieid bigint, rating_count bigint, maxrate double, minrate double,"
            " total double",
            keys=["rated_on", "movieid"],
            merge={
                "rating_count": F.sum("rating_count"),
                "maxrate": F.max("maxrate"),
                "minrate": F.min("minrate"),
                "total": F.sum("total"),
            },
        )

    def process(self, batch: DataFrame, load: str) -> None:
        on_time = batch.filter(F.col("reason").isNull()).select(
            truncate_to_day(F.col("rated_at")).alias("rated_on"),
            "movieid",
            F.lit(1).alias("rating_count"),
            *[F.col("rating").alias(name) for name in ("maxrate", "minrate", "total")],
        )
        writes = [
            partial(self._figures.add, on_time, load),
            partial(self.set_aside.append, batch.dropna(subset="reason"), load),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        mean = F.col("total") / F.col("rating_count")
        return self._figures.read().withColumn("mean_rating", mean).drop("total")


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rating statistics per movie, excluding late, undated and future-dated rows."""
    job = DailyFigures(
        stream_live(spark, data_dir), make_temp_path(spark, "daily-figures")
    )
    return job.catch_up().read()


class TrendingMovies(DeduplicationJob):
    """Ranks movies by distinct users in sliding windows of ``days`` days that start at midnight.

    Deduplication state is never evicted, so ratings may arrive out of order.
    """

    def __init__(
        self,
        ratings: DataFrame,
        folder: str,
        movies: DataFrame,
        days: int = 3,
        top_n: int = 10,
    ):
        starts = [
            F.date_sub(truncate_to_day(F.col("arrived_at")), offset)
            for offset in range(days)
        ]
        windowed = ratings.select(
            F.explode(F.array(*starts)).alias("window_start"), *USER_MOVIE_KEYS
        )
        super().__init__(deduplicate_stream(windowed), folder)
        self._titles = movies.select("movieid", "title")
        self._top = top_n
        self._audiences = SummaryTable(
            self.spark,
            f"{folder}/audiences",
            "window_start date, movieid bigint, usercount bigint",
            keys=["window_start", "movieid"],
            merge={"usercount": F.sum("usercount")},
        )
        schema = "window_start date, position int, movieid bigint, title string, usercount bigint"
        keys = ["window_start", "position"]
        self._charts = KeyedTable(self.spark, f"{folder}/table", schema, keys)

    def process(self, batch: DataFrame, load: str) -> None:
        updates = self._audiences.add(batch.withColumn("usercount", F.lit(1)), load)
        in_updated_window = F.col("window_start").isin(
            collect_periods(updates, "window_start")
        )
        user_counts = (
            self._audiences.read()
            .filter(in_updated_window)
            .join(self._titles, "movieid")
        )
        order_by = [F.desc("usercount"), "movieid"]
        self._charts.upsert(
            top_per_group(user_counts, "window_start", order_by, self._top), load
        )

    def read(self) -> DataFrame:
        return self._charts.read()


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most distinct users in each sliding three-day window."""
    ratings = stream_live(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return (
        TrendingMovies(ratings, make_temp_path(spark, "trending"), movies)
        .catch_up()
        .read()
    )


class GenreAudience(StreamJob):
    """Tracks the rating count and approximate distinct user count per genre and arrival date."""

    def __init__(self, ratings: DataFrame, folder: str, movies: DataFrame):
        super().__init__(
            ratings.withColumn("arrived_on", truncate_to_day(F.col("arrived_at"))),
            folder,
        )
        self._movies = movies
        key_schema = "arrived_on date, genre string"
        self._sketches = AudienceSketches(self.spark, f"{folder}/table", key_schema)

    def process(self, batch: DataFrame, load: str) -> None:
        self._sketches.add(explode_ratings_by_genre(self._movies, batch), load)

    def read(self) -> DataFrame:
        return self._sketches.estimates()


def stream_approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and estimate distinct users per genre and day, without storing all user IDs."""
    ratings = stream_live(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return (
        GenreAudience(ratings, make_temp_path(spark, "genre-audience"), movies)
        .catch_up()
        .read()
    )

"""The ten cumulative reports over a ledger, updated incrementally with each batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators import reports
from matinee.operators.joins import lookup
from matinee.operators.reports import ReportSettings
from matinee.operators.totals import collect_top_ratings
from matinee.runtime import materialize, run_concurrently
from matinee.schemas import USER_MOVIE_KEYS, RATING_SCHEMA, RATING_COLUMNS
from matinee.sinks.result_store import ResultStore
from matinee.sinks.tables import AppendTable, SummaryTable
from matinee.streaming.ledger import LedgerEntries, Ledger

_LEADERBOARD_TABLES = ("movies_rated_by_specific_user", "top10movies", "activeusers")
_TITLE_TABLES = ("movietitles_based_on_year", "movietitles_with_sorted_order")


class IncrementalReports:
    """Maintains rating aggregates in ``folder`` so batches do not rescan the ledger's ratings.

    Counts and top ratings never decrease, so only a batch's users and movies can displace the
    stored top N. Earlier opinion ratings are read only when a movie arrives to supply their title.
    """

    def __init__(
        self, ledger: Ledger, store: ResultStore, folder: str, settings: ReportSettings
    ):
        self._ledger = ledger
        self._store = store
        self._settings = settings
        spark = self._spark = store.spark
        sorted_ratings = F.sort_array(F.flatten(F.collect_list("highest")), asc=False)
        self._highest = SummaryTable(
            spark,
            f"{folder}/highest",
            "movieid bigint, highest array<double>",
            keys=["movieid"],
            merge={"highest": F.slice(sorted_ratings, 1, settings.top)},
        )
        schema = "userid bigint, movieid bigint, count bigint"
        self._own = SummaryTable(
            spark, f"{folder}/own", schema, USER_MOVIE_KEYS, {"count": F.sum("count")}
        )
        self._opinions = AppendTable(spark, f"{folder}/opinions", RATING_SCHEMA)
        self._past_leaders = AppendTable(
            spark, f"{folder}/past_leaders", "userid bigint"
        )
        self._require_same_settings(
            AppendTable(spark, f"{folder}/settings", "settings string")
        )
        history = ledger.ratings.read()
        top_users = reports.most_active_users(ledger.user_totals.read(), settings.top)
        seed_tasks = [
            partial(self._highest.seed, collect_top_ratings(history, settings.top)),
            partial(
                self._own.seed,
                reports.count_user_ratings_per_movie(history, settings.userid),
            ),
            partial(
                self._opinions.seed, reports.filter_opinion_ratings(history, settings)
            ),
            partial(self._past_leaders.seed, top_users),
        ]
        run_concurrently(spark, seed_tasks)

    def _require_same_settings(self, settings_table: AppendTable) -> None:
        current = self._spark.range(0, 1, 1, 1).withColumn(
            "settings", F.lit(repr(self._settings))
        )
        (stored,) = settings_table.append(current, load="first-start").first()
        if stored != repr(self._settings):
            raise ValueError(
                f"the reports were begun with {stored}; reset the store first"
            )

    def update(self, delta: LedgerEntries, load: str) -> None:
        """Apply the new ledger entries to the ten report tables."""
        settings = self._settings
        ratings = delta.ratings.select(RATING_COLUMNS)
        tasks = [
            partial(self._touched_movies, delta, load),
            delta.movies.isEmpty,
            partial(
                self._highest.add, collect_top_ratings(ratings, settings.top), load
            ),
            partial(
                self._own.add,
                reports.count_user_ratings_per_movie(ratings, settings.userid),
                load,
            ),
            partial(
                self._opinions.append,
                reports.filter_opinion_ratings(ratings, settings),
                load,
            ),
        ]
        movies, no_movie_updates, *_ = run_concurrently(self._spark, tasks)
        if not no_movie_updates:
            ratings = ratings.union(
                self._opinions.rows_for(delta.movies, "movieid", before=load)
            )
        updates = {
            **reports.build_movie_tables(
                movies, movies.dropna(subset="usercount"), settings
            ),
            **reports.build_opinion_tables(movies, ratings, settings),
            **self._short_tables(movies, delta, load),
        }
        overwrites = (
            {}
            if no_movie_updates
            else self._without_outdated_titles(updates, movies, load)
        )
        self._store.write(
            updates | overwrites, load, whole=[*_LEADERBOARD_TABLES, *overwrites]
        )

    def _touched_movies(self, delta: LedgerEntries, load: str) -> DataFrame:
        """Return the catalog movies in this batch or the previous top N, with their totals."""
        top_movies = self._store["top10movies"].read(before=load)
        movie_ids = _ids("movieid", delta.movies, delta.movie_totals, top_movies)
        totals = self._ledger.movie_totals.rows_for(movie_ids, "movieid")
        movies = self._ledger.movies.rows_for(movie_ids, "movieid")
        return materialize(movies.join(totals, "movieid", "left"), "touched")

    def _short_tables(
        self, movies: DataFrame, delta: LedgerEntries, load: str
    ) -> dict[str, DataFrame]:
        top_n = self._settings.top
        counts = self._own.read()
        matched = counts.join(
            self._ledger.movies.rows_for(counts, "movieid"), "movieid", "left_semi"
        )
        top_ratings = movies.join(self._highest.rows_for(movies, "movieid"), "movieid")
        ratings = top_ratings.withColumn("rating", F.explode("highest"))
        previous_top_users = self._past_leaders.read(), self._store["activeusers"].read(
            before=load
        )
        user_ids = _ids("userid", delta.user_totals, *previous_top_users)
        candidates = self._ledger.user_totals.rows_for(user_ids, "userid")
        return {
            "movies_rated_by_specific_user": matched.groupBy("userid").agg(
                F.sum("count").alias("numberofmovies")
            ),
            "top10movies": ratings.orderBy(reports.rating_desc_order()).limit(top_n),
            "activeusers": reports.most_active_users(candidates, top_n),
        }

    def _without_outdated_titles(
        self, updates: dict[str, DataFrame], movies: DataFrame, load: str
    ) -> dict[str, DataFrame]:
        """Return a full replacement for each title table that loses a corrected movie."""
        overwrites = {}
        for name in _TITLE_TABLES:
            table = self._store[name]
            new_titles = updates[name].select("movieid", "title")
            old_titles = table.rows_for(movies, "movieid", before=load)
            if not old_titles.join(new_titles, "movieid", "left_anti").isEmpty():
                stored = table.read(before=load)
                overwrites[name] = lookup(stored, movies, "movieid", "left_anti").union(
                    new_titles
                )
        return overwrites


def _ids(key: str, *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select(key) for df in dfs])

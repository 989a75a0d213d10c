"""Compute the ten reports for many independent time slots at once.

Each slot, identified by the ``period`` column, covers only the movies published in that slot, and
the history plus its own ratings. The history is aggregated once and merged with each slot's rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import is_dislike, is_like, is_zero_rating
from matinee.operators import reports
from matinee.operators.joins import lookup
from matinee.operators.leaderboards import most_active_per_period
from matinee.operators.ranking import top_per_group
from matinee.operators.reports import ReportSettings
from matinee.operators.sieve import KeyBloomFilter
from matinee.operators.totals import (
    collect_top_ratings,
    movie_totals,
    movie_totals_merge_exprs,
    user_totals,
)
from matinee.runtime import materialize, run_concurrently
from matinee.schemas import USER_MOVIE_KEYS

_SLOT_MOVIE_KEYS = ["period", "movieid"]


class SlotReports:
    """Builds per-slot reports from materialized aggregates of ``history``."""

    def __init__(self, history: DataFrame, settings: ReportSettings):
        self._past_pairs = history.select(USER_MOVIE_KEYS)
        self._settings = settings
        summaries = {
            "totals": movie_totals(history),
            "highest": collect_top_ratings(history, settings.top),
            "own": reports.count_user_ratings_per_movie(history, settings.userid),
            "opinions": reports.filter_opinion_ratings(history, settings),
            "users": user_totals(history),
        }
        writes = [
            partial(materialize, df, f"past-{name}") for name, df in summaries.items()
        ]
        self._past = dict(
            zip(summaries, run_concurrently(history.sparkSession, writes))
        )

    def table_rows(
        self, movies: DataFrame, live: DataFrame, periods: DataFrame
    ) -> dict[str, DataFrame]:
        """Return each slot's rows for the ten report tables, to be upserted in ``period`` order."""
        settings = self._settings
        slot_movies = movies.select(_SLOT_MOVIE_KEYS)
        slots = slot_movies.groupBy("movieid").agg(
            F.collect_list("period").alias("slots")
        )
        matched = lookup(live, slots, "movieid").filter("array_contains(slots, period)")
        matched = materialize(matched.drop("slots"), "matched")
        movie_stats = materialize(
            movies.join(self._totals(slot_movies, matched), _SLOT_MOVIE_KEYS), "figures"
        )

        user_counts = reports.count_user_ratings_per_movie(
            matched, settings.userid, "period"
        )
        user_counts = user_counts.unionByName(
            lookup(slot_movies, self._past["own"], "movieid")
        )
        history_top = lookup(slot_movies, self._past["highest"], "movieid")
        history_top = history_top.select(
            *_SLOT_MOVIE_KEYS, F.explode("highest").alias("rating")
        )
        candidates = history_top.union(matched.select(history_top.columns))
        top_ratings = top_per_group(
            candidates, "period", reports.rating_desc_order(), settings.top
        )
        return {
            **reports.build_movie_tables(movies, movie_stats, settings),
            **self._opinion_tables(movies, matched),
            "movies_rated_by_specific_user": user_counts.groupBy(
                "period", "userid"
            ).agg(F.sum("count").alias("numberofmovies")),
            "top10movies": top_ratings.join(movies, _SLOT_MOVIE_KEYS),
            "activeusers": most_active_per_period(
                self._past["users"], live, periods, settings.top
            ),
        }

    def _totals(self, slot_movies: DataFrame, matched: DataFrame) -> DataFrame:
        """Merge historical movie totals with each slot's ratings.

        Historical user-movie pairs are only scanned if a rating is in the same slot as its movie.
        """
        pairs = matched.groupBy("period", *USER_MOVIE_KEYS).agg(
            F.max("rating").alias("maxrate"), F.min("rating").alias("minrate")
        )
        existing = (
            KeyBloomFilter(matched, USER_MOVIE_KEYS)
            .candidates(self._past_pairs)
            .distinct()
        )
        joined = pairs.join(
            existing.withColumn("usercount", F.lit(0)), USER_MOVIE_KEYS, "left"
        )
        deltas = joined.fillna({"usercount": 1}).drop("userid")
        merge_exprs = [
            expr.alias(name) for name, expr in movie_totals_merge_exprs().items()
        ]
        partials = deltas.unionByName(
            lookup(slot_movies, self._past["totals"], "movieid")
        )
        return partials.groupBy(_SLOT_MOVIE_KEYS).agg(*merge_exprs)

    def _opinion_tables(
        self, movies: DataFrame, matched: DataFrame
    ) -> dict[str, DataFrame]:
        """Build the rows of the like/dislike and zero-rating tables.

        Historical ratings are emitted only for a movie's last slot, which overwrites earlier ones.
        """
        settings = self._settings
        titles = movies.select(*_SLOT_MOVIE_KEYS, "title")
        last_slot = titles.groupBy("movieid").agg(
            F.max(F.struct("period", "title")).alias("last")
        )
        history = lookup(
            self._past["opinions"], last_slot.select("movieid", "last.*"), "movieid"
        )
        enriched = history.unionByName(
            reports.filter_opinion_ratings(matched, settings).join(
                titles, _SLOT_MOVIE_KEYS
            )
        )
        likes_and_dislikes = enriched.filter(
            is_like(settings.like_above) | is_dislike(settings.dislike_below)
        )
        return {
            "mostlikedanddisliked_movies": likes_and_dislikes.selectExpr(
                "*", "rating AS mostlikedanddisliked"
            ),
            "not_rated_movies": enriched.filter(is_zero_rating()),
        }

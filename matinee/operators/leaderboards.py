"""Top-k leaderboards for multiple periods, computed in a single pass over the history.

A period is a day or a time slot. Live ratings store it in the ``period`` column.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.joins import semi_join
from matinee.operators.ranking import top_per_group
from matinee.operators.reports import (
    DEFAULT_REPORT_SETTINGS,
    activity_desc_order,
    rating_desc_order,
    most_active_users,
    top_ratings,
    with_titles,
)
from matinee.operators.totals import user_totals


def collect_periods(df: DataFrame, period_col: str = "period") -> list:
    """Collect the sorted distinct periods. The result size depends only on the time span."""
    return sorted(period for (period,) in df.select(period_col).distinct().collect())


def _cross_join_periods(periods: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Cross join a small ``leaderboard`` with every distinct ``period``."""
    leaderboard_array = (
        leaderboard.agg(F.collect_list(F.struct("*"))).scalar().alias("listed")
    )
    distinct_periods = periods.select("period").distinct()
    return distinct_periods.select("period", leaderboard_array).select(
        "period", F.inline("listed")
    )


def _rank_by_max_count(candidates: DataFrame, period_col: str, top: int) -> DataFrame:
    """Rank users per period, deduplicating to each user's highest count, which is the true total."""
    counts = candidates.groupBy(period_col, "userid").agg(
        F.max("moviescount").alias("moviescount")
    )
    return top_per_group(counts, period_col, activity_desc_order(), top)


def most_active_per_period(
    historical_totals: DataFrame,
    live: DataFrame,
    periods: DataFrame,
    top: int = DEFAULT_REPORT_SETTINGS.top,
) -> DataFrame:
    """Return the most active users per period, counting history plus only that period's ratings.

    A user with no ratings in a period can only rank if already on the historical leaderboard.
    """
    baseline = semi_join(historical_totals, live, "userid").toDF("userid", "past")
    active = (
        user_totals(live, "period").join(baseline, "userid", "left").fillna({"past": 0})
    )
    active = active.withColumn(
        "moviescount", F.col("moviescount") + F.col("past")
    ).drop("past")
    historical_top = _cross_join_periods(
        periods, most_active_users(historical_totals, top)
    )
    return _rank_by_max_count(active.unionByName(historical_top), "period", top)


def top_ratings_per_period(
    movies: DataFrame,
    history: DataFrame,
    live: DataFrame,
    top: int = DEFAULT_REPORT_SETTINGS.top,
) -> DataFrame:
    """Return the top individual ratings per period, from history plus only that period's ratings."""
    historical_top = _cross_join_periods(live, top_ratings(movies, history, top))
    live_with_titles = with_titles(live.select("period", "movieid", "rating"), movies)
    return top_per_group(
        live_with_titles.unionByName(historical_top), "period", rating_desc_order(), top
    )


def most_active_cumulative(
    activity: DataFrame, days: Sequence[date], top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Return the most active users by cumulative rating count ``as_of`` each of ``days``.

    ``activity`` holds each user's ``moviescount`` per day; a null day precedes all others.
    Counts never decrease, so a top user on any day also ranked among the top active users on their
    last active day. Only those top rows need to be carried forward to later days.
    """
    day = F.greatest("period", F.lit(min(days))).alias("period")
    daily_counts = activity.groupBy("userid", day).agg(
        F.sum("moviescount").alias("added")
    )
    running_total = F.sum("added").over(Window.partitionBy("userid").orderBy("period"))
    totals = daily_counts.withColumn("moviescount", running_total)
    daily_top = top_per_group(totals, "period", activity_desc_order(), top)
    candidates = daily_top.withColumn("as_of", F.explode(F.lit(list(days)))).filter(
        "period <= as_of"
    )
    return _rank_by_max_count(candidates, "as_of", top).select(
        "as_of", "position", "userid", "moviescount"
    )

"""Catalog, movie, genre and user analytics beyond the ten standard reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import is_dislike, is_like
from matinee.functions.titles import genre_names, title_initial, release_year
from matinee.operators.joins import make_hot_key_finder, lookup
from matinee.operators.ranking import top_overall, top_per_group
from matinee.operators.reports import rating_desc_order
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sizes import repartition_by_size


def titles_per_release_year(movies: DataFrame) -> DataFrame:
    """Return the movie count and first title per release year, grouping missing years under null."""
    return movies.groupBy(release_year(F.col("title")).alias("release_year")).agg(
        F.count("*").alias("movie_count"), F.min("title").alias("first_title")
    )


def titles_per_initial(movies: DataFrame) -> DataFrame:
    """Return the movie count and the first and last title for each title initial."""
    return movies.groupBy(title_initial(F.col("title")).alias("initial")).agg(
        F.count("*").alias("movie_count"),
        F.min("title").alias("first_title"),
        F.max("title").alias("last_title"),
    )


def filter_rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies that appear in ``ratings``."""
    return movies.join(ratings.select("movieid").distinct(), "movieid", "left_semi")


def filter_unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies that do not appear in ``ratings``."""
    return movies.join(ratings.select("movieid").distinct(), "movieid", "left_anti")


def top_movies_per_user(
    movies: DataFrame, ratings: DataFrame, top: int = 10
) -> DataFrame:
    """Return each user's top movies, ranked by that user's highest rating of each movie."""
    hot_keys = make_hot_key_finder(ratings)
    matched = lookup(
        ratings, movies.select("movieid"), "movieid", "left_semi", hot_keys
    )
    max_ratings = (
        repartition_by_size(matched, *USER_MOVIE_KEYS)
        .groupBy(USER_MOVIE_KEYS)
        .agg(F.max("rating").alias("rating"))
    )
    ranked = top_per_group(max_ratings, "userid", rating_desc_order(), top)
    with_titles = lookup(
        ranked, movies.select("movieid", "title"), "movieid", hot_keys=hot_keys
    )
    return with_titles.select("userid", "position", "movieid", "title", "rating")


def top_movies_by_mean(
    movies: DataFrame, ratings: DataFrame, top: int = 10, min_votes: int = 20
) -> DataFrame:
    """Return the top movies by mean rating, using each user's latest rating by ``rated_at``."""
    latest_rating = F.max(F.struct("rated_at", "rating"))["rating"]
    votes = ratings.groupBy(USER_MOVIE_KEYS).agg(latest_rating.alias("vote"))
    mean_ratings = votes.groupBy("movieid").agg(
        F.avg("vote").alias("mean_rating"), F.count("*").alias("usercount")
    )
    eligible = mean_ratings.filter(F.col("usercount") >= min_votes).join(
        movies, "movieid"
    )
    ranked = top_overall(
        eligible, [F.desc("mean_rating"), F.desc("usercount"), "movieid"], top
    )
    return ranked.select("position", "movieid", "title", "mean_rating", "usercount")


def _explode_genres() -> Column:
    return F.explode("genre_names").alias("genre")


def _with_genre_names(movies: DataFrame, *extra_cols: str) -> DataFrame:
    return movies.select(
        "movieid", *extra_cols, genre_names(F.col("genres")).alias("genre_names")
    )


def explode_ratings_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per rating and ``genre``, dropping ratings of movies not in the catalog."""
    return lookup(ratings, _with_genre_names(movies), "movieid").select(
        *ratings.columns, _explode_genres()
    )


def top_movie_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movie with the highest mean rating in each genre."""
    mean_ratings = ratings.groupBy("movieid").agg(
        F.avg("rating").alias("mean_rating"), F.count("*").alias("rating_count")
    )
    candidates = _with_genre_names(movies, "title").join(mean_ratings, "movieid")
    candidates = candidates.select(
        _explode_genres(), "movieid", "title", "mean_rating", "rating_count"
    )
    return top_per_group(
        candidates, "genre", [F.desc("mean_rating"), "movieid"], 1
    ).drop("position")


def genre_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movie count, user count and rating statistics per genre, including unrated genres.

    One genre can hold a large fraction of all ratings, so they are pre-aggregated by genre and user.
    """
    genres = _with_genre_names(movies).select(_explode_genres())
    movie_counts = genres.groupBy("genre").agg(F.count("*").alias("movie_count"))
    matched = repartition_by_size(
        lookup(ratings, _with_genre_names(movies), "movieid"), *USER_MOVIE_KEYS
    )
    rating_stats = (
        matched.select("userid", "rating", _explode_genres())
        .groupBy("genre")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_distinct("userid").alias("usercount"),
            F.max("rating").alias("maxrate"),
            F.min("rating").alias("minrate"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return movie_counts.join(rating_stats, "genre", "left").fillna(
        0, ["rating_count", "usercount"]
    )


def likes_and_dislikes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count likes and dislikes per rated movie, flagging the single most liked and most disliked."""
    counts = ratings.groupBy("movieid").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_dislike()).alias("dislikes")
    )
    counts = materialize(
        movies.select("movieid", "title").join(counts, "movieid"), "likes"
    )

    def is_top_movie(metric: str) -> Column:
        top_movie = (
            counts.filter(F.col(metric) > 0).orderBy(F.desc(metric), "movieid").limit(1)
        )
        return F.col("movieid").eqNullSafe(top_movie.select("movieid").scalar())

    return counts.withColumns(
        {"most_liked": is_top_movie("likes"), "most_disliked": is_top_movie("dislikes")}
    )


def user_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's activity counts, mean rating, likes, dislikes and most liked genre."""
    catalog = movies.select("movieid", F.lit(True).alias("known"))
    activity = (
        lookup(ratings, catalog, "movieid", "left")
        .groupBy("userid")
        .agg(
            F.count("*").alias("moviescount"),
            F.count("known").alias("numberofmovies"),
            F.count_distinct("movieid").alias("distinct_movies"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_dislike()).alias("dislikes"),
        )
    )
    genre_likes = (
        explode_ratings_by_genre(movies, ratings.filter(is_like()))
        .groupBy("userid", "genre")
        .count()
    )
    favorites = top_per_group(genre_likes, "userid", [F.desc("count"), "genre"], 1)
    return activity.join(
        favorites.select("userid", F.col("genre").alias("favorite_genre")),
        "userid",
        "left",
    )

"""Genre-based cold-start recommendations for movies that have no ratings yet."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.titles import genre_names
from matinee.kernels.tastes import CANDIDATE_SCHEMA, top_genre_candidates
from matinee.operators.insights import explode_ratings_by_genre, filter_unrated_movies
from matinee.operators.ranking import add_global_row_number, top_per_group
from matinee.operators.reports import with_titles
from matinee.recommender.model import TOP_N
from matinee.recommender.popularity import distinct_likes
from matinee.runtime import materialize, empty_dataframe

# Maximum number of genre sets per broadcast.
GENRE_SETS_PER_BLOCK = 100_000


def new_movies_by_genre(
    movies: DataFrame,
    ratings: DataFrame,
    n: int = TOP_N,
    kinds_per_block: int = GENRE_SETS_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies by cosine similarity to their genre profile.

    A profile counts the user's liked movies per genre. Movies with the same genres have the same
    similarity to any user, so users are compared once per distinct genre set instead of once per
    movie. Ties go to the lower movie id.
    """
    likes = materialize(distinct_likes(ratings), "likes")
    genre_counts = (
        explode_ratings_by_genre(movies, likes).groupBy("userid", "genre").count()
    )
    profile = F.collect_list(F.struct("genre", "count")).alias("taste")
    profiles = materialize(genre_counts.groupBy("userid").agg(profile), "tastes")

    genres = F.sort_array(genre_names(F.col("genres")))
    unrated = (
        filter_unrated_movies(movies, ratings)
        .withColumn("genres", genres)
        .filter("size(genres) > 0")
    )
    shortlist = materialize(
        top_per_group(unrated, "genres", ["movieid"], n), "first-of-kind"
    )
    genre_sets = shortlist.groupBy("genres").agg(
        F.sort_array(F.collect_list("movieid")).alias("movies")
    )
    genre_sets = add_global_row_number(genre_sets, ["genres"])

    def search_block(block_index: int) -> DataFrame:
        block = genre_sets.filter(
            F.ceil(F.col("position") / kinds_per_block) == block_index + 1
        ).toArrow()
        block_bc = movies.sparkSession.sparkContext.broadcast(block)
        return profiles.mapInArrow(
            lambda batches: top_genre_candidates(batches, block_bc.value, n),
            CANDIDATE_SCHEMA,
        )

    block_results = map(
        search_block, range(math.ceil(genre_sets.count() / kinds_per_block))
    )
    candidates = reduce(
        DataFrame.union,
        block_results,
        empty_dataframe(movies.sparkSession, CANDIDATE_SCHEMA),
    )
    recommendations = materialize(
        top_per_group(candidates, "userid", [F.desc("merit"), "movieid"], n), "lists"
    )
    return with_titles(recommendations, shortlist).select(
        "userid", "position", "movieid", "title", "similarity"
    )

"""Jobs that train, save, evaluate and apply the ALS model, plus model-free fallbacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.insights import filter_unrated_movies
from matinee.operators.joins import semi_join
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS, with_titles
from matinee.operators.split import split_ratings
from matinee.recommender import evaluation
from matinee.recommender.biases import fit_biases
from matinee.recommender.co_likes import find_co_liked_movies
from matinee.recommender.cold_start import new_movies_by_genre
from matinee.recommender.evaluation import HoldOut
from matinee.recommender.explanations import explain_recommendations
from matinee.recommender.model import to_recommendation_arrays
from matinee.recommender.popularity import recommend_popular_unseen
from matinee.recommender.serving import lists_with_fallback
from matinee.recommender.settings import ModelSettings
from matinee.recommender.training import train, train_warm_start
from matinee.runtime import materialize, materialize_compact, make_temp_path
from matinee.sinks.tables import KeyedTable
from matinee.sources.tables import (
    read_history,
    read_live,
    read_movies,
    read_ratings,
    read_table,
)

RECOMMENDATION_SCHEMA = (
    "userid bigint, position int, movieid bigint, title string, score float"
)
TUNING_GRID = [
    ModelSettings(rank=rank, penalty=penalty)
    for rank in (20, 10, 5)
    for penalty in (0.01, 0.1)
]


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a ``side`` of a reproducible random 80/20 train/test split."""
    return split_ratings(read_ratings(spark, data_dir))


def als_train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on all ratings and save it for the scoring jobs.

    Returns the factors and rating count of every user and movie, read from the saved model.
    """
    return train(read_ratings(spark, data_dir)).factors()


def als_warm_start_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the history model to add live ratings in three iterations instead of ten.

    Returns the updated factors, which stay close to the old ones, unlike those of a full retrain.
    """
    base_model = train(read_history(spark, data_dir))
    return train_warm_start(base_model, read_ratings(spark, data_dir)).factors()


def als_top_five_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and store each target user's top five recommendations, with titles.

    Already rated movies are eligible. The table is keyed by user and position, so users with the
    same recommendations do not overwrite each other.
    """
    model = train(read_ratings(spark, data_dir))
    recommendations = model.for_users(
        read_table(spark, data_dir, "target_users")
    ).recommend()
    table = KeyedTable(
        spark,
        make_temp_path(spark, "lists"),
        RECOMMENDATION_SCHEMA,
        ["userid", "position"],
    )
    table.upsert(with_titles(recommendations, read_movies(spark, data_dir), "left"))
    return table.read()


def als_top_five_unseen_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and store every user's top five movies, excluding those they have rated."""
    ratings = read_ratings(spark, data_dir)
    return materialize(train(ratings).recommend(seen=ratings), "lists")


def approx_top_five_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and store every user's approximate top five movies from a candidate set.

    Scores are exact, and over 90% of the recommended movies are in the user's exact top five.
    """
    return materialize(
        train(read_ratings(spark, data_dir)).recommend_approximately(), "lists"
    )


def als_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and store a predicted rating for each requested user-movie pair.

    Every request gets a row; ``scored`` is false if either id is unknown to the model.
    """
    requests = read_table(spark, data_dir, "score_requests")
    return materialize(
        train(read_ratings(spark, data_dir)).score(requests), "predictions"
    )


def als_predict_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the default user's ratings for their unrated catalog movies known to the model."""
    ratings = read_ratings(spark, data_dir)
    user_ratings = ratings.filter(F.col("userid") == DEFAULT_REPORT_SETTINGS.userid)
    unrated = filter_unrated_movies(read_movies(spark, data_dir), user_ratings)
    predictions = (
        train(ratings)
        .predict_for_user(DEFAULT_REPORT_SETTINGS.userid)
        .join(unrated, "movieid")
    )
    return predictions.select("userid", "movieid", "title", "prediction")


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings and return both splits, with predictions for the test rows."""
    holdout = HoldOut(read_ratings(spark, data_dir))
    return holdout.model.predict(holdout.test).unionByName(
        holdout.training, allowMissingColumns=True
    )


def als_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error on the 20% holdout set with a baseline that predicts the mean."""
    holdout = HoldOut(read_ratings(spark, data_dir))
    return holdout.summary(materialize_compact(holdout.scored(), "scored-test"))


def als_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history model's error on live ratings, grouped by user or movie support.

    Support is the number of training ratings. This shows how many are needed for a prediction to
    be more reliable than the global mean.
    """
    history = read_history(spark, data_dir)
    return evaluation.errors_by_support(
        train(history), history, read_live(spark, data_dir)
    )


def als_tune_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search rank and regularization, training on the history and testing on live ratings.

    Returns each setting's error. The model with the lowest error is flagged ``best`` and saved.
    """
    history = read_history(spark, data_dir)
    live = read_live(spark, data_dir)
    return evaluation.tune(
        history, live, TUNING_GRID, make_temp_path(spark, "best-model")
    )


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training error and loss after 1, 2, 5 and 10 iterations to check convergence."""
    return evaluation.convergence(read_ratings(spark, data_dir))


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the history model's top five unseen movies each user later liked.

    This measures the quality of the rankings users see, which prediction error alone does not.
    """
    history = read_history(spark, data_dir)
    return evaluation.ranking_quality(
        train(history), history, read_live(spark, data_dir)
    )


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five nearest neighbors in the model, for item-to-item recommendations."""
    return train(read_ratings(spark, data_dir)).similar_movies()


def als_explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top unseen movie and the three rated movies that add most to its score.

    This provides the "because you rated ..." explanation for a recommendation.
    """
    ratings = read_ratings(spark, data_dir)
    return explain_recommendations(train(ratings), ratings)


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users without retraining, and return their factors and top five unseen movies."""
    live = read_live(spark, data_dir)
    fold_in_model = train(read_history(spark, data_dir)).fold_in(live)
    recommendations = to_recommendation_arrays(
        fold_in_model.recommend(seen=semi_join(live, fold_in_model.users, "userid"))
    )
    return fold_in_model.users.join(recommendations, "userid", "left").withColumn(
        "recommended", F.coalesce("recommended", F.array())
    )


def popular_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most liked movies each requesting user has not rated, without a model."""
    users = read_table(spark, data_dir, "score_requests")
    return recommend_popular_unseen(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), users
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five unseen catalog movies per requesting user, from the best available ``source``.

    The fallback order is the history model, a fold-in of the user's live ratings, then the most
    liked movies.
    """
    model = train(read_history(spark, data_dir))
    users = read_table(spark, data_dir, "score_requests")
    movies = read_movies(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    return materialize(lists_with_fallback(model, movies, ratings, users), "lists")


def recommend_new_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five cold-start movies to each user, based on the genres of the movies they like.

    These movies have no ratings, so the model cannot recommend them; this gives them exposure.
    """
    return new_movies_by_genre(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five most similar movies by overlap in the users who liked them.

    A like is a rating above 4. A pair needs at least two users in common. No model is required.
    """
    return find_co_liked_movies(read_ratings(spark, data_dir))


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user biases as a baseline that the ALS model should outperform."""
    return fit_biases(read_ratings(spark, data_dir))

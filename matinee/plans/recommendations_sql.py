"""Brute-force DuckDB reference queries for the model-free recommenders."""

from matinee.plans.common_sql import WITH_RATINGS

_WITH_FANS = f"""{WITH_RATINGS},
likes AS (SELECT DISTINCT userid, movieid FROM ratings WHERE rating > 4),
fan_counts AS (SELECT movieid, count(*) AS fans FROM likes GROUP BY movieid)"""

POPULAR_UNSEEN_MOVIES = f"""{_WITH_FANS},
offers AS (
    SELECT userid, unnest((SELECT list(movieid) FROM fan_counts)) AS movieid
    FROM (SELECT DISTINCT userid FROM score_requests WHERE userid IS NOT NULL)),
unseen AS (FROM offers ANTI JOIN ratings USING (userid, movieid))
SELECT userid,
       (row_number() OVER (PARTITION BY userid ORDER BY fans DESC, movieid))::INT AS position,
       movieid, title, fans
FROM unseen JOIN fan_counts USING (movieid) JOIN movies USING (movieid)
QUALIFY position <= 5
"""

CO_LIKED_MOVIES = f"""{_WITH_FANS},
counted AS (FROM likes JOIN fan_counts USING (movieid)),
pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS shared_fans,
           count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM counted a JOIN counted b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY a.movieid, b.movieid, a.fans, b.fans HAVING count(*) >= 2)
SELECT movieid,
       (row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, similar_movieid))::INT
           AS position,
       similar_movieid, shared_fans, similarity
FROM pairs QUALIFY position <= 5
"""

NEW_MOVIES_BY_GENRE = f"""{_WITH_FANS},
tastes AS (
    SELECT userid, genre, count(*) AS liked, sum(count(*) ** 2) OVER (PARTITION BY userid) AS square
    FROM likes JOIN movie_genres USING (movieid) GROUP BY userid, genre),
unrated AS (
    SELECT movieid, genre, count(*) OVER (PARTITION BY movieid) AS size
    FROM movie_genres ANTI JOIN ratings USING (movieid)),
pairs AS (
    SELECT userid, movieid, size, square, sum(liked) AS product
    FROM tastes JOIN unrated USING (genre) GROUP BY ALL)
SELECT userid,
       (row_number() OVER (PARTITION BY userid ORDER BY product ** 2 / size DESC, movieid))::INT
           AS position,
       movieid, title, product / sqrt(square * size) AS similarity
FROM pairs JOIN movies USING (movieid) QUALIFY position <= 5
"""

_BIAS_SWEEPS = "".join(
    f""",
movie_bias_{iteration} AS MATERIALIZED (
    SELECT movieid, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias
    FROM centred JOIN user_bias_{iteration - 1} USING (userid) GROUP BY movieid),
user_bias_{iteration} AS MATERIALIZED (
    SELECT userid, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias
    FROM centred JOIN movie_bias_{iteration} USING (movieid) GROUP BY userid)"""
    for iteration in range(1, 11)
)

ADJUSTED_MEANS = f"""{WITH_RATINGS},
centred AS MATERIALIZED (
    SELECT userid, movieid, rating - avg(rating) OVER () AS residual FROM ratings),
user_bias_0 AS (SELECT DISTINCT userid, 0.0::DOUBLE AS bias FROM ratings){_BIAS_SWEEPS}
SELECT side, id, n AS rating_count, bias + (SELECT avg(rating) FROM ratings) AS adjusted_mean
FROM (SELECT 'user' AS side, userid AS id, n, bias FROM user_bias_10
      UNION ALL SELECT 'movie', * FROM movie_bias_10)
"""

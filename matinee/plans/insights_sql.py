"""DuckDB reference queries for the catalog index, ranking and profile jobs."""

from matinee.plans.common_sql import WITH_RATINGS

TITLES_PER_RELEASE_YEAR = """
SELECT regexp_extract_all(title, '[(]([0-9]{4})[)]', 1)[-1]::INT AS release_year,
       count(*) AS movie_count, min(title) AS first_title
FROM movies GROUP BY ALL
"""

TITLES_PER_INITIAL = """
SELECT CASE WHEN regexp_matches(title, '^ *[A-Za-z]') THEN upper(ltrim(title, ' ')[1])
            ELSE '#' END AS initial,
       count(*) AS movie_count, min(title) AS first_title, max(title) AS last_title
FROM movies GROUP BY ALL
"""

TOP_MOVIES_PER_USER = f"""{WITH_RATINGS}
SELECT userid,
       (row_number() OVER (PARTITION BY userid ORDER BY rating DESC, movieid))::INT AS position,
       movieid, title, rating
FROM (SELECT userid, movieid, title, max(rating) AS rating FROM matched GROUP BY ALL)
QUALIFY position <= 10
"""

TOP_MOVIES_BY_MEAN = f"""{WITH_RATINGS},
votes AS (
    SELECT * FROM matched
    QUALIFY row_number() OVER (
        PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)
SELECT (row_number() OVER (ORDER BY mean_rating DESC, usercount DESC, movieid))::INT AS position, *
FROM (SELECT movieid, title, avg(rating) AS mean_rating, count(*) AS usercount
      FROM votes GROUP BY ALL HAVING count(*) >= 20)
QUALIFY position <= 10
"""

TOP_MOVIE_PER_GENRE = f"""{WITH_RATINGS}
SELECT * FROM (
    SELECT genre, movieid, title, avg(rating) AS mean_rating, count(*) AS rating_count
    FROM matched JOIN movie_genres USING (movieid) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, movieid) = 1
"""

LIKES_AND_DISLIKES = f"""{WITH_RATINGS}
SELECT *, likes > 0 AND row_number() OVER (ORDER BY likes DESC, movieid) = 1 AS most_liked,
       dislikes > 0 AND row_number() OVER (ORDER BY dislikes DESC, movieid) = 1 AS most_disliked
FROM (SELECT movieid, title, count(*) FILTER (rating > 4) AS likes,
             count(*) FILTER (rating < 1) AS dislikes
      FROM matched GROUP BY ALL)
"""

MOVIES_UNRATED_BY_USER = f"""{WITH_RATINGS}
SELECT movieid, title FROM movies ANTI JOIN (FROM ratings WHERE userid = 4169) USING (movieid)
"""

MOVIES_RATED_ABOVE_4 = f"""{WITH_RATINGS}
SELECT DISTINCT movieid, title FROM matched WHERE rating > 4
"""

MOVIES_NEVER_RATED = f"""{WITH_RATINGS}
SELECT movieid, title, genres FROM movies ANTI JOIN ratings USING (movieid)
"""

USER_PROFILES = f"""{WITH_RATINGS},
activity AS (
    SELECT userid, count(*) AS moviescount,
           count(*) FILTER (movieid IN (SELECT movieid FROM movies)) AS numberofmovies,
           count(DISTINCT movieid) AS distinct_movies, avg(rating) AS mean_rating,
           count(*) FILTER (rating > 4) AS likes, count(*) FILTER (rating < 1) AS dislikes
    FROM ratings GROUP BY userid),
favorites AS (
    SELECT userid, genre AS favorite_genre
    FROM ratings JOIN movie_genres USING (movieid) WHERE rating > 4 GROUP BY userid, genre
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, genre) = 1)
SELECT * FROM activity LEFT JOIN favorites USING (userid)
"""

GENRE_SUMMARY = f"""{WITH_RATINGS}
SELECT genre, count(DISTINCT movieid) AS movie_count, count(rating) AS rating_count,
       count(DISTINCT userid) AS usercount, max(rating) AS maxrate, min(rating) AS minrate,
       avg(rating) AS mean_rating
FROM movie_genres LEFT JOIN ratings USING (movieid) GROUP BY genre
"""

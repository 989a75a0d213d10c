"""DuckDB reference queries for the standard reports."""

from matinee.plans.common_sql import WITH_RATINGS, report_keys

ALL_RATINGS = f"{WITH_RATINGS} SELECT userid, movieid, rating FROM ratings"

MAX_MIN_RATINGS = f"""{WITH_RATINGS}
SELECT movieid, title, max(rating) AS maxrate, min(rating) AS minrate,
       count(DISTINCT userid) AS usercount
FROM matched GROUP BY ALL ORDER BY usercount DESC
"""

TITLES_WITH_YEAR = "SELECT movieid, title FROM movies WHERE contains(title, '1993')"

TITLES_SORTED = """
SELECT row_number() OVER (ORDER BY title, movieid) AS position, movieid, title
FROM movies WHERE starts_with(title, 'M')
"""

MOVIES_RATED_BY_USER = f"""{WITH_RATINGS}
SELECT userid, count(*) AS numberofmovies FROM matched WHERE userid = 4169 GROUP BY ALL
"""

TOP_RATINGS = f"""{WITH_RATINGS}
SELECT movieid, title, rating FROM matched ORDER BY rating DESC, movieid LIMIT 10
"""

ACTIVE_USERS = f"""{WITH_RATINGS}
SELECT userid, count(*) AS moviescount FROM ratings GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

RATINGS_ABOVE_4 = (
    f"{WITH_RATINGS} SELECT movieid, title, rating FROM matched WHERE rating > 4"
)

RATED_MOVIES_WITH_GENRES = f"""{WITH_RATINGS}
SELECT DISTINCT movieid, title, rating, genres FROM matched ORDER BY rating DESC
"""

LIKED_DISLIKED = f"""{WITH_RATINGS}
SELECT userid, title, rating AS mostlikedanddisliked FROM matched WHERE rating NOT BETWEEN 1 AND 4
"""

ZERO_RATINGS = (
    f"{WITH_RATINGS} SELECT userid, title, rating FROM matched WHERE rating = 0"
)

REPORT_TABLE_KEYS = WITH_RATINGS + report_keys("movies", "ratings")

"""DuckDB reference queries for the live report tables after all input has been processed."""

from matinee.plans.common_sql import WITH_RATINGS

CURRENT_RATINGS = f"""{WITH_RATINGS}
SELECT userid, movieid, arg_max(rating, arrival_no) AS rating, max(arrival_no) AS arrival_no,
       count(*) AS times_rated
FROM live GROUP BY userid, movieid
"""

DAILY_LEADERBOARDS = f"""{WITH_RATINGS},
counts AS (
    SELECT as_of, userid, count(*) AS moviescount
    FROM (SELECT *, unnest((SELECT list(DISTINCT arrived_on) FROM live)) AS as_of FROM ratings)
    WHERE arrived_on IS NULL OR arrived_on <= as_of GROUP BY ALL)
SELECT as_of,
       (row_number() OVER (PARTITION BY as_of ORDER BY moviescount DESC, userid))::INT AS position,
       userid, moviescount
FROM counts QUALIFY position <= 10
"""

OPINION_FEED = f"""{WITH_RATINGS}
SELECT arrival_no, userid, title, rating, if(rating > 4, 'liked', 'disliked') AS verdict
FROM live JOIN movies USING (movieid) WHERE rating NOT BETWEEN 1 AND 4
"""

DEDUPLICATED_RATINGS = (
    f"{WITH_RATINGS} SELECT DISTINCT userid, movieid, rating, rated_at FROM live"
)

DAILY_RATING_STATS = f"""{WITH_RATINGS}
SELECT rated_at::DATE AS rated_on, movieid, count(*) AS rating_count, max(rating) AS maxrate,
       min(rating) AS minrate, avg(rating) AS mean_rating
FROM live WHERE arrived_at BETWEEN rated_at AND rated_at + INTERVAL 24 HOUR GROUP BY ALL
"""

TRENDING_MOVIES = f"""{WITH_RATINGS},
audiences AS (
    SELECT window_start, movieid, title, count(DISTINCT userid) AS usercount
    FROM (SELECT *, arrived_on - unnest([0, 1, 2]) AS window_start
          FROM live JOIN movies USING (movieid))
    GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY usercount DESC, movieid))::INT
           AS position,
       movieid, title, usercount
FROM audiences QUALIFY position <= 10
"""

"""DuckDB reference queries for the state of the keyed tables after all loads."""

from matinee.plans.common_sql import WITH_RATINGS, WITH_TEXT

_MAX_MIN_SELECT = """
    SELECT movieid, title, max(rating)::FLOAT AS maxrate, min(rating)::FLOAT AS minrate,
           count(DISTINCT userid)::INT AS usercount
    FROM matched"""

MERGED_MAX_MIN_RATINGS = f"""{WITH_RATINGS},
earlier AS ({_MAX_MIN_SELECT} WHERE arrival_no IS NULL GROUP BY ALL),
later AS ({_MAX_MIN_SELECT} GROUP BY ALL)
SELECT later.*,
       CASE WHEN earlier.movieid IS NULL THEN 'inserted'
            WHEN earlier.maxrate = later.maxrate AND earlier.minrate = later.minrate
                 AND earlier.usercount = later.usercount THEN 'unchanged'
            ELSE 'updated' END AS change
FROM later LEFT JOIN earlier ON earlier.movieid = later.movieid
"""

MERGED_CATALOG = f"""{WITH_TEXT},
base AS (
    SELECT movieid, title, genres FROM file_movies
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT movieid, title, genres FROM sent_movies
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY message_id DESC) = 1
    UNION ALL FROM base ANTI JOIN sent_movies USING (movieid))
SELECT merged.*,
       CASE WHEN base.movieid IS NULL THEN 'inserted'
            WHEN base.title IS DISTINCT FROM merged.title
                 OR base.genres IS DISTINCT FROM merged.genres THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN base ON base.movieid = merged.movieid
"""

_WITH_DAILY_LOADS = f"""{WITH_RATINGS},
loads AS (
    SELECT userid, movieid, rating, arrived_on AS last_load FROM live
    UNION ALL
    SELECT userid, movieid, rating, unnest((SELECT list(DISTINCT arrived_on) FROM live))
    FROM history)"""

STORED_ACTIVE_USERS = f"""{_WITH_DAILY_LOADS}
SELECT userid, arg_max(ratings, last_load)::INT AS moviescount, max(last_load) AS last_load
FROM (SELECT userid, last_load, count(*) AS ratings FROM loads GROUP BY userid, last_load
      QUALIFY row_number() OVER (PARTITION BY last_load ORDER BY count(*) DESC, userid) <= 10)
GROUP BY userid
"""

STORED_TOP_MOVIES = f"""{_WITH_DAILY_LOADS}
SELECT movieid, title, rating::FLOAT AS rating, last_load
FROM (FROM loads JOIN movies USING (movieid)
      QUALIFY row_number() OVER (PARTITION BY last_load ORDER BY rating DESC, movieid) <= 10)
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY last_load DESC, rating DESC) = 1
"""

STORED_OPINIONS = f"""{WITH_RATINGS}
SELECT userid, title, rating::FLOAT AS mostlikedanddisliked, arrived_on AS last_load
FROM matched WHERE rating > 4 OR rating < 1
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY arrived_on DESC NULLS LAST, title DESC NULLS LAST, rating DESC) = 1
"""

LATEST_RATINGS = f"""{WITH_RATINGS}
SELECT userid, movieid, rating, rated_at, if(arrival_no IS NULL, 'history', 'live') AS source
FROM ratings
QUALIFY row_number() OVER (
    PARTITION BY userid, movieid
    ORDER BY rated_at DESC NULLS LAST, arrival_no DESC NULLS LAST, rating DESC) = 1
"""

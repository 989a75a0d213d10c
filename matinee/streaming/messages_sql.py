"""DuckDB reference queries for the message jobs' output once all input is processed."""

from matinee.plans.common_sql import WITH_TEXT

SENT_RATINGS = (
    f"{WITH_TEXT} SELECT message_id, userid, movieid, rating FROM sent_ratings"
)

SENT_MOVIES = f"{WITH_TEXT} SELECT message_id, movieid, title, genres FROM sent_movies"

REJECTED_MESSAGES = f"""{WITH_TEXT}
SELECT message_id, topic, value,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN suffix(value, ',m') THEN 'bad_movie'
            WHEN suffix(value, ',r') THEN 'bad_rating'
            ELSE 'no_flag' END AS reason
FROM topic_messages
WHERE message_id NOT IN (SELECT message_id FROM sent_ratings)
  AND message_id NOT IN (SELECT message_id FROM sent_movies)
"""

TRAFFIC = """
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS slot_start, topic, count(*) AS messages,
       count(*) FILTER (suffix(value, ',m')) AS movie_flagged,
       count(*) FILTER (suffix(value, ',r')) AS rating_flagged,
       count(*) FILTER (value IS NULL OR right(value, 2) NOT IN (',m', ',r')) AS unflagged,
       count(*) FILTER (list_has_any(array_pop_back(string_split(value, ',')), ['m', 'r']))
           AS stray_flags
FROM topic_messages GROUP BY ALL
"""

MATCHED_RATINGS = f"""{WITH_TEXT},
first_movies AS (
    FROM sent_movies QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY message_id) = 1)
SELECT r.message_id, userid, movieid, rating, title, m.message_id > r.message_id AS waited
FROM sent_ratings r JOIN first_movies m USING (movieid)
"""

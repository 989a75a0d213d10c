"""DuckDB reference query for the strict consumer's log."""

from matinee.plans.common_sql import WITH_TEXT

FAILURES_AND_STORED_ROWS = f"""{WITH_TEXT},
judged AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS slot_start, message_id,
           m.movieid IS NOT NULL AS is_movie, r.movieid IS NOT NULL AS is_rating,
           (value IS NULL OR value[-2:] IN (',m', ',r')) AND NOT (is_movie OR is_rating) AS is_bad
    FROM topic_messages
    LEFT JOIN sent_movies m USING (message_id) LEFT JOIN sent_ratings r USING (message_id)),
slots AS (
    SELECT slot_start, count(*) AS messages, count(*) FILTER (is_bad) AS bad_messages,
           min(message_id) FILTER (is_bad) AS first_bad_id,
           count(*) FILTER (is_movie) AS m, count(*) FILTER (is_rating) AS r
    FROM judged GROUP BY slot_start)
SELECT * EXCLUDE (m, r),
       if(bad_messages > 0, sum(m + r) OVER so_far - m - r, NULL)::BIGINT AS stored_at_stop,
       (sum(m) OVER so_far)::BIGINT AS stored_movies, (sum(r) OVER so_far)::BIGINT AS stored_ratings
FROM slots WINDOW so_far AS (ORDER BY slot_start)
"""

"""DuckDB reference queries for the tables that the consumers write to the result store."""

from matinee.plans.common_sql import (
    ID_PATTERN,
    WITH_TEXT,
    parse_movies_sql,
    parse_ratings_sql,
    report_keys,
)
from matinee.plans.ingest_sql import skip_header_sql

_MAX_MIN_AGGREGATES = """max(rating)::FLOAT AS maxrate, min(rating)::FLOAT AS minrate,
       count(DISTINCT userid)::INT AS usercount"""

PER_BATCH_MAX_MIN_RATINGS = f"""{WITH_TEXT},
slotted AS (
    SELECT message_id, time_bucket(INTERVAL 10 SECOND, arrived_at) AS slot, value AS line,
           string_split(value, ',') AS piece
    FROM topic_messages),
slot_movies AS (
    SELECT slot, TRY_CAST(piece[1] AS BIGINT) AS movieid, arg_max(piece[2], message_id) AS title
    FROM slotted WHERE 'm' IN piece AND len(piece) >= 3 AND regexp_full_match(piece[1], '{ID_PATTERN}')
    GROUP BY ALL),
ratings AS (
    SELECT slot, userid, movieid, rating FROM {parse_ratings_sql("slotted")} WHERE 'r' IN piece
    UNION ALL SELECT NULL, userid, movieid, rating FROM file_ratings)
SELECT movieid, title, {_MAX_MIN_AGGREGATES}
FROM slot_movies m JOIN ratings r USING (movieid) WHERE r.slot IS NULL OR r.slot = m.slot
GROUP BY m.slot, movieid, title
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY m.slot DESC) = 1
"""

CUMULATIVE_REPORT_KEYS = f"""{WITH_TEXT},
latest_movies AS (
    FROM sent_movies QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY message_id DESC) = 1),
ratings AS (FROM file_ratings UNION ALL BY NAME FROM sent_ratings)
{report_keys("latest_movies", "ratings")}"""

PUBLISHED_MAX_MIN_RATINGS = f"""{WITH_TEXT},
published_movies AS (
    SELECT movieid, title FROM {parse_movies_sql(skip_header_sql("movie_file_lines"))}
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY file_name DESC, line_no DESC) = 1),
ratings AS (
    FROM file_ratings UNION ALL BY NAME FROM {parse_ratings_sql(skip_header_sql("rating_file_lines"))})
SELECT movieid, title, {_MAX_MIN_AGGREGATES}
FROM published_movies JOIN ratings USING (movieid) GROUP BY ALL
"""

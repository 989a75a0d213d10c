"""DuckDB reference queries for the exact profiling jobs."""

from matinee.plans.common_sql import WITH_RATINGS

RATING_FAULTS = " UNION ALL ".join(f"""
SELECT '{source}' AS source, count(*) AS row_count,
       count(*) FILTER (userid IS NULL OR movieid IS NULL) AS missing_id,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS missing_rating,
       count(*) FILTER (isfinite(rating) AND (rating < 0 OR rating > 5)) AS off_scale,
       count(movieid) FILTER (movieid NOT IN (SELECT movieid FROM movies)) AS unknown_movie,
       count(*) FILTER (least(userid, movieid) < -2147483648
                        OR greatest(userid, movieid) > 2147483647) AS wide_id,
       count(*) FILTER (has_ids) - count(DISTINCT (userid, movieid)) FILTER (has_ids)
           AS repeated_pairs
FROM (SELECT *, userid IS NOT NULL AND movieid IS NOT NULL AS has_ids FROM ratings_{source})
""" for source in ("history", "live"))

UNKNOWN_MOVIES = f"""{WITH_RATINGS}
SELECT movieid, count(*) AS rating_count, count(arrival_no) AS live_count,
       count(DISTINCT userid) AS usercount
FROM ratings ANTI JOIN movies USING (movieid) GROUP BY movieid
"""

ARRIVAL_DELAYS = f"""{WITH_RATINGS},
classified AS (
    SELECT arrived_on, CASE
        WHEN rated_at IS NULL THEN 'undated'
        WHEN arrived_at < rated_at THEN 'future'
        WHEN arrived_at <= rated_at + INTERVAL 1 MINUTE THEN 'minute'
        WHEN arrived_at <= rated_at + INTERVAL 1 HOUR THEN 'hour'
        WHEN arrived_at <= rated_at + INTERVAL 1 DAY THEN 'day'
        ELSE 'later' END AS delay
    FROM live)
SELECT arrived_on, count(*) AS rating_count,
       count(*) FILTER (delay = 'undated') AS undated,
       count(*) FILTER (delay = 'future') AS future,
       count(*) FILTER (delay = 'minute') AS within_minute,
       count(*) FILTER (delay = 'hour') AS within_hour,
       count(*) FILTER (delay = 'day') AS within_day,
       count(*) FILTER (delay = 'later') AS later
FROM classified GROUP BY arrived_on
"""

"""DuckDB reference queries for the ingestion jobs."""

from matinee.plans.common_sql import WITH_TEXT


def skip_header_sql(table: str) -> str:
    return (
        f"(FROM {table} QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"
    )


PUBLISHED_MESSAGES = f"""
SELECT 'movies' AS topic, line || ',m' AS value FROM {skip_header_sql("movie_file_lines")}
UNION ALL SELECT 'ratings', line || ',r' FROM {skip_header_sql("rating_file_lines")}
"""

LOADED_HISTORY = f"{WITH_TEXT} SELECT userid, movieid, rating FROM file_ratings"

HISTORY_FILE_VERDICTS = f"""{WITH_TEXT}
SELECT file_name, count(*) AS line_count, count(*) FILTER (rating IS NULL) AS bad_lines,
       min(line_no) FILTER (rating IS NULL) AS first_bad_line_no,
       arg_min(line, line_no) FILTER (rating IS NULL) AS first_bad_line,
       count(*) = count(rating) AS accepted
FROM history_file_lines LEFT JOIN file_ratings USING (file_name, line_no, line)
GROUP BY file_name
"""

MOVIE_TITLES = f"""{WITH_TEXT}
SELECT movieid, title FROM file_movies
WHERE line <> (SELECT line FROM movie_file_lines ORDER BY file_name, line_no LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY file_name DESC, line_no DESC) = 1
"""

"""Shared CTEs and subqueries for the DuckDB reference queries."""

WITH_RATINGS = """
WITH history AS (
    SELECT * FROM ratings_history
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND isfinite(rating)),
live AS (
    SELECT *, arrived_at::DATE AS arrived_on FROM ratings_live
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND isfinite(rating)),
ratings AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM live),
matched AS (SELECT * FROM ratings JOIN movies USING (movieid)),
movie_genres AS (
    SELECT DISTINCT movieid, trim(piece, ' ') AS genre
    FROM (SELECT movieid, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""

ID_PATTERN = "-?[0-9]{1,18}"
_NUMBER_PATTERN = "-?[0-9]{1,9}([.][0-9]+)?"
_FIELD_PATTERN = '([^,"]*|"(?:[^"]|"")*")'
_MOVIE_LINE_PATTERN = f"^({ID_PATTERN}),{_FIELD_PATTERN},{_FIELD_PATTERN}$"


def parse_ratings_sql(relation: str) -> str:
    """Build a subquery that parses each valid ``line`` into user id, movie id and rating."""
    return f"""(
    SELECT *, TRY_CAST(field[1] AS BIGINT) AS userid, TRY_CAST(field[2] AS BIGINT) AS movieid,
           TRY_CAST(field[3] AS DOUBLE) AS rating
    FROM (SELECT *, string_split(line, ',') AS field FROM {relation})
    WHERE regexp_full_match(field[1], '{ID_PATTERN}') AND regexp_full_match(field[2], '{ID_PATTERN}')
      AND regexp_full_match(field[3], '{_NUMBER_PATTERN}'))"""


def parse_movies_sql(relation: str) -> str:
    """Build a subquery that parses each valid ``line`` into movie id, title and genres."""

    def extract_field(group: int) -> str:
        raw = f"regexp_extract(line, '{_MOVIE_LINE_PATTERN}', {group})"
        unquoted = (
            f"""CASE WHEN starts_with({raw}, '"') THEN {raw}[2:-2] ELSE {raw} END"""
        )
        return f"""nullif(replace({unquoted}, '""', '"'), '')"""

    return f"""(
    SELECT *, TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS movieid,
           {extract_field(2)} AS title, {extract_field(3)} AS genres
    FROM {relation} WHERE regexp_full_match(line, '{_MOVIE_LINE_PATTERN}'))"""


def _flagged_lines_sql(flag: str) -> str:
    return f"""(
    SELECT message_id, left(value, -2) AS line
    FROM topic_messages WHERE suffix(value, ',{flag}'))"""


WITH_TEXT = f"""
WITH file_ratings AS {parse_ratings_sql("history_file_lines")},
file_movies AS {parse_movies_sql("movie_file_lines")},
sent_ratings AS {parse_ratings_sql(_flagged_lines_sql("r"))},
sent_movies AS {parse_movies_sql(_flagged_lines_sql("m"))}"""


def report_keys(movies: str, ratings: str) -> str:
    """Build a query for the expected keys and counts of the ten report tables."""
    matched = f"(SELECT userid, movieid, rating FROM {ratings} SEMI JOIN {movies} USING (movieid))"
    return f"""
SELECT table_name, row_key, amount::INT AS amount FROM (
    SELECT 'max_min_ratings' AS table_name, movieid AS row_key, count(DISTINCT userid) AS amount
        FROM {matched} GROUP BY movieid
    UNION SELECT 'ratedmovies_base_on_genres', movieid, NULL FROM {matched}
    UNION SELECT 'movietitles_above_4_ratings', movieid, NULL FROM {matched} WHERE rating > 4
    UNION SELECT 'top10movies', movieid, NULL
        FROM (FROM {matched} ORDER BY rating DESC, movieid LIMIT 10)
    UNION SELECT 'movietitles_based_on_year', movieid, NULL
        FROM {movies} WHERE title LIKE '%1993%'
    UNION SELECT 'movietitles_with_sorted_order', movieid, NULL FROM {movies} WHERE title LIKE 'M%'
    UNION (SELECT 'activeusers', userid, count(*)
        FROM {ratings} GROUP BY userid ORDER BY count(*) DESC, userid LIMIT 10)
    UNION SELECT 'movies_rated_by_specific_user', userid, count(*)
        FROM {matched} WHERE userid = 4169 GROUP BY userid
    UNION SELECT 'mostlikedanddisliked_movies', userid, NULL
        FROM {matched} WHERE rating > 4 OR rating < 1
    UNION SELECT 'not_rated_movies', userid, NULL FROM {matched} WHERE rating = 0)
"""

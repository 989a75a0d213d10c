"""Schemas and column lists shared across jobs."""

RATING_SCHEMA = "userid bigint, movieid bigint, rating double"
MOVIE_SCHEMA = "movieid bigint, title string, genres string"
MESSAGE_SCHEMA = (
    "message_id bigint, topic string, arrived_at timestamp_ntz, value string"
)
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line string"

RATING_COLUMNS = ["userid", "movieid", "rating"]
USER_MOVIE_KEYS = ["userid", "movieid"]

# Schemas of the Parquet tables in a data folder. Timestamps are timezone-naive and represent UTC.
INPUT_TABLES = {
    "movies": MOVIE_SCHEMA,
    "ratings_history": f"{RATING_SCHEMA}, rated_at timestamp_ntz",
    "ratings_live": (
        f"arrival_no bigint, {RATING_SCHEMA}, rated_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, userid bigint, movieid bigint",
    "target_users": "userid bigint",
    "movie_file_lines": FILE_LINE_SCHEMA,
    "history_file_lines": FILE_LINE_SCHEMA,
    "rating_file_lines": FILE_LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
}

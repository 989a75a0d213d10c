"""A small dataset of edge-case rows. All titles, lines and malformed records are synthetic."""

import math
import random
from datetime import datetime, timedelta

HOT_USER, HOT_MOVIE = 4169, 27
USERS = [*range(1, 36), HOT_USER, 0, -7, 2**40, 2**63 - 1]
UNKNOWN_MOVIES = [900, -(2**63)]

MOVIES = [
    (1, "Moon Ferry (1993)", "Drama|Comedy"),
    (2, "Moon Ferry (1993)", " Drama |drama||Drama"),
    (3, None, None),
    (4, "", ""),
    (5, "  padded (2001) ", "(unlisted)"),
    (6, "Моврун (1991-1993)", "Road Movie"),
    (7, "Mz (1984) again (2004) cut", "Comedy|\tTabbed"),
    (8, "M\U0001f3ac (0042)", "|"),
    (9, "M～ 119930", "Zoo|Ábaco"),
    (10, '"Quoted", The (١٩٩٣)', "Horror"),
    (11, "ßeta (19933)", "Horror|Comedy"),
    (12, "Never Rated (1993)", "Lonely"),
    (HOT_MOVIE, "m" + "x" * 3000, "Drama"),
    (2**33, "Wide (2020)", "Comedy"),
    (-3, "\tNegative", "Horror"),
]

EDGE_CASE_RATING_LINES = [
    "",
    "userId,movieId,rating",
    "007,002,4",
    "1,2,4.50,,tv",
    "-7,-3,-1",
    "3,27,-0",
    "1, 2,3.0",
    "1,2,3.",
    "1,2,.5",
    "1,2,NaN",
    "1,2,1e1",
    "1;2;3",
    "1,2",
    "+1,2,3",
    "١,2,3",
    '"1",2,3',
    "9999999999999999999,2,3",
    "999999999999999999,2,999999999.5",
    "5,2,1234567890",
    "6,1,5,m",
    "4,5,3," + "y" * 5000,
]

EDGE_CASE_MOVIE_LINES = [
    "",
    "movieId,title,genres",
    '1,"Ferry, The (1993)",Drama',
    '2,"Say ""When""","A,B"',
    '3,"",',
    "4,r,Drama",
    "5,m,Drama",
    "6,Comma, Unquoted,Drama",
    '7,"Unclosed,Drama',
    '8,In"side,Drama',
    '9,"Closed"late,Drama',
    "10,Back\\slash,Drama\\",
    '"11",Quoted id,Drama',
    "12,Short",
    "007, Padded ,Drama ",
    '11,"""",""""""',
    '27,"M' + 'x""' * 5000 + '",Drama',
    "1,Moved On (2001),Drama",
    "2,,Drama",
    "-3,M\U0001f3ac 1993,",
]


def _generate_valid_rating(rng: random.Random) -> tuple:
    user_id = HOT_USER if rng.random() < 0.1 else rng.choice(USERS)
    movie_ids = [
        movie_id for movie_id, _, _ in MOVIES if movie_id != 12
    ] + UNKNOWN_MOVIES
    movie_id = HOT_MOVIE if rng.random() < 0.3 else rng.choice(movie_ids)
    return user_id, movie_id, rng.randrange(11) / 2


def _generate_invalid_rating(rng: random.Random) -> tuple:
    user_id, movie_id, rating = _generate_valid_rating(rng)
    edge_value = rng.choice(
        [None, math.nan, math.inf, -math.inf, -1.0, -0.0, 4.25, 7.0]
    )
    return rng.choice(
        [
            (None, movie_id, rating),
            (user_id, None, rating),
            *[(user_id, movie_id, edge_value)] * 4,
        ]
    )


def _generate_rating(rng: random.Random) -> tuple:
    return (
        _generate_invalid_rating(rng)
        if rng.random() < 0.12
        else _generate_valid_rating(rng)
    )


def _history(rng: random.Random) -> list[tuple]:
    # The second entry falls in a DST gap in the test session's time zone.
    timestamps = [
        None,
        datetime(2017, 10, 15, 0, 30),
        datetime(1969, 12, 31),
        datetime(2024, 1, 2),
    ]
    history = [(*_generate_rating(rng), rng.choice(timestamps)) for _ in range(700)]
    disconnected_ratings = [
        (500, 600, 5.0, None),
        (501, 600, 0.0, None),
        (502, 601, 0.0, None),
    ]
    return history + [(3, HOT_MOVIE, 4.5, timestamps[1])] * 350 + disconnected_ratings


def _live(rng: random.Random) -> list[tuple]:
    day = timedelta(days=1)
    delays = [
        timedelta(0),
        day / 3,
        day,
        day + timedelta(microseconds=1),
        -day * 900,
        day * 400,
    ]
    offsets = sorted(
        rng.choice([0, 1, 2, 6, 7, 8, 9, 10, 22]) * day for _ in range(260)
    )
    events = []
    for i, offset in enumerate(offsets):
        arrival_time = (
            datetime(2024, 1, 1) + offset + (i // 100) * timedelta(hours=11.5)
        )
        event_time = None if rng.random() < 0.1 else arrival_time - rng.choice(delays)
        is_duplicate = events and rng.random() < 0.15
        payload = (
            rng.choice(events)[1:5]
            if is_duplicate
            else (*_generate_rating(rng), event_time)
        )
        if i % 40 == 7:
            payload = (700 + i % 3, *payload[1:])
        events.append((10 * i - 500, *payload, arrival_time))
    return events


def _generate_rating_lines(rng: random.Random, count: int) -> list[str]:
    ratings = [_generate_valid_rating(rng) for _ in range(count)]
    return [
        f"{user_id},{movie_id},{rating},1700000000"
        for user_id, movie_id, rating in ratings
    ]


def _files(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    values = [
        f"{line},r"
        for line in EDGE_CASE_RATING_LINES + _generate_rating_lines(rng, 120)
    ]
    values += [f"{line},m" for line in EDGE_CASE_MOVIE_LINES * 2]
    values += [
        None,
        "",
        "r",
        "m",
        "1,2,3",
        "1,2,3,R",
        "1,2,3,r ",
        "1,2,3,r,retry",
        "1,2,3,r\n",
    ]
    values += ["1,2,3\n,r", "8,Two\nLines,Drama,m", "m,9,Title,Drama", "9,m,"]
    rng.shuffle(values)
    start = datetime(2017, 10, 14, 23, 59, 40)
    seconds = sorted(rng.choice([0, 9.999999, 10, 25, 30, 55]) for _ in values)
    return [
        (
            3 * i,
            rng.choice(["movies", "ratings"]),
            start + timedelta(seconds=second),
            value,
        )
        for i, (second, value) in enumerate(zip(seconds, values))
    ]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    header = "userId,movieId,rating"
    tables = {
        "movies": list(MOVIES),
        "ratings_history": _history(rng),
        "ratings_live": _live(rng),
        "score_requests": [(n, *_generate_rating(rng)[:2]) for n in range(80)]
        + [(80, 31337, 1)],
        "target_users": [(HOT_USER,), (HOT_USER,), (None,), (31337,), (2**40,), (701,)],
        "movie_file_lines": _files(
            {
                "B.csv": ["13,Looks Like A Movie,Drama", *EDGE_CASE_MOVIE_LINES[:12]],
                "a b/c=d.csv": [
                    "head",
                    *EDGE_CASE_MOVIE_LINES[12:],
                    "13,Looks Like A Movie,Drama",
                ],
            }
        ),
        "history_file_lines": _files(
            {
                "007": _generate_rating_lines(rng, 150),
                "7": [header],
                "_odd": EDGE_CASE_RATING_LINES * 2,
            }
        ),
        "rating_file_lines": _files(
            {
                "1": [header, *EDGE_CASE_RATING_LINES, "", ""],
                "01": _generate_rating_lines(rng, 60),
                "2": [header],
            }
        ),
        "topic_messages": _generate_messages(rng),
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables

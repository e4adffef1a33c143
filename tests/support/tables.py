"""Small input tables. All rows, titles, damaged lines and damaged archives are made up for the tests."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

LONG, TEXT = pa.int64(), pa.string()
_RATING_FIELDS = [
    ("user_id", LONG),
    ("movie_id", LONG),
    ("rating", pa.float64()),
    ("ts", LONG),
]
_LINE_FIELDS = [("line_id", LONG), ("file_name", TEXT), ("line", TEXT)]
TABLE_FIELDS = {
    "ratings": [("rating_id", LONG), *_RATING_FIELDS],
    "movies": [("movie_id", LONG), ("title", TEXT), ("genres", TEXT)],
    "rating_feed": [
        ("event_id", LONG),
        *_RATING_FIELDS,
        ("received_at", pa.timestamp("us")),
    ],
    "score_requests": [
        ("request_id", LONG),
        ("user_id", LONG),
        ("movie_id", LONG),
        ("ts", LONG),
    ],
    "rating_lines": _LINE_FIELDS,
    "movie_lines": _LINE_FIELDS,
    "rating_archives": [
        ("archive_id", LONG),
        ("file_name", TEXT),
        ("content", pa.binary()),
    ],
}

LAST_SECOND_OF_1999 = 946_684_799
FEED_START_TS = 1_703_900_000
MAX_ID = 2**63 - 1


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all seven tables, empty where no rows are given, and return their folder."""
    for table in TABLE_FIELDS:
        deliver(folder, table, rows.get(table, []))
    return str(folder)


def deliver(folder: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet part file."""
    schema = pa.schema(TABLE_FIELDS[table])
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
    ]


def read_valid_ratings(folder: str) -> pd.DataFrame:
    rows = [
        row
        for row in read_rows(folder, "ratings")
        if None not in row and 0.5 <= row[3] <= 5
    ]
    return pd.DataFrame(rows, columns=[name for name, _ in TABLE_FIELDS["ratings"]])


def read_movie_genres(folder: str) -> dict[int, set[str]]:
    movies = read_rows(folder, "movies")
    return {
        movie: {genre.strip(" ") for genre in (genres or "").split("|")} - {""}
        for movie, _, genres in movies
    }


def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential id, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def to_arrival_time(ts: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=ts)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with extreme ids, nulls, duplicates and skewed keys.

    One user, one movie and one timestamp each account for about a third of the ratings.
    """
    rng = random.Random(7)
    users = [MAX_ID, -MAX_ID, 0, 2**40, *range(1, 90)]
    movies = [MAX_ID - 1, -5, 0, 2**35, *range(1, 45)]
    genres = [
        "Farce",
        "Farce|Heist",
        "Heist|Farce",
        " Heist |Heist",
        "farce",
        "Vérité",
        "",
        "|",
        None,
        "😀",
        "ｚ",
    ]
    titles = [
        "Kelp (1999)",
        "Kelp (1999)",
        "Late (2031)  ",
        "No year",
        "(19999)",
        "Cut (2001)\n",
        "",
        None,
    ]

    def sample_skewed(hot_key: int, keys: list[int]) -> int:
        return (
            hot_key
            if rng.random() < 1 / 3
            else keys[int(len(keys) * rng.random() ** 2)]
        )

    def make_rating(times: list[int]) -> tuple:
        rating = rng.choice(
            [0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.25, 3.7, 4.0, 4.0, 4.5, 5.0]
        )
        return (
            sample_skewed(users[0], users),
            sample_skewed(movies[0], movies),
            rating,
            sample_skewed(times[0], times),
        )

    past_ts = [
        0,
        -1,
        LAST_SECOND_OF_1999,
        LAST_SECOND_OF_1999 + 1,
        *rng.sample(range(15 * 10**8, 16 * 10**8), 300),
    ]
    invalid = [
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (1, 1, None, 5),
        (1, 1, 3.0, None),
        (None, None, None, None),
    ]
    invalid += [
        (1, 1, rating, 5) for rating in (math.nan, math.inf, -math.inf, 0.0, -1.0, 5.5)
    ]
    sparse_rows = [(1000 + i, 2000 + i // 2, 4.0, past_ts[5]) for i in range(30)]
    history = (
        [make_rating(past_ts) for _ in range(1100)]
        + 2 * invalid
        + sparse_rows
        + [(3, 3, 4.0, 77)] * 60
    )

    feed_ts = [FEED_START_TS + 3600 * hour for hour in range(60)]
    feed = (
        [make_rating(feed_ts) for _ in range(200)]
        + invalid
        + history[:10]
        + [(5000, 6000, 2.0, FEED_START_TS)] * 2
    )
    feed += [
        (4, 4, 1.0, -9_999_999_999),
        (4, 4, 1.0, 9_999_999_999),
        (4, 99, 3.0, FEED_START_TS),
        (3, 3, 1.0, 77),
    ]
    delays = [0, 3600, 3600.5, 10**6, -50]
    events = add_row_ids(
        (*row, to_arrival_time((row[3] or 0) + rng.choice(delays))) for row in feed
    )
    request_rows = [
        (user, movie, ts)
        for user, movie, _, ts in [make_rating(feed_ts) for _ in range(120)]
        + invalid
        + feed[-6:]
    ]
    requests = add_row_ids(request_rows)

    rating_lines = [
        "1::2::3.5::4",
        "1\t2::3\t-4\r",
        " +1 :: 02 :: 0.5 :: 9999999999 ",
        f"{MAX_ID}::{-MAX_ID - 1}::5.0::0",
        f"{MAX_ID + 1}::2::3::4",
        "1::2::3::12345678901",
        "1:::2::3::4",
        "1::2::NaN::4",
        "1::2::3.::4",
        "1::2::5.5::4",
        "1::2\r::3::4",
        "1::2::3",
        "1::2::3::4::",
        "",
        None,
    ]
    movie_lines = [
        "1::New (2000)::Farce",
        "1::Newer::",
        " 2 ::A::B::C\r\r",
        "500::Short",
        "x::Bad::Id",
        "3",
        "",
        None,
    ]
    return {
        "ratings": add_row_ids(history),
        "movies": [
            (movie, rng.choice(titles), rng.choice(genres))
            for movie in [*movies[:-4], 99]
        ],
        "rating_feed": events + events[::7],
        "score_requests": requests + requests[::5],
        "rating_lines": add_row_ids(
            (f"part {i % 3}+%.dat", line) for i, line in enumerate(2 * rating_lines)
        ),
        "movie_lines": add_row_ids(("movies.dat", line) for line in movie_lines),
    }

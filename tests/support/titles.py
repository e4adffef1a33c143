"""Brute-force reference implementation of fuzzy title matching in plain Python."""

import re
from functools import cache


@cache
def edits_between(left: str, right: str, limit: int = 2) -> int:
    """Return the Levenshtein distance if it is at most ``limit``, otherwise some value greater than ``limit``."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and limit) or abs(len(left) - len(right)) > limit:
        return max(len(left), len(right))
    return 1 + min(
        edits_between(left[a:], right[b:], limit - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def compare_titles_pairwise(movies: list[tuple]) -> list[tuple]:
    def parse_title(title: str | None) -> tuple:
        name, year = re.fullmatch(
            r"(?s)(.*?)(?:\(([0-9]{4})\))?", (title or "").strip(" ")
        ).groups()
        return name.strip(" ").lower(), year

    parsed_movies = [
        (movie_id, title, *parse_title(title)) for movie_id, title, *_ in movies
    ]
    rows = []
    for movie_id, title, name, year in parsed_movies:
        matches = [
            (edits_between(name, other_name), other_id)
            for other_id, _, other_name, other_year in parsed_movies
            if other_id != movie_id
            and name
            and other_name
            and len({year, other_year} - {None}) < 2
            if edits_between(name, other_name)
            <= min(2, max(len(name), len(other_name)) / 5)
        ]
        if matches:
            rows.append((movie_id, title, len(matches), *min(matches)[::-1]))
    return sorted(rows)

"""DuckDB reference query for duplicate title detection, using brute-force edit distance over all movie pairs."""

_TRAILING_YEAR_PATTERN = r"'\(([0-9]{4})\) *$'"

# DuckDB lowercases one character at a time, so apply Unicode's special casing for dotted I and word-final sigma first.
_SPECIAL_CASING_EXPR = r"regexp_replace(replace(title, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"

DUPLICATE_CATALOGUE_ENTRIES_SQL = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT movie_id, nullif(regexp_extract(title, {_TRAILING_YEAR_PATTERN}, 1), '') AS year,
           lower(trim(regexp_replace({_SPECIAL_CASING_EXPR}, {_TRAILING_YEAR_PATTERN}, ''), ' ')) AS name
    FROM movies WHERE name <> ''),
walks AS (
    SELECT a.movie_id, b.movie_id AS other_id, least(2, greatest(length(a.name), length(b.name)) // 5) AS allowed,
           0 AS edits, a.name AS own, b.name AS other
    FROM named a, named b
    WHERE a.movie_id <> b.movie_id AND coalesce(a.year = b.year, true) AND abs(length(own) - length(other)) <= allowed
    UNION
    SELECT movie_id, other_id, allowed, edits + (own[1] <> other[1])::INT, own[own_next:], other[other_next:]
    FROM walks, (VALUES (2, 2), (2, 1), (1, 2)) AS steps(own_next, other_next)
    WHERE own <> other AND IF(own[1] = other[1], own_next = other_next, edits < allowed))
SELECT movie_id, title, count(DISTINCT other_id) AS n_matches,
       first(other_id ORDER BY edits, other_id) AS closest_id, min(edits) AS distance
FROM walks JOIN movies USING (movie_id) WHERE own = other GROUP BY movie_id, title
"""

"""Find catalogue movies with duplicate or near-duplicate titles.

Movies are first grouped into one entry per name and year, and only distinct names are compared. A title shared by a
third of the catalogue therefore costs no more than any other, and movie pairs are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import release_year, title_name
from halfstar.operators.edit_join import BUCKET_NAMES, MAX_DISTANCE, find_similar_names
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.storage.scratch import stash

CHARS_PER_EDIT = 5
ENTRY_KEYS = ["name", "year"]

# Sentinel years: one for titles without a year, and a wildcard join key that matches all movies with a given name.
NO_YEAR = -1
ANY_YEAR = -2


def find_matching_titles(
    movies: DataFrame, bucket_threshold: int = BUCKET_NAMES
) -> DataFrame:
    """Return ``movie_id, title, n_matches, closest_id, distance`` for each movie that matches another.

    Two movies match if their names differ by at most one edit per five characters of the longer name, capped at two,
    unless both have a year and the years differ. Ties for closest are broken by lowest id. Empty names never match.
    """
    year = F.coalesce(release_year(), F.lit(NO_YEAR))
    parsed_titles = movies.select(
        "movie_id", "title", title_name().alias("name"), year.alias("year")
    ).filter("name <> ''")
    lowest_ids = top_k_per_group(parsed_titles, ENTRY_KEYS, ["movie_id"], 2).groupBy(
        *ENTRY_KEYS
    )
    lowest_ids = lowest_ids.agg(F.sort_array(F.collect_list("movie_id")).alias("ids"))
    entries = stash(
        parsed_titles.groupBy(*ENTRY_KEYS)
        .agg(F.count("*").alias("n"))
        .join(lowest_ids, ENTRY_KEYS)
    )
    names = entries.select("name").distinct()
    max_distance = F.expr(f"least({MAX_DISTANCE}, length(name) DIV {CHARS_PER_EDIT})")
    similar_pairs = find_similar_names(
        names.withColumn("max_distance", max_distance), bucket_threshold
    )
    symmetric_pairs = similar_pairs.selectExpr(
        "stack(2, name, other, other, name) AS (name, other)", "distance"
    )
    neighbours = symmetric_pairs.union(names.selectExpr("name", "name", "0"))

    candidates = entries.selectExpr(
        "name AS other", f"explode(array(year, {ANY_YEAR})) AS wanted", "n", "ids"
    )
    candidate_ids = F.expr(
        "slice(sort_array(flatten(collect_list(ids))), 1, 2) AS offered"
    )
    candidates = candidates.groupBy("other", "wanted").agg(
        F.sum("n").alias("n_offered"), candidate_ids
    )
    year_keys_sql = f"explode(IF(year = {NO_YEAR}, array({ANY_YEAR}), array(year, {NO_YEAR}))) AS wanted"
    joined = entries.selectExpr("*", "ids[0] AS first_id", year_keys_sql).join(
        neighbours, "name"
    )
    # Each entry also joins to itself, so its lowest-id movie is the one that could get itself as the closest match.
    joined = joined.join(candidates, ["other", "wanted"]).withColumn(
        "others", F.expr("array_remove(offered, first_id)")
    )
    entry_matches = joined.groupBy(*ENTRY_KEYS, "n", "first_id").agg(
        F.expr("sum(n_offered) - 1 AS n_matches"),
        F.expr("min(struct(distance, offered[0] AS id)) AS closest"),
        F.expr(
            "min(IF(size(others) > 0, struct(distance, others[0] AS id), NULL)) AS closest_to_first"
        ),
    )
    matched_movies = (
        Lookup.build(entry_matches.filter("n_matches > 0"), *ENTRY_KEYS)
        .counting("n")
        .matched(parsed_titles)
    )
    closest = F.expr("IF(movie_id = first_id, closest_to_first, closest)")
    closest_columns = closest["id"].alias("closest_id"), closest["distance"].alias(
        "distance"
    )
    return matched_movies.select("movie_id", "title", "n_matches", *closest_columns)

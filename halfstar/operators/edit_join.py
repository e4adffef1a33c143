"""Similarity self-join of names within edit distance two, using segment signatures (after Li, Deng, Wang and Feng, 2011).

The longer name of a pair, the *indexed* name, is split into four segments. Two edits leave two of them intact, and the
*probe* name contains those at positions shifted by at most two. Each name therefore gets a fixed number of signatures
regardless of its length, and only names in the same bucket, meaning those with the same signature, are compared.

Names that share half their text, as in a series, create oversized buckets. The text outside the signature is again at
most two edits apart, so oversized buckets are split recursively in the same way until they are small. No pair is missed.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import stash

MAX_DISTANCE = 2
N_SEGMENTS = 4

# A bucket is oversized if its counts of indexed names and probe names both exceed this threshold.
BUCKET_NAMES = 128

# Two segments that may contain edits, and how much shorter the probe is in each. If adjacent, only the sum matters.
LAYOUTS = [
    (first, second, first_loss, second_loss)
    for first, second in combinations(range(N_SEGMENTS), 2)
    for first_loss, second_loss in product(range(-1, MAX_DISTANCE + 1), repeat=2)
    if first_loss + second_loss >= 0
    and abs(first_loss) + abs(second_loss) <= MAX_DISTANCE
    and (second > first + 1 or first_loss == 0)
]


def find_similar_names(
    names: DataFrame, bucket_threshold: int = BUCKET_NAMES
) -> DataFrame:
    """Given distinct ``name, max_distance``, return each similar pair of different names once as ``name, other, distance``.

    A pair is similar if its Levenshtein distance, in code points, is within the longer name's ``max_distance``, which
    must be at most 2 and may depend only on the name's length. ``bucket_threshold`` never affects the result.
    """
    indexed = names.filter("max_distance > 0").selectExpr(
        "name", "max_distance", "length(name) AS width"
    )
    probes = names.selectExpr(
        "name",
        "NULL",
        f"explode(sequence(length(name), length(name) + {MAX_DISTANCE}))",
    )
    pending = indexed.union(probes).selectExpr(
        "*", "name AS rest", "BIGINT(width) AS bucket"
    )
    pair_dfs = []
    while True:
        signatures = _expand_signatures(pending)
        buckets = signatures.groupBy("bucket").agg(
            F.expr("count(*) AS n"),
            F.expr(
                "least(count(max_distance), count_if(max_distance IS NULL)) AS n_fewer"
            ),
            F.expr("min(xxhash64(name)) < max(xxhash64(name)) AS is_mixed"),
            F.expr("min(width) AS width"),
        )
        # Splitting stops helping once the indexed names' remaining text is so short that every probe matches it.
        is_oversized = (
            f"n_fewer > {bucket_threshold} AND width > {MAX_DISTANCE} AS is_crowded"
        )
        buckets = buckets.filter("n_fewer > 0 AND is_mixed").selectExpr(
            "bucket", "n", is_oversized
        )
        buckets = Lookup.build(
            buckets, "bucket", n_crowded=F.count_if("is_crowded")
        ).counting("n")
        bucketed = stash(buckets.select("is_crowded").matched(signatures))
        pair_dfs.append(_compared(bucketed.filter("NOT is_crowded")))
        if not buckets.totals["n_crowded"]:
            return union_all(pair_dfs).distinct()
        pending = bucketed.filter("is_crowded")


def _expand_signatures(seats: DataFrame) -> DataFrame:
    """Emit one row per applicable layout, removing the intact segments from ``rest`` and hashing them into ``bucket``.

    ``width`` is the length of ``rest`` for the bucket's indexed names. ``max_distance`` is null for probe rows.
    """
    layouts_sql = ", ".join(f"struct{layout}" for layout in LAYOUTS)
    with_layouts = seats.selectExpr(
        "*", f"inline(array({layouts_sql})) AS (first, second, first_loss, second_loss)"
    ).filter(
        "first_loss + second_loss = width - length(rest) AND (max_distance IS NULL OR first_loss = 0)"
    )

    def segment_start(segment: str) -> str:
        return f"INT(width * ({segment}) DIV {N_SEGMENTS})"

    bounds = {
        "n_head": segment_start("first"),
        "n_middle": f"{segment_start('second')} - {segment_start('first + 1')}",
        "n_tail": f"width - {segment_start('second + 1')}",
        "middle_at": f"{segment_start('first + 1')} - first_loss + 1",
    }
    with_bounds = with_layouts.withColumns(
        {name: F.expr(sql) for name, sql in bounds.items()}
    )
    intact_segments = (
        "left(rest, n_head), substring(rest, middle_at, n_middle), right(rest, n_tail)"
    )
    intact_length = "(n_head + n_middle + n_tail)"
    without_middle = "overlay(rest PLACING '' FROM middle_at FOR n_middle)"
    return with_bounds.filter(
        f"middle_at > n_head AND length(rest) >= {intact_length}"
    ).selectExpr(
        "name",
        "max_distance",
        f"width - {intact_length} AS width",
        f"substring({without_middle}, n_head + 1, length(rest) - {intact_length}) AS rest",
        f"xxhash64(bucket, first, second, {intact_segments}) AS bucket",
    )


def _compared(seats: DataFrame) -> DataFrame:
    indexed = seats.filter("max_distance IS NOT NULL").select(
        "bucket", "name", "max_distance"
    )
    probes = seats.filter("max_distance IS NULL").selectExpr("bucket", "name AS other")
    candidate_pairs = indexed.join(probes, "bucket").filter(
        "length(name) > length(other) OR name > other"
    )
    with_distance = candidate_pairs.withColumn(
        "distance", F.levenshtein("name", "other", MAX_DISTANCE)
    )
    return with_distance.filter("distance BETWEEN 1 AND max_distance").select(
        "name", "other", "distance"
    )

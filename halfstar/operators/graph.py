"""K-cores and connected components, mainly for the bipartite user-movie graph whose edges are ratings."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.scratch import checkpoint, release_stash, stash

SIDES = ("user", "movie")

# Per-component statistics, each mapped to the aggregate function used to merge components.
GROUP_TOTALS = {
    "first_movie_id": "min",
    "n_users": "sum",
    "n_movies": "sum",
    "n": "sum",
    "stars": "sum",
}

# Maximum number of edges a task holds in memory at a time.
CHUNK_LINKS = 2_000_000

# Pruning that takes more iterations than this is cascading along chains of nodes near the minimum degree.
PLAIN_STEPS = 3


def compute_k_core(ratings: DataFrame, min_links: int) -> DataFrame:
    """Return ``side, member_id, n_links`` for the largest subgraph with a minimum degree of at least ``min_links``.

    Removing low-degree nodes can push their neighbors below the threshold, so pruning repeats until convergence.
    """
    spark = ratings.sparkSession
    edges = stash(ratings.select("user_id", "movie_id").distinct())
    for iteration in count():
        to_prune = (
            _find_low_degree_nodes(edges, min_links)
            if iteration <= PLAIN_STEPS
            else _find_prunable_nodes(edges, min_links)
        )
        users, movies = run_concurrently(
            spark, lambda ids: Lookup.build(ids, *ids.columns), to_prune
        )
        if not (users.n_rows or movies.n_rows):
            break
        previous_edges, edges = edges, stash(
            movies.unmatched(users.unmatched(edges), skewed_like=edges)
        )
        release_stash(previous_edges)
    return union_all(
        _compute_degrees(edges, side).selectExpr(
            f"'{side}' AS side", f"{side}_id AS member_id", f"{side}_links AS n_links"
        )
        for side in SIDES
    )


def components(ratings: DataFrame) -> DataFrame:
    """Return ``first_movie_id, n_users, n_movies, n, avg_rating`` for each connected component.

    Each user is first contracted into their lowest movie id, leaving a much smaller movie graph. Each iteration
    then contracts every node into the lowest-hash node that any task finds connected to it, using a new hash
    each time. This removes at least a constant fraction of the non-isolated nodes, so even a long chain takes
    O(log n) iterations. Statistics are merged along with their nodes, so no join back to the ratings is needed.
    """
    users = Lookup.build(
        ratings.groupBy("user_id").agg(F.expr("min(movie_id) AS home")), "user_id"
    )
    movies = ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
    )
    nodes = movies.selectExpr(
        "movie_id AS node", "movie_id AS first_movie_id", "1L AS n_movies", "n", "stars"
    )
    user_nodes = users.table.selectExpr("home AS node", "1L AS n_users")
    nodes = checkpoint(
        _merge_nodes(nodes.unionByName(user_nodes, allowMissingColumns=True))
    )
    edges = _deduplicate_edges(users.attach(ratings), "movie_id", "home")

    completed = []
    for iteration in count():
        representatives = _find_representatives(edges, iteration)
        completed.append(representatives.unmatched(nodes))
        if not representatives.n_rows:
            break
        nodes = stash(
            _merge_nodes(
                representatives.matched(nodes).withColumn("node", F.col("leader"))
            )
        )
        edges = _contract_edges(edges, representatives)
    return union_all(completed).selectExpr(
        "first_movie_id", "n_users", "n_movies", "n", "stars / n AS avg_rating"
    )


def label_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node with an edge ``a, b`` to another node, labeled by a member's id.

    The graph is contracted as in :func:`components` until the remaining edges fit in one chunk.
    """
    edges = _deduplicate_edges(raw_edges, "a", "b")
    mappings = []
    while (n_chunks := math.ceil(edges.count() / CHUNK_LINKS)) > 1:
        mappings.append(_find_representatives(edges.coalesce(n_chunks), len(mappings)))
        edges = _contract_edges(edges, mappings[-1])
    labels = _find_representatives(edges.coalesce(1), len(mappings))
    for mapping in reversed(mappings):
        merged = (
            labels.renamed(leader="later").renamed(node="leader").attach(mapping.table)
        )
        labels = Lookup.build(
            merged.selectExpr("node", "coalesce(later, leader) AS leader"), "node"
        )
    return labels.table.withColumnRenamed("leader", "component")


def _find_representatives(edges: DataFrame, iteration: int) -> Lookup:
    """Map each ``node`` to a ``leader``: the connected node with this iteration's lowest hash found by any task."""
    hashed = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {iteration}) AS a_hash",
        f"xxhash64(b, {iteration}) AS b_hash",
    )
    candidates = hashed.mapInArrow(
        _find_local_representatives, "node BIGINT, leader BIGINT"
    )
    representative = F.expr(f"min_by(leader, xxhash64(leader, {iteration})) AS leader")
    return Lookup.build(candidates.groupBy("node").agg(representative), "node")


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    lookups = [
        representatives.renamed(node=endpoint, leader=f"{endpoint}_leader")
        for endpoint in ("a", "b")
    ]
    return _deduplicate_edges(join_lookups(edges, lookups), "a_leader", "b_leader")


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(f"{side}_id").agg(F.expr(f"count(*) AS {side}_links"))


def _find_low_degree_nodes(edges: DataFrame, min_links: int) -> list[DataFrame]:
    """Return the user ids and the movie ids whose current degree is below ``min_links``."""
    return [
        _compute_degrees(edges, side)
        .filter(f"{side}_links < {min_links}")
        .select(f"{side}_id")
        for side in SIDES
    ]


def _find_prunable_nodes(edges: DataFrame, min_links: int) -> list[DataFrame]:
    """Return the low-degree nodes, plus those found by cascading removals among near-threshold nodes in each task.

    A task sees only some of the edges, so it may miss a removal until the next iteration, but has no false positives.
    """
    degrees = [
        Lookup.build(_compute_degrees(edges, side), f"{side}_id") for side in SIDES
    ]
    candidate_edges = join_lookups(edges, degrees).filter(
        f"least(user_links, movie_links) < {2 * min_links}"
    )

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_cascade_removals(chunk, min_links) for chunk in _iter_chunks(batches))

    pruned = checkpoint(
        candidate_edges.hint("rebalance")
        .mapInArrow(prune_partition, "side_no BIGINT, id BIGINT")
        .distinct()
    )
    return [
        pruned.filter(f"side_no = {side_no}").selectExpr(f"id AS {side}_id")
        for side_no, side in enumerate(SIDES)
    ]


def _cascade_removals(edges: pa.Table, min_links: int) -> pa.RecordBatch:
    n_edges = len(edges)
    endpoints = np.column_stack(
        [np.repeat([0, 1], n_edges), _concat_columns(edges, "user_id", "movie_id")]
    )
    nodes, first_idx, node_idx = np.unique(
        endpoints, axis=0, return_index=True, return_inverse=True
    )
    degrees = _concat_columns(edges, "user_links", "movie_links")[first_idx]
    node_order = np.argsort(node_idx)
    adjacency = np.roll(node_idx, n_edges)[node_order]
    offsets = np.searchsorted(node_idx[node_order], np.arange(len(nodes) + 1))

    to_remove = np.flatnonzero(degrees < min_links).tolist()
    while to_remove:
        node = to_remove.pop()
        neighbors = adjacency[offsets[node] : offsets[node + 1]]
        degrees[neighbors] -= 1
        to_remove.extend(neighbors[degrees[neighbors] == min_links - 1])
    return pa.record_batch(list(nodes[degrees < min_links].T), names=["side_no", "id"])


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node in its connected component, within each chunk of edges."""
    for edges in _iter_chunks(batches):
        ids, first_idx, node_idx = np.unique(
            _concat_columns(edges, "a", "b"), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(_concat_columns(edges, "a_hash", "b_hash")[first_idx])
        a, b = np.argsort(hash_order)[node_idx].reshape(2, -1)
        root = np.arange(len(ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            [ids[hash_order], ids[hash_order[root]]], names=["node", "leader"]
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows as tables of ``CHUNK_LINKS`` rows. The last table may be shorter."""
    buffer, remaining = [], CHUNK_LINKS
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = CHUNK_LINKS
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < CHUNK_LINKS:
        yield pa.Table.from_batches(buffer)


def _concat_columns(table: pa.Table, *columns: str) -> np.ndarray:
    return np.concatenate([table[column].to_numpy() for column in columns])


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("node").agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in GROUP_TOTALS.items()
        )
    )


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = f"{src_col}, {dst_col}"
    return stash(
        edges.selectExpr(f"least({endpoints}) AS a", f"greatest({endpoints}) AS b")
        .filter("a <> b")
        .distinct()
    )

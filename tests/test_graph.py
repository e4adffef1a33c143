"""Tests for k-core and connected components against reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from halfstar.operators import graph
from halfstar.plans.connectivity import dense_core, rating_graph_components
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_row_ids, read_valid_ratings, write_tables


def expected_k_core(data_dir, min_links=5):
    ratings = read_valid_ratings(data_dir)
    edges = {
        (("user", user), ("movie", movie))
        for user, movie in zip(ratings.user_id, ratings.movie_id)
    }
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if all(degrees[node] >= min_links for node in edge)
        }
        if remaining_edges == edges:
            return sorted((*node, degree) for node, degree in degrees.items())
        edges = remaining_edges


def expected_components(data_dir):
    ratings, parent = read_valid_ratings(data_dir), {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for user, movie in zip(ratings.user_id, ratings.movie_id):
        parent[find_root(("user", user))] = find_root(("movie", movie))
    components = defaultdict(list)
    for row in ratings.itertuples():
        components[find_root(("movie", row.movie_id))].append(
            (row.user_id, row.movie_id, row.rating)
        )
    return sorted(
        (
            min(movies),
            len(set(users)),
            len(set(movies)),
            len(rating_values),
            pytest.approx(sum(rating_values) / len(rating_values)),
        )
        for users, movies, rating_values in (
            zip(*component) for component in components.values()
        )
    )


def write_edges(folder, edges):
    return write_tables(
        folder, ratings=add_row_ids((user, movie, 3.0, 0) for user, movie in edges)
    )


def test_k_core_matches_reference(spark, data_dir):
    assert collect_sorted_rows(dense_core(spark, data_dir)) == expected_k_core(data_dir)


def test_connected_components_match_reference(spark, data_dir):
    assert collect_sorted_rows(
        rating_graph_components(spark, data_dir)
    ) == expected_components(data_dir)


@pytest.mark.parametrize("length, chunk_links", [(400, graph.CHUNK_LINKS), (7, 8)])
def test_k_core_prunes_long_path_and_keeps_cycle(
    spark, tmp_path, monkeypatch, length, chunk_links
):
    monkeypatch.setattr(graph, "CHUNK_LINKS", chunk_links)
    cycle_edges = [(user, movie % 4) for user in range(4) for movie in (user, user + 1)]
    path_edges = [
        (user, movie) for user in range(4, 4 + length) for movie in (user - 1, user)
    ]
    data_dir = write_edges(tmp_path, cycle_edges + path_edges + path_edges)
    core = collect_sorted_rows(dense_core(spark, data_dir, min_links=2))
    assert core == expected_k_core(data_dir, min_links=2) and len(core) == 8


def test_connected_components_merge_long_paths_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph, "CHUNK_LINKS", 50)
    movie_ids = random.Random(4).sample(range(10**12), 1501)
    edges = [
        (user, movie_ids[user + offset])
        for user in range(1500)
        for offset in (0, 1)
        if user % 500 or not offset
    ]
    data_dir = write_edges(tmp_path, edges)
    actual = collect_sorted_rows(rating_graph_components(spark, data_dir))
    assert actual == expected_components(data_dir) and len(actual) == 4


@pytest.mark.parametrize("chunk_links", [40, 10_000])
def test_component_labels_propagate_along_long_paths(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(graph, "CHUNK_LINKS", chunk_links)
    edges_df = (
        spark.range(300)
        .selectExpr("id AS a", "id + 3 AS b")
        .union(spark.sql("SELECT 900L, 900L"))
    )
    labels = dict(graph.label_components(edges_df.repartition(8)).collect())
    assert labels.keys() == set(range(303))
    assert all(
        label == labels[node % 3] and label % 3 == node % 3
        for node, label in labels.items()
    )

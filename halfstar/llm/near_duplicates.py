"""Cluster near-duplicate documents using Order MinHash for candidates and banded alignment for verification.

Exact duplicates are first collapsed into a single node. :mod:`halfstar.llm.canopies` then links similar nodes, and
the clusters are the connected components of the resulting graph.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.canopies import CanopySearch
from halfstar.llm.columns import nest_row, sanitize_text
from halfstar.llm.order_minhash import OrderMinHash
from halfstar.llm.tasks import apply_text_kernel
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import first_per_group
from halfstar.storage.scratch import checkpoint, release_stash, stash

# Composite key that identifies a document.
ROW_KEY = ("doc_id", "digest")


def find_near_duplicate_clusters(
    docs: DataFrame, search: CanopySearch = CanopySearch()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each input row, where ``class_id`` is the lowest id in the row's cluster.

    Clusters are the transitive closure of text similarity. Texts with no words, including null texts, are duplicates
    of each other. Rows with a null id are clustered normally, and a cluster containing only such rows has a null
    ``class_id``. Texts are compared in full, and the similarity threshold is inclusive. Duplicate rows share a
    cluster, extra columns are ignored, and empty input produces empty output.
    """
    row_sketches, nodes = _compute_sketches(docs, search.method)
    candidate_lookup = Lookup.build(
        nodes.select("node", *ROW_KEY).join(search.seats(nodes), "node"), *ROW_KEY
    )
    clusters = _cluster_texts(
        nodes,
        candidate_lookup.matched(_select_keyed_texts(docs), skewed_like=row_sketches),
        search,
    )
    labeled_rows = Lookup.of(clusters, "digest").attach(row_sketches.select(*ROW_KEY))
    return labeled_rows.select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, search: CanopySearch = CanopySearch()
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each :func:`find_near_duplicate_clusters` cluster.

    Ties are broken by hash. All columns pass through unchanged, regardless of their names.
    The corpus is joined only once. That join drops exact duplicates and resolves every text with no candidate match.
    """
    row_sketches, nodes = _compute_sketches(docs, search.method)
    representative_lookup = Lookup.build(
        nodes.select("node", "n_rows", *ROW_KEY).join(
            search.seats(nodes), "node", "left"
        ),
        *ROW_KEY
    )
    distinct_docs = checkpoint(
        representative_lookup.matched(
            nest_row(docs, "doc_id", _text_digest()), skewed_like=row_sketches
        )
    )
    release_stash(row_sketches)
    clusters = _cluster_texts(
        nodes,
        distinct_docs.filter("seats IS NOT NULL").withColumn(
            "text", sanitize_text("doc.text")
        ),
        search,
    )
    release_stash(nodes)

    is_unique = F.expr("seats IS NULL AND n_rows = 1")
    canonical_docs = distinct_docs.filter(~is_unique).join(
        clusters.filter("digest <> first_digest"), "digest", "left_anti"
    )
    deduplicated_docs = first_per_group(
        canonical_docs, ["digest"], [F.xxhash64(F.to_json("doc"))]
    )
    return (
        distinct_docs.filter(is_unique).unionByName(deduplicated_docs).select("doc.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _text_digest(), sanitize_text().alias("text"))


def _compute_sketches(
    docs: DataFrame, minhash: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of keys and sketches: one row per input row, and one row per distinct text.

    The second uses the lowest ``doc_id`` for each text and adds ``node`` and ``n_rows``.
    """

    def sketch_texts(texts: list[bytes]) -> Iterator[tuple]:
        return ((len(kmers), minhash.sketch(kmers)) for kmers in minhash.kmers(texts))

    row_sketches = stash(
        apply_text_kernel(
            _select_keyed_texts(docs), "size BIGINT, keys ARRAY<BIGINT>", sketch_texts
        ).drop("text")
    )
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "count(*) AS n_rows",
        "first(size) AS size",
        "first(keys) AS keys",
    )
    nodes = (
        row_sketches.groupBy("digest")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("node", F.monotonically_increasing_id())
    )
    return row_sketches, stash(nodes)


def _cluster_texts(
    nodes: DataFrame, candidates: DataFrame, search: CanopySearch
) -> DataFrame:
    """Return ``digest, first_id, first_digest`` for each distinct text in a cluster with more than one row."""
    members = stash(candidates.select("node", "seats", "text"))
    component_labels = search.components(members)
    release_stash(members)

    clustered_nodes = nodes.join(component_labels, "node", "left").filter(
        "component IS NOT NULL OR n_rows > 1"
    )
    clustered_nodes = stash(
        clustered_nodes.selectExpr(*ROW_KEY, "coalesce(component, node) AS component")
    )
    representatives = clustered_nodes.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), *ROW_KEY)).alias("first")
    )
    representatives = representatives.selectExpr(
        "component", "first.doc_id AS first_id", "first.digest AS first_digest"
    )
    return stash(
        Lookup.build(representatives, "component")
        .matched(clustered_nodes)
        .select("digest", "first_id", "first_digest")
    )

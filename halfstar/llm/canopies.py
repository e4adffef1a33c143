"""Cluster similar texts by their sketches, without capping bucket sizes or enumerating all pairs in a bucket.

1. Similar texts share many keys, so each node can skip its most frequent keys without missing a match. This
   eliminates the hot buckets caused by boilerplate. Short texts share fewer keys, so they skip fewer.
2. Buckets with the same minimum node form one canopy, so a text is shuffled once per canopy rather than once per key.
3. A canopy that fits in one bounded-size block is searched exhaustively and emits only a spanning forest of its edges.
   The others are oversized (``is_crowded``). Each node is hashed to two blocks of its largest oversized canopy, and
   the canopy's most representative node, its hub, is replicated to every block. This connects a cluster of near
   duplicates in linear time, even if they are similar only to the hub.
4. Oversized canopies that still contain multiple components are rebuilt by :mod:`halfstar.llm.prefix_filter`.
5. Nodes in a rebuilt canopy's largest component need no further comparison with each other. The remaining nodes probe
   more blocks in each round, until they join that component or have probed every block that could contain a match.
   They are shuffled as :mod:`halfstar.llm.fingerprints`, so these blocks can be large. Texts are joined back only for
   candidate groups (``meeting``): the nodes in a tile that the fingerprint filter could not rule out.
"""

from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.fingerprints import find_candidate_groups
from halfstar.llm.order_minhash import OrderMinHash
from halfstar.llm.overlaps import OverlapIndex
from halfstar.llm.prefix_filter import build_prefix_canopies
from halfstar.llm.tasks import map_groups
from halfstar.operators.frames import union_all
from halfstar.operators.graph import label_components
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.scratch import release_stash, stash

# Maximum number of blocks that a single task replicates a hub to.
HUB_FAN_OUT = 1000

# Texts whose sizes are within about 1% of each other form a tier, so a canopy has at most about 2,000 tiers.
SIZE_TIER_SQL = "floor(100 * ln(size))"

# Number of blocks a node probes in the first round, and the factor by which the total grows each round.
INITIAL_STEPS = 2
STEP_GROWTH_FACTOR = 8

# A prime larger than any block count, so probing reaches each block once and interleaves short and long texts.
STRIDE = 2_147_483_647

TILE_KEYS = ("canopy", "block", "party")
CANDIDATE_GROUP_SCHEMA = "canopy BIGINT, block BIGINT, party BIGINT, node BIGINT, component BIGINT, searches BOOLEAN, meeting INT"


class BlockCapacity(NamedTuple):
    """Target block size: about ``nodes`` nodes, or fewer if their total k-mer count would exceed ``kmers``."""

    nodes: int
    kmers: int

    def load(self) -> Column:
        """Return how much of a block's ``kmers`` budget a text uses."""
        min_load = F.lit(max(1, self.kmers // self.nodes))
        return F.least(F.greatest("size", min_load), F.lit(max(1, self.kmers // 2)))

    def n_blocks(self) -> Column:
        return F.ceil(F.sum(self.load()) / self.kmers)


@dataclass(frozen=True)
class CanopySearch:
    """Canopy-based similarity search. The ``texts`` and ``fingerprints`` block capacities never affect the result."""

    method: OrderMinHash = OrderMinHash()
    texts: BlockCapacity = BlockCapacity(100, 200_000)
    fingerprints: BlockCapacity = BlockCapacity(4000, 1_000_000)

    def seats(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes to canopies, mapping ``node, size, keys`` to ``node, seats``.

        ``seats`` is an array of ``n_blocks, canopy, hub, is_crowded`` structs. Isolated nodes are omitted. A small
        canopy is also flagged as oversized if all of its nodes already belong to an oversized bucket.
        """
        node_keys = nodes.select("node", "size", F.explode("keys").alias("key"))
        buckets = node_keys.groupBy("key").agg(
            F.count("*").alias("n"), F.min("node").alias("canopy")
        )
        shared_keys = node_keys.join(stash(buckets.filter("n > 1")), "key")
        shared_keys = stash(shared_keys).groupBy("node", "size")
        shared_keys = shared_keys.agg(
            F.collect_list(F.struct("n", "key", "canopy")).alias("keys"),
            F.sum("n").alias("company"),
        )

        # If two nodes share r keys, the rarest of them is not among either node's r - 1 most frequent keys.
        n_skipped = sum(
            (F.col("size") >= size).cast("int") for size in self.method.skip_sizes
        )
        n_used = F.greatest(F.size("keys") - n_skipped, F.lit(0))
        used_keys = shared_keys.withColumn(
            "keys", F.slice(F.sort_array("keys"), 1, n_used)
        )
        in_hot_bucket_sql = f"array_max(keys.n) > {self.texts.nodes} AS in_crowd"
        canopy_sql = "explode(array_distinct(keys.canopy)) AS canopy"
        assignments = stash(
            used_keys.selectExpr(
                "node", "size", "company", in_hot_bucket_sql, canopy_sql
            )
        )
        canopies = assignments.groupBy("canopy").agg(
            F.count("*").alias("n"),
            self.texts.n_blocks().alias("n_blocks"),
            F.expr("max_by(node, (company, node)) AS hub"),
            ((self.texts.n_blocks() > 1) | F.bool_and("in_crowd")).alias("is_crowded"),
        )
        canopy_list = F.collect_list(
            F.struct("n_blocks", "canopy", "hub", "is_crowded")
        ).alias("seats")
        return (
            assignments.join(stash(canopies.filter("n > 1")), "canopy")
            .groupBy("node")
            .agg(canopy_list)
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Find connected components, mapping ``node, seats, text`` to ``node, component`` for nodes with an edge."""
        assignments = members.withColumn("home", F.array_max("seats")["canopy"])
        assignments = assignments.select("node", "text", "home", F.inline("seats"))
        blocks = F.array_distinct(
            F.array(_draw("n_blocks", seed=0), _draw("n_blocks", seed=1))
        )
        block_rows = assignments.filter("canopy = home OR NOT is_crowded").withColumn(
            "block", F.explode(blocks)
        )
        block_rows = block_rows.unionByName(_replicate_hubs(assignments))
        block_rows = block_rows.withColumns(
            {"component": F.col("node"), "searches": F.lit(True)}
        )
        labels = label_components(self._links(block_rows, "canopy", "block"))

        oversized = (
            assignments.filter("is_crowded")
            .select("node", "canopy", "n_blocks")
            .join(labels, "node", "left")
        )
        oversized = stash(
            oversized.withColumn("component", F.coalesce("component", "node"))
        )
        disconnected = oversized.groupBy("canopy").agg(
            F.expr("min(component) < max(component) AS is_divided")
        )
        disconnected = Lookup.build(
            disconnected.filter("is_divided").select("canopy"), "canopy"
        )
        if not disconnected.n_rows:
            return labels
        cohort = F.max_by(
            F.xxhash64("canopy", _draw("n_blocks", seed=0)),
            F.struct("n_blocks", "canopy"),
        )
        unresolved = (
            disconnected.matched(oversized)
            .groupBy("node", "component")
            .agg(cohort.alias("cohort"))
        )
        unresolved = stash(unresolved.join(members.select("node", "text"), "node"))
        edges = self._links_of_strays(unresolved)
        release_stash(unresolved)
        return (
            label_components(union_all([labels.toDF("a", "b"), *edges]))
            if edges
            else labels
        )

    def _links_of_strays(self, nodes: DataFrame) -> list[DataFrame]:
        """Probe from nodes outside their canopy's largest component and return each round's materialized edges.

        Given two similar nodes in different components, one stays active until it has probed the other's block.
        """
        indexed_nodes = stash(
            self._in_blocks_by_size(build_prefix_canopies(nodes, self.method))
        )
        probe_nodes = indexed_nodes.filter("component <> largest AND n_open > 0")
        edges, steps = [], range(INITIAL_STEPS)
        while not probe_nodes.isEmpty():
            candidates = self._meetings(self._tiles(probe_nodes, indexed_nodes, steps))
            edges.append(
                stash(
                    self._links(
                        candidates.join(nodes.select("node", "text"), "node"),
                        *TILE_KEYS,
                        "meeting",
                    )
                )
            )
            steps = range(steps.stop, STEP_GROWTH_FACTOR * steps.stop)
            probe_nodes = probe_nodes.filter(F.col("n_open") > steps.start)
            if not probe_nodes.isEmpty():
                probe_nodes = stash(_filter_unconnected(probe_nodes, union_all(edges)))
        return edges

    def _in_blocks_by_size(self, assignments: DataFrame) -> DataFrame:
        """Range-partition each canopy into blocks by text size.

        Adds ``block``, the canopy's ``largest`` component, and ``n_open``: the number of blocks with texts short
        enough to match.
        """
        assignments = assignments.withColumns(
            {"tier": F.expr(SIZE_TIER_SQL), "load": self.fingerprints.load()}
        )
        tiers = assignments.groupBy("canopy", "tier").agg(
            F.min("size").alias("shortest"), F.sum("load").alias("load")
        )
        tiers = tiers.groupBy("canopy").agg(
            F.collect_list(F.struct("tier", "shortest", "load")).alias("tiers")
        )
        component_sizes = assignments.groupBy("canopy", "component").count()
        largest = component_sizes.groupBy("canopy").agg(
            F.expr("max_by(component, (count, component)) AS largest")
        )

        def sum_load_sql(condition: str) -> str:
            return f"aggregate(tiers, 0L, (total, other) -> total + IF({condition}, other.load, 0L))"

        offset = F.expr(sum_load_sql("other.tier < tier")) + _draw(
            sum_load_sql("other.tier = tier"), seed=0
        )
        block = F.floor(offset / self.fingerprints.kmers)
        n_open = F.ceil(
            F.expr(sum_load_sql("other.shortest <= longest")) / self.fingerprints.kmers
        )
        enriched = Lookup.build(tiers.join(largest, "canopy"), "canopy").matched(
            assignments
        )
        return enriched.withColumns({"block": block, "n_open": n_open}).drop(
            "tier", "load", "tiers", "longest"
        )

    def _tiles(
        self, probe_nodes: DataFrame, indexed_nodes: DataFrame, steps: range
    ) -> DataFrame:
        """Build the tiles for these probe steps: salt each block's probes and replicate its nodes to every salt."""
        step = F.explode(
            F.sequence(F.lit(steps.start), F.least(F.lit(steps.stop), "n_open") - 1)
        )
        block = (_draw("n_open", seed=1) + F.col("step") * STRIDE) % F.col("n_open")
        probes = probe_nodes.withColumn("step", step).withColumn("block", block)
        salt_counts = probes.groupBy("canopy", "block").agg(
            self.fingerprints.n_blocks().alias("n_parties")
        )
        salt_counts = Lookup.build(salt_counts, "canopy", "block")
        probe_side = salt_counts.matched(probes).withColumn(
            "party", _draw("n_parties", seed=2)
        )
        build_side = salt_counts.matched(indexed_nodes).withColumn(
            "party", F.expr("explode(sequence(0, n_parties - 1))")
        )
        columns = (*TILE_KEYS, "node", "component", "size", "n_shared", "fingerprint")
        return probe_side.selectExpr(*columns, "true AS searches").union(
            build_side.selectExpr(*columns, "false")
        )

    def _meetings(self, tiles: DataFrame) -> DataFrame:
        return stash(
            map_groups(
                tiles,
                TILE_KEYS,
                CANDIDATE_GROUP_SCHEMA,
                partial(map, partial(_build_candidate_rows, self.method)),
            )
        )

    def _links(self, block_rows: DataFrame, *group_keys: str) -> DataFrame:
        rows = block_rows.select(*group_keys, "node", "component", "text", "searches")
        return map_groups(
            rows,
            group_keys,
            "a BIGINT, b BIGINT",
            partial(map, partial(_find_spanning_edges, self.method)),
        )


def _draw(n_buckets: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("canopy", "node", F.lit(seed)), F.expr(n_buckets))


def _replicate_hubs(assignments: DataFrame) -> DataFrame:
    """Replicate the hub of each multi-block canopy to every ``block``."""
    hubs = assignments.filter("node = hub AND n_blocks > 1")
    block_ranges = hubs.withColumn(
        "block", F.expr(f"explode(sequence(0, n_blocks - 1, {HUB_FAN_OUT}))")
    )
    block_ranges = block_ranges.repartition(
        get_shuffle_partitions(assignments.sparkSession), "canopy", "block"
    )
    return block_ranges.withColumn(
        "block",
        F.expr(f"explode(sequence(block, least(block + {HUB_FAN_OUT}, n_blocks) - 1))"),
    )


def _filter_unconnected(probe_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the probe nodes that these inter-component edges do not connect to their canopy's largest component."""
    merged_labels = Lookup.of(label_components(edges).toDF("node", "label"), "node")
    lookups = [
        merged_labels.renamed(node=column, label=f"{column}_label")
        for column in ("component", "largest")
    ]
    is_unconnected = (
        "coalesce(component_label, component) <> coalesce(largest_label, largest)"
    )
    return (
        join_lookups(probe_nodes, lookups)
        .filter(is_unconnected)
        .select(*probe_nodes.columns)
    )


def _build_candidate_rows(method: OrderMinHash, tile: list[dict]) -> list[tuple]:
    get_fields = itemgetter(*TILE_KEYS, "node", "component", "searches")
    return [
        (*get_fields(row), group_id)
        for group_id, row in find_candidate_groups(method.match_share, tile)
    ]


def _find_spanning_edges(
    method: OrderMinHash, rows: list[dict]
) -> list[tuple[int, int]]:
    """Return edges that merge each probe node's component with those of all nodes it aligns with in the block."""
    rows = list(
        {
            row["node"]: row for row in sorted(rows, key=itemgetter("searches", "node"))
        }.values()
    )
    kmers = method.kmers([row["text"].encode() for row in rows])
    sizes = np.array(list(map(len, kmers)))
    overlaps = OverlapIndex(kmers)
    component = np.array([row["component"] for row in rows])
    edges, visited = [], np.zeros(len(rows), bool)
    for i in (index for index, row in enumerate(rows) if row["searches"]):
        visited[i] = True
        is_candidate = ~visited & (component != component[i])
        if not is_candidate.any():
            continue
        for j in np.flatnonzero(
            is_candidate & (overlaps.of(i) >= method.match_share * (sizes + sizes[i]))
        ):
            if component[j] != component[i] and method.aligns(kmers[i], kmers[j]):
                edges.append((rows[i]["component"], rows[j]["component"]))
                component[component == component[j]] = component[i]
    return edges

"""Score texts by their likelihood under a word-level probabilistic suffix tree.

1. Count all words. Words with at least ``min_share`` of the tokens become the tree's symbols and its depth-1 contexts.
   All other words map to one shared symbol, whose probability is split among them according to their counts.
2. For each level, count the transitions (context, next symbol) in one pass. Frequent transitions become the contexts
   of the next level.
3. Retain a context if its next-symbol distribution diverges enough from that of its suffix.
4. Score each token using its longest retained context, with the smoothing in :mod:`halfstar.llm.suffix_tree`.

Each level has at most ``1 / min_share`` contexts, so the tree structure is broadcast. Word and transition counts grow
with the corpus, so they stay distributed in :mod:`halfstar.llm.sharded_counts`.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.sharded_counts import (
    PARCELS,
    ShardedCounts,
    KeyCounts,
    partition_keys,
    map_rows,
    merge_packed_counts,
    pack_counts,
    decode_lookup_responses,
    stream_groups,
    unpack,
    unpack_tally,
)
from halfstar.llm.suffix_tree import SuffixTree
from halfstar.llm.token_blocks import (
    BLOCK_TOKENS,
    EOS_HASH,
    TokenBlock,
    build_token_blocks,
)
from halfstar.operators.frames import collect_aggregates, union_all
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.scratch import release_stash, stash

# Upper bound on the number of contexts the settings may allow. Each context adds 33 bytes to the broadcast.
MAX_CONTEXTS = 10_000_000

SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, mean_context DOUBLE"

TreeProvider = Callable[[], SuffixTree]


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the suffix tree.

    A context has up to ``max_depth`` tokens. It must occur at least ``min_count`` times and at ``min_share`` or more
    of all token positions. ``min_divergence`` is measured in nats, summed over all occurrences of the context.
    ``block_tokens`` never affects the result.
    """

    max_depth: int = 4
    min_share: float = 1e-6
    min_count: int = 8
    min_divergence: float = 2.0
    block_tokens: int = BLOCK_TOKENS

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_depth <= self.min_share * MAX_CONTEXTS
            or min(self.min_count, self.block_tokens) < 2
        ):
            raise ValueError(f"Invalid settings: {self}")


class UnigramModel(NamedTuple):
    """Unigram model with additive smoothing: a pseudocount of 0.5 for each distinct token and one unknown token."""

    n_tokens: int
    n_distinct: int

    def probability(
        self, count: np.ndarray | int, n_words: int = 1
    ) -> np.ndarray | float:
        """Return the smoothed probability of a word, or of ``n_words`` words whose counts sum to ``count``."""
        return (count + 0.5 * n_words) / (self.n_tokens + 0.5 * (self.n_distinct + 1))


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix-tree language model and its sharded counts.

    ``words`` holds the counts of all words. ``moves`` holds the counts of transitions from retained contexts that
    occurred more than once.
    """

    tree: SuffixTree
    unigrams: UnigramModel
    words: ShardedCounts
    moves: ShardedCounts
    settings: TreeSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> SuffixTreeModel:
        """Train on every token of every row, including duplicate rows. Context thresholds are inclusive.

        Each text is tokenized into words, with ASCII letters lowercased, followed by an EOS token. A null or empty
        text has only the EOS token. A model trained on an empty DataFrame assigns probability 1 to every text.
        """
        blocks = build_token_blocks(docs, settings.block_tokens)
        (n_tokens,) = collect_aggregates(blocks, ["coalesce(sum(n_tokens), 0)"])
        # Distinct keys grow far more slowly than tokens, and fewer shards let each block pack more keys per row.
        n_shards = max(
            get_shuffle_partitions(docs.sparkSession), math.isqrt(n_tokens) // 64
        )
        min_count = max(settings.min_count, math.ceil(settings.min_share * n_tokens))

        packed_blocks = blocks.select(*TokenBlock._fields)
        word_counts = ShardedCounts.total(packed_blocks, _count_block_words, n_shards)
        unigrams, root = _fit_root(word_counts, n_tokens, min_count)
        tree, level_dfs, n_singletons = _grow_tree(
            root, packed_blocks, min_count, settings.max_depth, n_shards
        )
        release_stash(blocks)

        divergence = _repeated_transition_divergence(
            tree, union_all(level_dfs), n_shards
        ) + tree.divergence_of_singles(n_singletons)
        tree = tree.pruned(
            (divergence >= settings.min_divergence) & (tree.totals >= min_count)
        )
        transitions_df = stash(
            map_rows(
                union_all(level_dfs),
                PARCELS,
                partial(_filter_retained_transitions, _shared(tree, docs)),
            )
        )
        for level_df in level_dfs:
            release_stash(level_df)
        return cls(
            tree,
            unigrams,
            word_counts,
            ShardedCounts(transitions_df, n_shards),
            settings,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, mean_context, perplexity`` for each input row.

        ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the same under the
        unigram model. ``n_known`` is the number of tokens seen in training, and ``mean_context`` is the mean length of
        the contexts used. Null text is treated as empty. Duplicate rows and rows with a null id are scored normally,
        extra columns are ignored regardless of their names, and empty input produces empty output.
        """
        blocks = build_token_blocks(docs, self.settings.block_tokens)
        get_tree = _shared(self.tree, docs)
        word_responses = self.words.look_up(
            blocks.select("block", "words"), lambda row: unpack(row["words"])
        )
        transition_responses = self.moves.look_up(
            blocks.select("block", *TokenBlock._fields),
            partial(_get_required_transitions, get_tree),
        )
        responses = word_responses.withColumn("about", F.lit("words")).union(
            transition_responses.withColumn("about", F.lit("moves"))
        )
        score_fn = partial(_score_block, get_tree, self.unigrams, self.words.n_shards)
        blocks_with_responses = blocks.unionByName(responses, allowMissingColumns=True)
        scores = stream_groups(
            blocks_with_responses, ["block", "about"], SCORES_SCHEMA, score_fn
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _shared(tree: SuffixTree, rows: DataFrame) -> TreeProvider:
    """Broadcast the tree and return a function that rebuilds it on an executor.

    Only the fields are broadcast, because executors may not have the module that defines the class.
    """
    broadcast_fields = rows.sparkSession.sparkContext.broadcast(vars(tree))
    return lambda: SuffixTree(**broadcast_fields.value)


def _fit_root(
    word_counts: ShardedCounts, n_tokens: int, min_count: int
) -> tuple[UnigramModel, SuffixTree]:
    def filter_frequent_words(keys: np.ndarray, counts: np.ndarray) -> tuple:
        is_symbol = (counts >= min_count) | (keys == EOS_HASH)
        return keys[is_symbol], counts[is_symbol]

    shard_sizes = _map_shards(
        word_counts, ["n"], lambda keys, _: [np.array([len(keys)])]
    )
    unigrams = UnigramModel(
        n_tokens, *collect_aggregates(shard_sizes, ["coalesce(sum(n), 0)"])
    )
    alphabet, counts = _collect_sorted_columns(
        _map_shards(word_counts, ["word", "n"], filter_frequent_words)
    )
    rare_word_prob = unigrams.probability(
        n_tokens - counts.sum(), unigrams.n_distinct - len(alphabet) + 1
    )
    return unigrams, SuffixTree.of_root(
        alphabet, np.append(unigrams.probability(counts), rare_word_prob)
    )


def _grow_tree(
    tree: SuffixTree, blocks: DataFrame, min_count: int, max_depth: int, n_shards: int
) -> tuple[SuffixTree, list[DataFrame], np.ndarray]:
    """Build the tree of all frequent contexts, one level at a time.

    Return the tree, each level's materialized transition counts, and the number of transitions seen exactly once
    from each node.
    """
    level_dfs = []
    n_singletons = np.zeros(1, np.int64)
    n_symbols = tree.n_symbols
    tree = tree.deepened(np.arange(n_symbols))
    sum_cols = ["n", "n_branches", "n_singles"]
    while len(n_singletons) < len(tree.spells):
        level_counts = ShardedCounts.total(
            blocks, partial(_count_deepest_transitions, _shared(tree, blocks)), n_shards
        )
        level_dfs.append(level_counts.table)
        node_stats = _map_shards(
            level_counts, ["node", *sum_cols], partial(_aggregate_by_node, n_symbols)
        )
        nodes, *values = _collect_sorted_columns(
            node_stats.groupBy("node").sum(*sum_cols)
        )
        increments = np.zeros((len(sum_cols), len(tree.spells)), np.int64)
        increments[:, nodes] = values
        tree = replace(
            tree,
            totals=tree.totals + increments[0],
            branches=tree.branches + increments[1],
        )
        n_singletons = np.append(n_singletons, increments[2, len(n_singletons) :])
        if tree.depth < max_depth:
            frequent_transitions = _map_shards(
                level_counts,
                ["move"],
                lambda moves, counts: [moves[counts >= min_count]],
            )
            tree = tree.deepened(*_collect_sorted_columns(frequent_transitions))
    return tree, level_dfs, n_singletons


def _repeated_transition_divergence(
    tree: SuffixTree, transitions_df: DataFrame, n_shards: int
) -> np.ndarray:
    """Return each node's divergence contribution from transitions that occurred more than once.

    Repartitioning by symbol co-locates each transition with the corresponding transition from its context's suffix.
    Skew is bounded because a symbol has at most one transition per context.
    """
    get_tree = _shared(tree, transitions_df)
    n_symbols = tree.n_symbols

    def partition_by_symbol(rows: Iterator[dict]) -> Iterator[tuple]:
        for transitions, counts in map(unpack_tally, rows):
            transitions = transitions[counts > 1]
            counts = counts[counts > 1]
            for shard, indices in partition_keys(transitions % n_symbols, n_shards):
                yield shard, *pack_counts(transitions[indices], counts[indices])

    def compute_divergence(packed_counts: pa.Table) -> pa.Table:
        divergence = get_tree().divergence_of_repeats(
            *merge_packed_counts(packed_counts.to_pylist())
        )
        return pa.table(
            {"node": np.flatnonzero(divergence), "part": divergence[divergence != 0]}
        )

    partial_sums = (
        map_rows(transitions_df, PARCELS, partition_by_symbol)
        .groupBy("shard")
        .applyInArrow(compute_divergence, "node BIGINT, part DOUBLE")
    )
    return np.bincount(
        *_collect_sorted_columns(partial_sums.groupBy("node").sum("part")),
        len(tree.spells),
    )


def _map_shards(
    sharded_counts: ShardedCounts,
    column_names: list[str],
    map_fn: Callable[..., tuple | list],
) -> DataFrame:
    """Apply ``map_fn`` to each shard's keys and counts, and return the results as BIGINT columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(list(map_fn(*unpack_tally(row))), column_names)
                for row in batch.to_pylist()
            )

    return sharded_counts.table.mapInArrow(
        map_batches, ", ".join(f"{name} BIGINT" for name in column_names)
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect a DataFrame with at most one row per context as NumPy columns, sorted by the first column."""
    return [column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns]


def _count_block_words(row: dict) -> KeyCounts:
    block = TokenBlock.of(row)
    return block.words, np.bincount(block.tokens)


def _count_deepest_transitions(shared: TreeProvider, row: dict) -> KeyCounts:
    tree = shared()
    (deepest_level,) = deque(tree.walk(tree.symbols(TokenBlock.of(row))), maxlen=1)
    return deepest_level.moves, deepest_level.counts


def _aggregate_by_node(n_symbols: int, moves: np.ndarray, counts: np.ndarray) -> tuple:
    nodes, offsets, n_branches = np.unique(
        moves // n_symbols, return_index=True, return_counts=True
    )
    return (
        nodes,
        np.add.reduceat(counts, offsets),
        n_branches,
        np.add.reduceat(counts == 1, offsets, dtype=np.int64),
    )


def _filter_retained_transitions(
    shared: TreeProvider, rows: Iterator[dict]
) -> Iterator[tuple]:
    for row in rows:
        transitions, counts = unpack_tally(row)
        keep_mask = (counts > 1) & shared().retains(transitions)
        yield row["shard"], *pack_counts(transitions[keep_mask], counts[keep_mask])


def _get_required_transitions(shared: TreeProvider, row: dict) -> np.ndarray:
    """Return the block's transitions from retained contexts, in sorted order.

    Deeper nodes have higher ids, so concatenating each level's sorted transitions preserves the sort order.
    """
    tree = shared()
    transitions = np.concatenate(
        [level.moves for level in tree.walk(tree.symbols(TokenBlock.of(row)))]
    )
    return transitions[tree.retains(transitions)]


def _score_block(
    shared: TreeProvider,
    unigrams: UnigramModel,
    n_shards: int,
    _: int,
    rows: Iterator[dict],
) -> Iterator:
    row, *responses = rows
    block = TokenBlock.of(row)

    def get_counts(lookup_type: str, keys: np.ndarray) -> np.ndarray:
        return decode_lookup_responses(
            keys,
            (response for response in responses if response["about"] == lookup_type),
            n_shards,
        )

    gains, depths = _context_gains(shared(), block, partial(get_counts, "moves"))
    counts = get_counts("words", block.words)
    n_known = block.sum_by_text(np.sign(counts)[block.tokens])
    base_scores = block.sum_by_text(
        np.log10(unigrams.probability(counts))[block.tokens]
    )
    columns = (
        block.lengths,
        n_known,
        base_scores,
        base_scores + gains,
        depths / block.lengths,
    )
    return zip(row["doc_ids"], *(column.tolist() for column in columns))


def _context_gains(
    tree: SuffixTree, block: TokenBlock, get_counts: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log10 probability gain over the unigram model and the total length of the contexts used."""
    symbols = tree.symbols(block)
    levels = [(level, tree.retains(level.moves)) for level in tree.walk(symbols)]
    transition_counts = get_counts(
        np.concatenate([level.moves[is_retained] for level, is_retained in levels])
    )
    probs = tree.root[symbols]
    depths = np.zeros(len(symbols), np.int16)
    base_scores = block.sum_by_text(np.log10(probs))
    for level, is_retained in levels:
        counts, transition_counts = np.split(transition_counts, [is_retained.sum()])
        # All occurrences of a transition share their shorter contexts, so any of them gives the parent's probability.
        transition_probs = probs[level.places[np.cumsum(level.counts) - 1]]
        transition_probs[is_retained] = tree.smoothed(
            level.moves[is_retained], counts, transition_probs[is_retained]
        )
        probs[level.places] = np.repeat(transition_probs, level.counts)
        depths[level.places] += np.repeat(is_retained, level.counts)
    return block.sum_by_text(np.log10(probs)) - base_scores, block.sum_by_text(depths)

"""Tests for the suffix-tree language model, checked against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs, jobs_sql, sharded_counts
from halfstar.llm.language_model import SuffixTreeModel, TreeSettings
from halfstar.llm.sharded_counts import merge_packed_counts, pack, pack_counts, unpack
from halfstar.llm.suffix_tree import LevelTransitions
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_rows,
    table,
    text,
    to_sorted_tuples,
    split_words,
)
from tests.support.compare import assert_same_rows, run_sql

END, OTHER = "", " "


def reference_tokenize(content: str | None) -> list[str]:
    return [*(word.encode().lower().decode() for word in split_words(content)), END]


class ReferenceContextTree:
    def __init__(
        self, texts: list[str | None], tree_settings: TreeSettings = TreeSettings()
    ):
        self.depth = tree_settings.max_depth
        self.counts = Counter(
            token for content in texts for token in reference_tokenize(content)
        )
        self.least = max(
            tree_settings.min_count, tree_settings.min_share * self.counts.total()
        )
        self.mass = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.root = Counter({OTHER: 0.5 / self.mass})
        for token in self.counts:
            self.root[self.symbol(token)] += self.base(token)

        counts_by_context = defaultdict(Counter)
        for content in texts:
            for token, history in self.histories(content):
                for start in range(len(history)):
                    counts_by_context[history[start:]][self.symbol(token)] += 1
        self.next = {
            context: next_counts
            for context, next_counts in counts_by_context.items()
            if next_counts.total() >= self.least
        }
        self.n = {
            context: next_counts.total() for context, next_counts in self.next.items()
        }
        significant_contexts = [
            context
            for context in self.next
            if self.divergence(context) >= tree_settings.min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in significant_contexts
                for start in range(len(context))
            ),
        }

    def base(self, token: str) -> float:
        return (self.counts[token] + 0.5) / self.mass

    def symbol(self, token: str) -> str:
        return token if token == END or self.counts[token] >= self.least else OTHER

    def histories(self, content: str | None):
        history = (END,)
        for token in reference_tokenize(content):
            yield token, history
            history = (*history, self.symbol(token))[-self.depth :]

    def chance(self, symbol: str, context: tuple, left_out: int = 0) -> float:
        if not context:
            return self.root[symbol]
        count = self.next[context][symbol] - left_out
        n_branches = len(self.next[context]) - (left_out and not count)
        backoff_prob = self.chance(symbol, context[1:], left_out)
        return (max(count - 1, 0) + (n_branches + 1) * backoff_prob) / (
            self.n[context] - left_out + 1
        )

    def divergence(self, context: tuple) -> float:
        next_counts = self.next[context].items()
        return sum(
            n * math.log(self.chance(s, context, 1) / self.chance(s, context[1:], 1))
            for s, n in next_counts
        )

    def score(self, content: str | None) -> tuple:
        tokens = reference_tokenize(content)
        score = 0.0
        total_depth = 0
        for token, context in self.histories(content):
            while context not in self.retained:
                context = context[1:]
            symbol = self.symbol(token)
            score += math.log10(
                self.chance(symbol, context) * self.base(token) / self.root[symbol]
            )
            total_depth += len(context)
        base_score = sum(math.log10(self.base(token)) for token in tokens)
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
            score,
            total_depth / len(tokens),
        )


def assert_scores_match(
    scored_df, rows: list[tuple], reference: ReferenceContextTree
) -> None:
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score", "mean_context")
    expected = to_sorted_tuples(
        (doc_id, *reference.score(content)) for doc_id, content, *_ in rows
    )
    actual = to_sorted_tuples(scored_df.select(*columns))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1:] for row in actual], [row[1:] for row in expected], rtol=1e-9
    )


def generate_context_dependent_texts(n_texts: int, seed: int) -> list[str]:
    """Generate texts in which predicting the word after "of the" requires three words of context."""
    rng = random.Random(seed)
    phrases = ["King of the hill", "lord of the manor", "salt", "pepper", "and"]
    return [
        " ".join(rng.choices([*phrases, text(1, rng.random())], k=rng.randrange(30)))
        for _ in range(n_texts)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def test_job_matches_reference_tree_and_sql(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir)]
    scored_df = jobs.language_model_scores(spark, sample_dir)
    assert_scores_match(
        scored_df,
        rows,
        ReferenceContextTree(
            [content for doc_id, content in rows if not is_held_out(doc_id)]
        ),
    )

    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    docs = docs.append_column("held_out", [[is_held_out(doc_id) for doc_id, _ in rows]])
    expected = run_sql(jobs_sql.UNIGRAM_SCORES_SQL, documents=docs)
    assert_same_rows(scored_df.select(expected.column_names), expected)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_dir):
    held_out = (
        jobs.language_model_scores(spark, larger_dir).filter("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)


def test_small_blocks_match_reference_and_scores_depend_on_word_order(spark):
    train = generate_context_dependent_texts(400, 1)
    test = [
        *generate_context_dependent_texts(50, 2),
        "king of the hill",
        "king of the manor",
        "hill the of king",
    ]
    tree_settings = TreeSettings(max_depth=5, min_share=0.001, block_tokens=300)
    scored_df = SuffixTreeModel.fit(make_documents(spark, train), tree_settings).score(
        make_documents(spark, test)
    )
    reference = ReferenceContextTree(train, tree_settings)
    assert_scores_match(scored_df, list(enumerate(test)), reference)
    assert ("king", "of", "the") in reference.retained
    assert ("salt", "king", "of", "the") in reference.next.keys() - reference.retained
    seen_score, mismatched_score, reversed_score = (
        row.score for _, row in sorted(collect_by_doc_id(scored_df).items())[-3:]
    )
    assert seen_score - 2 > mismatched_score > reversed_score


def test_probabilities_of_all_short_texts_sum_to_one(spark):
    train = ["a b"] * 300 + ["b a"] * 200 + ["a"] * 100 + ["rare"]
    texts = frontier = [""]
    for _ in range(6):
        frontier = [
            f"{prefix} {word}"
            for prefix in frontier
            for word in ("a", "b", "rare", "unknown")
        ]
        texts = texts + frontier
    scored_df = SuffixTreeModel.fit(make_documents(spark, train)).score(
        make_documents(spark, texts)
    )
    assert 0.9999 < sum(10**row.score for row in scored_df.collect()) <= 1


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    model = SuffixTreeModel.fit(odd_docs)
    assert_scores_match(
        model.score(odd_docs),
        make_edge_case_rows(),
        ReferenceContextTree([row[1] for row in make_edge_case_rows()]),
    )
    assert model.score(no_docs).collect() == []
    untrained_scores_df = SuffixTreeModel.fit(no_docs).score(odd_docs)
    assert to_sorted_tuples(
        untrained_scores_df.select("n_known", "base_score", "score")
    ) == [(0, 0.0, 0.0)] * len(make_edge_case_rows())


@pytest.mark.parametrize("large", [9, 2**62])
def test_groups_positions_by_transition_even_if_packed_key_would_overflow(large):
    level = LevelTransitions.of(np.array([large, 0, 5, 0]), np.array([40, 7, 2, 7]))
    assert [field.tolist() for field in level] == [
        [0, 5, large],
        [2, 1, 1],
        [7, 7, 2, 40],
    ]


def test_rejects_settings_that_allow_unbounded_tree():
    with pytest.raises(ValueError, match="Invalid"):
        TreeSettings(min_share=0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), max_size=9),
        max_size=9,
    )
)
def test_packed_counts_round_trip_and_merge_exactly(value_lists):
    arrays = [np.array(values, np.int64) for values in value_lists]
    assert [unpack(pack(values)).tolist() for values in arrays] == value_lists
    rows = [
        dict(
            zip(("keys", "counts"), pack_counts(*np.unique(values, return_counts=True)))
        )
        for values in arrays
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharded_counts, "MERGE_ENTRIES", 4)
        assert list(zip(*merge_packed_counts(rows))) == sorted(
            Counter(value for values in value_lists for value in values).items()
        )

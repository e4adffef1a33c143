"""Split a large group of texts that sketches cannot separate by their rarest k-mers, without missing a similar pair.

Implements the prefix and positional filters of Xiao, Wang, Lin and Yu (2008). With k-mers sorted from rare to common,
the overlap of two texts is bounded by the number of k-mers each has from their first shared one onward. A text
therefore only needs to be compared with texts that contain one of its few rarest k-mers and are short enough for the
remaining k-mers to reach the threshold.

Each k-mer is keyed by its *anchor*, the rarest word trigram it contains. Texts that share a k-mer share its anchor,
and adjacent k-mers usually have the same anchor, which roughly halves the number of lookups.

Any ordering finds every pair, and an efficient one only needs to put n-grams shared by whole clusters last. Rare
n-grams are therefore never counted: each cohort (a bounded group of similar texts) reports only the n-grams that
occur in more than one of its texts. The remaining n-grams are sorted longest first, since long words tend to be rare.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.fingerprints import fingerprint, without
from halfstar.llm.order_minhash import OrderMinHash, tokenize_lowercase
from halfstar.llm.tasks import apply_text_kernel, map_groups
from halfstar.llm.words import TokenizedTexts, ngram_hashes
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import checkpoint_with_aggregates, release_stash, stash

ANCHOR_WORDS = 3

# Maximum number of n-grams ranked by frequency. Each adds 9 bytes to a broadcast variable.
MAX_COMMON_NGRAMS = 2_000_000

# Each n-gram is packed into an integer that sorts from rare to common: log2 count, then inverted length, then hash.
HASH_BITS = 50
MAX_NGRAM_BYTES = 127
TIER_SHIFT = HASH_BITS + MAX_NGRAM_BYTES.bit_length()

PREFIXES_SCHEMA = (
    "size BIGINT, fingerprint BINARY, rarest ARRAY<BIGINT>, "
    "prefix ARRAY<STRUCT<anchor: BIGINT, place: INT, longest: BIGINT>>"
)


def build_prefix_canopies(
    docs: DataFrame, minhash: OrderMinHash, max_common: int = MAX_COMMON_NGRAMS
) -> DataFrame:
    """Assign ``cohort, node, component, text`` rows to canopies and materialize the assignments.

    Each assignment has ``canopy, node, component, size, longest``. For any ``max_common``, similar texts from
    different components share a canopy in which neither text's ``size`` exceeds the other's ``longest``. Each
    assignment also has the ``fingerprint`` of the ``n_shared`` k-mers that its text could share with such a match.
    """
    nodes = stash(
        _compute_prefixes(docs, minhash, _find_common_ngrams(docs, minhash, max_common))
    )
    prefixes = nodes.select("node", "component", "size", F.inline("prefix"))
    agg_exprs = (
        "min(node) AS canopy",
        "min(size) AS shortest",
        "min(component) < max(component) AS is_divided",
    )
    buckets = (
        prefixes.groupBy("anchor")
        .agg(F.count("*").alias("n"), *map(F.expr, agg_exprs))
        .filter("is_divided")
    )
    candidates = (
        Lookup.build(buckets, "anchor")
        .counting("n")
        .matched(prefixes)
        .filter("longest >= shortest")
    )
    memberships = candidates.groupBy("node", "canopy").agg(
        F.max("longest").alias("longest"), F.min("place").alias("place")
    )
    memberships = memberships.groupBy("node").agg(
        F.expr("collect_list((canopy, longest)) AS seats"),
        F.min("place").alias("first"),
    )

    # K-mers before the first one that yields a candidate cannot occur in any match, so drop them from the fingerprint.
    shared_fingerprint = F.arrow_udf(_remove_kmers, "binary")(
        "fingerprint", F.slice("rarest", 1, "first")
    )
    assignments = memberships.join(nodes, "node").withColumns(
        {"fingerprint": shared_fingerprint, "n_shared": F.expr("size - first")}
    )
    assignments = stash(
        assignments.select(
            "node", "component", "size", "n_shared", "fingerprint", F.inline("seats")
        )
    )
    release_stash(nodes)
    return assignments


def _extract_ngrams(words: TokenizedTexts, k: int) -> Iterator[np.ndarray]:
    """Yield each text's packed n-grams with the frequency tier unset. N-grams are never longer than its k-mers."""
    for hashes, lengths in zip(
        words.by_text(), np.split(words.ends - words.starts, words.bounds[1:])
    ):
        width = min(ANCHOR_WORDS, k, len(hashes))
        inverted_lengths = np.maximum(
            MAX_NGRAM_BYTES - sliding_window_view(lengths, width).sum(axis=1), 0
        )
        yield inverted_lengths << HASH_BITS | (
            ngram_hashes(hashes, width).view(np.int64) % (1 << HASH_BITS)
            if width
            else 0
        )


def _find_common_ngrams(
    docs: DataFrame, minhash: OrderMinHash, max_common: int
) -> list[np.ndarray]:
    """Return the sorted n-grams with over ``1 / max_common`` of the total reported count, and their log2 counts."""
    count_cohorts = partial(map, partial(_count_repeated_ngrams, minhash.k))
    cohort_counts = map_groups(
        docs.select("cohort", "text"), ["cohort"], "run BIGINT, n BIGINT", count_cohorts
    )
    counts, totals = checkpoint_with_aggregates(
        cohort_counts.groupBy("run").agg(F.sum("n").alias("n")), n=F.sum("n")
    )
    common_ngrams = counts.filter(
        F.col("n") > (totals["n"] or 0) // max_common
    ).selectExpr("run", "TINYINT(log2(n))")
    return [
        column.to_numpy() for column in common_ngrams.toArrow().sort_by("run").columns
    ]


def _count_repeated_ngrams(k: int, cohort: list[dict]) -> list[tuple[int, int]]:
    ngrams_per_text = map(
        np.unique,
        _extract_ngrams(
            tokenize_lowercase([row["text"].encode() for row in cohort]), k
        ),
    )
    ngrams, counts = np.unique(
        np.concatenate(list(ngrams_per_text)), return_counts=True
    )
    return list(zip(ngrams[counts > 1].tolist(), counts[counts > 1].tolist()))


def _compute_prefixes(
    docs: DataFrame, minhash: OrderMinHash, common_ngrams: list[np.ndarray]
) -> DataFrame:
    """Compute each text's ``rarest`` k-mers, which include the first k-mer it shares with any similar text.

    ``prefix`` lists their anchors, each with the position of its first k-mer (``place``) and the maximum size of a
    text that could match from that position (``longest``).
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        [np.pad(column, (0, 1)) for column in common_ngrams]
    )

    def build_prefix_rows(texts: list[bytes]) -> Iterator[tuple]:
        words, (known_ngrams, tiers) = tokenize_lowercase(texts), common_broadcast.value
        for kmers, ngrams in zip(
            minhash.kmers_of(words), _extract_ngrams(words, minhash.k)
        ):
            size = len(kmers)
            lookup_idx = np.searchsorted(known_ngrams[:-1], ngrams)
            ngrams |= (
                np.where(
                    known_ngrams[lookup_idx] == ngrams, tiers[lookup_idx], 0
                ).astype(np.int64)
                << TIER_SHIFT
            )
            anchors = sliding_window_view(ngrams, size).min(axis=0)
            kmers = kmers.view(np.int64)[np.argsort(anchors)]
            max_match_sizes = (np.arange(size, 0, -1) / minhash.match_share).astype(
                np.int64
            ) - size
            prefix_length = np.count_nonzero(
                max_match_sizes >= minhash.match_share * (max_match_sizes + size)
            )
            anchors, positions = np.unique(
                np.sort(anchors)[:prefix_length], return_index=True
            )
            prefix = list(
                zip(
                    anchors.tolist(),
                    positions.tolist(),
                    max_match_sizes[positions].tolist(),
                )
            )
            yield size, fingerprint(kmers), kmers[:prefix_length], prefix

    return apply_text_kernel(
        docs.select("node", "component", "text"), PREFIXES_SCHEMA, build_prefix_rows
    ).drop("text")


def _remove_kmers(fingerprints: pa.Array, kmers: pa.Array) -> pa.Array:
    return pa.array(
        map(without, fingerprints.to_pylist(), kmers.to_numpy(zero_copy_only=False)),
        pa.binary(),
    )

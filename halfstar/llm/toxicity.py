"""Toxicity scoring with a convolutional classifier and per-language calibrated thresholds.

The network is trained on a bounded sample of the labelled documents and scores texts without truncation. Thresholds
are calibrated on all labelled documents, each scored by a network that was not trained on it or on a duplicate of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import sanitize_text
from halfstar.llm.convnet import ConvNet, ConvNetConfig, encode, sigmoid
from halfstar.llm.language import MAX_LANGUAGES
from halfstar.llm.tasks import apply_text_kernel, map_groups, batch_by_bytes
from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import first_per_group
from halfstar.storage.scratch import release_stash, stash

# Logits are shifted so that the best global threshold, across all languages, maps to this score.
THRESHOLD = 0.7

MAX_EXAMPLES = 16_000
MAX_EXAMPLE_BYTES = 24 << 20
N_FOLDS = 3

# Shrinkage strength: with this many minority-class examples, a language's threshold is halfway between the global
# threshold and its own optimum.
PRIOR_EXAMPLES = 20

# Bucket width of the logit histogram, equivalent to less than 0.001 in score.
BUCKET_WIDTH = 1 / 256


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, its logit shift, and a score threshold for each language that has both classes."""

    net: ConvNet
    shift: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_example_bytes: int = MAX_EXAMPLE_BYTES,
        shape: ConvNetConfig = ConvNetConfig(),
    ) -> ToxicityModel:
        """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1. Conflicting labels resolve to 1.

        The training set is sampled by id hash. It is capped at ``max_examples`` whole texts and
        ``max_example_bytes``, with half of each limit per class. If it lacks either class, every text scores 0, or
        1 if all examples are toxic. Thresholds are calibrated on every labelled row.
        """
        texts, toxic, folds = _draw_sample(
            docs, labels, max_examples // 2, max_example_bytes // 2
        )

        def train(mask: np.ndarray) -> ConvNet:
            return ConvNet.train(
                [texts[i] for i in np.flatnonzero(mask)], toxic[mask], shape
            )

        net = train(folds >= 0)
        if len(set(toxic)) < 2:
            return cls(net, math.inf if toxic.any() else -math.inf, {})
        logits = np.zeros(len(texts))
        for fold in set(folds):
            logits[folds == fold] = [
                *_predict_logits(
                    train(folds != fold), texts, np.flatnonzero(folds == fold)
                )
            ]

        histogram = stash(
            _build_logit_histogram(
                docs, labels, net, dict(zip(map(_fingerprint, texts), logits.tolist()))
            )
        )
        global_cutoff = _threshold_from_histogram(
            histogram.groupBy("toxic", "bucket").agg(F.sum("n").alias("n")).collect()
        )
        with_lang = histogram.filter("lang IS NOT NULL")
        cutoffs = map_groups(
            with_lang,
            ["lang"],
            "lang STRING, cut DOUBLE, n BIGINT",
            partial(map, _fit_language_threshold),
        )
        cutoffs = cutoffs.limit(MAX_LANGUAGES + 1).collect()
        release_stash(histogram)
        if len(cutoffs) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        shift = math.log(THRESHOLD / (1 - THRESHOLD)) - global_cutoff
        thresholds = {
            lang: float(
                sigmoid(
                    global_cutoff
                    + (cutoff - global_cutoff) * n / (n + PRIOR_EXAMPLES)
                    + shift
                )
            )
            for lang, cutoff, n in cutoffs
        }
        return cls(net, shift, thresholds)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1, which depends only on the text, and a ``flagged`` column.

        A document is flagged at or above the threshold for its ``lang``, or the global threshold if that is null or
        unseen. Texts are not truncated, and null texts are scored as empty. Duplicate rows are preserved, existing
        ``score`` and ``flagged`` columns are overwritten, and empty input gives empty output.
        """
        net, shift = self.net, self.shift

        def score_batch(texts: list[bytes]) -> Iterator[tuple]:
            return zip(sigmoid(net.logits(encode(texts)) + shift))

        threshold_map = F.create_map(*map(F.lit, chain(*self.thresholds.items()))).cast(
            "MAP<STRING, DOUBLE>"
        )
        threshold = F.coalesce(
            threshold_map[F.col("lang").cast("string")], F.lit(THRESHOLD)
        )
        return apply_text_kernel(docs, "score DOUBLE", score_batch).withColumn(
            "flagged", F.col("score") >= threshold
        )


def find_best_threshold(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> float:
    """Return the threshold that maximizes F1, placed midway between two adjacent distinct logits.

    ``counts`` gives the number of examples that each entry represents.
    """
    values, inverse = np.unique(-logits, return_inverse=True)
    true_positives = np.bincount(
        inverse, labels if counts is None else labels * counts
    ).cumsum()
    f1 = (
        2
        * true_positives
        / (np.bincount(inverse, counts).cumsum() + true_positives[-1])
    )
    return -float(np.append(values, values[-1] + 1)[f1.argmax() :][:2].mean())


def _build_logit_histogram(
    docs: DataFrame,
    labels: DataFrame,
    net: ConvNet,
    out_of_fold_logits: Mapping[bytes, float],
) -> DataFrame:
    """Return ``lang, toxic, bucket, n`` over all labelled rows, using ``out_of_fold_logits`` for training texts."""

    def compute_logits(texts: list[bytes]) -> Iterator[tuple]:
        encoded = encode(texts)
        return zip(
            map(out_of_fold_logits.get, map(_fingerprint, encoded), net.logits(encoded))
        )

    label_lookup = Lookup.build(_deduplicate_labels(labels), "doc_id")
    df = docs.select("doc_id", F.col("lang").cast("string"), "text")
    # If the labels are too large to broadcast, join them only after scoring to avoid shuffling the text.
    candidates = label_lookup.select().matched(df) if label_lookup.is_broadcast else df
    bucket = F.floor(F.col("logit") / BUCKET_WIDTH).alias("bucket")
    scored = apply_text_kernel(candidates, "logit DOUBLE", compute_logits).select(
        "doc_id", "lang", bucket
    )
    return (
        label_lookup.matched(scored, skewed_like=df)
        .groupBy("lang", "toxic", "bucket")
        .agg(F.count("*").alias("n"))
    )


def _threshold_from_histogram(histogram: list) -> float:
    buckets, toxic, counts = (
        np.array([row[name] for row in histogram]) for name in ("bucket", "toxic", "n")
    )
    return find_best_threshold((buckets + 0.5) * BUCKET_WIDTH, toxic, counts)


def _fit_language_threshold(histogram: list[dict]) -> list[tuple]:
    """Return a row of language, best logit cutoff and minority-class count, or no rows if a class is missing."""
    n_minority = min(
        sum(row["n"] for row in histogram if row["toxic"] == label) for label in (0, 1)
    )
    return (
        [(histogram[0]["lang"], _threshold_from_histogram(histogram), n_minority)]
        if n_minority
        else []
    )


def _fingerprint(encoded: np.ndarray) -> bytes:
    return blake2b(encoded.tobytes(), digest_size=16).digest()


def _predict_logits(
    net: ConvNet, texts: list[np.ndarray], indices: np.ndarray
) -> Iterator[float]:
    for start in range(0, len(indices), net.shape.batch_texts):
        yield from net.logits(
            [texts[i] for i in indices[start : start + net.shape.batch_texts]]
        )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS INT)").filter(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _draw_sample(
    docs: DataFrame, labels: DataFrame, n_per_class: int, bytes_per_class: int
) -> tuple:
    """Draw the training sample and return its encoded texts, labels and fold assignments."""
    doc_labels = _deduplicate_labels(labels)
    doc_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = union_all(
        doc_labels.filter(F.col("toxic") == label).orderBy("draw").limit(n_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    examples = stash(
        first_per_group(
            texts.join(F.broadcast(stash(sampled_labels)), "doc_id"),
            ["doc_id"],
            ["text"],
        )
    )

    candidates = examples.withColumn("size", F.octet_length("text")).filter(
        F.col("size") <= bytes_per_class
    )
    max_draws, cumulative_bytes = [None, None], [0, 0]
    for draw, label, size in sorted(
        candidates.select("draw", "toxic", "size").collect()
    ):
        cumulative_bytes[label] += size
        if cumulative_bytes[label] <= bytes_per_class:
            max_draws[label] = draw
    sample = candidates.filter(F.col("draw") <= F.lit(max_draws)[F.col("toxic")])
    sample = sample.selectExpr(
        "draw", "text", "toxic", f"pmod(xxhash64(text), {N_FOLDS}) AS fold"
    ).toArrow()
    release_stash(examples)

    encoded = [
        words
        for chunk in sample["text"].chunks
        for batch in batch_by_bytes(chunk)
        for words in encode(batch)
    ]
    order = np.argsort(sample["draw"].to_numpy())
    return [encoded[i] for i in order], *(
        sample[name].to_numpy()[order] for name in ("toxic", "fold")
    )

"""Test the toxicity classifier's gradients, full-text coverage, thresholds and held-out accuracy."""

import zlib

import numpy as np
import pytest

from halfstar.llm import convnet, jobs, toxicity
from halfstar.llm.convnet import ConvNet, ConvNetConfig, encode
from halfstar.llm.toxicity import ToxicityModel, find_best_threshold
from halfstar.operators.frames import create_small_df
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_rows,
    table,
    text,
)

SMALL_SHAPE = ConvNetConfig(table_bits=16, min_steps=60)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def examples(spark):
    # "zork" and "grue" are placeholders for toxic words.
    rows = [
        (
            n,
            f"{text(20, n)} {('zork', 'grue')[n % 2] if n % 3 == 0 else ''} {text(20, -n)}",
            ("aa", "bb")[n % 2],
            "web",
        )
        for n in range(240)
    ]
    return make_documents(spark, rows), labels(
        spark, [(n, int(n % 3 == 0)) for n in range(240)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.fit(*examples, shape=SMALL_SHAPE)


def test_classifies_held_out_documents_with_high_f1(spark, largest_dir):
    results = collect_by_doc_id(jobs.toxicity_scores(spark, largest_dir))
    assert results.keys() == {row["doc_id"] for row in table(largest_dir)}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in results.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in results.values()
    )
    held_out = [
        (results[r["doc_id"]], r["toxic"])
        for r in table(largest_dir, "labels")
        if results[r["doc_id"]].held_out
    ]
    for prediction_col in ("predicted", "flagged"):
        true_positives = sum(row[prediction_col] * toxic for row, toxic in held_out)
        assert (
            2
            * true_positives
            / sum(row[prediction_col] + toxic for row, toxic in held_out)
            > 0.85
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    original_labels = [
        (row["doc_id"], row["toxic"]) for row in table(sample_dir, "labels")
    ]
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, toxic in original_labels
    ]
    labels(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    baseline, actual = (
        collect_by_doc_id(jobs.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert (
        flipped_labels != original_labels
        and baseline == actual
        and len({row.score for row in baseline.values()}) > 2
    )


def test_forward_pass_matches_naive_convolution(model):
    net = model.net
    texts = encode([b"", b"zork", f"{text(1500, 3)} grue {text(9, 4)}".encode()])
    for words, logit in zip(texts, net.logits(texts)):
        embeddings = [
            net.table[indices].ravel()
            for indices in convnet._hash_embedding_indices(words, net.shape.table_bits)
        ]
        max_pooled = []
        for width, filters in zip(net.shape.widths, net.filters):
            padding = [np.zeros(filters.shape[1] // width)] * width
            padded = padding + embeddings + padding
            windows = [
                np.concatenate(padded[start : start + width])
                for start in range(len(padded) - width + 1)
            ]
            max_pooled += [
                max(weights @ window for window in windows) for weights in filters
            ]
        features = [
            max(0, activation + bias)
            for activation, bias in zip(max_pooled, net.biases)
        ]
        assert logit == pytest.approx(np.dot([*features, 1], net.output), abs=1e-4)


def test_flags_toxic_word_at_end_of_very_long_text(spark, model):
    long_text = " ".join([text(20, 1)] * 5000)
    results = collect_by_doc_id(
        model.score(
            make_documents(spark, [f"{long_text} ZORK!", long_text, "grue", "", None])
        )
    )
    assert [results[doc_id].flagged for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert results[3].score == results[4].score


def test_language_affects_threshold_but_not_score(spark, model):
    assert model.thresholds.keys() == {"aa", "bb"}
    strict_model = ToxicityModel(model.net, model.shift, {"aa": 0.0})
    scored_df = strict_model.score(
        make_documents(
            spark,
            [(n, "ba de", lang, str(n)) for n, lang in enumerate(["aa", "new", None])],
        )
    )
    assert len({row.score for row in scored_df.collect()}) == 1
    assert {row.lang for row in scored_df.collect() if row.flagged} == {"aa"}


def test_thresholds_use_all_labels_instead_of_training_sample(spark, either_join):
    # Placeholder toxic words: "zork" is always toxic; "grue" is toxic 20% of the time, but usually toxic in a balanced sample.
    word_labels = (
        [("zork", 1)] * 3 + [("grue", 1)] * 2 + [("grue", 0)] * 8 + [("", 0)] * 87
    )
    rows = [
        (n, f"ba de {word_labels[n % 100][0]} fi go {n}", "aa", "web")
        for n in range(6000)
    ]
    rows += [
        (6000, "ba de zork fi go", "rare", "web"),
        (6099, "ba de fi go", "rare", "web"),
    ]
    docs = make_documents(spark, rows)
    labels_df = labels(spark, [(n, word_labels[n % 100][1]) for n, *_ in rows])
    fitted_model = ToxicityModel.fit(
        docs, labels_df, max_examples=400, shape=SMALL_SHAPE
    )
    results = fitted_model.score(docs).collect()
    assert all(
        row.flagged == (row.score >= toxicity.THRESHOLD) == ("zork" in row.text)
        for row in results
    )
    assert fitted_model.thresholds.keys() == {"aa", "rare"}


def test_histogram_uses_cross_fitted_scores_for_sampled_texts_and_duplicates(
    spark, model
):
    docs = make_documents(spark, ["zork", "zork", "ba de", "no label"])
    labels_df = labels(spark, [(0, 1), (1, 1), (2, 0)])
    sampled, unsampled = encode([b"zork", b"ba de"])
    histogram = toxicity._build_logit_histogram(
        docs, labels_df, model.net, {toxicity._fingerprint(sampled): -50.0}
    ).collect()
    actual = {
        (row.toxic, row.n): row.bucket * toxicity.BUCKET_WIDTH for row in histogram
    }
    assert actual == pytest.approx(
        {(1, 2): -50, (0, 1): model.net.logits([unsampled])[0]},
        abs=toxicity.BUCKET_WIDTH,
    )


def test_wider_filters_learn_toxic_phrases_of_benign_words():
    texts = [
        f"{text(3, n)} {'go away' if n % 2 else 'away go'} {text(3, -n)}".encode()
        for n in range(1200)
    ]
    targets = np.arange(1200) % 2
    net = ConvNet.train(
        encode(texts[:1000]),
        targets[:1000],
        ConvNetConfig(table_bits=16, min_steps=600),
    )
    assert np.mean((net.logits(encode(texts[1000:])) > 0) == targets[1000:]) > 0.95


def test_gradients_match_finite_differences_across_slices(monkeypatch):
    monkeypatch.setattr(convnet, "SLICE_WORDS", 7)
    rng = np.random.default_rng(0)
    config = ConvNetConfig(table_bits=8, filters_per_width=2)
    filters = tuple(rng.normal(size=(2, 8 * width)) for width in config.widths)
    net = ConvNet(
        config,
        rng.normal(size=(256, 2)),
        filters,
        rng.normal(size=6),
        rng.normal(size=7) / 10,
    )
    texts = encode([text(n, n).encode() for n in (1, 5, 30, 12)])
    targets = np.array([0, 1, 1, 0])
    assert net.logits(texts) == pytest.approx(
        [net.logits([words])[0] for words in texts]
    )

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * targets) * net.logits(texts)).mean()

    dense_grads, row_indices, row_grads = net.gradients(texts, targets)
    table_grad = np.zeros_like(net.table)
    table_grad[row_indices] = row_grads
    for weights, gradient in zip(
        [*net.filters, net.biases, net.output, net.table[1:]],
        [*dense_grads, table_grad[1:]],
    ):
        delta = rng.normal(size=weights.shape) * 1e-7
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_best_threshold_separates_classes_without_splitting_ties():
    assert (
        find_best_threshold(np.array([-3.0, -1.0, 2.0, 5.0]), np.array([0, 0, 1, 1]))
        == 0.5
    )
    assert (
        find_best_threshold(np.array([0.0, 1.0, 1.0, 1.0]), np.array([0, 1, 1, 0]))
        == 0.5
    )


def test_rejects_too_many_languages(examples, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LANGUAGES", 0)
    with pytest.raises(ValueError, match="lang has more than 0 values"):
        ToxicityModel.fit(*examples, shape=ConvNetConfig(table_bits=12, min_steps=1))


def test_sample_respects_row_and_byte_limits(examples):
    texts, targets, *_ = toxicity._draw_sample(
        *examples, n_per_class=30, bytes_per_class=10**6
    )
    assert np.bincount(targets).tolist() == [30, 30] and min(map(len, texts)) == 40
    assert (
        0
        < len(toxicity._draw_sample(*examples, n_per_class=30, bytes_per_class=1000)[0])
        <= 10
    )


@pytest.mark.parametrize(
    ("known", "scores"),
    [
        ([], {0.0}),
        ([(4, 1), (None, 0), (2, None), (99, 0)], {1.0}),
        ([(1, 0), (5, 0), (7, 1), (7, 0), (8, 0)], None),
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, odd_docs, no_docs, known, scores
):
    fitted_model = ToxicityModel.fit(
        odd_docs, labels(spark, known), shape=ConvNetConfig(table_bits=12, min_steps=1)
    )
    actual_scores = [row.score for row in fitted_model.score(odd_docs).collect()]
    assert len(actual_scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in actual_scores
    )
    assert scores is None or set(actual_scores) == scores
    assert fitted_model.score(no_docs).collect() == []

"""Tests for language identification: parity with a pure-Python n-gram reference, and held-out accuracy."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from halfstar.llm import jobs, language
from halfstar.llm.language import LanguageProfiles
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_rows,
    generate_words,
    table,
    to_sorted_tuples,
)


def count_ngrams(content: str) -> Counter:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", content.lower())]
    ngrams = (
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts: Counter, size: int) -> dict:
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def test_identifies_language_of_held_out_documents(spark, larger_dir):
    predictions = collect_by_doc_id(jobs.language_predictions(spark, larger_dir))
    docs = table(larger_dir)
    assert all(
        predictions[r["doc_id"]].held_out
        == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        for r in docs
    )
    assert (
        np.mean(
            [
                predictions[r["doc_id"]].lang_pred == r["lang"]
                for r in docs
                if predictions[r["doc_id"]].held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    lang_expr = "IF(crc32(STRING(doc_id)) % 4 = 2, 'xx', lang)"
    docs.selectExpr("* EXCEPT (lang)", f"{lang_expr} AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline, relabelled = (
        collect_by_doc_id(jobs.language_predictions(spark, input_dir))
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert baseline == relabelled


def test_rank_distances_match_reference(spark):
    syllables_by_lang = {
        "aa": ["ka", "lo", "mi", "Ü"],
        "bb": ["ka", "не", "文", "𐐀"],
        "cc": ["tsch", "lo", "ß", "1-"],
    }
    rows = [
        (n, " ".join(generate_words(2 + n, n, syllables_by_lang[lang])), lang, "web")
        for n, lang in enumerate([*syllables_by_lang] * 15)
    ]
    counts_by_lang = defaultdict(Counter)
    for _, content, lang, _ in rows:
        counts_by_lang[lang] += count_ngrams(content)
    docs = make_documents(spark, rows)
    predictions = collect_by_doc_id(
        LanguageProfiles.fit(docs, size=30).identify(docs, document_grams=20)
    )
    for doc_id, content, *_ in rows:
        doc_ranks = rank_ngrams(count_ngrams(content), 20)
        distance, lang = min(
            (
                sum(
                    abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 30
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, lang_ranks in (
                (lang, rank_ngrams(counts, 30))
                for lang, counts in counts_by_lang.items()
            )
        )
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(1 - distance / 30 / len(doc_ranks)),
        )


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents(
        spark,
        [
            (1, "same words", "zz", "web"),
            (2, "same words", "mm", "web"),
            (3, "ü", None, "web"),
        ],
    )
    predictions_df = LanguageProfiles.fit(docs).identify(docs)
    assert to_sorted_tuples(predictions_df.select("lang_pred", "score")) == [
        ("mm", 0),
        *[("mm", 1)] * 2,
    ]


def test_texts_without_letters_are_undetermined(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(
        make_documents(spark, [(20, "́ ½ ²")]), allowMissingColumns=True
    )
    predictions = LanguageProfiles.fit(docs).identify(docs).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )
    empty_profiles = LanguageProfiles.fit(no_docs)
    assert {
        (row.lang_pred, row.score)
        for row in empty_profiles.identify(odd_docs).collect()
    } == {("und", 0)}
    assert empty_profiles.identify(no_docs).collect() == []


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        LanguageProfiles.fit(odd_docs)

"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Text is lowercased and split into alphabetic words, each padded with a space on both sides. A profile ranks the most
frequent within-word n-grams of one to three characters, breaking ties alphabetically. A document is assigned the
language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import sanitize_text
from halfstar.llm.tasks import (
    apply_text_kernel,
    configure_arrow_batch_size,
    batch_by_bytes,
)
from halfstar.operators.ranking import top_k_per_group

UNDETERMINED = "und"
LANGUAGE_GRAMS = 1000
DOCUMENT_GRAMS = 300

# Profiles are serialized with every task, so reject input with more labels than there are written languages.
MAX_LANGUAGES = 4000

# Each n-gram is packed into one integer, first code point in the highest bits, so numeric order matches n-gram order.
POINT_BITS = 21
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language by descending frequency, with languages in alphabetical order."""

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = LANGUAGE_GRAMS) -> LanguageProfiles:
        """Build profiles from documents with a non-null ``lang``. Languages whose texts have no letters are omitted."""
        configure_arrow_batch_size(docs.sparkSession)
        labeled_df = docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        ).filter("lang IS NOT NULL")
        partial_counts_df = labeled_df.mapInArrow(
            _count_ngrams, "lang STRING, gram BIGINT, n BIGINT"
        )
        totals_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ranked_df = top_k_per_group(totals_df, ["lang"], [F.desc("n"), "gram"], size)
        profiles_df = ranked_df.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
        )
        profiles = sorted(profiles_df.limit(MAX_LANGUAGES + 1).collect())
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        return cls(
            tuple(lang for lang, _ in profiles),
            tuple(np.array(grams) for _, grams in profiles),
            size,
        )

    def identify(
        self, docs: DataFrame, document_grams: int = DOCUMENT_GRAMS
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to each document, based only on its text.

        An n-gram's out-of-place distance is the difference between its ranks, or the profile size if the language
        lacks it. The score is 1 minus the total distance divided by its maximum, and ties resolve to the first
        language. Texts with no letters, including null and empty texts, get ``und`` with score 0, as do all texts if
        there are no profiles. Texts are never truncated. Duplicate rows are preserved, existing columns with the
        output names are replaced, and empty input returns no rows.
        """
        all_grams = np.concatenate([np.empty(0, np.int64), *self.grams])
        order = np.argsort(all_grams)
        sorted_grams = all_grams[order]
        lang_ids = np.repeat(
            np.arange(len(self.grams)), [len(grams) for grams in self.grams]
        )[order]
        lang_ranks = np.concatenate(
            [np.arange(0), *(np.arange(len(grams)) for grams in self.grams)]
        )[order]

        def predict(letters: np.ndarray) -> tuple[str, float]:
            grams, counts = np.unique(_extract_ngrams(letters), return_counts=True)
            if not (len(grams) and self.languages):
                return UNDETERMINED, 0.0
            doc_profile = grams[np.argsort(-counts, kind="stable")[:document_grams]]
            starts = np.searchsorted(sorted_grams, doc_profile)
            n_matches = (
                np.searchsorted(sorted_grams, doc_profile, side="right") - starts
            )
            doc_ranks = np.repeat(np.arange(len(doc_profile)), n_matches)
            match_idx = (
                np.arange(len(doc_ranks))
                + (starts - np.cumsum(n_matches) + n_matches)[doc_ranks]
            )
            gram_scores = np.maximum(
                self.size - np.abs(lang_ranks[match_idx] - doc_ranks), 0
            )
            scores = np.bincount(
                lang_ids[match_idx], gram_scores, len(self.languages)
            ) / (self.size * len(doc_profile))
            return self.languages[scores.argmax()], scores.max()

        return apply_text_kernel(
            docs,
            "lang_pred STRING, score DOUBLE",
            lambda texts: map(predict, _extract_letters(texts)),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = iter(batch["lang"].to_pylist())
        for sub_batch in batch_by_bytes(batch["text"]):
            texts_by_lang = defaultdict(list)
            for letters in _extract_letters(sub_batch):
                texts_by_lang[next(langs)].append(letters[1:])
            for lang, texts in texts_by_lang.items():
                grams, counts = np.unique(
                    _extract_ngrams(np.concatenate([[SPACE], *texts])),
                    return_counts=True,
                )
                yield pa.record_batch(
                    [pa.repeat(lang, len(grams)), grams, counts],
                    names=["lang", "gram", "n"],
                )


def _extract_letters(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield the code points of each text's lowercased words, separated and padded by single spaces.

    Combining marks are kept only if the text contains at least one letter.
    """
    encoded_texts = [
        np.frombuffer(f" {text.decode().lower()} ".encode("utf-32-le"), "<u4")
        for text in texts
    ]
    char_counts = np.bincount(np.concatenate(encoded_texts))
    is_letter = np.zeros(len(char_counts), bool)
    char_map = np.full(len(char_counts), SPACE)
    for code_point in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point], char_map[code_point] = category == "L", (
            code_point if category in "LM" else SPACE
        )
    for code_points in encoded_texts:
        letters = char_map.take(
            code_points if is_letter.take(code_points).any() else code_points[:1]
        )
        in_word = letters != SPACE
        yield letters[np.concatenate([[True], in_word[1:] | in_word[:-1]])]


def _extract_ngrams(letters: np.ndarray) -> np.ndarray:
    unigrams = letters << 2 * POINT_BITS
    bigrams = unigrams[:-1] | letters[1:] << POINT_BITS
    trigrams = bigrams[:-1] | letters[2:]
    in_word = letters != SPACE
    return np.concatenate([unigrams[in_word], bigrams, trigrams[in_word[1:-1]]])

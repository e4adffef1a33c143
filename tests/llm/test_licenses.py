"""Tests for license detection: embedded notices, edited license texts, and Dice scores against a set-based reference."""

import random
import re
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from halfstar.llm import jobs
from halfstar.llm import license_templates as wording
from halfstar.llm.license_templates import TEMPLATES, LicenseTemplate
from halfstar.llm.licenses import MIN_DICE, LicenseMatcher, find_licenses
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    generate_words,
    table,
    text,
    to_sorted_tuples,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

STANDARD_LICENSE_FILES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


@pytest.fixture(scope="module")
def scan():
    matcher = LicenseMatcher(TEMPLATES, MIN_DICE)
    return lambda *texts: list(matcher([content.encode() for content in texts]))


def dice(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall("[a-z0-9]+", content.lower())))
        for content in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_report_finds_all_notices_without_false_positives(spark, larger_dir):
    report = collect_by_doc_id(jobs.license_report(spark, larger_dir))
    n_notices = 0
    for row in table(larger_dir):
        expected_licenses = {
            name for notice, name in NOTICES.items() if notice in row["text"]
        }
        assert expected_licenses <= {
            span.split(":")[0] for span in report[row["doc_id"]].spans.split(",")
        }
        assert report[row["doc_id"]].license is None or re.search(
            "(?i)licens|rights", row["text"]
        )
        n_notices += len(expected_licenses)
    assert n_notices > 10


def reference_bigrams(content: str) -> list[tuple[str, str]]:
    content = re.sub(
        r"(\b|(?<=pl)|(?<=fdl))v(ersion)?[.\s]*(?=\d)|(?<=\d)\.0\b",
        " ",
        content.lower(),
    )
    return list(
        pairwise(
            wording.SPELLING_NORMALIZATIONS.get(word, word)
            for word in re.findall(r"[^\W_]+", content)
        )
    )


REFERENCE_TEMPLATES = [
    (template.license, set(reference_bigrams(template.text))) for template in TEMPLATES
]


def reference_license_search(content: str) -> list[tuple[str, float]]:
    """Return ``(license, score)`` for the best non-overlapping spans, comparing every span with every template."""
    bigrams = reference_bigrams(content)
    candidates = []
    for name, template_bigrams in REFERENCE_TEMPLATES:
        for start in (
            pos for pos, bigram in enumerate(bigrams) if bigram in template_bigrams
        ):
            span_bigrams, shared = set(), set()
            for end, bigram in enumerate(bigrams[start:], start + 1):
                span_bigrams.add(bigram)
                shared |= {bigram} & template_bigrams
                if (
                    score := 2
                    * len(shared)
                    / (len(span_bigrams) + len(template_bigrams))
                ) >= MIN_DICE:
                    candidates.append(
                        (-len(shared) * score, end - start, start, end, name, score)
                    )
    selected = []
    for _, _, start, end, name, score in sorted(candidates):
        if all(end <= other[0] or other[1] <= start for other in selected):
            selected.append((start, end, name, score))
    return [match[2:] for match in sorted(selected)]


def test_report_matches_brute_force_search(spark, sample_dir, tmp_path):
    rng = random.Random(3)
    texts = [row["text"] for row in table(sample_dir)]
    for seed in range(60):
        words = f" {text(9, seed)} ".join(
            template.text for template in rng.sample(TEMPLATES[:70], 3)
        ).split()
        texts.append(
            " ".join(
                word if rng.random() > 0.03 or word[0].isdigit() else "edited"
                for word in words
            )
        )
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_doc_id(jobs.license_report(spark, str(tmp_path)))
    n_inexact = 0
    for doc_id, content in enumerate(texts):
        expected, row = reference_license_search(content), report[doc_id]
        assert re.findall("([^,:]+):[0-9]+:", row.spans) == [
            name for name, _ in expected
        ]
        assert (row.license, row.dice) in expected or (
            row.license is None and not expected
        )
        n_inexact += sum(score < 1 for _, score in expected)
    assert n_inexact > 30


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
        ("License: Apache-2.0", "Apache-2.0"),
        ("GNU General Public License v3.0", "GPL-3.0"),
        ("Licensed under GPLv3.", "GPL-3.0"),
        ("It is AGPLv3+ now.", "AGPL-3.0"),
        ("Eclipse Public License - v 2.0", "EPL-2.0"),
        ("We serve it with Apache 2.0 on rev3 of the board.", None),
    ],
)
def test_recognizes_spdx_tags_and_version_formats(scan, notice, name):
    assert scan(notice)[0][0] == name


def test_quoted_license_takes_precedence_over_mention_of_stricter_license(scan):
    mentions = "See the GNU General Public License, version 2, or CC BY-NC 4.0. All rights reserved."
    license_texts = {"MIT": wording.MIT, **wording.GNU_OPENINGS}
    assert [
        row[0]
        for row in scan(
            *(
                f"{mentions}\n{license_text}\n{mentions}"
                for license_text in license_texts.values()
            )
        )
    ] == list(license_texts)


@pytest.mark.parametrize("name", STANDARD_LICENSE_FILES)
def test_identifies_system_license_files(scan, name):
    if not (path := Path("/usr/share/common-licenses", name)).exists():
        pytest.skip(f"This system has no {path}")
    assert scan(path.read_text())[0][0] == STANDARD_LICENSE_FILES[name]


def test_distinguishes_similar_templates_embedded_in_long_text(scan):
    results = scan(
        *(
            f"{text(500, 1)}\n{template.text.upper()}\n{text(500, 2)}"
            for template in TEMPLATES
        )
    )
    assert [(*row[:3], len(row[3])) for row in results] == [
        (template.license, template.terms, 1.0, 1) for template in TEMPLATES
    ]


def test_edited_license_score_equals_dice_of_matched_span(scan):
    edited = wording.MIT.replace(
        "THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ACME TOOLS AND FRIENDS"
    ).replace("\n", "\n # ")
    content = f"Übersicht 😀 © 2020 Acme. All rights reserved.{edited.replace('"', '“')}{text(50, 3)}"
    ((name, terms, score, (reserved_match, (_, start, end, _))),) = scan(content)
    assert (name, terms) == ("MIT", "permissive") and content[
        reserved_match[1] : reserved_match[2]
    ] == "All rights reserved"
    assert content[start:end].startswith("Permission") and content[start:end].endswith(
        "SOFTWARE"
    )
    assert (
        MIN_DICE < score == pytest.approx(dice(content[start:end], wording.MIT))
        and score < 1
    )


# The inserted sentences are synthetic test data.
@pytest.mark.parametrize(
    "inserted",
    [
        "Contact Acme Tools at legal@acme.example for commercial support.",
        text(28, 5),
        "la " * 200,
    ],
    ids=["sentence", "paragraph", "repeats"],
)
def test_match_spans_insertion_and_excludes_surrounding_text(scan, inserted):
    edited = wording.MIT.replace(
        "THE SOFTWARE IS PROVIDED", f"{inserted} THE SOFTWARE IS PROVIDED"
    )
    content = f"Part of the {text(25, 6)}{edited}{text(25, 7)} in the end"
    ((name, _, score, matches),) = scan(content)
    assert (name, score) == ("MIT", pytest.approx(dice(edited, wording.MIT)))
    assert [content[start:end] for _, start, end, _ in matches] == [edited.strip("\n.")]


def test_matches_iff_any_passage_meets_dice_threshold():
    rng = random.Random(8)
    words = [f"w{n}" for n in range(24)]
    matcher = LicenseMatcher(
        [LicenseTemplate("own", "permissive", " ".join(words))], 0.7
    )
    for _ in range(60):
        edited = list(words)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice(
                [
                    generate_words(rng.randint(0, 14), pos),
                    words[pos // 2 : pos // 2 + 3],
                ]
            )
        passages = (
            " ".join(edited[start:end])
            for start, end in combinations(range(len(edited) + 1), 2)
        )
        ((name, *_),) = matcher([" ".join(edited).encode()])
        assert (name is not None) == any(
            dice(passage, " ".join(words)) >= 0.7 for passage in passages
        )


def test_size_bound_causes_no_false_negatives():
    words = list(dict.fromkeys(generate_words(200, 4)))[:60]
    templates = [
        LicenseTemplate(f"first-{n}", "permissive", " ".join(words[:n]))
        for n in (12, 30, 60)
    ]
    matcher = LicenseMatcher(templates, 0.8)
    for n in range(2, 61):
        best_score = max(
            dice(" ".join(words[:n]), template.text) for template in templates
        )
        ((_, _, score, _),) = matcher([" ".join(words[:n]).encode()])
        assert (score is not None) == (best_score >= 0.8 or n >= 12)


def test_most_restrictive_license_grant_takes_precedence(scan):
    ((name, terms, _, matches),) = scan(
        "MIT Licence. Apache License v. 2.0; CC BY-NC-SA 4.0. All rights reserved."
    )
    assert (name, terms, len(matches)) == ("CC-BY-NC-SA-4.0", "noncommercial", 4)


def test_ignores_near_misses_and_matches_across_document_boundaries(scan):
    texts = [
        "This work is licensed under the Acme License.",
        "GNU General Public License, version 9",
    ]
    assert (
        scan(*texts, "at MIT", "License", wording.MIT[:400])
        == [(None, None, None, [])] * 5
    )


def test_edge_case_rows_pass_through_with_null_license(odd_docs, no_docs):
    result = find_licenses(odd_docs)
    assert to_sorted_tuples(
        result.drop("license", "terms", "dice", "matches")
    ) == to_sorted_tuples(odd_docs.drop("license"))
    assert result.filter("license IS NOT NULL OR size(matches) > 0").isEmpty()
    assert find_licenses(no_docs).collect() == []

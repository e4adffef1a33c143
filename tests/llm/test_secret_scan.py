"""The secret scan, against Python's regular expressions. Every credential here is made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.dfa import Dfa
from halfstar.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import collect_by_doc_id, make_documents, table, to_sorted_tuples

# Each base rule as (regex, capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "ToKeN=",
    "passwd",
    "api_key",
    "apikey:",
    "ſecret",
    "AKIA",
    "ZZZZ9999",
    "0a1b2c3d",
    "abcdef" * 60,
]


@pytest.fixture(scope="module")
def base_scanner() -> SecretScanner:
    return SecretScanner(BASE_RULES)


def base_spans(content: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, content)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_regex_reference(spark, larger_dir):
    expected = []
    for row in table(larger_dir):
        spans = base_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_sorted_tuples(jobs.secret_report(spark, larger_dir)) == to_sorted_tuples(
        expected
    )
    assert any(row[-1] for row in expected)


@settings(deadline=None, max_examples=500, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *" =:\"'\né😀x"]), max_size=30).map(
            "".join
        ),
        max_size=4,
    )
)
def test_scanner_matches_regex_reference_on_fuzzed_texts(base_scanner, texts):
    assert [
        spans for spans, _ in base_scanner([text.encode() for text in texts])
    ] == list(map(base_spans, texts))


def test_match_below_min_length_still_consumes_input(base_scanner):
    assert list(base_scanner([b"token=token = abcdefgh"])) == [([], None)]


@settings(deadline=None, max_examples=50, database=None)
@given(
    st.integers(0, 1000),
    st.sampled_from(["(a|b)*a(a|b){3}", "(?:[^c]{2})*", "(aa|ab|ba|bb)*c?.{1,3}"]),
)
def test_vectorized_scan_matches_sequential_walk(seed, pattern):
    dfa = Dfa.anchored([pattern])
    data = bytes(np.random.default_rng(seed).choice(list(b"ab"), seed).tolist())
    states = dfa.scan(data)
    assert states.tolist() == [state for _, state in dfa.walk(data, 0)]
    expected = [
        bool(re.fullmatch(pattern.encode(), data[: i + 1])) for i in range(seed)
    ]
    assert dfa.accepts[states].tolist() == expected


def test_dfas_are_minimal():
    assert len(Dfa.anchored(["(a|b)*abb"]).accepts) == 5
    assert np.array_equal(
        Dfa.anchored(["a+a*|aa"]).transitions, Dfa.anchored(["a+"]).transitions
    )


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "^a", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("bad", pattern)])


def test_detects_and_redacts_every_secret_kind(spark):
    # Fake credentials, one in each rule's format.
    examples = {
        "assign": "Password = made.up",
        "access": "AKIA" + "X" * 16,
        "hex": "0f" * 12,
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADEUP==\n-----END TEST PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 20,
        "google": "AIza" + "x" * 35,
        "stripe": "sk_live_" + "x" * 24,
        "jwt": "eyJxxxx.eyJxxxx." + "x" * 30,
        "bearer": "Bearer " + "x" * 24,
    }
    assert list(examples) == [rule.kind for rule in RULES]
    docs = make_documents(
        spark,
        [
            *(f"é😀 {example} end" for example in examples.values()),
            f"token: {'ab' * 20}!",
        ],
    )
    findings = collect_by_doc_id(find_secrets(docs))
    redacted_df = redact_secrets(docs)
    for doc_id, (kind, example) in enumerate(examples.items()):
        assert findings[doc_id].secrets == [(kind, 3, 3 + len(example))]
    redacted_rows = collect_by_doc_id(redacted_df)
    expected = [
        "é😀 Password = [REDACTED] end",
        "é😀 [REDACTED] end",
        "token: [REDACTED]!",
    ]
    assert [redacted_rows[doc_id].text for doc_id in (0, 1, 10)] == expected
    assert all(
        row.n_chars == len(row.text) and not row.secrets
        for row in find_secrets(redacted_df).collect()
    )


def test_very_long_secret_is_not_split(base_scanner):
    expected = base_spans("secret=" + "f" * 200_000)
    assert [spans for spans, _ in base_scanner([b"secret=" + b"f" * 200_000])] == [
        expected
    ]


def test_clean_and_edge_case_rows_are_unchanged(odd_docs, no_docs):
    assert to_sorted_tuples(redact_secrets(odd_docs)) == to_sorted_tuples(odd_docs)
    assert redact_secrets(no_docs).collect() == []

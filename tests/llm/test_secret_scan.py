"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.secret_scan import (
    EntropyRules,
    SecretScanner,
    find_secrets,
    mask_secrets,
    find_high_entropy_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)

SCANNER = SecretScanner(EntropyRules())
RANDOM_KEY = "q7Zk2Lm9XvB4nR8tYw3Hc6Jd5FgP1sUe"
HEX_KEY = "9f3b7c1e5a0d8624fb91ce07a3d5"


def reference_rule_spans(text):
    """Find all regex matches for each rule, then filter out those below the rule's minimum length."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_high_entropy_strings(text, scanner=SCANNER):
    return [
        text[span.start : span.end]
        for span in scanner.spans(text)
        if span.kind == "entropy"
    ]


@settings(deadline=None)
@given(
    st.text("abcdef", max_size=60), st.integers(2, 12), st.sampled_from([1.0, 1.5, 2.0])
)
def test_incremental_entropy_matches_per_window_computation(text, window, min_bits):
    def entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    high_entropy_starts = [
        i
        for i in range(len(text) - window + 1)
        if entropy(text[i : i + window]) >= min_bits - 1e-9
    ]
    spans = find_high_entropy_spans(text, window, min_bits)
    covered = {i for start, end, _ in spans for i in range(start, end)}
    assert covered == {
        i + offset for i in high_entropy_starts for offset in range(window)
    }
    for start, end, bits in spans:
        assert bits == pytest.approx(
            max(
                entropy(text[i : i + window])
                for i in high_entropy_starts
                if start <= i < end
            )
        )


FRAGMENTS = [
    "Token",
    "api_key",
    "paſſword",
    "secret",
    "AKIA",
    "A1B2C3D4",
    "abcdef12",
    ": ",
    *'= "x😀.',
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, HEX_KEY]), max_size=25).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in SCANNER.spans(text) if span.kind != "entropy"
    ] == reference_rule_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    assert (
        sum(bool(find_high_entropy_strings(f"use {key} here")) for key in keys) >= 490
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "the Donaudampfschifffahrtsgesellschaft sails",
        "THEQUICKBROWNFOXJUMPSOVERLAZYDOGS",
        "call AbstractSingletonProxyFactoryBean now",
        "see /usr/local/lib/python3/site-packages/quickjump_v2",
        "id 3f2b8c1e-9a47-4d05-b6e3-7c10f9d2a854",
        f"key EXAMPLE{RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"integrity sha256-{RANDOM_KEY}",
        f"commit {HEX_KEY.upper()}",
        string.ascii_letters + string.digits,
        "9081726354019283746550918273",
    ],
)
def test_suppresses_false_positives(harmless):
    assert find_high_entropy_strings(harmless) == []


def test_allowlist_can_be_cleared_and_never_overrides_rules():
    text = f"commit {HEX_KEY}"
    assert [span.kind for span in SCANNER.spans(text)] == ["hex"]
    assert find_high_entropy_strings(
        text, SecretScanner(EntropyRules(allowed_values=(), allowed_contexts=()))
    ) == [HEX_KEY]


def test_detects_key_inside_long_padding():
    (match,) = find_high_entropy_strings("A" * 100_000 + RANDOM_KEY + "A" * 100_000)
    assert RANDOM_KEY in match and len(match) < 50


def test_scans_and_masks_edge_case_rows(spark):
    text_with_secrets = "😀 " * 300_000 + f"token = '{HEX_KEY}' and {RANDOM_KEY}."
    docs = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, text_with_secrets)])
    )
    actual = row_multiset(
        (row.doc_id, tuple(span[:2] for span in row.secrets))
        for row in find_secrets(docs).collect()
    )
    expected_spans = (
        ("assign", 600_000),
        ("hex", 600_009),
        ("entropy", 600_009),
        ("entropy", 600_043),
    )
    assert actual == row_multiset(
        [*((doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS), (1, expected_spans)]
    )

    masked_df = mask_secrets(docs, mask="*")
    assert masked_df.columns == docs.columns
    assert row_multiset(masked_df.select("doc_id", "text")) == row_multiset(
        [*EDGE_CASE_ROWS, (1, "😀 " * 300_000 + "*' and *.")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_job_reports_rule_spans(spark, sample_corpus):
    report = {
        row.doc_id: row for row in queries.secret_report(spark, sample_corpus).collect()
    }
    assert any(row.n_hex for row in report.values())
    for doc_id, text in read_stored_rows(sample_corpus, "documents", "doc_id", "text"):
        spans, row = reference_rule_spans(text), report[doc_id]
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))

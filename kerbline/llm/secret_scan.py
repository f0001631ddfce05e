"""Detect and mask credentials in text.

Three regex rules detect secrets with a known format. Other secrets are detected by entropy: a window slides over
each long run of one character class, and windows with high Shannon entropy are merged into spans. Each step
updates two character counts, so the cost per character is independent of the window size. An allowlist
suppresses harmless high-entropy strings; it never overrides the three regex rules.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import text_or_empty
from kerbline.llm.tasks import ArrayFunction, make_arrow_udf

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "entropy")

# The regex rules: an assignment to a secret-like name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
KEY_PATTERNS = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
MIN_KEY_LENGTH = 20


class CharacterClass(NamedTuple):
    """A regex character class (without the brackets), with its window size and entropy threshold in bits."""

    characters: str
    window: int
    min_bits: float


class Span(NamedTuple):
    """The half-open code point range [`start`, `end`). `bits` is the peak entropy of an `entropy` span."""

    kind: str
    start: int
    end: int
    bits: float | None = None


@dataclass(frozen=True)
class EntropyRules:
    """Thresholds and allowlists for entropy-based detection."""

    # Hexadecimal, base 32 or 36, and base 64. Nearly every random window of an alphabet reaches its threshold.
    classes: tuple[CharacterClass, ...] = (
        CharacterClass("0-9a-fA-F", 24, 3.0),
        CharacterClass("A-Z0-9", 20, 3.5),
        CharacterClass(r"A-Za-z0-9+/_\-", 20, 3.75),
    )
    # Allowlist patterns searched for in the run: UUIDs, placeholders, sequential characters, integrity digests,
    # plain numbers, and words, identifiers or paths.
    allowed_values: tuple[str, ...] = (
        r"(?i:(?:^|/)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$)",
        r"(?i:example|sample|dummy|placeholder|changeme|redacted|x{6})",
        r"(?i:abcdefgh|01234567|12345678|qwertyui)",
        r"^sha(?:1|256|384|512)-",
        r"^[0-9]+$",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?=[A-Z][a-z]{2})|(?:[A-Z]++|[a-z]?[0-9]{0,8}+)(?:[+/_-]|$))++$",
    )
    # Allowlist patterns for the text just before the run: base64 data URIs, and checksum or revision labels.
    allowed_contexts: tuple[str, ...] = (
        r";base64,",
        r"""(?i:\b(?:commit|revision|checksum|digest|etag|md5|sha-?(?:1|256|512))["']?[ :=]+["']?)""",
    )
    context_length: int = 24


def find_high_entropy_spans(
    run: str, window: int, min_bits: float
) -> list[tuple[int, int, float]]:
    """Merge overlapping windows with at least `min_bits` of entropy into (start, end, peak entropy) spans."""
    # Entropy is log2(window) minus the sum of these terms over the counts, so each step updates only two terms.
    terms = [
        count * math.log2(count) / window if count else 0.0
        for count in range(window + 1)
    ]
    counts = defaultdict(int)
    entropy = math.log2(window)
    spans = []
    for end, char_in in enumerate(run, 1):
        if end > window:
            char_out = run[end - window - 1]
            counts[char_out] -= 1
            entropy += terms[counts[char_out] + 1] - terms[counts[char_out]]
        counts[char_in] += 1
        entropy -= terms[counts[char_in]] - terms[counts[char_in] - 1]
        if end >= window and entropy >= min_bits - 1e-9:
            start, peak_entropy = end - window, entropy
            if spans and spans[-1][1] >= start:
                start, _, peak_entropy = spans.pop()
            spans.append((start, end, max(peak_entropy, entropy)))
    return spans


class SecretScanner:
    """Scans text for secrets with precompiled regex and entropy rules."""

    def __init__(self, rules: EntropyRules):
        self.assignment = re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE)
        self.key_forms = {
            kind: re.compile(pattern) for kind, pattern in KEY_PATTERNS.items()
        }
        self.runs = {
            charset: re.compile(f"[{charset.characters}]{{{charset.window},}}")
            for charset in rules.classes
        }
        characters = "A-Za-z0-9" + "".join(
            charset.characters for charset in rules.classes
        )
        min_length = min(
            [MIN_KEY_LENGTH, *(charset.window for charset in rules.classes)]
        )
        self.candidates = re.compile(
            f"(?<![{characters}])[{characters}]{{{min_length},}}"
        )
        self.allowed_value = re.compile("|".join(rules.allowed_values) or "(?!)")
        self.allowed_context = re.compile(
            f"(?:{'|'.join(rules.allowed_contexts) or '(?!)'})\\Z"
        )
        self.context_length = rules.context_length

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start and then in `KINDS` order. Spans of the same kind do not overlap."""
        assignments = self.assignment.finditer(text)
        findings = [
            Span("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        ]
        for candidate in self.candidates.finditer(text):
            for kind, pattern in self.key_forms.items():
                findings += [
                    Span(kind, *match.span())
                    for match in pattern.finditer(text, *candidate.span())
                ]
            findings += _merge_spans(
                sorted(self._random_spans(text, *candidate.span()))
            )
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def masked(self, text: str, mask: str) -> str:
        """Replace each finding with `mask`, merging overlapping or adjacent findings first."""
        bounds = [
            0,
            *(
                pos
                for span in _merge_spans(self.spans(text))
                for pos in (span.start, span.end)
            ),
            len(text),
        ]
        return mask.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def _random_spans(self, text: str, start: int, end: int) -> Iterator[Span]:
        if self.allowed_value.search(text[start:end]):
            return
        if self.allowed_context.search(
            text, max(start - self.context_length, 0), start
        ):
            return
        for charset, pattern in self.runs.items():
            for run in pattern.finditer(text, start, end):
                if not self.allowed_value.search(run[0]):
                    for span_start, span_end, bits in find_high_entropy_spans(
                        run[0], charset.window, charset.min_bits
                    ):
                        yield Span(
                            "entropy",
                            run.start() + span_start,
                            run.start() + span_end,
                            round(bits, 6),
                        )


def _merge_spans(sorted_spans: list[Span]) -> list[Span]:
    merged = []
    for span in sorted_spans:
        if merged and span.start <= merged[-1].end:
            previous = merged.pop()
            span = previous._replace(
                end=max(previous.end, span.end),
                bits=max(previous.bits or 0.0, span.bits or 0.0),
            )
        merged.append(span)
    return merged


def find_secrets(docs: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (kind, start, end, bits) sorted by start and then kind.

    An `assign` span covers the name as well as the value. Null or empty texts have no secrets, and long texts are
    not truncated. Rows are processed independently, so null ids and duplicate rows are preserved. Other columns
    are ignored, and empty input produces empty output.
    """

    def init_scanner() -> ArrayFunction:
        scanner = SecretScanner(rules)
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "bits": pa.float64(),
            }
        )
        return lambda texts: pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], pa.list_(span_type)
        )

    scan_udf = make_arrow_udf(
        init_scanner, "array<struct<kind string, start long, end long, bits double>>"
    )
    return docs.select(
        "doc_id", scan_udf(F.make_valid_utf8(text_or_empty())).alias("secrets")
    )


def mask_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace everything that `find_secrets` detects in `docs` with `mask`. A null text stays null."""

    def init_masker() -> ArrayFunction:
        scanner = SecretScanner(rules)
        return lambda texts: pa.array(
            [text and scanner.masked(text, mask) for text in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(
        "text", make_arrow_udf(init_masker, "string")(F.make_valid_utf8("text"))
    )

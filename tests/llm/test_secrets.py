"""Test secret detection against a pure Python reference. All credentials here are fake."""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tillhouse.llm.secrets import (
    DEFAULT_PATTERNS,
    SCOPE_DELIMITER,
    SECRET,
    SecretPattern,
    find_secrets,
    redact_secrets,
)

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "Example0Example1Example2"
TEXT_FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        "AKIA",
        HEX,
        HEX[:23],
        OPAQUE,
        "token",
        "API_Key",
        "paſſword",
        "pwd",
        "user",
        "host",
    ),
    *(
        "=",
        "=",
        ": ",
        '" : "',
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[db]\n",
        "abc",
        "x1y2z3!",
        "é😀",
    ),
    *("db://me:pw@example.invalid", "filler " * 8),
]
# Simplified versions of the strong patterns, as (regex, capture group, minimum length of that group).
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


class ReferenceMatch(NamedTuple):
    start: int
    number: int
    value_start: int
    end: int
    scope: int
    part: SecretPattern


def reference_findings(text: str, max_distance: int) -> list[tuple]:
    scope_boundaries = [
        match.start() for match in re.finditer(SCOPE_DELIMITER.pattern, text, re.ASCII)
    ]
    matches = []
    for pattern_index, pattern in enumerate(DEFAULT_PATTERNS):
        regex, group, min_length = STRONG_PATTERNS.get(
            pattern.kind, (pattern.pattern, pattern.group, 0)
        )
        for match in re.finditer(regex, text, re.ASCII):
            if len(match[group]) >= min_length:
                matches.append(
                    ReferenceMatch(
                        match.start(),
                        pattern_index,
                        *match.span(group),
                        bisect(scope_boundaries, match.start()),
                        pattern,
                    )
                )
    findings = []
    for start, _, value_start, end, scope, pattern in sorted(matches):
        nearby = [
            x
            for x in matches
            if x.scope == scope
            and max(start, x.start) - min(end, x.end) <= max_distance
        ]
        complement_starts = {
            x.start
            for x in nearby
            if (x.part.role == SECRET) != (pattern.role == SECRET)
        }
        enclosing = [
            x
            for x in nearby
            if x.part.is_strong
            and x.part.role == pattern.role
            and x.start <= start < end <= x.end
        ]
        if pattern.is_strong or complement_starts and not enclosing:
            findings.append(
                (
                    start,
                    value_start,
                    end,
                    pattern.kind,
                    pattern.role,
                    pattern.is_strong,
                    sorted(complement_starts),
                )
            )
    return findings


def test_findings_match_brute_force_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)),
    ]
    actual = {
        row.doc_id: row.findings
        for row in find_secrets(documents(spark, enumerate(texts)), reach=70).collect()
    }
    assert actual == {
        doc_id: reference_findings(text or "", 70) for doc_id, text in enumerate(texts)
    }
    assert {finding.kind for findings in actual.values() for finding in findings} == {
        pattern.kind for pattern in DEFAULT_PATTERNS
    }


def test_weak_patterns_require_complementary_match_in_scope(spark):
    cases = {
        f"see {OPAQUE}": [],
        "user=ada host=db.example.invalid": [],
        f"{ACCESS} {OPAQUE}": ["access", "opaque"],
        "user=ada\npwd=h4x!\nhost=db.example.invalid": ["account", "phrase", "host"],
        "user=ada\n\npwd=h4x!": [],
        f"{ACCESS} {'word ' * 50}{OPAQUE}": ["access"],
    }
    rows = find_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [[finding.kind for finding in row.findings] for row in rows] == list(
        cases.values()
    )


def test_redaction_replaces_only_detected_secrets(spark):
    long_text = "é😀 word " * 100_000
    cases = [
        (1, f'😀 token = "{HEX}" and {HEX}{ACCESS}', '😀 token = "#" and #'),
        (1, f'😀 token = "{HEX}" and {HEX}{ACCESS}', '😀 token = "#" and #'),
        (1, "the same id", "the same id"),
        (None, f"{HEX} last", "# last"),
        (2, long_text + f"{HEX} " * 300, long_text + "# " * 300),
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    redacted_df = redact_secrets(
        documents(spark, [case[:2] for case in cases]), mark="#"
    )
    expected_df = documents(spark, [case[::2] for case in cases])
    assert redacted_df.columns == expected_df.columns and Counter(
        redacted_df.collect()
    ) == Counter(expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()

"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from epilake.llm.automaton import compile_patterns
from epilake.llm.secrets import (
    DEFAULT_RULES,
    Scanner,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "token",
        "TOKEN",
        "api_key",
        "ApiKey",
        "toKen",
        "AKIA",
        "ABCDEFGH01",
        "ghp_",
    ),
    *("=", ":", " ", "  ", '"', "'", "\n", "é", "😀", ".", "-", "abc", "0123456789ab"),
    *("eyJa", ".eyJb", "xoxb-", "AIza"),
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"{rule.lead}(?P<secret>{rule.secret})", text, re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    findings_df = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [list(map(tuple, row.secrets)) for row in findings_df.collect()]


def test_automaton_matches_regex_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 300))) for _ in range(1500)
    ]
    expected = [reference_secret_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} >= {
        "assign",
        "access",
        "hex",
        "github",
        "slack",
    }
    assert collect_secret_spans(spark, texts) == expected


def test_secret_spans_match_known_values(spark):
    cases = {
        None: [],
        "": [],
        'é😀 token = "abcdef"': [("assign", 3, 18)],
        "token=abcde": [],
        # The first match is dropped as too short, but it has already consumed the second keyword.
        "token=token: abcdefgh": [],
        "secret:" + "a" * 24: [("assign", 0, 31), ("hex", 7, 31)],
        f"x{ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", 1, 21)],
        "f" * 12: [],
        "e" * 12: [],
    }
    assert collect_secret_spans(spark, cases) == list(cases.values())


def test_matches_can_span_multiple_scan_lanes():
    text = (
        "word " * 300_000
        + "password"
        + " " * 5000
        + "="
        + "7" * 5000
        + " " * 100_000
        + "end"
    )
    ((_, _, matches),) = Scanner(DEFAULT_RULES).scan(pa.array(["", text, None]))
    assert [
        (DEFAULT_RULES[rule_index].kind, start, end)
        for start, rule_index, end in matches
    ] == reference_secret_spans(text)


def test_redaction_preserves_rows_and_merges_overlapping_spans(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    secret_row = (1, f"é token={'b' * 30} and {ACCESS_KEY}.")
    docs_df = documents(
        spark,
        [secret_row, secret_row, (None, f"{private_key}!"), (3, None), (4, "clean")],
    ).withColumn("secrets", lit(7))
    assert [
        (row.text, row.secrets)
        for row in redact_secrets(docs_df).orderBy("doc_id").collect()
    ] == [
        ("[REDACTED]!", 7),
        ("é [REDACTED] and [REDACTED].", 7),
        ("é [REDACTED] and [REDACTED].", 7),
        (None, 7),
        ("clean", 7),
    ]
    assert find_secrets(docs_df).columns == docs_df.columns
    assert (
        find_secrets(docs_df.limit(0)).collect()
        == redact_secrets(docs_df.limit(0)).collect()
        == []
    )


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    first, second = (
        compile_patterns([pattern]) for pattern in ("(a|b)*abb", "(a*b*)*ab{2}")
    )
    assert len(first.transitions) == 5
    assert np.array_equal(first.transitions, second.transitions)


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "a+?", r"\bkey", "^a", "(?=a)", "a*", "é"]
)
def test_scanner_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([SecretRule("odd", pattern)])

"""Detect and redact credentials in a single pass over the bytes, using one automaton for all rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, coalesce, concat_ws, transform

from epilake.llm.arrays import get_buffer_and_offsets, iter_text_slices
from epilake.llm.automaton import BOUNDARY, Automaton, compile_patterns

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Matches the `lead` pattern followed by the `secret` pattern, taking the longest match of both.

    Matches of the same rule are found left to right and don't overlap. Those whose secret is shorter than
    `min_length` bytes are then dropped.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` of every match in `text`, in code points.

    Matches are ordered by start, then by rule; matches of different rules may overlap. Null or empty texts have
    no matches. Rows are scanned independently, without a shuffle.
    """
    scanner = Scanner(rules)

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        spans: list[list[tuple]] = [[]] * len(texts)
        for row, text, matches in scanner.scan(texts):
            offsets = _byte_to_code_point_offsets(
                text, [pos for match in matches for pos in (match.start, match.end)]
            )
            spans[row] = [
                (rules[match.rule].kind, offsets[match.start], offsets[match.end])
                for match in matches
            ]
        return pa.array(
            spans,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
            ),
        )

    return documents.withColumn("secrets", find_secret_spans("text"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each `find_secrets` match in `text` with `placeholder`, merging overlapping matches.

    No rows are dropped, and texts without secrets, including nulls, are left unchanged.
    """
    scanner = Scanner(rules)

    @arrow_udf("binary")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted: list[bytes | None] = [None] * len(texts)
        for row, text, matches in scanner.scan(texts):
            redacted[row] = placeholder.encode().join(
                _split_around_matches(text, matches)
            )
        return pa.array(redacted, pa.binary())

    return documents.withColumn(
        "text", coalesce(redact_batch("text").cast("string"), "text")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


class Match(NamedTuple):
    start: int
    rule: int
    end: int


class Scanner:
    """Scans texts against a compiled set of rules.

    The combined automaton reads the bytes backwards, so its state at each byte identifies the rules with a match
    starting there. Only the matches are rescanned, by the rule's forward automaton, to find their end offsets.
    """

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"({rule.lead})({rule.secret})" for rule in rules]
        self.min_lengths = [rule.min_length for rule in rules]
        self.combined = compile_patterns(patterns, backwards=True, anywhere=True)
        self.forwards = [
            compile_patterns([rule.lead, pattern])
            for rule, pattern in zip(rules, patterns, strict=True)
        ]
        if self.combined.accepts[0].any():
            raise ValueError("A rule must not match the empty text")

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, bytes, list[Match]]]:
        """Yield the row index, bytes and sorted matches of each text with at least one match."""
        first_row = 0
        for batch in iter_text_slices(texts):
            data, offsets = get_buffer_and_offsets(batch)
            data = np.insert(data, offsets[1:], BOUNDARY)
            offsets = offsets + np.arange(len(offsets))
            row_matches: dict[int, list[Match]] = {}
            for start, rule, end in sorted(self._matches(data)):
                row = int(offsets.searchsorted(start, "right")) - 1
                row_matches.setdefault(row, []).append(
                    Match(start - int(offsets[row]), rule, end - int(offsets[row]))
                )
            yield from (
                (first_row + row, batch[row].as_py(), matches)
                for row, matches in row_matches.items()
            )
            first_row += len(batch)

    def _matches(self, data: np.ndarray) -> Iterator[Match]:
        states = self.combined.states_after(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(
            self.combined.accepts.any(axis=1).take(states)
        )
        for rule, is_match_start in enumerate(
            self.combined.accepts[states[candidate_starts]].T
        ):
            starts, end = candidate_starts[is_match_start], 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                secret_start, end = _longest_match(self.forwards[rule], data, start)
                if end - secret_start >= self.min_lengths[rule]:
                    yield Match(start, rule, end)


def _longest_match(
    automaton: Automaton, data: np.ndarray, start: int
) -> tuple[int, int]:
    """Return the secret's start offset and the match's end offset, for a rule known to match at `start`."""
    transitions = memoryview(automaton.transitions)
    accepts = memoryview(automaton.accepts)
    state, dead_state = 0, transitions[0, BOUNDARY]
    lead_end = secret_start = end = start
    for pos, byte in enumerate(memoryview(data)[start:], start + 1):
        state = transitions[state, byte]
        if state == dead_state:
            break
        if accepts[state, 1]:
            secret_start, end = lead_end, pos
        if accepts[state, 0]:
            lead_end = pos
    return secret_start, end


def _byte_to_code_point_offsets(text: bytes, byte_offsets: list[int]) -> dict[int, int]:
    """Map each UTF-8 byte offset to its code point offset."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return dict(
        zip(
            byte_offsets,
            (byte_offsets - continuations.searchsorted(byte_offsets)).tolist(),
            strict=True,
        )
    )


def _split_around_matches(text: bytes, matches: list[Match]) -> Iterator[bytes]:
    """Yield the segments of `text` outside the matches, merging overlapping matches."""
    prev_end = 0
    for match in matches:
        if match.start >= prev_end:
            yield text[prev_end : match.start]
        prev_end = max(prev_end, match.end)
    yield text[prev_end:]

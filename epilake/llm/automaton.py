"""Compile multiple byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use literals, `.`, classes, `\\d \\s \\w \\xHH`, groups, `(?i:...)`, `|`, `?`, `*`, `+` and `{m,n}`.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe separator between texts.
BOUNDARY = 0xFF
LANE_BYTES = 250
WARMUP_BYTES = 24
TOKEN = re.compile(
    r"\(\?i?:|\{\d+(?:,\d*)?\}|\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\?.",
    re.DOTALL,
)
UNSUPPORTED_SYNTAX = re.compile(r"[?*+^$\[\\]|\{.+|\\[bBAZ0-9]")
QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


class Automaton(NamedTuple):
    """A DFA starting in state 0. `transitions[state, byte]` is the next state; `accepts[state, pattern]` a match."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Run the DFA over `data` and return the state after each byte.

        The data is split into vectorized lanes. Each lane speculates its initial state from the few preceding bytes,
        which is almost always correct. A mispredicted lane is rescanned until it converges with the speculated states.
        """
        table = self.transitions.ravel() << 8
        padded = np.concatenate(
            [data, np.full(-len(data) % LANE_BYTES, BOUNDARY, np.uint8)]
        )
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        lane_states = np.zeros((LANE_BYTES + 1, columns.shape[1]), np.int32)
        for column in columns[-WARMUP_BYTES:]:
            lane_states[0, 1:] = table.take(lane_states[0, 1:] + column[:-1])
        for step, column in enumerate(columns):
            table.take(
                lane_states[step] + column, out=lane_states[step + 1], mode="clip"
            )

        states = lane_states[1:].T.ravel()[: len(data)] >> 8
        for lane in np.flatnonzero(lane_states[0, 1:] != lane_states[-1, :-1]) + 1:
            self._correct(memoryview(states), memoryview(padded), lane * LANE_BYTES)
        return states

    def _correct(self, states: memoryview, data: memoryview, start: int) -> None:
        transitions = memoryview(self.transitions)
        state = states[start - 1]
        for pos in range(start, len(states)):
            state = transitions[state, data[pos]]
            if state == states[pos]:
                return
            states[pos] = state


def compile_patterns(
    patterns: Sequence[str], *, backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile all patterns into a single minimal DFA.

    With `backwards`, the DFA matches from the last byte to the first. With `anywhere`, matching is unanchored:
    a match may begin at any position in the input.
    """
    nfa = _NfaBuilder(backwards)
    start = nfa.new_state()
    final_states = []
    for pattern in patterns:
        tokens = TOKEN.findall(pattern)[::-1]
        entry, final = nfa.alternatives(tokens, re.NOFLAG)
        if tokens or not pattern.isascii():
            raise ValueError(f"Unbalanced or not ASCII: {pattern}")
        nfa.free_moves[start].append(entry)
        final_states.append(final)
    return _minimise_dfa(_nfa_to_dfa(nfa, start, final_states, anywhere))


class _NfaBuilder:
    """Build an NFA with Thompson's construction (CACM 1968). A fragment is a pair of entry and final states."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.free_moves: list[list[int]] = []
        self.byte_moves: dict[int, tuple[bytes, int]] = {}

    def new_state(self) -> int:
        self.free_moves.append([])
        return len(self.free_moves) - 1

    def alternatives(self, tokens: list[str], flags: re.RegexFlag) -> tuple[int, int]:
        """Parse an alternation, popping tokens from the end of the list up to the close of the current group."""
        entry, final = self.new_state(), self.new_state()
        while True:
            fragments = []
            while tokens and tokens[-1] not in ("|", ")"):
                fragments += self._repeated(tokens, flags)
            tail = entry
            for fragment_entry, fragment_final in (
                reversed(fragments) if self.backwards else fragments
            ):
                self.free_moves[tail].append(fragment_entry)
                tail = fragment_final
            self.free_moves[tail].append(final)
            if not tokens or tokens[-1] == ")":
                return entry, final
            tokens.pop()

    def closure(self, states: set[int]) -> frozenset[int]:
        pending = list(states)
        while pending:
            new_states = set(self.free_moves[pending.pop()]) - states
            states |= new_states
            pending += new_states
        return frozenset(states)

    def _repeated(
        self, tokens: list[str], flags: re.RegexFlag
    ) -> list[tuple[int, int]]:
        saved_tokens = list(tokens)
        fragment = self._atom(tokens, flags)
        bounds = (
            re.fullmatch(r"\{(\d+)(,?)(\d*)\}", QUANTIFIERS.get(tokens[-1], tokens[-1]))
            if tokens
            else None
        )
        if not bounds:
            return [fragment]
        tokens.pop()
        min_repeats = int(bounds[1])
        unbounded = bool(bounds[2] and not bounds[3])
        fragments = [
            self._atom(list(saved_tokens), flags)
            for _ in range(int(bounds[3] or min_repeats) + unbounded)
        ]
        for entry, final in fragments[min_repeats:]:
            self.free_moves[entry].append(final)
            if unbounded:
                self.free_moves[final].append(entry)
        return fragments

    def _atom(self, tokens: list[str], flags: re.RegexFlag) -> tuple[int, int]:
        token = tokens.pop()
        if token.startswith("("):
            fragment = self.alternatives(
                tokens, re.IGNORECASE if token == "(?i:" else flags
            )
            if not tokens:
                raise ValueError("A group is not closed")
            tokens.pop()
            return fragment
        if UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(f"A finite automaton cannot use {token} here")
        entry, final = self.new_state(), self.new_state()
        self.byte_moves[entry] = (
            b"".join(re.findall(token.encode(), bytes(range(BOUNDARY)), flags)),
            final,
        )
        return entry, final


def _nfa_to_dfa(
    nfa: _NfaBuilder, start: int, final_states: list[int], anywhere: bool
) -> Automaton:
    """Convert an NFA to a DFA by subset construction (Rabin and Scott, 1959) over byte equivalence classes."""
    membership = [
        [byte in allowed for allowed, _ in nfa.byte_moves.values()] + [False]
        for byte in range(256)
    ]
    _, representatives, byte_to_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure({start})]
    restart_states = subsets[0] if anywhere else frozenset()
    state_ids = {frozenset() if anywhere else frozenset({start}): 0}
    transitions = []
    for subset in subsets:
        moves = [nfa.byte_moves[state] for state in subset if state in nfa.byte_moves]
        row = []
        for byte in representatives.tolist():
            targets = frozenset(target for allowed, target in moves if byte in allowed)
            if targets not in state_ids:
                state_ids[targets] = len(subsets)
                subsets.append(nfa.closure(set(targets)) | restart_states)
            row.append(state_ids[targets])
        transitions.append(row)
    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets], bool
    )
    return Automaton(np.array(transitions, np.int32)[:, byte_to_class.ravel()], accepts)


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states by partition refinement (Moore, 1956)."""
    distinct_columns = np.unique(dfa.transitions, axis=1)
    blocks = _factorise_rows(dfa.accepts)
    while (
        refined := _factorise_rows(np.column_stack([blocks, blocks[distinct_columns]]))
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(
        blocks[dfa.transitions[representatives]], dfa.accepts[representatives]
    )


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Assign each distinct row an integer code in order of first appearance, so the start state remains state 0."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )

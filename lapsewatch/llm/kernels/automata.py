"""Compile regular expressions to minimal byte-level DFAs stored as transition tables.

Patterns use Python syntax. Anchors, lookaround, backreferences and lazy quantifiers are unsupported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from re import _compiler, _parser

import numpy as np

from lapsewatch.llm.kernels import arrays

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

START_STATE = 0
MAX_STATES = 200_000

_SINGLE_BYTE_OPCODES = {_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY}
_LANE_BYTES = 256


class TooManyStatesError(ValueError):
    """Raised when compiling the patterns into one DFA exceeds `MAX_STATES`."""


def _iter_set_bits(bitmask: int) -> Iterator[int]:
    while bitmask:
        lowest_bit = bitmask & -bitmask
        yield lowest_bit.bit_length() - 1
        bitmask ^= lowest_bit


@dataclass(frozen=True)
class _Fragment:
    """An NFA fragment: bitmasks of its first and last positions, and whether it is nullable."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovNFA:
    """A Glushkov NFA, with one state (position) per single-byte matcher in the patterns."""

    def __init__(self, backwards: bool) -> None:
        self._direction = -1 if backwards else 1
        self.followers: list[int] = []
        self.reading = [0] * 256

    def sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        """Add a sequence of parsed nodes to the NFA and return their concatenated fragment."""
        fragment = _Fragment()
        for node in list(nodes)[:: self._direction]:
            fragment = self._then(fragment, self._node(nodes.state, *node, flags))
        return fragment

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.followers[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(first, last, head.optional and tail.optional)

    def _node(
        self, state: _parser.State, opcode: object, value, flags: int
    ) -> _Fragment:
        if opcode in _SINGLE_BYTE_OPCODES:
            matcher = _compiler.compile(
                _parser.SubPattern(state, [(opcode, value)]), flags
            )
            position_bit = 1 << len(self.followers)
            self.followers.append(0)
            for match in matcher.finditer(bytes(range(SEPARATOR))):
                self.reading[match.start()] |= position_bit
            return _Fragment(position_bit, position_bit, False)
        if opcode is _parser.SUBPATTERN:
            _, add_flags, del_flags, nodes = value
            return self.sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode is _parser.BRANCH:
            branches = [self.sequence(nodes, flags) for nodes in value[1]]
            first = sum(b.first for b in branches)
            last = sum(b.last for b in branches)
            return _Fragment(first, last, any(b.optional for b in branches))
        if opcode is _parser.MAX_REPEAT:
            return self._repeat(*value, flags)
        raise ValueError(
            f"A finite automaton cannot express {str(opcode).lower()} in a pattern"
        )

    def _repeat(
        self, min_count: int, max_count: int, nodes: _parser.SubPattern, flags: int
    ) -> _Fragment:
        fragment = _Fragment()
        if max_count is _parser.MAXREPEAT:
            loop = self.sequence(nodes, flags)
            self._then(loop, loop)
            fragment = _Fragment(loop.first, loop.last)
        else:
            for _ in range(max_count - min_count):
                extended = self._then(self.sequence(nodes, flags), fragment)
                fragment = _Fragment(extended.first, extended.last)
        for _ in range(min_count):
            fragment = self._then(self.sequence(nodes, flags), fragment)
        return fragment


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement. The start state keeps index 0."""
    groups = np.unique(accepts, return_inverse=True)[1].astype(np.int32)
    n_groups = 0
    while n_groups <= groups.max():
        n_groups = groups.max() + 1
        rows = np.column_stack([groups, groups[table]])
        signatures = arrays.pack_binary(
            rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
        )
        groups = signatures.dictionary_encode().indices.to_numpy()
    _, representatives = np.unique(groups, return_index=True)
    return groups[table[representatives]], accepts[representatives]


@dataclass(frozen=True)
class Automaton:
    """A DFA in which state s transitions to `table[s, byte_class[byte]]` on each input byte.

    State s accepts the patterns in `accept_sets[accepts[s]]`. `accept_sets[0]` is always empty.
    """

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    accept_sets: list[tuple[int, ...]]

    @classmethod
    def searching(
        cls, patterns: Sequence[str], offset: int = 0
    ) -> list[tuple[int, "Automaton"]]:
        """Compile unanchored DFAs covering all patterns, as (first pattern index, DFA) pairs.

        The patterns are split across several DFAs only if a single one would exceed `MAX_STATES`.
        """
        try:
            return [(offset, cls.of(patterns, anywhere=True))]
        except TooManyStatesError:
            if len(patterns) == 1:
                raise
        mid = len(patterns) // 2
        return cls.searching(patterns[:mid], offset) + cls.searching(
            patterns[mid:], offset + mid
        )

    @classmethod
    def of(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> "Automaton":
        """Compile patterns into a single DFA using subset construction and minimisation.

        Matches are anchored at the first byte read unless `anywhere` is set. With `backwards`, the
        DFA matches in reverse, from the last byte to the first.
        """
        nfa, fragments = _GlushkovNFA(backwards), []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            flags, parsed.state.flags = parsed.state.flags, 0
            fragments.append(nfa.sequence(parsed, flags | re.ASCII.value))
        first = sum(frag.first for frag in fragments)
        last = sum(frag.last for frag in fragments)
        pattern_by_end = {
            pos: i
            for i, frag in enumerate(fragments)
            for pos in _iter_set_bits(frag.last)
        }
        class_masks = list(dict.fromkeys(nfa.reading))

        @cache
        def get_next_state(matched: int) -> tuple[int, tuple[int, ...]]:
            """Return the follow set of the `matched` positions and the patterns they accept."""
            follow_set = first if anywhere else 0
            for position in _iter_set_bits(matched):
                follow_set |= nfa.followers[position]
            return follow_set, tuple(
                sorted({pattern_by_end[pos] for pos in _iter_set_bits(matched & last)})
            )

        start = first, tuple(i for i, frag in enumerate(fragments) if frag.optional)
        states = [start]
        state_ids = {start: START_STATE}
        table = []
        for follow_set, _ in states:
            targets = [get_next_state(follow_set & mask) for mask in class_masks]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            if len(states) > MAX_STATES:
                raise TooManyStatesError(
                    f"These patterns need more than {MAX_STATES} states"
                )
            table.append([state_ids[target] for target in targets])

        accept_sets = {(): 0}
        accepts = [
            accept_sets.setdefault(accepted, len(accept_sets)) for _, accepted in states
        ]
        byte_class = np.array(
            [class_masks.index(mask) for mask in nfa.reading], np.uint8
        )
        return cls(
            byte_class,
            *_minimise_dfa(np.array(table), np.array(accepts)),
            list(accept_sets),
        )

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], list[bool]]:
        is_sink = (self.table == np.arange(len(self.table))[:, None]).all(axis=1)
        accepting = self.accepts > 0
        byte_table = self.table[:, self.byte_class]
        return byte_table.tolist(), accepting.tolist(), (is_sink & ~accepting).tolist()

    def match_ends(self, content: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at `start`, in ascending order."""
        table, accepting, dead = self._as_lists
        state = START_STATE
        ends = [start] if accepting[START_STATE] else []
        for pos in range(start, len(content)):
            state = table[state][content[pos]]
            if dead[state]:
                break
            if accepting[state]:
                ends.append(pos + 1)
        return ends

    def match_starts(self, content: bytes, ends: Sequence[int]) -> list[int]:
        """Return the sorted start offsets of matches ending at any of `ends`. Requires a reverse DFA.

        All scans run in lockstep and merge when they reach the same state, so each byte is read once.
        """
        table, accepting, dead = self._as_lists
        starts, pending_ends, states, pos = [], sorted(ends), set(), 0
        while pending_ends or (states and pos):
            if pending_ends and (not states or pos == pending_ends[-1]):
                pos = pending_ends.pop()
                states.add(START_STATE)
            pos -= 1
            states = {
                target
                for state in states
                if not dead[target := table[state][content[pos]]]
            }
            if any(accepting[state] for state in states):
                starts.append(pos)
        return starts[::-1]

    def states_after(
        self, content: np.ndarray, initial_state: int = START_STATE
    ) -> np.ndarray:
        """Run the DFA from `initial_state` and return the state after each byte.

        The input is split into lanes that advance in parallel. Every lane but the first begins
        speculatively in the start state, and is then corrected from the previous lane's actual final
        state until it converges with the speculative run. This usually takes a byte or two, and at
        most one extra pass.
        """
        n_lanes = -(-len(content) // _LANE_BYTES)
        n_classes = self.table.shape[1]
        classes = np.zeros(n_lanes * _LANE_BYTES, np.uint8)
        classes[: len(content)] = self.byte_class.take(content)
        transitions = self.table.ravel()
        lanes = np.zeros((_LANE_BYTES + 1, n_lanes), np.int32)
        lanes[0, :1] = initial_state
        for step, column in enumerate(classes.reshape(n_lanes, _LANE_BYTES).T.copy()):
            transitions.take(
                lanes[step] * n_classes + column, out=lanes[step + 1], mode="clip"
            )

        states = lanes[1:].T.flatten()
        state_view = memoryview(states)
        class_view = memoryview(classes)
        table_view = memoryview(transitions)
        for i in range(_LANE_BYTES, len(content), _LANE_BYTES):
            while i < len(content) and state_view[i] != (
                actual := table_view[state_view[i - 1] * n_classes + class_view[i]]
            ):
                state_view[i] = actual
                i += 1
        return states[: len(content)]

    def endings(self, content: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (pattern index, end offset) for each match, carrying the DFA state across chunks."""
        state = START_STATE
        for start, stop in arrays.stretches(len(content)):
            states = self.states_after(content[start:stop], state)
            accept_offsets = np.flatnonzero((self.accepts > 0).take(states))
            for pos, set_id in zip(
                accept_offsets.tolist(),
                self.accepts[states[accept_offsets]],
                strict=True,
            ):
                yield from (
                    (pattern_id, start + pos + 1)
                    for pattern_id in self.accept_sets[set_id]
                )
            state = states[-1] if len(states) else state

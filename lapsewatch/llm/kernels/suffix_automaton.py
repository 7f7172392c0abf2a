"""A generalised suffix automaton over words (Blumer et al. 1987), for finding test items in text."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from lapsewatch.llm.kernels import arrays

ROOT_STATE = 0


def window_width(item_length: int, min_length: int, min_coverage: float) -> int:
    """Return the number of consecutive tokens required to match an item of the given length."""
    return min(min_length, math.ceil(min_coverage * item_length - 1e-9))


class SuffixAutomaton:
    """Recognises every token substring of the given items, using at most two states per token.

    A state represents substrings with the same end positions: its longest substring, plus every
    suffix of it longer than the longest substring of its suffix link. A window is a substring long
    enough to count as a match: `min_length` tokens, or the fraction `min_coverage` of its item if
    that is shorter.
    """

    def __init__(
        self,
        items: Sequence[Sequence[int]],
        n_tokens: int,
        min_length: int,
        min_coverage: float,
    ) -> None:
        self._n_tokens = n_tokens
        self._longest, self._link = [0], [-1]
        edges: list[dict[int, int]] = [{}]
        for item in items:
            state = ROOT_STATE
            for token in item:
                state = self._extend(edges, state, token)
        self._next = {
            state * n_tokens + token: target
            for state, out_edges in enumerate(edges)
            for token, target in out_edges.items()
        }

        bigrams = {
            first * n_tokens + second
            for item in items
            for first, second in pairwise(item)
        }
        self._pairs = np.array(sorted(bigrams | {n_tokens**2}))
        self._narrowest_from = np.full(n_tokens, min_length)

        windows = defaultdict(lambda: defaultdict(set))
        widths = [window_width(len(item), min_length, min_coverage) for item in items]
        for item_index, (item, width) in enumerate(zip(items, widths, strict=True)):
            start_tokens = np.array(item[: len(item) - width + 1], np.int64)
            np.minimum.at(self._narrowest_from, start_tokens, width)
            state = ROOT_STATE
            for prefix_length, token in enumerate(item, 1):
                state = edges[state][token]
                while self._longest[self._link[state]] >= width:
                    state = self._link[state]
                if prefix_length >= width:
                    windows[state][width].add(item_index)
        self._shortest_window = min(filter(None, widths), default=min_length)
        self._windows = {state: dict(by_width) for state, by_width in windows.items()}

        # For each state, the nearest suffix-link ancestor that contains a window.
        self._window_above = [ROOT_STATE] * len(edges)
        for state in sorted(range(1, len(edges)), key=self._longest.__getitem__):
            link = self._link[state]
            self._window_above[state] = (
                link if link in windows else self._window_above[link]
            )

    def _extend(self, edges: list[dict[int, int]], last: int, token: int) -> int:
        """Return the state for the longest substring of `last` plus `token`, creating it if needed."""
        if token in edges[last]:
            return self._exact_target(edges, last, token)
        state = self._add(edges, {}, self._longest[last] + 1, ROOT_STATE)
        while last >= 0 and token not in edges[last]:
            edges[last][token] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_target(edges, last, token)
        return state

    def _exact_target(
        self, edges: list[dict[int, int]], source: int, token: int
    ) -> int:
        """Follow an edge, first cloning its target if it also represents longer substrings."""
        target = edges[source][token]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._add(
            edges, dict(edges[target]), self._longest[source] + 1, self._link[target]
        )
        self._link[target] = clone
        while source >= 0 and edges[source].get(token) == target:
            edges[source][token] = clone
            source = self._link[source]
        return clone

    def _add(
        self,
        edges: list[dict[int, int]],
        out_edges: dict[int, int],
        max_length: int,
        link: int,
    ) -> int:
        edges.append(out_edges)
        self._longest.append(max_length)
        self._link.append(link)
        return len(edges) - 1

    def stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the candidate spans to scan with the automaton.

        A match cannot cross an out-of-vocabulary token (encoded as -1) or a bigram that occurs in
        no item. Few of the spans between those breaks are long enough to contain a window.
        """
        spans, start = [np.empty((2, 0), np.int64)], 0
        while start < len(tokens):
            stop = min(start + arrays.STRETCH_BYTES // tokens.itemsize, len(tokens))
            while stop < len(tokens) and self._has_pair(
                *tokens[stop - 1 : stop + 1].tolist()
            ):
                stop += 1
            chunk_spans = self._with_room(
                tokens[start:stop], offsets.clip(start, stop) - start
            )
            spans.append(np.stack(chunk_spans) + start)
            start = stop
        starts, ends = np.concatenate(spans, axis=1)
        return starts, ends

    def _has_pair(self, first: int, second: int) -> bool:
        return (
            min(first, second) >= 0
            and list(self.longest_matches([first, second]))[-1][1] == 2
        )

    def _with_room(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(tokens >= 0)
        known_tokens = tokens[positions].astype(np.int64)
        is_text_start = np.zeros(len(tokens) + 1, bool)
        is_text_start[offsets] = True
        bigram_ends = (
            np.flatnonzero((np.diff(positions) == 1) & ~is_text_start[positions[1:]])
            + 1
        )
        bigrams = (
            known_tokens[bigram_ends - 1] * self._n_tokens + known_tokens[bigram_ends]
        )
        is_span_start = np.ones(len(positions), bool)
        is_span_start[bigram_ends] = (
            self._pairs[np.searchsorted(self._pairs, bigrams)] != bigrams
        )
        start_indices = np.flatnonzero(is_span_start)
        ends = positions[start_indices] + np.diff(start_indices, append=len(positions))
        fits_window = (
            np.minimum.reduceat(
                positions + self._narrowest_from[known_tokens], start_indices
            )
            <= ends
        )
        return positions[start_indices[fits_window]], ends[fits_window]

    def longest_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each token."""
        state = length = 0
        for token in tokens:
            while (
                target := self._next.get(state * self._n_tokens + token)
            ) is None and state:
                state = self._link[state]
                length = self._longest[state]
            state, length = (ROOT_STATE, 0) if target is None else (target, length + 1)
            yield state, length

    def windows_in(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end, width, state, longest match length) for each occurrence of a window."""
        for end, (state, length) in enumerate(self.longest_matches(tokens), 1):
            while state and length >= self._shortest_window:
                for width in self._windows.get(state, ()):
                    if width <= length:
                        yield end, width, state, length
                state = self._window_above[state]

    def items_with(self, width: int, state: int) -> set[int]:
        """Return the indices of the items that contain the given window."""
        return self._windows[state][width]

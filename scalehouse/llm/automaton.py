"""A suffix automaton over sequences of integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every substring of the sequences added to it. State 0 is the empty string."""

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _copy(self, p: int, c: int) -> int:
        """Split off the part of the state behind ``p`` and ``c`` that holds only the shorter strings."""
        step, link, length = self.step, self.link, self.length
        q, copy = step[p][c], len(step)
        step.append(dict(step[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = copy
        while p >= 0 and step[p].get(c) == q:
            step[p][c] = copy
            p = link[p]
        return copy

    def add(self, codes: Iterable[int]) -> None:
        """Add one sequence; matches never run across two sequences."""
        step, link, length, last = self.step, self.link, self.length, 0
        for c in codes:
            if c in step[last]:
                q = step[last][c]
                last = q if length[q] == length[last] + 1 else self._copy(last, c)
                continue
            new, p = len(step), last
            step.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in step[p]:
                step[p][c] = new
                p = link[p]
            if p >= 0:
                q = step[p][c]
                link[new] = q if length[q] == length[p] + 1 else self._copy(p, c)
            last = new

    def matches(self, codes: Iterable[int]) -> Iterator[int]:
        """At each position, the length of the longest known substring that ends there."""
        step, link, length, state, n = self.step, self.link, self.length, 0, 0
        for c in codes:
            while state and c not in step[state]:
                state = link[state]
                n = length[state]
            if c in step[state]:
                state = step[state][c]
                n += 1
            yield n

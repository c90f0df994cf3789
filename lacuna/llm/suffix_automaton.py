"""Suffix automaton over sequences of numbers, for longest matches."""

from __future__ import annotations


class SuffixAutomaton:
    """Holds every stretch of the sequences added so far; states stand for stretches that end alike."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link: list[int] = [-1]
        self.length: list[int] = [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for w in sequence:
            last = self._extend(last, w)

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][w]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        return new

    def _split(self, at: int, w: int, known: int) -> int:
        """Give the shorter stretches of ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(w) == known:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def step(self, state: int, n: int, w: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``w``, after a match of ``n`` at ``state``."""
        while state and w not in self.next[state]:
            state = self.link[state]
            n = self.length[state]
        to = self.next[state].get(w)
        return (0, 0) if to is None else (to, n + 1)

    def state_of(self, state: int, size: int) -> int:
        """The state of the last ``size`` numbers of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

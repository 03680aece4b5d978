"""Suffix automaton over sequences of symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """All substrings of several sequences, as states with one transition table each.

    ``length`` is the longest substring of a state, ``link`` the state of its longest
    suffix elsewhere, and ``first`` the mark under which a state's substrings were first
    seen: marks given in ascending order make it the earliest place of occurrence.
    """

    def __init__(self) -> None:
        self.step: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first: list[object] = [None]

    def _state(self, length: int, link: int, step: dict[Hashable, int], first: object) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        self.first.append(first)
        return len(self.length) - 1

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """Give the shorter substrings of ``target`` a state of their own."""
        twin = self._state(self.length[state] + 1, self.link[target], dict(self.step[target]), self.first[target])
        self.link[target] = twin
        while state >= 0 and self.step[state].get(symbol) == target:
            self.step[state][symbol] = twin
            state = self.link[state]
        return twin

    def add(self, sequence: Iterable[Hashable], marks: Iterable[object]) -> None:
        """Add one sequence; ``marks`` says for each symbol where a substring ends there."""
        last = 0
        for symbol, mark in zip(sequence, marks):
            known = self.step[last].get(symbol)
            if known is not None:
                fits = self.length[known] == self.length[last] + 1
                last = known if fits else self._split(last, symbol, known)
                continue
            new = self._state(self.length[last] + 1, 0, {}, mark)
            while last >= 0 and symbol not in self.step[last]:
                self.step[last][symbol] = new
                last = self.link[last]
            if last >= 0:
                known = self.step[last][symbol]
                fits = self.length[known] == self.length[last] + 1
                self.link[new] = known if fits else self._split(last, symbol, known)
            last = new

    def matches(self, sequence: Sequence[Hashable], most: int) -> Iterable[tuple[int, int]]:
        """Matching statistics: for each symbol, the state and length of the longest
        substring that ends there, cut to ``most`` symbols."""
        step, link, length = self.step, self.link, self.length
        state = matched = 0
        for symbol in sequence:
            while state and symbol not in step[state]:
                state = link[state]
                matched = length[state]
            target = step[state].get(symbol)
            if target is not None:
                state, matched = target, matched + 1
                if matched > most:
                    matched = most
                while length[link[state]] >= matched:
                    state = link[state]
            yield state, matched

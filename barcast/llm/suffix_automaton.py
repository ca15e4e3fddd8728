"""A generalized suffix automaton over sequences of token ids (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT, NOWHERE = 0, -1


class SuffixAutomaton:
    """Recognizes every token substring of the input sequences.

    A state represents the substrings that share a set of end positions, stored in ``places`` as
    (sequence index, exclusive end offset) pairs. ``longest`` is the length of the state's longest
    substring, and ``link`` is its suffix link.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [NOWHERE]
        self.longest = [0]
        prefix_states, state = {}, ROOT
        for seq_index, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, start=1):
                state = prefix_states[seq_index, end] = self._extend(state, token)
            # A unique separator that never occurs in text prevents matches from spanning sequences.
            state = self._extend(state, -2 - seq_index)
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for end_position, state in prefix_states.items():
            while state != ROOT:
                self.places[state].append(end_position)
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffix_places(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end_position in self.places[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add({}, ROOT, self.longest[state] + 1)
        while state != NOWHERE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state == NOWHERE:
            return new_state
        target = self.link[new_state] = self.moves[state][token]
        if self.longest[target] > self.longest[state] + 1:
            clone = self._add(
                dict(self.moves[target]), self.link[target], self.longest[state] + 1
            )
            self.link[target] = self.link[new_state] = clone
            while state != NOWHERE and self.moves[state].get(token) == target:
                self.moves[state][token] = clone
                state = self.link[state]
        return new_state

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

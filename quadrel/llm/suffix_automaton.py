"""A generalized suffix automaton (Blumer et al., 1987) for substring matching against a set of texts."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton that recognizes every substring of the given texts.

    Each state represents the substrings that share a set of end positions. Its suffix link points to the state of
    their longest suffix with a different set.
    """

    def __init__(self, texts: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes = []
        for text_index, text in enumerate(texts):
            state = 0
            for end, symbol in enumerate(text, 1):
                state = self._extend(state, symbol)
                prefixes.append((state, text_index, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, text_index, end in prefixes:
            while state:
                self._ends[state].append((text_index, end))
                state = self._links[state]

    def matching_statistics(self, stream: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the length and state of the longest suffix of the stream found in any text."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = length = 0
        for symbol in stream:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield length, state

    def maximal_matches(
        self, stream: Iterable[int], min_length: int
    ) -> list[tuple[int, int, int, int]]:
        """Find the maximal exact matches of at least `min_length` symbols.

        Returns a sorted list of (start in stream, text index, start in text, length) tuples.
        """
        matches = {}
        for position, (length, state) in enumerate(self.matching_statistics(stream), 1):
            if length < min_length:
                continue
            max_lengths = {}
            while length >= min_length:
                for occurrence in self._ends[state]:
                    max_lengths.setdefault(occurrence, length)
                state = self._links[state]
                length = self._lengths[state]
            matches.update(
                {
                    (position - n, text_index, end - n): n
                    for (text_index, end), n in max_lengths.items()
                }
            )
        return sorted((*starts, length) for starts, length in matches.items())

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._split(last, symbol)
        state = self._add({}, 0, self._lengths[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._split(last, symbol)
        return state

    def _split(self, source: int, symbol: int) -> int:
        """Return the state whose longest string is that of `source` plus `symbol`, cloning the target if needed."""
        target = self._moves[source][symbol]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._lengths[source] + 1
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(symbol) == target:
            self._moves[source][symbol] = clone
            source = self._links[source]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

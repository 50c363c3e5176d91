"""A suffix automaton over words (Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985)."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognizes every word-level substring of the given passages, using at most two states per word.

    Each state represents the substrings that share a set of end positions. ``_longest`` holds their maximum length, and
    ``_link`` holds the suffix link: the state of their longest suffix that also ends at other positions.
    """

    def __init__(self, passages: Iterable[Iterable[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        last = 0
        for passage in passages:
            for word in passage:
                last = self._extend(last, word)
            # Use None as a sentinel so that matches cannot cross passage boundaries.
            last = self._extend(last, None)

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest substring that ends at each word and occurs in a passage."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        match_lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _extend(self, last: int, word: Hashable) -> int:
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        new_state = self._new_state({}, 0, max_lengths[last] + 1)
        state = last
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        # Only the target's shorter substrings also end at the new word, so split them off into a cloned state.
        clone = self._new_state(
            transitions[target].copy(), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[target] = suffix_links[new_state] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return new_state

    def _new_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

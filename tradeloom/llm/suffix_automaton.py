"""A generalised suffix automaton for matching windows of indexed word sequences against a word stream."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts any contiguous word sequence from any item, using space linear in the total item length.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self.shortest_window = min(
            (min(window, len(words)) for _, words in items if words), default=window
        )
        # Maps state -> window length -> ids of the items containing that window.
        self._windows: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self._nearest_marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            self._nearest_marked[state] = (
                state
                if state in self._windows
                else self._nearest_marked[self._link[state]]
            )

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, set]]:
        """Yield (end offset, window length, longest match length at that offset, item ids) per window match."""
        transitions = self._next
        links = self._link
        lengths = self._length
        min_window = self.shortest_window
        state = match_length = 0
        for stop, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= min_window:
                marked_state = self._nearest_marked[state]
                while marked_state:
                    for window_length, item_ids in self._windows[marked_state].items():
                        if window_length <= match_length:
                            yield stop, window_length, match_length, item_ids
                    marked_state = self._nearest_marked[links[marked_state]]

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[int], window_length: int
    ) -> None:
        state = _ROOT
        for stop, word in enumerate(words, 1):
            state = self._next[state][word]
            if stop >= window_length:
                while self._length[self._link[state]] >= window_length:
                    state = self._link[state]
                self._windows.setdefault(state, {}).setdefault(
                    window_length, set()
                ).add(item_id)

    def _extend(self, state: int, word: int) -> int:
        if word in self._next[state]:
            return self._solid_target(state, word)
        new_state = self._add_state(self._length[state] + 1, _ROOT, {})
        while state != -1 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state != -1:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state != -1 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._length.append(length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._link) - 1

"""A word-level generalised suffix automaton: the minimal automaton that accepts every substring of several texts.

Each state represents the substrings with the same set of end positions, and its suffix link points to their longest
suffix that ends at more positions. Scanning a stream of words, and following suffix links whenever a word has no
transition, tracks the longest match ending at each word (Blumer et al., 1985 and 1987).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.llm.arrays import lengths_to_bounds, concat_ranges
from tablemill.llm.texts import Texts

_ROOT, NONE = 0, -1
_LANE_WORDS = 64


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, so it can be saved and memory-mapped.

    A *window* is a substring with exactly the minimum match length of a text that contains it. Windows are indexed in
    order of state, then length.

    Attributes:
        spellings, spelling_bounds: The vocabulary. A word's index in it is its token id.
        moves, targets: The transitions as sorted ``state * vocabulary size + token`` keys, and their target states.
        links, lengths: Each state's suffix link, and the length of its longest substring.
        window_keys: Each window's state in the upper 32 bits and its length in the lower 32 bits.
        inherited: For each state, the longest window among its suffix-link ancestors.
        owner_sets, owner_bounds, owners: For each window, the index of a set of text ids; and those sets concatenated.
    """

    spellings: np.ndarray
    spelling_bounds: np.ndarray
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    window_keys: np.ndarray
    inherited: np.ndarray
    owner_sets: np.ndarray
    owner_bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(
        cls, texts: pa.ListArray, min_lengths: Sequence[int], ids: Sequence[int | None]
    ) -> "SuffixAutomaton":
        """Build the automaton from lists of words. ``min_lengths`` gives the window length of each text."""
        encoded = pc.dictionary_encode(texts.flatten())
        tokens = pa.LargeListArray.from_arrays(
            lengths_to_bounds(texts.value_lengths().to_numpy()), encoded.indices
        ).to_pylist()
        builder = _AutomatonBuilder()
        ids_by_window = defaultdict(set)
        for text in tokens:
            builder.add(text)
        for text, length, text_id in zip(tokens, min_lengths, ids, strict=True):
            for state in builder.states_of_windows(text, length):
                ids_by_window[(state << 32) | length].add(text_id)

        window_keys, id_sets = sorted(ids_by_window), {}
        owner_sets = [
            id_sets.setdefault(
                tuple(sorted(ids_by_window.pop(key) - {None})), len(id_sets)
            )
            for key in window_keys
        ]
        return cls(
            *Texts.of(encoded.dictionary),
            *builder.sorted_moves(len(encoded.dictionary)),
            np.array(builder.links),
            np.array(builder.lengths),
            np.array(window_keys),
            np.array(
                builder.inherit(
                    {key >> 32: index for index, key in enumerate(window_keys)}
                )
            ),
            np.array(owner_sets),
            lengths_to_bounds(np.array([len(members) for members in id_sets])),
            np.array([member for members in id_sets for member in members], np.int64),
        )

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Look up each word's token id by exact byte comparison. Out-of-vocabulary words map to ``NONE``."""
        vocabulary = Texts(self.spellings, self.spelling_bounds).to_arrow()
        return pc.index_in(words, vocabulary).fill_null(NONE).to_numpy()

    def longest_matches(
        self, tokens: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        The stream is scanned in many vectorised lanes. Each starts ``reach - 1`` tokens early, so a match is exact if
        it is shorter than ``reach``, and is at least that long otherwise.
        """
        overlap = reach - 1
        lane_width = max(_LANE_WORDS, 4 * reach)
        num_lanes = -(-len(tokens) // lane_width)
        padded = np.full(overlap + num_lanes * lane_width, NONE)
        padded[overlap : overlap + len(tokens)] = tokens
        states, lengths = np.zeros((2, num_lanes), np.int64)
        history = np.empty((2, overlap + lane_width, num_lanes), np.int64)
        for step in range(overlap + lane_width):
            self._read(states, lengths, padded[step::lane_width][:num_lanes])
            history[:, step] = states, lengths
        return tuple(values[overlap:].T.ravel()[: len(tokens)] for values in history)

    def longest_windows(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the longest window that is a suffix of each match, or ``NONE``."""
        candidates = (
            np.searchsorted(self.window_keys, (states << 32) | lengths, "right") - 1
        )
        return np.where(
            (candidates >= 0) & ((self.window_keys[candidates] >> 32) == states),
            candidates,
            self.inherited[states],
        )

    def window_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the length of each window in words."""
        return self.window_keys[windows] & 0xFFFFFFFF

    def holders(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct ids of the texts that have one of these windows, or a suffix of one, as a window."""
        set_indices = []
        while len(windows := np.unique(windows[windows != NONE])):
            set_indices.append(self.owner_sets[windows])
            windows = self.longest_windows(
                self.window_keys[windows] >> 32, self.window_lengths(windows) - 1
            )
        set_indices = np.unique(np.concatenate(set_indices))
        starts = self.owner_bounds[set_indices]
        return np.unique(
            self.owners[
                concat_ranges(starts, self.owner_bounds[set_indices + 1] - starts)
            ]
        )

    def _read(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each lane in place. The root has a transition for every known token, so the fallback terminates."""
        is_unknown = tokens == NONE
        states[is_unknown], lengths[is_unknown] = _ROOT, 0
        lanes = np.flatnonzero(~is_unknown)
        vocabulary_size = len(self.spelling_bounds) - 1
        while len(lanes):
            keys = states[lanes] * vocabulary_size + tokens[lanes]
            positions = np.minimum(
                np.searchsorted(self.moves, keys), len(self.moves) - 1
            )
            has_transition = self.moves[positions] == keys
            states[lanes[has_transition]] = self.targets[positions[has_transition]]
            lengths[lanes[has_transition]] += 1
            lanes = lanes[~has_transition]
            states[lanes] = self.links[states[lanes]]
            lengths[lanes] = self.lengths[states[lanes]]


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, creating at most two states per word added."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [NONE], [0]

    def add(self, tokens: Iterable[int]) -> None:
        """Extend the automaton to accept every substring of another text."""
        last = _ROOT
        for token in tokens:
            if token in self.moves[last]:
                last = self._exact_target(last, token)
                continue
            state = last
            last = self._new_state({}, _ROOT, self.lengths[last] + 1)
            while state != NONE and token not in self.moves[state]:
                self.moves[state][token] = last
                state = self.links[state]
            if state != NONE:
                self.links[last] = self._exact_target(state, token)

    def states_of_windows(self, tokens: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state of each substring of ``length`` tokens in a previously added text."""
        state = _ROOT
        for num_read, token in enumerate(tokens, 1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if num_read >= length:
                yield state

    def inherit(self, values_by_state: dict[int, int]) -> list[int]:
        """Return, for each state, the value of its nearest suffix-link ancestor in ``values_by_state``, or ``NONE``."""
        inherited = [NONE] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            inherited[state] = values_by_state.get(
                self.links[state], inherited[self.links[state]]
            )
        return inherited

    def sorted_moves(self, vocabulary_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted transition keys and their target states."""
        keys = (
            state * vocabulary_size + token
            for state, transitions in enumerate(self.moves)
            for token in transitions
        )
        keys = np.fromiter(keys, np.int64)
        order = np.argsort(keys)
        return (
            keys[order],
            np.fromiter(
                (
                    target
                    for transitions in self.moves
                    for target in transitions.values()
                ),
                np.int64,
            )[order],
        )

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != NONE and self.moves[state][token] == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

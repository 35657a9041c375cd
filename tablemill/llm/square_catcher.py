"""Online detection of periodic runs in a sequence, using catchers on dyadic blocks (after Kosolobov, 2014).

A square (tandem repeat) is a substring with two identical halves. If its period is between ``2 ** k`` and
``2 ** (k + 1)``, its first half contains a full aligned block of ``2 ** (k - 1)`` words, which recurs one period later.
Each completed block therefore acts as a catcher, a pattern to match against, while it is in range of those periods.
The suffix ending at each appended word is compared with the two active catchers of every level. A match is extended
until it hits a mismatch or forms a square. A new square starts a run, which covers later squares with the same period
and grows until the first mismatch.

Appending words individually or in batches gives the same result. Fingerprints are only used to rule out squares. Every
run is verified word by word, so a hash collision can cost time but never changes the result.
"""

from typing import NamedTuple

import numpy as np

from tablemill.llm.arrays import mix_hash

# The multiplier of Knuth's MMIX generator. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 6364136223846793005
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_INITIAL_SCAN_LENGTH = 128


class Run(NamedTuple):
    """A periodic range of words ``[start, end)`` whose smallest period is ``period``."""

    start: int
    end: int
    period: int


class TandemRepeatFinder:
    """Finds runs of at least ``min_length`` words that contain a square, in a sequence of up to ``capacity`` words.

    Runs with a period above ``max_period`` may be missed. Uses 20 bytes and ``O(log n)`` steps per word.
    """

    def __init__(
        self, capacity: int, min_length: int = 2, max_period: int | None = None
    ):
        self.size = self._old_size = 0
        self._min_length = min_length
        self._words = np.empty(capacity, np.int32)
        self._sums = np.zeros(capacity + 1, np.uint64)
        self._scales = np.ones(capacity + 1, np.uint64)
        self._closed: list[Run] = []
        self._recent: list[Run] = []
        num_levels = (capacity // 2 if max_period is None else max_period).bit_length()
        self._following = [np.zeros((2, 0), np.int64)] * num_levels
        # At least half of a qualifying run matches the words one period later, so short periods can use larger blocks.
        self._least_block_bits = max((min_length + 2) // 4, 1).bit_length() - 1

    def runs(self) -> list[Run]:
        """Return the runs found so far, unordered. Runs that end at the last word may still grow."""
        return self._closed + self._recent

    def append(self, words: np.ndarray) -> None:
        """Append words, encoded as 32-bit ids such that equal words have equal ids."""
        old_size = self._old_size = self.size
        self._remember(words)
        self._closed += [run for run in self._recent if run.end < old_size]
        self._recent = [
            run._replace(end=self._end(old_size, run.period))
            for run in self._recent
            if run.end == old_size
        ]
        for level, pending in enumerate(self._following):
            block_bits = max(level - 1, self._least_block_bits)
            candidates = np.hstack([pending, *self._catch(1 << level, block_bits)])
            if candidates.size:
                self._following[level] = self._follow(candidates, 1 << block_bits)

    def _remember(self, words: np.ndarray) -> None:
        old_size, self.size = self.size, self.size + len(words)

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words), base, np.uint64)) * np.uint64(
                pow(base, old_size, 1 << 64)
            )

        self._words[old_size : self.size] = words
        self._sums[old_size + 1 : self.size + 1] = (
            np.cumsum(mix_hash(words) * compute_powers(_HASH_BASE))
            + self._sums[old_size]
        )
        self._scales[old_size + 1 : self.size + 1] = compute_powers(_HASH_BASE_INVERSE)

    def _prints(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return position-independent fingerprints of the given word ranges."""
        return (self._sums[ends] - self._sums[starts]) * self._scales[starts]

    def _catch(self, min_period: int, block_bits: int) -> list[np.ndarray]:
        """Return starts and periods of blocks matching a new suffix, for periods in ``[min_period, 2 * min_period)``."""
        block_size = 1 << block_bits
        first = max(self._old_size + 1 - block_size, min_period)
        last = self.size - block_size
        if first > last:
            return []
        suffix_hashes = self._prints(
            slice(first, last + 1), slice(first + block_size, self.size + 1)
        )
        # Each block is the newer catcher for ``block_size`` suffixes, then the older one for the next ``block_size``.
        newest_starts = (
            np.arange(
                (first - min_period) >> block_bits,
                ((last - min_period) >> block_bits) + 1,
            )
            << block_bits
        )
        suffix_counts = np.diff(
            np.maximum(newest_starts + min_period, first), append=last + 1
        )
        candidates = []
        for lag in range(0, min_period, block_size):
            block_starts = np.maximum(newest_starts - lag, 0)
            matches = first + np.flatnonzero(
                np.repeat(
                    self._prints(block_starts, block_starts + block_size), suffix_counts
                )
                == suffix_hashes
            )
            starts = (((matches - min_period) >> block_bits) << block_bits) - lag
            candidates.append(
                np.array([starts, matches - starts])[
                    :, (starts >= 0) & (matches - starts < 2 * min_period)
                ]
            )
        return candidates

    def _follow(self, candidates: np.ndarray, block_size: int) -> np.ndarray:
        """Extend candidate blocks inside squares into runs. Return the candidates that later words may still complete."""
        starts, periods = candidates = candidates[
            :, ~self._absorbed(*candidates, block_size)
        ]
        required = np.maximum(2 * periods, self._min_length) - periods - block_size
        available = self.size - (starts + periods + block_size)
        matched_before = self._agreement(
            starts, periods, np.minimum(required, starts), -1
        )
        matched_after = self._agreement(
            starts + block_size,
            periods,
            np.minimum(required - matched_before, available),
            1,
        )
        is_square = matched_before + matched_after >= required
        pending = (
            np.array(self._merge(*candidates[:, is_square], block_size), np.int64)
            .reshape(-1, 2)
            .T
        )
        return np.hstack(
            [candidates[:, ~is_square & (matched_after == available)], pending]
        )

    def _absorbed(
        self, starts: np.ndarray, periods: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Return a mask of the candidates already covered by a known run. False negatives only cost time."""
        if not self._recent:
            return np.zeros(len(starts), bool)
        run_starts, run_ends, run_periods = np.array(sorted(self._recent)).T
        is_furthest = run_ends == np.maximum.accumulate(run_ends)
        run_starts = run_starts[is_furthest]
        run_ends = run_ends[is_furthest]
        run_periods = run_periods[is_furthest]
        run_indices = np.searchsorted(run_starts, starts, "right") - 1
        return (
            (run_indices >= 0)
            & (starts + periods + block_size <= run_ends[run_indices])
            & (periods % run_periods[run_indices] == 0)
        )

    def _agreement(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Binary search by fingerprint for how many words from each position recur a period later, up to ``limits``."""
        match_lengths = np.zeros(len(positions), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            probe_lengths = np.minimum(match_lengths + (1 << bit), limits)
            low, high = (
                (positions, positions + probe_lengths)
                if direction > 0
                else (positions - probe_lengths, positions)
            )
            match_lengths = np.where(
                self._prints(low, high) == self._prints(low + periods, high + periods),
                probe_lengths,
                match_lengths,
            )
        return match_lengths

    def _merge(
        self, starts: np.ndarray, periods: np.ndarray, block_size: int
    ) -> list[tuple[int, int]]:
        """Extend each square to its maximal run, skipping other squares inside it. Return the incomplete candidates."""
        # Shorter periods sort first, so a range that has already been seen is recorded with its smallest period.
        squares = np.sort((periods << 32) | starts)
        seen_ranges = {run[:2] for run in self._recent}
        index, pending = 0, []
        while index < len(squares):
            period, start = divmod(int(squares[index]), 1 << 32)
            run = Run(
                self._start(start, period), self._end(start + period, period), period
            )
            if run.end - run.start < max(2 * period, self._min_length):
                if run.end == self.size:
                    pending.append((start, period))
            elif run.end > self._old_size and run[:2] not in seen_ranges:
                seen_ranges.add(run[:2])
                self._recent.append(run)
            last_covered_start = max(run.end - period - block_size, start)
            index = squares.searchsorted((period << 32) | last_covered_start, "right")
        return pending

    def _start(self, position: int, period: int) -> int:
        """Scan backwards from ``position`` while words equal those a period later, and return the start offset."""
        return position - _common_prefix_length(
            self._words[:position][::-1], self._words[period : position + period][::-1]
        )

    def _end(self, position: int, period: int) -> int:
        """Scan forwards from ``position`` while words equal those a period earlier, and return the end offset."""
        return position + _common_prefix_length(
            self._words[position : self.size],
            self._words[position - period : self.size - period],
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time proportional to the result."""
    low, high = 0, _INITIAL_SCAN_LENGTH
    while low < len(left):
        mismatches = left[low:high] != right[low:high]
        if mismatches[index := int(mismatches.argmax())]:
            return low + index
        low, high = high, 4 * high
    return len(left)

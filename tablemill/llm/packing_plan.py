"""Plan which chunk lengths are packed into the same sequence, using only a length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The cost depends on the number of length
buckets, not on the number of chunks.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np

Pattern = tuple[int, ...]

# Chunks of a length this rare are often duplicates of one document, so they are never packed into the same sequence.
_SMALL_CHUNK_COUNT = 8


def plan_sequences(
    histogram: np.ndarray, max_depth: int = 3, num_buckets: int = 256
) -> list[tuple[Pattern, int]]:
    """Return length patterns and their repeat counts, such that every chunk is assigned exactly one slot.

    ``histogram[length]`` is the number of chunks of each length, starting at 1. Its last index is the sequence
    capacity. Chunks that ``plan_least_squares`` leaves unassigned are packed best-fit by their exact length.
    """
    plan = plan_least_squares(histogram, max_depth, num_buckets)
    remaining = histogram.tolist()
    for pattern, repeats in plan:
        for length in pattern:
            remaining[length] -= repeats
    return plan + _best_fit_decreasing(remaining)


def plan_least_squares(
    histogram: np.ndarray, max_depth: int = 3, num_buckets: int = 256
) -> list[tuple[Pattern, int]]:
    """Return patterns of up to ``max_depth`` chunks that fill a sequence, with rounded least-squares repeat counts.

    To limit the number of patterns, lengths are rounded up into ``num_buckets`` buckets while solving.
    """
    max_length = len(histogram) - 1
    bucket_width = math.ceil(max_length / num_buckets)
    capacity = max_length // bucket_width
    queues = defaultdict(deque)
    for length in np.flatnonzero(histogram).tolist():
        queues[min(math.ceil(length / bucket_width), capacity)].append(
            (length, int(histogram[length]))
        )
    patterns = list(enumerate_packing_patterns(sorted(queues), capacity, max_depth))
    remaining = [
        sum(count for _, count in queues[size]) for size in range(capacity + 1)
    ]
    pattern_matrix = np.zeros((len(patterns), capacity + 1))
    for row, pattern in zip(pattern_matrix, patterns):
        np.add.at(row, list(pattern), 1)
    solution = non_negative_least_squares(pattern_matrix.T, np.array(remaining, float))

    plan = []
    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        size_counts = Counter(patterns[index])
        repeats = min(
            round(solution[index]),
            *(remaining[size] // count for size, count in size_counts.items()),
        )
        for size, count in size_counts.items():
            remaining[size] -= count * repeats
        slots = [_dequeue_chunks(queues[size], repeats) for size in patterns[index]]
        while slots[0]:
            num_sequences = min(slot[0][1] for slot in slots)
            lengths = tuple(
                _dequeue_chunks(slot, num_sequences)[0][0] for slot in slots
            )
            if all(
                lengths.count(length) == 1 or histogram[length] > _SMALL_CHUNK_COUNT
                for length in lengths
            ):
                plan.append((lengths, num_sequences))
    return plan


def enumerate_packing_patterns(
    sizes: Sequence[int], capacity: int, max_depth: int
) -> Iterator[Pattern]:
    """Yield every multiset of up to ``max_depth`` of the ascending ``sizes`` that sums to exactly ``capacity``."""
    if capacity in sizes:
        yield (capacity,)
    if max_depth > 1:
        for index, size in enumerate(sizes):
            if 2 * size > capacity:
                break
            for rest in enumerate_packing_patterns(
                sizes[index:], capacity - size, max_depth - 1
            ):
                yield size, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    rows, columns = np.nonzero(matrix)
    entries = matrix[rows, columns]
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        residual = target - matrix[:, active] @ solution[active]
        neg_gradient = np.bincount(columns, entries * residual[rows], len(solution))
        neg_gradient[active] = 0
        if neg_gradient.max(initial=0) <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while True:
            submatrix = matrix[:, active]
            current = solution[active]
            optimum = np.linalg.solve(submatrix.T @ submatrix, submatrix.T @ target)
            if not (negative := optimum < 0).any():
                solution[active] = optimum
                break
            # Step towards the unconstrained optimum until an entry reaches zero, then remove it from the active set.
            step_sizes = np.divide(
                current,
                current - optimum,
                out=np.full(len(optimum), np.inf),
                where=negative,
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (optimum - current), 0
            )
            solution[active[step_sizes.argmin()]] = 0
            active = np.delete(active, step_sizes.argmin())
    return solution


def _dequeue_chunks(
    queue: deque[tuple[int, int]], num_chunks: int
) -> deque[tuple[int, int]]:
    """Pop the first ``num_chunks`` chunks from a queue of ``(length, count)`` pairs and return them in that format."""
    dequeued = deque()
    while num_chunks:
        length, count = queue.popleft()
        if count > num_chunks:
            queue.appendleft((length, count - num_chunks))
        dequeued.append((length, min(count, num_chunks)))
        num_chunks -= dequeued[-1][1]
    return dequeued


def _best_fit_decreasing(histogram: Sequence[int]) -> list[tuple[Pattern, int]]:
    """Run best-fit-decreasing bin packing, processing all sequences with the same pattern at once."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        remaining, deferred = histogram[size], []
        is_rare = remaining <= _SMALL_CHUNK_COUNT
        while remaining:
            space = next(
                (space for space in range(size, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, available = (
                bins_by_space[space].pop() if space < capacity else ((), remaining)
            )
            per_bin = 1 if is_rare else min(space // size, remaining)
            repeats = min(available, remaining // per_bin)
            (deferred if is_rare else bins_by_space[space - per_bin * size]).append(
                (pattern + (size,) * per_bin, repeats)
            )
            if pattern and repeats < available:
                bins_by_space[space].append((pattern, available - repeats))
            remaining -= per_bin * repeats
        for pattern, repeats in deferred:
            bins_by_space[capacity - sum(pattern)].append((pattern, repeats))
    return [entry for space in sorted(bins_by_space) for entry in bins_by_space[space]]

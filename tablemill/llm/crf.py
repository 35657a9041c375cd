"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Sequences are concatenated, and each timestep is vectorized across all of them. Label 0 is the background label, which
also implicitly precedes and follows every sequence.
"""

from functools import reduce

import numpy as np

from tablemill.llm.arrays import lengths_to_bounds, concat_ranges, run_starts

_PIECE = 128


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each position's label on the best path, given emission ``scores`` and ``transitions[from, to]`` scores.

    Where the background label leads by more than any transitions could offset, it must be on the best path. Only the
    segments between such positions are decoded, and long segments are split into chunks and decoded as a batch.
    """
    max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    is_ambiguous = np.zeros(len(scores), bool)
    for label in range(1, len(transitions)):
        is_ambiguous |= scores[:, label] + max_gains[label] > scores[:, 0]
    positions = np.flatnonzero(is_ambiguous)
    labels = np.zeros(len(scores), np.int64)
    segment_starts = run_starts(
        positions - np.arange(len(positions)),
        np.searchsorted(bounds, positions, "right"),
    )
    labels[positions] = _decode_best_paths(
        scores[positions], np.append(segment_starts, len(positions)), transitions
    )
    return labels


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected count of each transition."""
    exp_transitions = np.exp(transitions)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    timesteps = _positions_by_timestep(bounds)
    prev_forward, forward = np.zeros((2, *scores.shape))
    for step, positions in enumerate(timesteps):
        prev_forward[positions] = (
            forward[positions - 1] if step else np.eye(len(exp_transitions))[0]
        )
        unnormalized = prev_forward[positions] @ exp_transitions * exp_scores[positions]
        forward[positions] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    backward = np.tile(exp_transitions[:, 0], (len(scores), 1))
    for positions in reversed(timesteps[1:]):
        unnormalized = exp_scores[positions] * backward[positions] @ exp_transitions.T
        backward[positions - 1] = unnormalized / unnormalized.sum(axis=1, keepdims=True)

    weighted_backward = exp_scores * backward
    weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
        axis=1, keepdims=True
    )
    marginals = prev_forward @ exp_transitions * weighted_backward
    expected_counts = prev_forward.T @ weighted_backward * exp_transitions
    expected_counts[:, 0] += marginals[bounds[1:][np.diff(bounds) > 0] - 1].sum(axis=0)
    return marginals, expected_counts


def count_transitions(
    labels: np.ndarray, bounds: np.ndarray, label_count: int
) -> np.ndarray:
    """Count the occurrences of each transition in labelled sequences."""
    padded = np.insert(
        labels, lengths_to_bounds(np.diff(bounds)[np.diff(bounds) > 0]), 0
    )
    return np.bincount(
        padded[:-1] * label_count + padded[1:], minlength=label_count**2
    ).reshape(label_count, -1)


def _positions_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, its position in every sequence that is long enough."""
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _decode_best_paths(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Split long sequences into chunks, resolve the label at each boundary, then decode all chunks as a batch."""
    chunk_counts = -(-np.diff(bounds) // _PIECE)
    chunk_indices = concat_ranges(0, chunk_counts)
    starts = np.repeat(bounds[:-1], chunk_counts) + _PIECE * chunk_indices
    ends = np.append(starts[1:], len(scores))[: len(starts)]
    best = scores.astype(np.float64)
    prev_labels = np.zeros(len(starts), np.int64)
    is_split = np.repeat(chunk_counts > 1, chunk_counts)
    if is_split.any():
        end_labels = _decode_boundary_labels(
            scores,
            starts[is_split],
            ends[is_split],
            chunk_indices[is_split] == 0,
            transitions,
        )
        best[ends[is_split] - 1] += np.where(
            np.eye(len(transitions), dtype=bool), 0, -np.inf
        )[end_labels]
        prev_labels[is_split] = np.roll(end_labels, 1) * (chunk_indices[is_split] > 0)

    timesteps = _positions_by_timestep(np.append(starts, len(scores)))
    best[starts] += transitions[prev_labels]
    for positions in timesteps[1:]:
        best[positions] += _advance(best[positions - 1].T, transitions).T
    labels, next_labels = np.zeros((2, len(scores)), np.int64)
    for step, positions in reversed(list(enumerate(timesteps))):
        labels[positions] = (
            best[positions] + transitions.T[next_labels[positions]]
        ).argmax(axis=1)
        if step:
            next_labels[positions - 1] = labels[positions]
    return labels


def _decode_boundary_labels(
    scores: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_sequence_start: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return each chunk's last label on the best path. ``is_sequence_start`` marks the first chunk of each sequence."""
    # chunk_scores[last label, label before the chunk, chunk] is the score of the best path through the chunk.
    chunk_scores = transitions.T[:, :, None] + scores[starts].T[:, None]
    for step in range(1, _PIECE):
        next_scores = (
            _advance(chunk_scores, transitions)
            + scores.take(starts + step, axis=0, mode="clip").T[:, None]
        )
        np.copyto(chunk_scores, next_scores, where=starts + step < ends)

    initial_scores = np.where(np.arange(len(transitions)) == 0, 0, -np.inf)
    path_scores = initial_scores
    backpointers = []
    terminal_labels = []
    for chunk, is_first in enumerate(is_sequence_start):
        totals = chunk_scores[:, :, chunk] + (
            initial_scores if is_first else path_scores
        )
        path_scores = totals.max(axis=1)
        backpointers.append(totals.argmax(axis=1))
        terminal_labels.append((path_scores + transitions[:, 0]).argmax())
    end_labels = np.array(terminal_labels)
    for chunk in np.flatnonzero(~is_sequence_start)[::-1]:
        end_labels[chunk - 1] = backpointers[chunk][end_labels[chunk]]
    return end_labels


def _advance(best: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Apply one Viterbi transition step to get the best score for each next label. Labels are on the first axis."""
    return reduce(
        np.maximum,
        (
            np.add.outer(transition_row, prev_scores)
            for transition_row, prev_scores in zip(transitions, best)
        ),
    )

"""Plan sequence packing from a histogram of item lengths (based on Krell et al. 2021).

Only the histogram is needed, so the cost is independent of the number of items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_DEPTH = 3
_TOLERANCE = 1e-10


class PackingPattern(NamedTuple):
    """The item lengths packed into one window, and the number of windows that use this combination."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packs(histogram: np.ndarray, max_gap: int) -> list[PackingPattern]:
    """Return packing patterns for ``histogram[n]`` items of length ``n``, in windows of ``len(histogram) - 1``.

    Non-negative least squares finds how often to repeat each combination of up to three lengths that
    fills a window. Items remaining after rounding are packed greedily. Items that fit only into windows
    with more than ``max_gap`` padding are omitted, and the plan never uses more items than are available.
    """
    combinations = exact_fit_combinations(len(histogram) - 1)
    solution = nonnegative_least_squares(combinations, histogram)
    remaining, patterns = histogram.copy(), []
    for index in np.argsort(-solution, kind="stable")[
        : np.count_nonzero(solution >= 0.5)
    ]:
        lengths = tuple(int(length) for length in combinations[index] if length)
        patterns.append(_allocate_pattern(remaining, lengths, round(solution[index])))
    return [
        pattern
        for pattern in (*patterns, *_greedy_patterns(remaining, max_gap))
        if pattern.repeats
    ]


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the repeat count for each zero-padded combination of lengths that best fits the histogram.

    Uses the Lawson-Hanson active set method. The solution uses no more combinations than
    there are lengths, which keeps the rounding error small.
    """
    matrix = np.zeros((len(combinations), len(histogram)))
    np.add.at(matrix, (np.arange(len(combinations))[:, None], combinations), 1)
    matrix[:, 0] = 0
    scale = max(histogram.max(), 1)
    target = histogram / scale
    support = np.empty(0, int)
    repeats = np.empty(0)
    for _ in range(10 * len(histogram)):
        residual = target - repeats @ matrix[support]
        residual[0] = 0
        neg_gradient = residual[combinations].sum(axis=1)
        neg_gradient[support] = 0
        if neg_gradient.max() <= _TOLERANCE:
            break
        support = np.append(support, neg_gradient.argmax())
        repeats = np.append(repeats, 0)
        while (unconstrained := _solve_least_squares(matrix[support], target)).min(
            initial=1
        ) <= 0:
            # Step towards the unconstrained solution until a count reaches zero, then drop that combination.
            is_nonpositive = unconstrained <= 0
            repeats += (unconstrained - repeats) * np.min(
                repeats[is_nonpositive]
                / (repeats - unconstrained + _TOLERANCE**2)[is_nonpositive]
            )
            keep_mask = ~is_nonpositive | (repeats > _TOLERANCE)
            support = support[keep_mask]
            repeats = repeats[keep_mask]
        repeats = unconstrained
    return np.bincount(support, repeats * scale, len(combinations))


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations, with a small ridge term in case rounding makes rows linearly dependent."""
    return np.linalg.solve(
        matrix @ matrix.T + 1e-12 * np.eye(len(matrix)), matrix @ target
    )


def exact_fit_combinations(window: int) -> np.ndarray:
    """Return one zero-padded row per combination of up to ``_MAX_DEPTH`` lengths that sums to ``window``."""

    def generate_combinations(
        capacity: int, max_length: int, depth: int
    ) -> Iterator[tuple[int, ...]]:
        if capacity == 0:
            yield (0,) * depth
        elif depth:
            for length in range(min(capacity, max_length), (capacity - 1) // depth, -1):
                yield from (
                    (length, *rest)
                    for rest in generate_combinations(
                        capacity - length, length, depth - 1
                    )
                )

    return np.array(list(generate_combinations(window, window, _MAX_DEPTH)))


def _greedy_patterns(remaining: np.ndarray, max_gap: int) -> Iterator[PackingPattern]:
    """Fill windows with the longest items that fit, repeating each pattern until its items run out."""
    while remaining[1:].any():
        capacity, lengths = len(remaining) - 1, []
        for length in np.flatnonzero(remaining[1:])[::-1] + 1:
            count = min(remaining[length], capacity // length)
            lengths += [int(length)] * count
            capacity -= length * count
        if capacity <= max_gap:
            yield _allocate_pattern(remaining, tuple(lengths), remaining[lengths[0]])
        else:
            remaining[lengths[0]] = 0


def _allocate_pattern(
    remaining: np.ndarray, lengths: tuple[int, ...], repeats: int
) -> PackingPattern:
    """Allocate up to ``repeats`` windows of these lengths, subtracting their items from ``remaining`` in place."""
    repeats = int(
        min(
            repeats,
            *(remaining[length] // lengths.count(length) for length in set(lengths)),
        )
    )
    np.subtract.at(remaining, list(lengths), repeats)
    return PackingPattern(lengths, repeats)

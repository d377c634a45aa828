"""NumPy routines for word shingle sets, MinHash signatures and exact Jaccard similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierwise.llm.tasks import lengths_to_offsets, changes, equal_value_slices
from tierwise.llm.words import Words, mix64, window_hashes

_SHINGLE_BLOCK_SIZE = 2**16
_COLUMN_BLOCK_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(shingles[changes(shingles)])
        else:
            sets.append(
                window_hashes(word_hashes[start:end], end - start)
                if end > start
                else np.zeros(1, np.uint64)
            )
    return sets


def minhash_signatures(
    sets: list[np.ndarray], num_permutations: int, seed: int
) -> np.ndarray:
    """Return one MinHash byte per set and permutation. Collision probability is at least the Jaccard similarity."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=num_permutations, dtype=np.uint32
        )
        | 1
    )
    sizes = np.array([len(shingles) for shingles in sets])
    min_hashes = np.empty((num_permutations, len(sets)), np.uint32)
    for block in equal_value_slices(np.cumsum(sizes) // _SHINGLE_BLOCK_SIZE):
        shingles, starts = (
            np.concatenate(sets[block]).astype(np.uint32) | 1,
            lengths_to_offsets(sizes[block])[:-1],
        )
        permuted = np.empty_like(shingles)
        for multiplier, row in zip(multipliers, min_hashes[:, block]):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
    return np.ascontiguousarray(mix64(min_hashes.astype(np.uint64)).astype(np.uint8).T)


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarities by multiplying indicator matrices of the shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    blocks, columns = np.divmod(np.cumsum(is_first[is_shared]) - 1, _COLUMN_BLOCK_SIZE)
    intersections = np.zeros((len(sets), len(sets)))
    for block in equal_value_slices(blocks):
        indicators = np.zeros((len(sets), columns[block.stop - 1] + 1), np.float32)
        indicators[set_indices[block], columns[block]] = 1
        intersections += indicators @ indicators.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_within_core(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether the set is close enough to ``centre`` to meet ``threshold`` with every other such set.

    Two sets that lack m and m' of the centre's c shingles and add e and e' others have a similarity
    of at least (c - m - m') / (c + e + e'). Each set may use half of the slack that the threshold allows.
    """
    num_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    return (len(centre) - num_shared) + threshold * (len(shingles) - num_shared) < (
        1 - threshold
    ) * len(centre) / 2

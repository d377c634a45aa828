"""Vectorised word splitting and hashing on NumPy arrays, without allocating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierwise.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes from ``low`` to ``high`` inclusive. Smaller bytes wrap around in the subtraction."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~in_range(data, "\t", "\r")


def is_ascii_alnum(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return (
        in_range(data, "a", "z") | in_range(data, "A", "Z") | in_range(data, "0", "9")
    )


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.

    Each text in ``data`` has one trailing space. ``text_bounds`` holds the texts' byte offsets, including that space.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> Self:
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_bounds = from_binary_array(padded_texts)
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def as_array(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        return from_binary_array(
            pc.binary_join_element_wise(self.as_array(), b"", b" ")
        )

    def texts_without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        text_ends = self.text_bounds[1:] - 1
        removed_indices = np.flatnonzero(remove_mask)
        text_indices = np.searchsorted(self.bounds, removed_indices, "right") - 1
        next_starts = np.append(self.starts, len(self.data))[removed_indices + 1]
        lengths = (
            np.minimum(next_starts, text_ends[text_indices])
            - self.starts[removed_indices]
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[text_ends] = keep_mask[
            concat_ranges(self.starts[removed_indices], lengths)
        ] = False
        sizes = (
            np.diff(self.text_bounds)
            - 1
            - np.bincount(text_indices, lengths, len(text_ends)).astype(np.int64)
        )
        return to_binary_array(self.data[keep_mask], lengths_to_offsets(sizes))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its prefix. All words are hashed together in 8-byte blocks."""
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = np.arange(len(lengths))
        positions, remaining_bytes = self.starts, lengths
        for _ in range(_LONG_WORD_BYTES // 8):
            block = (
                uint64_view[positions]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            still_pending = np.flatnonzero(remaining_bytes > 8)
            pending = pending[still_pending]
            positions = positions[still_pending] + 8
            remaining_bytes = remaining_bytes[still_pending] - 8
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[
                    self.starts[word_idx] : self.starts[word_idx] + lengths[word_idx]
                ]
            )
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window (n-gram) of ``width`` words."""
    num_windows = max(0, len(word_hashes) - width + 1)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)

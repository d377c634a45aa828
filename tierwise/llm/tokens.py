"""Tokenize texts with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word.

Most tokenizers never merge across a word boundary, so a text can be split into pieces and their token
ids concatenated. Caching is effective because most pieces in a corpus are duplicates.
"""

import os
import uuid
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tierwise.llm.tasks import to_binary_array, lengths_to_offsets, from_binary_array
from tierwise.llm.words import in_range, is_ascii_alnum

_MAX_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 256
# Covers every kind of split point. If splitting changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's one, two.Three  of\tthe 4.5\n\nÉcole... e.g. (in New York).\r\n x,y 中文 。 ,\n"


@dataclass(frozen=True)
class Encoding:
    """A vocabulary file accessible to every executor, and the token id appended to each document.

    No special tokens are added. Each worker's token cache is scoped to a single ``job``.
    """

    path: str
    end_id: int
    job: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids (little-endian uint16 if they fit, else uint32) and the text offsets."""
        return _get_encoder(self).encode(texts)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_crc32(packed: pa.Array, counts: pa.Array) -> pa.Array:
    """Compute the unsigned CRC-32 of each row's packed ids, cast to uint32 regardless of their stored width."""
    data, offsets = from_binary_array(packed)
    rows = map(unpacked, np.split(data, offsets[1:-1]), counts.to_pylist())
    return pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64())


def unpacked(ids: bytes | np.ndarray, count: int) -> np.ndarray:
    """Unpack ``count`` token ids from one value of a binary ``ids`` column."""
    return np.frombuffer(ids, f"<u{len(ids) // count}")


class _CachingEncoder:
    """Caches the token ids of the first pieces seen, up to a size limit. Frequent pieces tend to appear early."""

    def __init__(self, encoding: Encoding):
        self._tokenizer = Tokenizer.from_file(encoding.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = encoding.end_id
        self._type = np.dtype(
            "<u2"
            if max(encoding.end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        # Segments between special tokens are encoded independently, so a separator lets one call batch many pieces.
        self._separator = f"\0{encoding.job.hex[:12]}\1"
        self._tokenizer.add_special_tokens([self._separator])
        self._pieces, self._ids = pa.array([], pa.binary()), self._ids_of_new([])
        split_probe_ids = self._ids_of_new(
            _split_texts(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        )
        self._may_cut = (
            split_probe_ids.flatten() == self._ids_of_new([_PROBE_TEXT]).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            pieces, piece_offsets = _split_texts(texts)
        else:
            pieces = to_binary_array(*from_binary_array(texts))
            piece_offsets = np.arange(len(texts) + 1)
        dict_encoded = pc.dictionary_encode(pieces)
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[piece_offsets]
        return np.insert(
            ids.flatten().to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        # Build the hash table on this batch's pieces rather than on the much larger cache.
        batch_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self._ids, self._ids_of_new(cache_misses.cast(pa.string()).to_pylist())]
        )
        if self._pieces.nbytes + cache_misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _ids_of_new(self, pieces: list[str]) -> pa.ListArray:
        id_chunks = [np.empty(0, np.uint32)]
        for batch in batched(pieces, _PIECES_PER_CALL):
            joined = self._separator.join([*batch, ""])
            (encoded,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        is_separator = ids == self._tokenizer.token_to_id(self._separator)
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32),
            ids[~is_separator].astype(self._type),
        )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts, returning the pieces and each text's offsets into them. Whitespace runs are never split."""
    data, offsets = from_binary_array(texts)
    is_visible = in_range(data, "!", "~")
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    starts_visible_char = is_visible | in_range(data, "\xc3", "\xe0") | (data >= 0xE4)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & starts_visible_char[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= (
        is_ascii_alnum(data)[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

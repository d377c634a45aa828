"""Store token ids as length-delimited binary records, with an index for random access.

All numbers are little-endian. A ``.records`` file is a sequence of frames:

    length: uint64 | checksum of length: uint32 | payload: length bytes | checksum of payload: uint32

A payload is ``doc_id: int64 | has an id: bool | bytes per token id: uint8`` followed by the token ids.
Checksums are CRC-32, masked so that they remain effective on data with embedded checksums.
The ``.index`` sidecar file has ``byte offset: uint64 | token offset: uint64`` for each frame and
for the end of the file. The Parquet table ``manifest`` lists the files in order.

Each task attempt writes uniquely named files, and only the attempts that Spark commits appear in
the manifest. Readers therefore never see partial output from a lost executor.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, make_valid_utf8, xxhash64

from tierwise.llm.frames import deterministic_rand, with_exclusive_prefix_sum
from tierwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    equal_value_slices,
    map_texts,
    ship_library,
)
from tierwise.llm.tokens import Encoding
from tierwise.session import get_shuffle_partitions
from tierwise.storage.files import HadoopFileSystem

_LENGTH, _CHECKSUM, _PAYLOAD_HEAD, _INDEX_ENTRY = map(
    struct.Struct, ("<Q", "<I", "<q?B", "<QQ")
)
# The conventional rotation and constant that record formats use for CRC masking.
_MASK_ROTATION, _MASK_DELTA = 15, 0xA282EAD8

_MANIFEST_SCHEMA = "part long, name string, records long, tokens long"
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_PARTS_PER_SLICE = 1024


class CorruptRecord(ValueError):
    """Raised when a file does not match its checksums, its index or the manifest."""


def write_records(docs: DataFrame, folder: str, encoding: Encoding) -> None:
    """Write one record per row, in ascending ``doc_id`` order, to a folder that has no manifest yet.

    Null ids sort first, and duplicate ids are ordered by a hash of the text. An empty text is encoded
    as just the end-of-document token. Executors must be able to access ``folder`` through PyArrow.
    """
    folder = HadoopFileSystem(docs.sparkSession, folder).absolute(folder)
    df = docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
    sorted_df = df.repartitionByRange("doc_id", xxhash64("text")).sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    manifest = map_texts(
        sorted_df,
        partial(_write_part, folder, encoding),
        _MANIFEST_SCHEMA,
        2 * CHUNK_BYTES,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records as (doc_id, start, n_tokens, ids), where ``start`` is the global token offset.

    If ``shuffle_seed`` is set, both the files and the records within each file are read in random
    order. Every checksum is verified, and corruption fails the job with ``CorruptRecord``.
    """
    return map_records(
        spark,
        folder,
        iter,
        "doc_id long, start long, n_tokens long, ids binary",
        shuffle_seed,
    )


def map_records(
    spark: SparkSession,
    folder: str,
    map_fn: Callable[[Batches], Batches],
    schema: str,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Like ``read_records(...).mapInArrow(map_fn, schema)``, but read and map in one Python worker instead of two."""
    ship_library(spark)
    folder = HadoopFileSystem(spark, folder).absolute(folder)
    parts = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    parts = parts.withColumn("slice", floor(col("part") / _PARTS_PER_SLICE))
    parts = with_exclusive_prefix_sum(
        parts, "start", col("tokens"), [], ["slice"], ["part"]
    )
    sort_key = (
        col("part")
        if shuffle_seed is None
        else deterministic_rand(shuffle_seed, "part")
    )
    parts = parts.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return parts.mapInArrow(
        lambda batches: map_fn(_read_parts(folder, shuffle_seed, batches)), schema
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    rotated = checksum >> _MASK_ROTATION | checksum << 32 - _MASK_ROTATION
    return _CHECKSUM.pack((rotated + _MASK_DELTA) % 2**32)


def _frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _write_part(folder: str, encoding: Encoding, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    num_records = num_bytes = num_tokens = 0
    with (
        fs.open_output_stream(
            f"{root}/{name}.records", buffer_size=CHUNK_BYTES
        ) as records_file,
        fs.open_output_stream(
            f"{root}/{name}.index", buffer_size=CHUNK_BYTES
        ) as index_file,
    ):
        for batch in chain([first_batch], batches):
            ids, offsets = encoding.encode(batch["text"])
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                index_file.write(_INDEX_ENTRY.pack(num_bytes, num_tokens))
                header = _PAYLOAD_HEAD.pack(
                    doc_id or 0, doc_id is not None, ids.itemsize
                )
                num_bytes += records_file.write(
                    _frame_record(header + ids[start:end].tobytes())
                )
                num_records, num_tokens = num_records + 1, num_tokens + end - start
        index_file.write(_INDEX_ENTRY.pack(num_bytes, num_tokens))
    yield pa.record_batch(
        {
            "part": [partition_id],
            "name": [name],
            "records": [num_records],
            "tokens": [num_tokens],
        }
    )


def _read_parts(folder: str, shuffle_seed: int | None, batches: Batches) -> Batches:
    fs, root = _resolve_filesystem(folder)
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{root}/{part['name']}"
        with fs.open_input_stream(f"{path}.index") as file:
            index_bytes = file.read()
        if len(index_bytes) != (part["records"] + 1) * _INDEX_ENTRY.size:
            raise CorruptRecord(
                f"{path}.index does not list the {part['records']} records of the manifest."
            )
        index = np.frombuffer(index_bytes, "<i8").reshape(-1, 2) + [0, part["start"]]
        order = np.arange(part["records"])
        if shuffle_seed is not None:
            np.random.default_rng([shuffle_seed, part["part"]]).shuffle(order)
        with fs.open_input_file(f"{path}.records") as file:
            for chunk in equal_value_slices(
                np.cumsum(np.diff(index[:, 0])[order]) // CHUNK_BYTES
            ):
                yield pa.record_batch(
                    list(zip(*_read_frames(file, path, index, order[chunk]))),
                    _RECORD_SCHEMA,
                )


def _read_frames(
    file: pa.NativeFile, path: str, index: np.ndarray, record_indices: np.ndarray
) -> Iterator[tuple]:
    for (offset, start), (end_offset, end) in zip(
        index[record_indices].tolist(), index[record_indices + 1].tolist()
    ):
        frame = (
            file.read_at(end_offset - offset, offset)
            if 0 <= offset < end_offset <= file.size()
            else b""
        )
        payload = frame[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
        if frame != _frame_record(payload):
            raise CorruptRecord(
                f"The frame at byte {offset} of {path}.records is damaged."
            )
        doc_id, has_id, bytes_per_token = _PAYLOAD_HEAD.unpack_from(payload)
        ids = payload[_PAYLOAD_HEAD.size :]
        if len(ids) != (end - start) * bytes_per_token:
            raise CorruptRecord(
                f"{path}.index has a wrong token count for the frame at byte {offset}."
            )
        yield doc_id if has_id else None, start, end - start, ids

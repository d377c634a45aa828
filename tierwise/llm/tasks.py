"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.session import new_scratch_path
from tierwise.storage.files import HadoopFileSystem

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so texts are processed in chunks.
CHUNK_BYTES = 2 * 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = (
        f"{new_scratch_path(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    fs = HadoopFileSystem(spark, path)
    fs.create_bytes(path, archive.getvalue())
    sc.addPyFile(fs.absolute(path))
    _shipped_contexts.add(sc)


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``chunk_bytes`` of ``text``. Individual texts are never split."""
    ship_library(df.sparkSession)

    def process_in_chunks(batches: Batches) -> Batches:
        yield from func(
            batch[chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"], chunk_bytes)
        )
        # The Python worker is reused, and its next task may need the memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_in_chunks, schema)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterable[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return equal_value_slices((np.cumsum(sizes) - sizes) // chunk_bytes)


def equal_value_slices(values: np.ndarray) -> Iterable[slice]:
    """Return a slice for each run of consecutive equal values."""
    return (
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(changes(values)).tolist(), len(values)]
        )
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the byte ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary or string array, inverting ``to_binary_array``. Nulls are empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

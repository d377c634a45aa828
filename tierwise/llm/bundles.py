"""Shuffle large numbers of small integer records as compressed bundles instead of individual rows.

Partitioning directly into millions of buckets would leave about one entry per bundle. Instead, the
bucket ID is split into radix digits, and each shuffle stage (hop) partitions on one digit. Every step
then handles about one bucket's worth of entries and emits a bounded number of bundles at any corpus size.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tierwise.llm.tasks import equal_value_slices

BUNDLE_SCHEMA = "place long, width long, data binary"
_ARROW_BUNDLE_SCHEMA = pa.schema(
    {"place": pa.int64(), "width": pa.int64(), "data": pa.binary()}
)


@dataclass(frozen=True)
class Router:
    """Routes entries to one of ``fan_out ** hops`` buckets through a multi-stage shuffle."""

    fan_out: int
    hops: int

    @classmethod
    def for_at_least(cls, min_buckets: int, max_fan_out: int) -> Self:
        hops = max(1, math.ceil(math.log(min_buckets, max_fan_out)))
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    def send(self, entries: np.ndarray, hashes: np.ndarray, sender_id: int) -> pa.Table:
        """Hash-partition entries into first-hop bundles. Each row of ``entries`` holds one int64 column.

        ``sender_id`` can be any integer that is evenly distributed across senders.
        """
        num_buckets = self.fan_out**self.hops
        return self._hop(
            np.vstack([(hashes % num_buckets).view(np.int64), entries]),
            sender_id % num_buckets,
            0,
        )

    def deliver(self, bundles: DataFrame) -> GroupedData:
        """Run the remaining hops and group the bundles by destination bucket."""
        for hop in range(1, self.hops):
            bundles = self._forwarded(bundles, hop)
        return bundles.groupBy("place")

    def _forwarded(self, bundles: DataFrame, hop: int) -> DataFrame:
        def forward(group: pa.Table) -> pa.Table:
            return self._hop(
                _unpack_bundles(group, group["width"][0].as_py()),
                group["place"][0].as_py(),
                hop,
            )

        return bundles.groupBy("place", "width").applyInArrow(forward, BUNDLE_SCHEMA)

    def _hop(
        self, keyed_entries: np.ndarray, current_bucket: int, hop: int
    ) -> pa.Table:
        """Bundle entries by this hop's bucket digit, splitting values into byte planes for better compression."""
        stride = self.fan_out**hop
        compressor = zstandard.ZstdCompressor(level=1)
        digits = (keyed_entries[0] // stride % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(digits, kind="stable")
        byte_planes = (
            keyed_entries.take(order, axis=1)
            .view(np.uint8)
            .reshape(*keyed_entries.shape, 8)
            .transpose(0, 2, 1)
        )
        bundles = [
            {
                "place": current_bucket
                + (
                    int(digits[order[run.start]])
                    - current_bucket // stride % self.fan_out
                )
                * stride,
                "width": len(keyed_entries),
                "data": compressor.compress(byte_planes[..., run].copy()),
            }
            for run in equal_value_slices(digits[order])
        ]
        return pa.Table.from_pylist(bundles, _ARROW_BUNDLE_SCHEMA)


def read_bucket_entries(bundles: pa.Table, num_columns: int) -> np.ndarray:
    """Unpack a bucket's entries that have ``num_columns`` columns, dropping the bucket ID."""
    return _unpack_bundles(bundles, num_columns + 1)[1:]


def _unpack_bundles(bundles: pa.Table, width: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((width, 0), np.int64)]
    for data in (
        bundles["data"].filter(bundles["width"].to_numpy() == width).to_pylist()
    ):
        byte_planes = np.frombuffer(decompressor.decompress(data), np.uint8).reshape(
            width, 8, -1
        )
        chunks.append(
            np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(np.int64)[
                ..., 0
            ]
        )
    return np.hstack(chunks)

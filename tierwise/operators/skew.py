"""Detect hot keys: keys with too many rows for a single task.

Sampling affects only how work is distributed. Operators return the same rows whichever keys are
flagged as hot. As in range partitioning, the data collected to the driver grows with the number of tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tierwise.operators.sizing import MAX_GROUP_ROWS, MIN_GROUP_ROWS, is_small
from tierwise.session import cut_lineage, get_shuffle_partitions

# A key is hot if it alone would fill a task. It is split into groups small enough to hash-partition evenly.
GROUPS_PER_TASK = 8

SAMPLED_ROWS_PER_GROUP = 16
_SAMPLE_SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys to split into groups of ``group_rows`` rows.

    ``pieces`` is the number of groups needed for the largest key. ``sample`` contains about
    ``SAMPLED_ROWS_PER_GROUP`` rows per group.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    group_rows: float = math.inf
    pieces: int = 1
    sample: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> Column:
        return expr(self._hash_sql)

    @property
    def contains_row(self) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(
            f"{self._hash_sql} IN ({hash_literals})" if hash_literals else "false"
        )

    @property
    def _hash_sql(self) -> str:
        return f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> HotKeys:
    """Sample the key columns and ``extra_columns`` in one scan, and return the keys that need splitting."""
    no_hot_keys = HotKeys(tuple(keys))
    if is_small(df):
        return no_hot_keys
    min_group_rows = MIN_GROUP_ROWS.of(df)
    fraction = _sample_fraction(min_group_rows)
    sample = cut_lineage(
        df.select(*keys, *extra_columns).sample(fraction, _SAMPLE_SEED)
    )

    avg_partition_rows = (
        sample.count() / fraction / get_shuffle_partitions(df.sparkSession)
    )
    rows_per_task = max(
        min_group_rows, min(avg_partition_rows, GROUPS_PER_TASK * MAX_GROUP_ROWS.of(df))
    )
    hot_key_counts = dict(
        sample.groupBy(no_hot_keys.key_hash)
        .count()
        .filter(col("count") > rows_per_task * fraction)
        .collect()
    )
    group_rows = max(min_group_rows, rows_per_task / GROUPS_PER_TASK)
    num_groups = math.ceil(
        max(hot_key_counts.values(), default=1) / fraction / group_rows
    )
    subsample = sample.sample(_sample_fraction(group_rows) / fraction, _SAMPLE_SEED + 1)
    return HotKeys(
        no_hot_keys.keys,
        tuple(sorted(hot_key_counts)),
        group_rows,
        num_groups,
        subsample,
    )


def _sample_fraction(group_rows: float) -> float:
    """Return the sampling fraction needed to reliably detect a group of this size."""
    return min(1.0, SAMPLED_ROWS_PER_GROUP / group_rows)

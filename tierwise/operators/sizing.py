"""DataFrame size estimates and the session thresholds used to choose an execution strategy.

Sizes and settings affect only how work is distributed, never the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tierwise.session import cut_lineage


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Below this on-disk size, processing the input in one task is faster than detecting its hot keys.
SMALL_INPUT_BYTES = Setting("spark.tierwise.smallInputBytes", 2 * 2**20)
# Keys with fewer rows than this are never split.
MIN_GROUP_ROWS = Setting("spark.tierwise.minGroupRows", 50_000)
# Maximum rows per group when splitting a hot key, regardless of input size.
MAX_GROUP_ROWS = Setting("spark.tierwise.maxGroupRows", 2_000_000)
# A join side whose measured in-memory size exceeds this is shuffled instead of broadcast.
MAX_BROADCAST_BYTES = Setting("spark.tierwise.maxBroadcastBytes", 64 * 2**20)


def is_small(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are too small for skew to matter. Does not trigger a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return size_bytes < SMALL_INPUT_BYTES.of(df)


def materialise_if_large(
    df: DataFrame, materialise_fn: Callable[[DataFrame], DataFrame] = cut_lineage
) -> DataFrame:
    """Materialise ``df`` if it is large, for operators that read large inputs repeatedly but small ones once."""
    return df if is_small(df) else materialise_fn(df)


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes, or -1 if broadcast joins are disabled in the session."""
    is_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return -1 if is_disabled else MAX_BROADCAST_BYTES.of(df)


def estimate_broadcast_row_bytes(columns: int) -> int:
    """Estimate the size of a row in a broadcast hash table, excluding variable-length data."""
    return 48 + 8 * columns


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``df`` and estimate its broadcast size in bytes in the same pass."""
    size_exprs = [str(estimate_broadcast_row_bytes(len(df.schema)))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    observation = Observation()
    materialised = cut_lineage(
        df.observe(observation, expr(f"sum({' + '.join(size_exprs)}) AS size"))
    )
    return materialised, observation.get["size"] or 0

"""Per-key window functions that tolerate heavily skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here each hot key is split into slices
of consecutive rows, which are sorted by different tasks. Values that a slice needs from the rest of its
key (such as the next row's value) come from one summary row per slice, and are added as an extra boundary
row, called a *seam*. The data is still shuffled only once, and without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tierwise.functions.text import sql_literal
from tierwise.operators import skew
from tierwise.session import cut_lineage

_POSITION = "__POSITION"
_SLICE = "__SLICE"
_GROUP = "__GROUP"
_SEAM = "__SEAM"
_BEFORE, _NO_SEAM, _AFTER = -1, 0, 1

_FULL_PRECISION_OPTIONS = """map(
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


@dataclass(frozen=True)
class KeyOrder:
    """A per-key row ordering: ascending by the ``order`` columns and then by ``ties``, with nulls first.

    ``cuts`` holds the JSON-encoded lower bounds of the hot key slices. Rows with equal ``order``
    values share a slice, so either end the ordering with a column that makes it unique, or check
    ``has_heap``.
    """

    hot: skew.HotKeys
    order: tuple[str, ...]
    ties: tuple[str, ...] = ()
    cuts: tuple[str, ...] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
    ) -> "KeyOrder":
        """Choose slice boundaries by sampling ``df``, which may be a cheaper proxy with the same distribution."""
        hot_keys = skew.detect_hot_keys(df, keys, order_by)
        unsliced = cls(hot_keys, tuple(order_by), tuple(ties))
        if not hot_keys:
            return unsliced
        positions = (
            hot_keys.sample.filter(hot_keys.contains_row)
            .select(unsliced._position.alias(_POSITION))
            .orderBy(_POSITION)
        )
        json_positions = [
            encoded
            for (encoded,) in positions.selectExpr(
                f"to_json({_POSITION}, {_FULL_PRECISION_OPTIONS})"
            ).collect()
        ]
        return replace(
            unsliced, cuts=tuple(json_positions[:: skew.SAMPLED_ROWS_PER_GROUP])
        )

    @property
    def has_heap(self) -> bool:
        """Whether more rows share one sort position than fit in a slice. No boundary can split such rows."""
        return len(set(self.cuts)) < len(self.cuts)

    def with_next(self, df: DataFrame, name: str) -> DataFrame:
        """Add the next row's value of the first order column, or null on a key's last row.

        That order column must not contain nulls.
        """
        return self._look(
            df.withColumn(name, col(self.order[0])), name, F.min, _next, _AFTER
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, or null on a key's first row."""
        return self._look(df.withColumn(name, value), name, self._last, _lag, _BEFORE)

    def with_max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` over the key's preceding rows."""
        return self._look(
            df.withColumn(name, value), name, F.max, _max_preceding, _BEFORE
        )

    def _look(
        self,
        df: DataFrame,
        name: str,
        aggregate_fn: Callable[[str], Column],
        window_fn: Callable[[str, WindowSpec], Column],
        seam_side: int,
    ) -> DataFrame:
        """Apply ``window_fn`` across slice summaries to build the boundary rows, then within each slice."""
        keys = self.hot.keys
        # Sorting by a numeric group id first is much cheaper than comparing keys with a common prefix.
        group_id = self.hot.key_hash
        order_by = [*self.order, *self.ties]
        if self.cuts:
            df = self._with_slice_number(df)
            slice_summaries = (
                df.filter(self.hot.contains_row)
                .groupBy(_SLICE, *keys)
                .agg(aggregate_fn(name).alias(name))
            )
            summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
            boundary_rows = slice_summaries.withColumns(
                {name: window_fn(name, summary_window), _SEAM: lit(seam_side)}
            )
            df = df.withColumn(_SEAM, lit(_NO_SEAM)).unionByName(
                boundary_rows, allowMissingColumns=True
            )
            group_id = group_id.bitwiseXOR(col(_SLICE))
            order_by = [_SEAM, *order_by]
        row_window = Window.partitionBy(_GROUP, *keys).orderBy(*order_by)
        df = df.withColumn(_GROUP, group_id).withColumn(
            name, window_fn(name, row_window)
        )
        return (df.filter(f"{_SEAM} = {_NO_SEAM}") if self.cuts else df).drop(
            _GROUP, _SLICE, _SEAM
        )

    def _last(self, name: str) -> Column:
        return max_by(name, struct(*self.order, *self.ties))

    @property
    def _position(self) -> Column:
        return struct(self.hot.key_hash.alias(_GROUP), *self.order)

    def _with_slice_number(self, df: DataFrame) -> DataFrame:
        """Add the slice number: the count of boundaries at or before a hot key's row, or 0 for other keys.

        The binary search resolves one bit per projection, so it stays within Spark's code generation.
        """
        position_type = df.select(self._position).schema[0].dataType.toNullable()
        position = when(self.hot.contains_row, self._position.cast(position_type))
        df = df.withColumns({_POSITION: position, _SLICE: lit(0)})
        boundaries_schema = sql_literal(f"array<struct<{position_type.toDDL()}>>")
        for bit in reversed(range(len(self.cuts).bit_length())):
            boundaries_json = sql_literal(
                f"[{','.join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])}]"
            )
            midpoint = f"get(from_json({boundaries_json}, {boundaries_schema}, {_FULL_PRECISION_OPTIONS}), {_SLICE})"
            df = df.withColumn(
                _SLICE, expr(f"{_SLICE} * 2 + if({_POSITION} >= {midpoint}, 1, 0)")
            )
        return df.drop(_POSITION)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a global 1-based row number, ascending with nulls first, without shuffling to a single partition."""
    partitioned = cut_lineage(
        df.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())
    )
    counts_by_partition = dict(partitioned.groupBy(_SLICE).count().collect())
    row_counts = [
        counts_by_partition.get(partition, 0)
        for partition in range(max(counts_by_partition, default=0))
    ]
    offset = expr(
        f"get(array({', '.join(f'{count}L' for count in accumulate(row_counts, initial=0))}), {_SLICE})"
    )
    local_row_number = row_number().over(Window.partitionBy(_SLICE).orderBy(*order_by))
    return partitioned.withColumn(name, offset + local_row_number).drop(_SLICE)


def _next(name: str, window: WindowSpec) -> Column:
    return lead(name).over(window)


def _lag(name: str, window: WindowSpec) -> Column:
    return lag(name).over(window)


def _max_preceding(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

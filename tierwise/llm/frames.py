"""DataFrame helpers shared by the corpus operators. They use built-in expressions only."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tierwise.session import cut_lineage, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

SLICE_COLUMNS = ("band", "slice")
_SLICES_PER_PARTITION = 8
_FRACTION_BITS = 53


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deterministic_rand(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the arguments, so it is stable across task retries."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def row_content_hash() -> Column:
    """Hash the nested ``row`` struct. Use as a final sort tiebreaker to keep ordering stable across task retries."""
    # Map columns cannot be hashed or sorted, so cast to string first.
    return xxhash64(col("row").cast("string"))


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``nest_input_columns`` and append ``result_cols``, replacing any input columns of the same name."""
    if not result_cols:
        return df.select("row.*")
    temp_col = f"results_{uuid.uuid4().hex}"
    return (
        df.select("row.*", struct(*result_cols).alias(temp_col))
        .drop(*result_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per ``doc_id``, plus all rows with a null id.

    Checks for duplicate ids first, to avoid shuffling the texts when there are none.
    """
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    candidates = nest_input_columns(
        docs.filter(has_id), doc_id=col("doc_id"), text=col("text")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    return restore_input_columns(
        candidates.withColumn("place", row_num).filter("place = 1")
    ).union(docs.filter(~has_id))


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its per-key aggregates without sending all rows of a hot key to one task.

    Spark splits a skewed partition only if it shuffles both sides for that join, so ``agg_df`` is materialised first.
    """
    return df.join(cut_lineage(agg_df).hint("merge"), join_keys, how)


def with_slices(df: DataFrame, fraction_col: str) -> DataFrame:
    """Bucket a uniform [0, 1] column into ``SLICE_COLUMNS``: enough slices to fill all partitions, in a few bands."""
    num_bands = math.isqrt(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    df = df.withColumn("slice", floor(col(fraction_col) * num_bands**2))
    return df.withColumn("band", expr(f"slice div {num_bands}"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    slice_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``slice_cols`` and then ``order_by``.

    To avoid processing a whole group in one task, each finest-grained slice is summed separately, then
    offset by a recursive prefix sum over the slice totals. Group and slice columns must not be null.
    """
    partition_cols = [*group_cols, *slice_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_within_slice = coalesce(F.sum(value).over(preceding_window), lit(0))
    if not slice_cols:
        return df.withColumn(output_col, sum_within_slice)
    offset_col = f"before_{slice_cols[-1]}"
    totals = cut_lineage(
        df.groupBy(*partition_cols).agg(F.sum(value).alias("slice_total"))
    )
    totals = with_exclusive_prefix_sum(
        totals,
        offset_col,
        col("slice_total"),
        group_cols,
        slice_cols[:-1],
        slice_cols[-1:],
    )
    joined = df.join(totals.drop("slice_total").hint("merge"), partition_cols)
    return joined.withColumn(output_col, col(offset_col) + sum_within_slice).drop(
        offset_col
    )

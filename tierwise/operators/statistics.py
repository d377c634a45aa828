"""Column statistics computed in bounded memory."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tierwise.operators.sizing import Setting
from tierwise.operators.skew import detect_hot_keys
from tierwise.session import get_shuffle_partitions

# Approximate maximum number of rows per task when counting distinct rows.
MAX_DISTINCT_ROWS = Setting("spark.tierwise.maxDistinctRows", 500_000)

_COPIES = "__COPIES"

_DIGITS_PER_PASS = 5
_MAX_DIGITS = 18

# With this many counters, a frequent-items sketch has an error below 0.04% of the row count.
_SKETCH_COUNTERS = 10_000
# Sketches are merged in two stages so that no single task receives one from every partition.
_SKETCHES_PER_MERGE = 512

_HASH_RANGE = 2**64


def count_total_and_distinct_rows(rows: DataFrame) -> DataFrame:
    """Return one row with the exact ``row_count`` and ``distinct_rows``, treating nulls as equal.

    Duplicates are rare, so map-side aggregation would hold nearly a whole input split in memory.
    Only hot rows are pre-aggregated; the rest are first repartitioned according to the input size.
    """
    hot_keys = detect_hot_keys(rows, rows.columns)
    group_size = F.count("*").alias(_COPIES)
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / MAX_DISTINCT_ROWS.of(rows)),
    )
    counts_df = (
        rows.filter(~hot_keys.contains_row)
        .repartition(num_partitions, *rows.columns)
        .groupBy(rows.columns)
        .agg(group_size)
    )
    if hot_keys:
        counts_df = counts_df.unionByName(
            rows.filter(hot_keys.contains_row).groupBy(rows.columns).agg(group_size)
        )
    return counts_df.agg(
        zeroifnull(F.sum(_COPIES)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's exact row, null and distinct counts, and the count of its most frequent value.

    Each column is scanned and aggregated separately, in its native type.
    """

    def profile_column(column: str) -> DataFrame:
        value_counts_df = rows.groupBy(col(column).alias("value")).count()
        return value_counts_df.agg(
            lit(column).alias("column_name"),
            expr("zeroifnull(sum(count)) AS row_count"),
            expr("zeroifnull(sum(count) FILTER (WHERE value IS NULL)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "zeroifnull(max(count) FILTER (WHERE value IS NOT NULL)) AS top_count"
            ),
        )

    return reduce(DataFrame.unionByName, map(profile_column, rows.columns))


def compute_exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Decimal] | None:
    """Return a decimal column's value at rank ``ceil(p * n)`` for each probability p, or None if n is 0.

    Uses radix selection to avoid sorting the data. A histogram of the leading five digits locates each
    rank's bucket, and the next pass refines only those buckets by five more digits. A histogram
    therefore has at most 200,000 entries per quantile, and a nine-digit price takes two passes.
    """
    decimal_type = rows.schema[column].dataType
    if decimal_type.precision > _MAX_DIGITS:
        raise ValueError(f"{column} has more than {_MAX_DIGITS} digits.")
    unscaled_value = (col(column) * 10**decimal_type.scale).cast("bigint")
    candidates_df = rows.filter(isnotnull(column)).select(unscaled_value.alias("units"))

    # Each search holds the lower bound of a range of unscaled values and the target rank within that range.
    searches, range_width = None, 2 * 10**decimal_type.precision
    for remaining_digits in range(decimal_type.precision, 0, -_DIGITS_PER_PASS):
        bucket_width = 10 ** max(0, remaining_digits - _DIGITS_PER_PASS)
        bucket = col("units") - pmod("units", lit(bucket_width))
        histogram = sorted(candidates_df.groupBy(bucket).count().collect())
        if not histogram:
            return None
        if searches is None:
            total = sum(count for _, count in histogram)
            searches = [
                (-range_width // 2, max(1, math.ceil(probability * total)))
                for probability in probabilities
            ]
        searches = [
            _locate_bucket(histogram, range(low, low + range_width), rank)
            for low, rank in searches
        ]
        candidates_df, range_width = (
            candidates_df.filter(bucket.isin([low for low, _ in searches])),
            bucket_width,
        )
    return [Decimal(low).scaleb(-decimal_type.scale) for low, _ in searches]


def estimate_heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Estimate which values make up at least ``min_share`` of the non-null rows, using a single-pass sketch."""
    non_null_df = rows.filter(isnotnull(column))
    sketches_df = non_null_df.groupBy(
        expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    ).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {_SKETCH_COUNTERS}) AS sketch"),
        F.count("*").alias("rows"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_SKETCH_COUNTERS}), {math.ceil(1 / min_share)})"
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to combine.
    summary_df = sketches_df.groupBy(lit(True)).agg(
        expr(top_k_sql).alias("items"), F.sum("rows").alias("table_rows")
    )
    items_df = summary_df.select(
        inline("items").alias(column, "estimated_rows"), "table_rows"
    )
    return items_df.filter(col("estimated_rows") >= col("table_rows") * min_share)


def in_key_sample(key: str, share: float) -> Column:
    """Return a predicate that samples approximately ``share`` of all keys and is false for null keys.

    Sampling depends only on the key's hash, so it is consistent across tables and runs.
    """
    max_hash = max(1, int(share * _HASH_RANGE)) - 1 - _HASH_RANGE // 2
    return isnotnull(key) & (xxhash64(lit("key sample"), key) <= max_hash)


def _locate_bucket(
    histogram: Sequence[tuple[int, int]], search_range: range, rank: int
) -> tuple[int, int]:
    """Return the lower bound of the bucket containing ``rank`` in ``search_range``, and the rank within it."""
    for low, count in histogram:
        if low in search_range:
            if rank <= count:
                return low, rank
            rank -= count
    raise ValueError("The rows changed while their quantiles were computed.")

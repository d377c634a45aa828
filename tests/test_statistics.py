"""Tests for column statistics, table comparison and monetary aggregation."""

import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_changes_df, make_orders_df, get_query_plan
from tierwise.functions.money import from_cents, to_cents
from tierwise.operators import statistics
from tierwise.queries.refreshes import source_setup
from tierwise.sources.tables import create_local_dataframe


def test_row_counts_are_exact_with_nulls_and_skew(spark, any_size):
    values = [("a", None)] * 60 + [
        (None, "a"),
        (None, None),
        (None, None),
        ("", ""),
        ("A", None),
    ]
    df = create_local_dataframe(spark, values, "name string, count string")
    assert_rows(statistics.count_total_and_distinct_rows(df), [(65, 5)])
    assert_rows(statistics.count_total_and_distinct_rows(df.limit(0)), [(0, 0)])


def test_source_setup_repartitions_before_counting_distinct_rows(
    spark, tmp_path, configure
):
    orders_df = make_orders_df(spark, [(i % 90, "a", 1, None) for i in range(100)])
    orders_df.write.parquet(f"{tmp_path}/orders_source.parquet")
    make_changes_df(spark, []).write.parquet(f"{tmp_path}/customers_cdf.parquet")
    configure("spark.tierwise.maxDistinctRows", "5")
    summary_df = source_setup(spark, str(tmp_path))
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*, 20\).*\n.*FileScan",
        get_query_plan(summary_df),
    )
    assert_rows(
        summary_df.drop("column_names"),
        [("orders_source", 100, 90), ("customers_cdf", 0, 0)],
    )


def test_profile_counts_empty_string_as_non_null(spark):
    df = create_local_dataframe(
        spark,
        [("", None), ("", None), ("a", None), (None, None)],
        "name string, size int",
    )
    assert_rows(
        statistics.profile_columns(df), [("name", 4, 1, 2, 2), ("size", 4, 4, 0, 0)]
    )


@pytest.mark.parametrize("digits", [4, 9, 18])
def test_exact_quantiles_match_sorted_reference(spark, digits):
    rng = random.Random(digits)
    max_unscaled = 10**digits - 1
    unscaled_values = [
        max_unscaled,
        -max_unscaled,
        *[7] * 100,
        *(rng.randint(-max_unscaled, max_unscaled) for _ in range(200)),
    ]
    values = sorted(Decimal(unscaled).scaleb(-2) for unscaled in unscaled_values)
    probabilities = [
        Fraction(0),
        Fraction(1, 100),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    df = create_local_dataframe(
        spark, zip([*values, None]), f"price decimal({digits},2)"
    )
    expected = [
        values[max(1, math.ceil(probability * len(values))) - 1]
        for probability in probabilities
    ]
    assert statistics.compute_exact_quantiles(df, "price", probabilities) == expected


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(statistics, "_SKETCHES_PER_MERGE", 2)
    frequent_values_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 150 = 1 THEN 'heavy' WHEN id % 300 = 2 THEN 'light' END"
    df = spark.range(0, 150_000, 1, 4).selectExpr(
        f"coalesce({frequent_values_expr}, string(id)) AS name"
    )
    estimated_counts = {
        row.name: row.estimated_rows
        for row in statistics.estimate_heavy_hitters(df, "name", 0.0045).collect()
    }
    assert estimated_counts == pytest.approx({"": 50_000, "heavy": 1000}, abs=150)


def test_key_sample_matches_fraction_and_is_subset_of_larger_sample(spark):
    keys_df = spark.range(20_000).selectExpr("if(id = 0, NULL, concat('K', id)) AS key")
    in_small_sample = statistics.in_key_sample("key", 0.05)
    in_large_sample = statistics.in_key_sample("key", 0.5)
    assert keys_df.filter(in_small_sample).count() == pytest.approx(1000, rel=0.15)
    assert (
        keys_df.filter(
            (in_small_sample & ~in_large_sample) | in_small_sample.isNull()
        ).count()
        == 0
    )


def revenue(rows) -> float | None:
    return rows.agg(from_cents(F.sum(to_cents("amount")))).first()[0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_revenue_is_exact_regardless_of_partitioning(spark, partitions):
    df = spark.range(0, 200_001, 1, partitions).selectExpr(
        "if(id = 0, 1e13, 0.07D) AS amount"
    )
    assert revenue(df) == 1e13 + 14_000


def test_fractional_cents_are_summed_before_rounding(spark):
    assert revenue(spark.range(10).selectExpr("0.004D AS amount")) == 0.04

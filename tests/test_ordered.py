"""Test hot key detection and window functions over range-partitioned hot keys."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, largest_partition_share, get_query_plan
from tierwise.operators.ordered import KeyOrder, with_global_row_number
from tierwise.operators.sizing import MAX_GROUP_ROWS, MIN_GROUP_ROWS, SMALL_INPUT_BYTES
from tierwise.operators.skew import HotKeys, detect_hot_keys
from tierwise.sources.tables import create_local_dataframe

KEY_WINDOW_SPEC = "PARTITION BY key ORDER BY step"

STEP_CONVERTERS = {
    "bigint": lambda number: (number - 200) * 2**54,
    "decimal(20,6)": lambda number: Decimal(number) / 1_000_000,
    "timestamp_ntz": lambda number: datetime(2025, 3, 30, 2, 30)
    + timedelta(microseconds=number),
    "string": lambda number: f'it\'s \\ "step" ${{{number}}}',
}


def make_skewed_df(spark, step_type="bigint"):
    """Create a DataFrame skewed on two keys and the null key, with long runs of null values spanning range boundaries."""
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", "warm", None, f"k{rng.randrange(40)}"])
        for _ in range(400)
    ]
    rows = [
        (
            key,
            STEP_CONVERTERS[step_type](index),
            rng.randrange(100) if rng.random() < 0.1 else None,
        )
        for index, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return create_local_dataframe(
        spark, rows, f"key string, step {step_type}, value int"
    )


@pytest.mark.parametrize("step_type", STEP_CONVERTERS)
def test_with_next_matches_lead_window(spark, as_if_huge, step_type):
    df = make_skewed_df(spark, step_type)
    key_order = KeyOrder.measure(df, ["key"], ["step"])
    assert len(key_order.cuts) > 10
    assert_rows(
        key_order.with_next(df, "next"),
        df.selectExpr("*", f"lead(step) OVER ({KEY_WINDOW_SPEC})"),
    )


def test_hash_collisions_do_not_merge_distinct_keys(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(HotKeys, "_hash_sql", "pmod(xxhash64(key), 3)")
    df = make_skewed_df(spark)
    lead_df = KeyOrder.measure(df, ["key"], ["step"]).with_next(df, "next")
    assert_rows(lead_df, df.selectExpr("*", f"lead(step) OVER ({KEY_WINDOW_SPEC})"))


def test_with_previous_matches_lag_window(spark, any_size):
    df = make_skewed_df(spark)
    lag_df = KeyOrder.measure(df, ["key"], ["step"]).with_previous(
        df, "previous", col("value")
    )
    assert_rows(lag_df, df.selectExpr("*", f"lag(value) OVER ({KEY_WINDOW_SPEC})"))


def test_with_max_before_matches_running_max_window(spark, any_size):
    df = make_skewed_df(spark)
    running_max_df = KeyOrder.measure(df, ["key"], ["step"]).with_max_before(
        df, "highest", col("value")
    )
    preceding_window = (
        f"{KEY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert_rows(
        running_max_df, df.selectExpr("*", f"max(value) OVER ({preceding_window})")
    )


@pytest.fixture
def mostly_one_key(spark, configure):
    configure(SMALL_INPUT_BYTES.name, "0")
    configure(MIN_GROUP_ROWS.name, "100")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(20_000).selectExpr("if(id % 5 = 0, id, -1) AS key", "id AS step")


def test_detects_only_the_hot_key(mostly_one_key):
    hot_keys = detect_hot_keys(mostly_one_key, ["key"])
    assert_rows(
        mostly_one_key.filter(hot_keys.contains_row).select("key").distinct(), [(-1,)]
    )
    assert hot_keys.pieces > 8


def test_hot_key_is_distributed_across_partitions(mostly_one_key):
    key_order = KeyOrder.measure(mostly_one_key, ["key"], ["step"])
    assert largest_partition_share(key_order.with_next(mostly_one_key, "next")) < 0.3
    assert not key_order.has_heap


@pytest.mark.parametrize("rows", [40_000, 400_000])
def test_range_size_does_not_grow_with_input_size(
    spark, configure, mostly_one_key, rows
):
    configure(MAX_GROUP_ROWS.name, "200")
    slightly_skewed_df = spark.range(rows).selectExpr(
        "if(id < 3000, -1, id) AS key", "id AS step"
    )
    key_order = KeyOrder.measure(slightly_skewed_df, ["key"], ["step"])
    assert (len(key_order.hot.hashes), key_order.hot.group_rows) == (
        1,
        200,
    ) and 12 <= len(key_order.cuts) <= 18
    assert "Range" not in get_query_plan(key_order.hot.sample)


def test_detects_unsplittable_hot_key_with_tied_sort_values(mostly_one_key):
    assert KeyOrder.measure(
        mostly_one_key.withColumn("step", lit(1)), ["key"], ["step"]
    ).has_heap


def test_unskewed_keys_use_single_shuffle_and_window(mostly_one_key):
    df = mostly_one_key.filter("key >= 0")
    plan = get_query_plan(KeyOrder.measure(df, ["key"], ["step"]).with_next(df, "next"))
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"name {number}" for number in range(300)]
    numbered_df = with_global_row_number(
        create_local_dataframe(spark, zip([*names, None]), "name string"),
        ["name"],
        "place",
    )
    assert_rows(
        numbered_df,
        [
            (name, row_number)
            for row_number, name in enumerate([None, *sorted(names)], 1)
        ],
    )
    assert "SinglePartition" not in get_query_plan(numbered_df)

"""Test lookups and as-of joins under each size-dependent join strategy."""

import random
import re

import pytest

from tests.support import (
    assert_rows,
    brute_force_history,
    largest_partition_share,
    get_query_plan,
    random_events,
)
from tierwise.operators.lookup import lookup, find_duplicate_key_rows
from tierwise.operators.sizing import (
    MAX_BROADCAST_BYTES,
    SMALL_INPUT_BYTES,
    is_small,
    materialize_with_size,
)
from tierwise.operators.skew import HotKeys
from tierwise.operators.temporal import join_as_of, get_affected_versions
from tierwise.sources.tables import create_local_dataframe

HISTORY_COLUMNS = (
    "customer_id string, tier string, city string, __START_AT bigint, __END_AT bigint"
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which 60% of rows share one key and 30% have a null key."""
    key_expr = (
        "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 < 9 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 2000, 1, 4).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(0, 1000, 1, 2).selectExpr(
        "id AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes",
    ["-1", "20000", "1000000"],
    ids=["salted", "thinned", "broadcast"],
)
def test_lookup_matches_plain_join(
    facts, dimension, as_if_huge, configure, how, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES.name, broadcast_bytes)
    joined_df = lookup(facts, dimension, ["key"], how)
    assert joined_df.columns == (
        ["id", "key", "name"] if how in ("left", "inner") else ["id", "key"]
    )
    assert_rows(joined_df, facts.join(dimension, "key", how).select(joined_df.columns))


def test_small_dimension_is_broadcast_without_shuffling_facts(
    facts, dimension, configure
):
    configure(SMALL_INPUT_BYTES.name, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    plan = get_query_plan(lookup(facts, dimension, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_does_not_broadcast_when_broadcasts_are_disabled(facts, dimension, configure):
    configure(SMALL_INPUT_BYTES.name, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in get_query_plan(
        lookup(facts, dimension, ["key"], "left_semi")
    )


def test_few_but_wide_rows_are_not_broadcast(facts, dimension, configure):
    configure(SMALL_INPUT_BYTES.name, "0")
    configure(MAX_BROADCAST_BYTES.name, "100000")
    wide_df = dimension.filter("key < 5").selectExpr(
        "key", "repeat(name, 10000) AS name"
    )
    assert "Broadcast" not in get_query_plan(lookup(facts, wide_df, ["key"]))


def test_unmatched_facts_are_filtered_before_shuffle(
    spark, dimension, as_if_huge, configure
):
    configure(MAX_BROADCAST_BYTES.name, "20000")
    matched_df = lookup(
        spark.range(100_000).selectExpr("id AS key"), dimension, ["key"], "left_semi"
    )
    assert len(matched_df.collect()) == 1000
    plan = get_query_plan(matched_df, "formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
    )
    assert 2000 <= sum(map(float, shuffle_row_counts)) < 10_000


def test_hot_and_null_keys_are_salted(facts, dimension, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert largest_partition_share(lookup(facts, dimension, ["key"])) < 0.3


def test_hash_collisions_do_not_merge_distinct_keys(
    facts, dimension, as_if_huge, monkeypatch
):
    monkeypatch.setattr(HotKeys, "_hash_sql", "pmod(xxhash64(key), 3)")
    assert_rows(
        lookup(facts, dimension, ["key"]),
        facts.join(dimension, "key", "left").select("id", "key", "name"),
    )


def test_rejects_mismatched_join_key_types(facts, dimension):
    with pytest.raises(ValueError, match="one type on both sides"):
        lookup(facts, dimension.selectExpr("int(key) AS key"), ["key"])


def test_size_estimation(spark):
    assert is_small(spark.range(1000))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.range(10**15).join(spark.range(10**15), "id"))
    assert materialize_with_size(spark.range(0))[1] == 0
    assert (
        materialize_with_size(
            spark.range(1).selectExpr("array(repeat('x', 5000)) AS texts")
        )[1]
        > 5000
    )


def test_as_of_join_matches_brute_force(spark, any_size):
    rng = random.Random(4)
    versions = brute_force_history(random_events(rng, 240))
    customers = ["hot", "hot", "hot", "stranger", "c1", "c2", "c3"]
    orders = [
        (rng.choice(customers), rng.choice([None, 5, 5, rng.randrange(-4, 130)]), n)
        for n in range(400)
    ]

    def find_version(customer, as_of):
        for version_customer, tier, city, start, end in versions:
            if (
                version_customer == customer
                and as_of is not None
                and start <= as_of
                and (end is None or as_of < end)
            ):
                return tier, city, start, end
        return None, None, None, None

    orders_df = create_local_dataframe(
        spark, orders, "customer_id string, at bigint, id int"
    )
    joined_df = join_as_of(
        orders_df,
        create_local_dataframe(spark, versions, HISTORY_COLUMNS),
        ["customer_id"],
        "at",
        "id",
    )
    assert_rows(joined_df, [(*order, *find_version(*order[:2])) for order in orders])


def test_affected_versions_exclude_those_closed_before_incoming_rows(spark, any_size):
    intervals = [(1, 3), (3, 6), (6, None)]
    history_df = create_local_dataframe(
        spark,
        [(key, "t", "c", *interval) for key in "abc" for interval in intervals],
        HISTORY_COLUMNS,
    )
    incoming_df = create_local_dataframe(
        spark, [("a", 9), ("b", 3), ("b", 8)], "customer_id string, at bigint"
    )
    affected_df = get_affected_versions(history_df, incoming_df, ["customer_id"], "at")
    assert_rows(
        affected_df.select("customer_id", "__START_AT"), [("a", 6), ("b", 3), ("b", 6)]
    )


def test_finds_rows_with_duplicate_keys(spark, any_size):
    duplicates = [(1, "a"), (1, "a"), (2, "b"), (2, "c")]
    df = create_local_dataframe(spark, [*duplicates, (3, "a")], "key int, value string")
    assert_rows(find_duplicate_key_rows(df, ["key"]), duplicates)

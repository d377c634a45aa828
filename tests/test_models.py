"""Test the models for held-out accuracy, goodness of fit and agreement with a hand-computed example."""

from collections import Counter

import numpy as np

from tests.support import assert_rows, make_orders_df
from tierwise import retail
from tierwise.models.prediction import predict_tiers
from tierwise.models.projection import project_tier_shares
from tierwise.models.segments import segment_buyers
from tierwise.queries import outlook
from tierwise.sources.tables import create_local_dataframe


def assert_partition_invariant(query, spark, data_root, configure) -> list:
    """Assert that a query's result does not depend on partitioning, and return its rows."""
    rows = query(spark, str(data_root / "sf0.01")).collect()
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    assert_rows(query(spark, str(data_root / "sf0.01")), rows)
    return rows


def test_accuracy_exceeds_majority_class_baseline_by_ten_points(
    spark, data_root, configure
):
    buyers = assert_partition_invariant(
        outlook.tier_prediction, spark, data_root, configure
    )
    labelled = [buyer for buyer in buyers if buyer.tier is not None]
    majority_count = max(Counter(buyer.tier for buyer in labelled).values())
    correct_count = sum(buyer.tier == buyer.predicted_tier for buyer in labelled)
    assert len(labelled) >= 1000
    assert (correct_count - majority_count) / len(labelled) >= 0.10


def test_predictions_have_no_label_leakage(spark):
    orders = [(n, f"k{n}", n + 1, f"{n}.50") for n in range(40)]
    customers_df = create_local_dataframe(
        spark,
        [(f"k{n}", f"tier {n}") for n in range(40)],
        "customer_id string, tier string",
    )
    buyers = predict_tiers(
        retail.clean_orders(make_orders_df(spark, orders)), customers_df
    ).collect()
    assert len(buyers) == 40
    assert all(buyer.predicted_tier not in (None, buyer.tier) for buyer in buyers)


def test_predictions_are_null_without_labels(spark):
    clean_df = retail.clean_orders(make_orders_df(spark, [(1, "k", 1, None)]))
    assert_rows(
        predict_tiers(
            clean_df,
            create_local_dataframe(spark, [], "customer_id string, tier string"),
        ),
        [("k", None, None)],
    )


def test_segmentation_converges_to_compact_clusters(spark, data_root, configure):
    buyers = assert_partition_invariant(
        outlook.customer_segments, spark, data_root, configure
    )
    points = np.array(
        [
            (np.log(buyer.order_count), np.log1p(max(buyer.revenue, 0)))
            for buyer in buyers
        ]
    )
    points /= points.std(axis=0)
    segments = np.array([buyer.segment for buyer in buyers])
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(outlook.SEGMENTS)
        ]
    )

    nearest_segments = (
        ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.22 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_identical_buyers_share_one_segment(spark):
    clean_df = retail.clean_orders(
        make_orders_df(spark, [(n, f"k{n}", 1, "0.10") for n in range(9)])
    )
    assert_rows(segment_buyers(clean_df, 5).select("segment").distinct(), [(0,)])


def test_projection_uses_observed_transition_probabilities(spark):
    """Half of the transitions from 'Basic' go to the null tier, an absorbing state. Transitions do not span deletes."""
    versions = [
        ("a", "Basic", None, 1, 2),
        ("a", "Basic", None, 2, None),
        ("b", "Basic", None, 1, 2),
        ("b", None, None, 2, None),
        ("c", None, None, 1, 2),
        ("c", "Gone", None, 3, 4),
    ]
    schema = "customer_id string, tier string, city string, __START_AT bigint, __END_AT bigint"
    shares_df = project_tier_shares(create_local_dataframe(spark, versions, schema), 2)
    assert_rows(
        shares_df, [("Basic", 0.5, 0.125), (None, 0.5, 0.875), ("Gone", 0.0, 0.0)]
    )

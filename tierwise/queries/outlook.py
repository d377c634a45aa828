"""Model queries for tier share projection, tier prediction and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.models.prediction import predict_tiers
from tierwise.models.projection import project_tier_shares
from tierwise.models.segments import segment_buyers
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import (
    load_clean_orders,
    load_current_tiers,
    materialize_customer_history,
)

CHANGES_AHEAD = 12
SEGMENTS = 5


def tier_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tier shares and project them ``CHANGES_AHEAD`` steps using historical transition probabilities."""
    return project_tier_shares(
        materialize_customer_history(spark, data_dir, without=["city"]), CHANGES_AHEAD
    )


TIER_SHARE_PROJECTION_SQL = f"""
    WITH RECURSIVE today AS (
        SELECT tier, coalesce(holders / nullif(sum(holders) OVER (), 0), 0) AS current_share
        FROM (SELECT tier, count(*) - count(__END_AT) AS holders FROM {sql.history()} GROUP BY tier)),
    chances AS (
        SELECT from_tier, to_tier, count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS chance
        FROM {sql.VERSION_TRANSITIONS} GROUP BY from_tier, to_tier),
    ahead(step, tier, share) AS (
        SELECT 0, tier, current_share FROM today
        UNION ALL
        SELECT step + 1, CASE WHEN chance IS NULL THEN tier ELSE to_tier END, sum(share * coalesce(chance, 1))
        FROM ahead LEFT JOIN chances ON tier IS NOT DISTINCT FROM from_tier
        WHERE step < {CHANGES_AHEAD} GROUP BY 1, 2)
    SELECT today.tier, current_share, coalesce(share, 0) AS projected_share
    FROM today LEFT JOIN ahead ON today.tier IS NOT DISTINCT FROM ahead.tier AND step = {CHANGES_AHEAD}"""


def tier_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier from purchase behaviour for buyers whose tier is null in the gold table."""
    return predict_tiers(
        load_clean_orders(spark, data_dir), load_current_tiers(spark, data_dir)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by order frequency and value, to complement their assigned tiers."""
    return segment_buyers(load_clean_orders(spark, data_dir), SEGMENTS)

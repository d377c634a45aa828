"""Project the tier distribution with a Markov chain fitted to the customer history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, zeroifnull

from tierwise.operators.changes import END
from tierwise.reports.history import join_consecutive_versions
from tierwise.session import cut_lineage


def project_tier_shares(history: DataFrame, num_steps: int) -> DataFrame:
    """Return each tier's ``current_share`` of open versions and its ``projected_share`` after ``num_steps``.

    Each step redistributes a tier's share in proportion to the transitions observed in ``history``.
    A tier with no outgoing transitions is an absorbing state.
    """
    projected = _advance_markov_chain(
        cut_lineage(_transition_probabilities(history)), num_steps
    )
    total_customers = projected.agg(F.sum("holders")).scalar()
    return projected.select(
        "tier",
        zeroifnull(try_divide("holders", total_customers)).alias("current_share"),
        zeroifnull(try_divide("projected", total_customers)).alias("projected_share"),
    )


def _transition_probabilities(history: DataFrame) -> DataFrame:
    """Return the transition ``probability`` for each pair of tiers.

    Every tier has a self-transition row, which also carries its current customer count in ``holders``.
    """
    observed = join_consecutive_versions(history, "tier").selectExpr(
        "from_tier", "to_tier", "1 AS moves", "0 AS holders"
    )
    self_transitions = history.selectExpr(
        "tier AS from_tier",
        "tier AS to_tier",
        "0 AS moves",
        f"int({END} IS NULL) AS holders",
    )
    transition_counts = (
        observed.unionByName(self_transitions)
        .groupBy("from_tier", "to_tier")
        .agg(F.sum("moves").alias("moves"), F.sum("holders").alias("holders"))
    )
    transition_counts = cut_lineage(transition_counts)
    outgoing_totals = transition_counts.groupBy(col("from_tier").alias("tier")).agg(
        F.sum("moves").alias("leaving")
    )
    probability = coalesce(try_divide("moves", "leaving"), lit(1.0))
    return transition_counts.join(outgoing_totals, expr("from_tier <=> tier")).select(
        "from_tier", "to_tier", probability.alias("probability"), "holders"
    )


def _advance_markov_chain(transitions: DataFrame, num_steps: int) -> DataFrame:
    tiers = transitions.groupBy(col("to_tier").alias("tier")).agg(
        F.sum("holders").alias("holders")
    )
    tiers = tiers.withColumn("projected", col("holders").cast("double"))
    for _ in range(num_steps):
        flows = transitions.join(tiers.drop("holders"), expr("from_tier <=> tier"))
        tiers = cut_lineage(
            flows.groupBy(col("to_tier").alias("tier")).agg(
                F.sum("holders").alias("holders"),
                expr("sum(projected * probability) AS projected"),
            )
        )
    return tiers

"""Temporal joins against an SCD Type 2 history that avoid a per-key cross product of rows and versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tierwise.operators.changes import END, START
from tierwise.operators.lookup import lookup
from tierwise.operators.ordered import KeyOrder

_AT = "__AT"
_IS_FACT = "__IS_FACT"
_VERSION = "__VERSION"


def get_affected_versions(
    history_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each incoming key's versions that are open or end after its earliest ``time_col`` value.

    For in-order rows this is only the open version of each key, regardless of the length of its history.
    """
    earliest_df = incoming_df.groupBy(*keys).agg(F.min(time_col).alias(_AT))
    # This filter is pushed down to the scan, which can skip old closed versions in files sorted by version end.
    recent_df = history_df.filter(
        isnull(END) | (col(END) > incoming_df.agg(F.min(time_col)).scalar())
    )
    return lookup(
        recent_df,
        earliest_df,
        keys,
        "left_semi",
        where=f"{END} IS NULL OR {END} > {_AT}",
    )


def join_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fact_id_col: str,
) -> DataFrame:
    """Join each fact to the version valid at its ``time_col``, with null version columns if none matches.

    Validity intervals include the start and exclude the end. Facts and versions are sorted together,
    and each fact is matched to the latest preceding version. ``fact_id_col`` is a tiebreaker that
    allows facts with the same timestamp to be distributed across tasks.
    """
    version_cols = [column for column in history_df.columns if column not in keys]
    # Put the start field first so that the maximum struct is the latest version.
    version = struct(START, *[column for column in version_cols if column != START])
    versions_df = history_df.select(
        *keys,
        col(START).alias(_AT),
        lit(False).alias(_IS_FACT),
        version.alias(_VERSION),
    )
    tagged_facts_df = facts_df.withColumns({_AT: col(time_col), _IS_FACT: lit(True)})
    combined_df = tagged_facts_df.unionByName(versions_df, allowMissingColumns=True)
    key_order = KeyOrder.measure(combined_df, keys, [_AT, _IS_FACT, fact_id_col])
    matched_df = key_order.with_max_before(combined_df, _VERSION, col(_VERSION)).filter(
        _IS_FACT
    )

    latest_version = col(_VERSION)
    valid_version = when(
        latest_version[END].isNull() | (latest_version[END] > col(_AT)), latest_version
    )
    return matched_df.select(
        *facts_df.columns,
        *[valid_version[column].alias(column) for column in version_cols],
    )

"""Join facts to a dimension, choosing the strategy by the dimension's measured size and handling fact skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tierwise.operators.sizing import (
    broadcast_limit,
    estimate_broadcast_row_bytes,
    is_small,
    materialize_with_size,
)
from tierwise.operators.skew import HotKeys, detect_hot_keys

_ROWS, _WORD, _BITS = "__ROWS", "__WORD", "__BITS"
_SALT = "__SALT"
_FACT_HASH = "__FACT_HASH"
_PARTNER_HASH = "__PARTNER_HASH"

_BITS_PER_WORD = 64

# The second form tests equality as a residual predicate, so Spark neither shuffles nor sorts by it.
_JOIN_KEY = "{0} = {1}"
_CHECKED_KEY = "{0} >= {1} AND {0} <= {1}"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join facts to a dimension with one row per key, on equal ``keys`` and the SQL condition ``where``.

    ``how`` is left, inner, left_semi or left_anti. The dimension is materialised and measured first.
    If it fits, it is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled, after
    prefiltering most facts that the join would discard and salting hot keys across several tasks.
    """
    if mismatched_keys := [
        key
        for key in keys
        if facts.schema[key].dataType != dimension.schema[key].dataType
    ]:
        raise ValueError(
            f"Keys must have one type on both sides, or their hashes differ: {', '.join(mismatched_keys)}."
        )
    if is_small(facts):
        return _join(facts, dimension, keys, how, where)
    dimension, size_bytes = materialize_with_size(dimension)
    max_bytes = broadcast_limit(facts)
    if size_bytes <= max_bytes:
        return _join(facts, broadcast(dimension), keys, how, where)

    hot_keys = detect_hot_keys(facts, keys)
    # A larger dimension would saturate the bitmap.
    if how in ("inner", "left_semi") and size_bytes <= max_bytes * _BITS_PER_WORD:
        facts = _bitmap_prefilter(
            facts,
            dimension,
            hot_keys.key_hash,
            words=max(1, max_bytes // estimate_broadcast_row_bytes(columns=2)),
        )
    return _salted_join(facts, dimension, hot_keys, how, where)


def filter_by_key_range(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter facts to the dimension's key range to enable data skipping on sorted files.

    All matching facts are kept; some unmatched facts may remain.
    """
    if is_small(facts):
        return facts
    # Timestamps would be converted through the local time zone on the round trip to Python.
    range_keys = [
        key
        for key in keys
        if isinstance(facts.schema[key].dataType, StringType | IntegralType)
    ]
    bounds = (
        dimension.agg(*[array(F.min(key), F.max(key)) for key in range_keys]).first()
        if range_keys
        else ()
    )
    for key, (lower, upper) in zip(range_keys, bounds):
        # Strings with invalid bytes are altered when collected and would sort differently.
        if "\N{REPLACEMENT CHARACTER}" not in f"{lower}{upper}":
            facts = facts.filter(col(key).between(lower, upper))
    return facts


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once. Duplicates are detected from the key columns alone."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias(_ROWS))
        .filter(f"{_ROWS} > 1")
        .drop(_ROWS)
    )
    return lookup(df, duplicate_keys, keys, "left_semi")


def _bitmap_prefilter(
    facts: DataFrame, dimension: DataFrame, key_hash: Column, words: int
) -> DataFrame:
    """Keep all matching facts, plus a few false positives, using a broadcast bitmap of at most ``words`` rows."""
    word = pmod(shiftright(key_hash, 6), lit(words))
    bit = pmod(key_hash, lit(_BITS_PER_WORD)).cast("int")
    bit_positions = dimension.select(word.alias(_WORD), bit.alias("bit"))
    bitmap = bit_positions.groupBy(_WORD).agg(
        expr("bit_or(shiftleft(1L, bit))").alias(_BITS)
    )
    return facts.join(
        broadcast(bitmap), (word == col(_WORD)) & (getbit(_BITS, bit) == 1), "left_semi"
    )


def _salted_join(
    facts: DataFrame, dimension: DataFrame, hot_keys: HotKeys, how: str, where: str
) -> DataFrame:
    """Join with hot keys salted, replicating each hot key's dimension row once per salt.

    The join key combines the key hash and salt in one integer, which sorts much faster than strings.
    """
    # The partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    fact_salt = pmod(F.hash(*facts.columns, spark_partition_id()), lit(hot_keys.pieces))
    salted_facts = facts.withColumn(
        _FACT_HASH,
        hot_keys.key_hash.bitwiseXOR(
            when(hot_keys.contains_row, fact_salt).otherwise(0)
        ),
    )
    salts = explode(
        sequence(lit(0), when(hot_keys.contains_row, hot_keys.pieces - 1).otherwise(0))
    )
    salted_dimension = dimension.withColumn(_SALT, salts).withColumn(
        _PARTNER_HASH, hot_keys.key_hash.bitwiseXOR(col(_SALT))
    )
    condition = f"{_FACT_HASH} = {_PARTNER_HASH} AND ({where})"
    # Without the hint Spark may still broadcast, because it estimates size from the compressed files.
    joined = _join(
        salted_facts,
        salted_dimension.hint("merge"),
        hot_keys.keys,
        how,
        condition,
        _CHECKED_KEY,
    )
    return joined.drop(_SALT, _FACT_HASH, _PARTNER_HASH)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str,
    equality_template: str = _JOIN_KEY,
) -> DataFrame:
    key_aliases = {key: f"__PARTNER_{index}" for index, key in enumerate(keys)}
    key_condition = " AND ".join(
        equality_template.format(f"`{key}`", alias)
        for key, alias in key_aliases.items()
    )
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases),
        expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined.drop(*key_aliases.values())

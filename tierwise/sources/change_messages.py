"""Parse CDC events delivered by a connector as one JSON object per message.

Payloads are parsed as variants, which preserve each value's JSON type. ``from_json`` would coerce a
number to a string key and accept trailing text after the closing brace.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tierwise.sources.schemas import CUSTOMER_CHANGES

# Reasons for rejecting a message, in the order they are checked.
REJECTION_REASONS = ("malformed", "no_key", "no_sequence", "bad_sequence")


def parse_messages(
    messages: DataFrame,
    schema: StructType = CUSTOMER_CHANGES,
    keys: Sequence[str] = ("customer_id",),
    sequence_col: str = "sequence_num",
) -> DataFrame:
    """Parse each ``payload`` into the schema's columns and add a rejection ``reason``, null for valid messages.

    Supported field types are string, bigint and boolean. Values with a mismatched JSON type become null,
    and fields that are not in the schema are ignored.
    """
    # The generator blocks predicate pushdown, so each payload is parsed once rather than once per field.
    parsed = messages.withColumn("document", explode(array(_parse_with_checksum())))
    typed = parsed.withColumns(
        {field.name: _extract_typed_value(field) for field in schema}
    )
    checksum_matches = try_variant_get("document", "$[1]", "bigint").eqNullSafe(
        _payload_checksum()
    )
    rejection_conditions = (
        ~(checksum_matches & col("payload").rlike(r"\A\s*\{")),
        reduce(or_, [col(key).isNull() for key in keys]),
        _extract_field(sequence_col, "string").isNull(),
        col(sequence_col).isNull(),
    )
    reason = coalesce(
        *[
            when(condition, name)
            for condition, name in zip(rejection_conditions, REJECTION_REASONS)
        ]
    )
    return typed.withColumn("reason", reason).drop("document")


def _payload_checksum() -> Column:
    return xxhash64("payload")


def _parse_with_checksum() -> Column:
    """Parse ``[payload, checksum]`` as a JSON array.

    The parser stops after the first complete value, so the checksum is used to detect trailing content:
    it is parsed as the second element only if the payload is exactly one JSON value.
    """
    return try_parse_json(
        concat(
            lit("["), "payload", lit(","), _payload_checksum().cast("string"), lit("]")
        )
    )


def _extract_field(name: str, type_name: str) -> Column:
    return try_variant_get("document", f"$[0]['{name}']", type_name)


def _extract_typed_value(field: StructField) -> Column:
    type_name = field.dataType.simpleString()
    has_declared_type = (
        schema_of_variant(_extract_field(field.name, "variant")) == type_name.upper()
    )
    return when(has_declared_type, _extract_field(field.name, type_name))

"""Strict parsing of numeric strings.

Spark's built-in casts accept a plus sign, exponents, ``NaN`` and tabs. In source data these indicate
a corrupt export, so only an optional minus sign followed by ASCII digits is accepted, optionally
padded with spaces. Non-integral types also allow a decimal point followed by more digits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, IntegralType

_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def matches_number_format(text: Column, number_type: DataType) -> Column:
    """Check whether the text matches the format of ``number_type``, without checking its range."""
    return text.rlike(
        _INTEGER_PATTERN if isinstance(number_type, IntegralType) else _DECIMAL_PATTERN
    )


def parse_number(text: Column, number_type: DataType) -> Column:
    """Parse the text as ``number_type``, returning null if it is empty, malformed or out of range."""
    return when(matches_number_format(text, number_type), text.try_cast(number_type))


def number_parse_error(text: Column, number_type: DataType) -> Column:
    """Return the parse error, 'malformed' or 'overflow', or null if the text is valid or empty."""
    is_malformed = ~matches_number_format(text, number_type)
    error = when(is_malformed, "malformed").when(
        text.try_cast(number_type).isNull(), "overflow"
    )
    return when(text != "", error)

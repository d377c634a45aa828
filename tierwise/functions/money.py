"""Line totals and order-independent sums of monetary amounts.

Amounts are doubles, and a floating-point sum depends on how Spark partitions the data. Amounts are
therefore summed in cents. Integer sums are exact in a double up to 2**53, past which a double result
cannot represent cents anyway, and unlike a long, a double does not overflow on larger sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

_ROUNDING_TOLERANCE = 1e-14


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, or null (not zero) if the price is null or the quantity is not positive."""
    return when(quantity > 0, quantity * unit_price)


def to_cents(amount_col: str) -> Column:
    """Convert an amount to cents, removing floating-point error but preserving actual fractional cents."""
    cents = col(amount_col) * 100
    rounded = rint(cents)
    return when(
        F.abs(cents - rounded) <= F.abs(cents) * _ROUNDING_TOLERANCE, rounded
    ).otherwise(cents)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount, rounded half up to two decimal places."""
    return F.round(cents / 100, 2)

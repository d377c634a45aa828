"""Explicit schemas for all inputs. Schema inference is not used."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_PRICE = DecimalType(9, 2)
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _build_schema(
    order_id=_BIGINT, customer_id=_TEXT, quantity=_INT, unit_price=_PRICE
)

CUSTOMER_CHANGES = _build_schema(
    customer_id=_TEXT, tier=_TEXT, city=_TEXT, operation=_TEXT, sequence_num=_BIGINT
)

ORDER_EVENTS = _build_schema(
    event_id=_BIGINT,
    shop=_TEXT,
    order_id=_BIGINT,
    customer_id=_TEXT,
    quantity=_INT,
    unit_price=_PRICE,
    ordered_at=_TIME,
    arrived_at=_TIME,
)

CUSTOMER_EVENTS = _build_schema(
    event_id=_BIGINT,
    shop=_TEXT,
    customer_id=_TEXT,
    tier=_TEXT,
    city=_TEXT,
    operation=_TEXT,
    changed_at=_TIME,
    arrived_at=_TIME,
)

# Schemas for a parsed order file line and for the archive that stores one raw line per row.
ORDER_FILE_FIELDS = _build_schema(
    order_id=_BIGINT, customer_id=_TEXT, quantity=_INT, unit_price=_DOUBLE
)
ORDER_FILE_LINES = _build_schema(line_id=_BIGINT, file_name=_TEXT, line_text=_TEXT)

CHANGE_MESSAGES = _build_schema(message_id=_BIGINT, payload=_TEXT)

QUALITY_RULES = _build_schema(
    rule_name=_TEXT, applies_to=_TEXT, predicate_sql=_TEXT, on_violation=_TEXT
)

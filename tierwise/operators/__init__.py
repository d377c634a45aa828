"""Generic DataFrame operators, independent of the order and customer schemas."""

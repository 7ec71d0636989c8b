"""Strict numeric parsers for string columns. A plain cast would also accept padding, `NaN`, `1d` and the like."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"-?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(
    text: Column, data_type: str = "int", pattern: str = INTEGER
) -> Column:
    """Parse an integer, returning null if it is malformed or out of range for `data_type`."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def read_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double, returning null if it is malformed."""
    return F.when(matches(text, DECIMAL), text.try_cast("double"))


def type_width(text: Column) -> Column:
    """Return the 1-based index of the narrowest compatible type in `TYPES_BY_WIDTH`; null for null or empty text."""
    is_integer = matches(text, INTEGER)
    return (
        F.when(is_integer & text.try_cast("int").isNotNull(), 1)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 2)
        .when(matches(text, DECIMAL), 3)
        .when(text != "", 4)
    )

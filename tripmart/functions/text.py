"""Reading rules for text fields of the monthly trip CSV files.

A field is trimmed of spaces and surrounding quotes, a trailing carriage
return belongs to the line end, and an empty field is NULL. Typed parsing is
strict: a value that does not fully match its type gives NULL, so callers can
tell a missing value from an unreadable one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole numbers, optionally written with a zero fraction such as '1.0'.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
# Decimal numbers with an optional exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Wall-clock times as the files print them.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# Surrounding white space (a trailing CR included) and one pair of quotes.
FIELD_PATTERN = r'^\s*"?\s*(.*?)\s*"?\s*$'


def clean_field(c: Column) -> Column:
    """Strip a trailing CR, surrounding spaces and quotes; empty text is NULL."""
    c = F.regexp_extract(c, FIELD_PATTERN, 1)
    return F.when(c != "", c)


def parse_field(c: Column, data_type: T.DataType) -> Column:
    """Parse a cleaned text field as ``data_type``; unreadable text is NULL."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(c.rlike(INTEGER_PATTERN), F.substring_index(c, ".", 1).try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast(T.DoubleType()))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast(T.TimestampNTZType()))
    raise TypeError(f"no text reading rule for {data_type}")


def is_unreadable(c: Column, data_type: T.DataType) -> Column:
    """True when a non-NULL cleaned field does not parse as ``data_type``."""
    return c.isNotNull() & parse_field(c, data_type).isNull()

"""Bind a file's columns to a declared schema by name, ignoring case.

Monthly files drift: column case changes, integers are written as 32- or
64-bit or as doubles, columns appear and disappear. ``conform`` turns any such
frame into the declared schema: matching columns are cast, missing ones are
typed NULLs, extra ones are dropped. Two file columns whose names differ only
by case are ambiguous and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class AmbiguousColumns(ValueError):
    """A file holds two columns whose names are equal but for case."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def cast_value(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column; fractional values bound for an integer type are rounded."""
    if source == target:
        return c
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        return c.cast(T.DecimalType(38, 0)).cast(target)
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        return c.try_cast(target)
    return c.cast(target)


def case_index(df: DataFrame) -> dict[str, T.StructField]:
    """Map lower-cased column names to fields; reject case-only duplicates."""
    index: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        key = field.name.lower()
        if key in index:
            raise AmbiguousColumns(f"columns {index[key].name!r} and {field.name!r} differ only by case")
        index[key] = field
    return index


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by case-insensitive name."""
    index = case_index(df)
    cols = []
    for field in schema.fields:
        src = index.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(cast_value(F.col(f"`{src.name}`"), src.dataType, field.dataType).alias(field.name))
    return df.select(*cols)

"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(c: str | Column) -> Column:
    """A dimension id written as decimal text, the form every key takes."""
    return col(c).cast("string")


def epoch_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp, sub-millisecond part dropped."""
    return F.unix_millis(col(c).cast("timestamp"))


def from_epoch_millis(c: str | Column) -> Column:
    """A timestamp from epoch milliseconds."""
    return F.timestamp_millis(col(c))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(T.LongType()))


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def typed_null(data_type: T.DataType | str) -> Column:
    return F.lit(None).cast(data_type)


def int32_or_null(c: str | Column) -> Column:
    """A 64-bit number as a 32-bit integer, or null when it does not fit."""
    c = col(c)
    return F.when(c.between(-(2 ** 31), 2 ** 31 - 1), c.cast(T.IntegerType()))


def int32_from_text(c: str | Column) -> Column:
    """Text made only of an optional sign and digits, as a 32-bit integer; else null."""
    c = col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(T.IntegerType()))

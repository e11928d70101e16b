"""Row predicates for cohort selection.

Semantics are Spark SQL's: text matches are exact (case, blanks and Unicode
form all count), numeric bounds are strict, and a NULL operand never passes.
NaN orders above every number, so it passes a lower bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def _as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def equals(column: str | Column, value: object) -> Column:
    """True where the column equals ``value`` exactly."""
    return _as_column(column) == F.lit(value)


def greater_than(
    column: str | Column, bound: float, dtype: T.DataType | None = None
) -> Column:
    """True where the column is strictly above ``bound``.

    ``dtype`` is the column's type.  Text, and a column of unknown type, is
    compared as double: a value that is not a number gives NULL (so the row
    fails) instead of raising under ANSI mode.  For floating-point values
    the NaN case is spelled out: Spark already treats NaN as larger than any
    number, but Parquet row-group statistics leave NaN out of min/max, so a
    pushed-down bound alone could skip a row group whose only passing rows
    are NaN.  The disjunction keeps that predicate out of the scan while the
    other conditions still push down.  Integer columns compare directly.
    """
    value = _as_column(column)
    if dtype is None or isinstance(dtype, T.StringType):
        value = value.try_cast("double")
    elif not isinstance(dtype, _FLOATING):
        return value > F.lit(bound)
    # NULL fails either way; stating it lets the not-null check reach the scan.
    return value.isNotNull() & ((value > F.lit(bound)) | F.isnan(value))


def is_finite(column: str | Column) -> Column:
    """True for numbers, false for NULL, NaN and infinities."""
    value = _as_column(column)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def all_of(predicates: list[Column] | tuple[Column, ...]) -> Column:
    """Conjunction of the predicates; NULL in any of them drops the row."""
    if not predicates:
        return F.lit(True)
    return reduce(lambda left, right: left & right, predicates)

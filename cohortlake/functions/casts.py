"""Integer join keys from stored codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NARROW_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)


def to_int_key(column: str | Column, dtype: T.DataType | None = None) -> Column:
    """Convert a code to an int key, truncating toward zero.

    6.5 gives 6, 7.75 gives 7 and -1.0 gives -1.  NULL, NaN, infinities and
    values whose truncation falls outside the 32-bit range give NULL rather
    than an error, whatever the session's ANSI setting.  Text goes through
    double first, so '7.0' gives 7 where a direct cast would give NULL.
    ``dtype`` is the column's type when known; it lets a column that is
    already a narrow integer skip the conversion.
    """
    value = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, _NARROW_INTEGRAL):
        return value.cast("int")
    if isinstance(dtype, T.StringType):
        value = value.try_cast("double")
    return value.try_cast("int")

"""Strict conversion of CSV text fields to declared types.

Spark's CSV reader would parse typed columns itself, but its rules depend on
Java parsers (integers are not trimmed, doubles accept 'nan', hex and type
suffixes, timestamps follow the session time zone).  Reading every field as
text and converting it with these expressions gives one documented rule,
evaluated on the JVM inside generated code:

* a number parses after trimming surrounding blanks, written in decimal
  notation or exactly ``NaN``, ``Infinity`` or ``-Infinity``;
* an integer column needs a whole number within the type's range, however it
  is written (``12``, ``12.0``, ``1.2e1``);
* a timestamp must be a valid ``yyyy-MM-dd HH:mm:ss`` and is read as UTC;
* text is kept exactly as written;
* anything else becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal notation: optional sign, digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Nothing but zeros before the exponent.
ZERO_PATTERN = r"^[+-]?[0.]+([eE]|$)"
# The only spelled-out floating-point values accepted, case-sensitive.
SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity")
# Layout of timestamps in the deliveries; they carry no zone and mean UTC.
TIMESTAMP_LAYOUT = "yyyy-MM-dd HH:mm:ss"
# The same layout as a pattern: exactly four year digits and two for the rest.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_LAYOUT = "yyyy-MM-dd"


def parse_text(text: Column, dtype: T.DataType) -> Column:
    """Convert a text column to ``dtype`` under the strict rule above."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        trimmed = F.trim(text)
        number = trimmed.rlike(DECIMAL_PATTERN) | trimmed.isin(*SPECIAL_FLOATS)
        return F.when(number, trimmed.try_cast(dtype))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        trimmed = F.trim(text)
        exact = trimmed.try_cast(T.DecimalType(38, 18))
        # A result of 0 may be a fraction that is too small.
        whole = trimmed.rlike(DECIMAL_PATTERN) & (exact == F.floor(exact)) & ((exact != 0) | trimmed.rlike(ZERO_PATTERN))
        return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(dtype)).when(whole, exact.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        trimmed = F.trim(text)
        return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        # An explicit zero offset makes the instant independent of the
        # session time zone; the pattern rejects years of other widths,
        # which the date parser would accept.
        parsed = F.try_to_timestamp(
            F.concat(text, F.lit("Z")), F.lit(TIMESTAMP_LAYOUT + "X")
        )
        return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)
    if isinstance(dtype, T.TimestampNTZType):
        parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_LAYOUT)).cast(dtype)
        return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, F.lit(DATE_LAYOUT))
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(F.trim(text))
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return text.try_cast(dtype)

"""Column functions: predicates, recode, int keys, text parsing, field counts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions import (
    all_of,
    equals,
    field_count,
    greater_than,
    parse_text,
    recode,
    to_int_key,
)


def test_equals_is_exact(spark):
    df = spark.createDataFrame(
        [("f",), ("F",), (" f",), ("f ",), ("female",), ("ｆ",), ("",), (None,)], "g string"
    )
    kept = [r.g for r in df.filter(equals("g", "f")).collect()]
    assert kept == ["f"]


def test_greater_than_is_strict_and_nan_passes(spark):
    df = spark.createDataFrame(
        [(30.0,), (30.5,), (29.0,), (float("nan"),), (None,), (999.0,), (-1.0,)], "a double"
    )
    kept = sorted(
        (r.a for r in df.filter(greater_than("a", 30, T.DoubleType())).collect()),
        key=lambda v: (math.isnan(v), v),
    )
    assert kept[:2] == [30.5, 999.0] and math.isnan(kept[2]) and len(kept) == 3


def test_greater_than_on_text_converts_without_error(spark):
    df = spark.createDataFrame([("NA",), ("10.5",), ("7.0",), (None,)], "s string")
    kept = [r.s for r in df.filter(greater_than("s", 10, T.StringType())).collect()]
    assert kept == ["10.5"]


def test_greater_than_on_integers(spark):
    df = spark.createDataFrame([(30,), (31,), (None,)], "n int")
    assert [r.n for r in df.filter(greater_than("n", 30, T.IntegerType())).collect()] == [31]


def test_all_of_drops_nulls(spark):
    df = spark.createDataFrame([(1, "x"), (None, "x"), (1, None)], "a int, b string")
    kept = df.filter(all_of([F.col("a") == 1, F.col("b") == "x"])).collect()
    assert [tuple(r) for r in kept] == [(1, "x")]


def test_recode_maps_exact_codes_only(spark):
    df = spark.createDataFrame(
        [("m",), ("f",), ("M",), ("F",), (" f",), ("female",), ("Male",), ("x",), (None,)], "g string"
    )
    out = [r.label for r in df.select(recode("g", {"m": "Male", "f": "Female"}).alias("label")).collect()]
    assert out == ["Male", "Female", "M", "F", " f", "female", "Male", "x", None]


def test_to_int_key_truncates_and_nulls_what_cannot_convert(spark):
    values = [6.5, 7.75, -1.0, -0.5, 6.9, float("nan"), float("inf"), float("-inf"),
              1e12, -3e9, 2147483647.9, -2147483648.9, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.k for r in df.select(to_int_key("x", T.DoubleType()).alias("k")).collect()]
    assert got == [6, 7, -1, 0, 6, None, None, None, None, None, 2147483647, -2147483648, None]


def test_to_int_key_on_text_goes_through_double(spark):
    df = spark.createDataFrame([("7.0",), ("6.5",), ("NA",), ("1e12",), (None,)], "s string")
    got = [r.k for r in df.select(to_int_key("s", T.StringType()).alias("k")).collect()]
    assert got == [7, 6, None, None, None]


def test_to_int_key_keeps_narrow_integers(spark):
    df = spark.createDataFrame([(7,), (None,)], "n int")
    assert [r.k for r in df.select(to_int_key("n", T.IntegerType()).alias("k")).collect()] == [7, None]


def _parsed(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.v for r in df.select(parse_text(F.col("s"), dtype).alias("v")).collect()]


def test_parse_double(spark):
    got = _parsed(
        spark,
        [" 4.0 ", "7.75", "-1.0", "NaN", "Infinity", "-Infinity", "nan", "NA", "N/A", "null",
         "inf", "1e5", "0x10", "1.0d", "", None, ".5", "+3"],
        T.DoubleType(),
    )
    assert got[:3] == [4.0, 7.75, -1.0]
    assert math.isnan(got[3]) and got[4] == math.inf and got[5] == -math.inf
    assert got[11] == 1e5
    assert got[6:11] + got[12:16] == [None] * 9
    assert got[16:] == [0.5, 3.0]


def test_parse_integers(spark):
    assert _parsed(spark, [" 100000 ", "34.0", "-5", "2147483648", "x", ""], T.IntegerType()) == [
        100000, 34, -5, None, None, None,
    ]
    assert _parsed(spark, ["1.0423e+02", "1e5", "0.0", "1e-30", "12.5", "1e10"], T.IntegerType()) == [
        None, 100000, 0, None, None, None,
    ]
    assert _parsed(spark, ["5000000009320", " 7 "], T.LongType()) == [5000000009320, 7]


def test_parse_timestamp_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2026-03-14 09:31:07",), ("unknown",), ("0000-00-00 00:00:00",),
             ("2026-13-40 25:61:00",), ("2026-02-30 10:00:00",), ("2026-3-14 09:31:07",), ("",)],
            "s string",
        )
        got = [r.e for r in df.select(
            F.unix_timestamp(parse_text(F.col("s"), T.TimestampType())).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2026, 3, 14, 9, 31, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, None, None, None, None, None, None]


def test_parse_text_keeps_text_exactly(spark):
    assert _parsed(spark, [" f ", "ｆ", "a,b"], T.StringType()) == [" f ", "ｆ", "a,b"]


def brute_field_count(line: str) -> int:
    """Brute-force scan: commas outside double-quoted runs separate fields."""
    fields, quoted = 1, False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields += 1
    return fields


def test_field_count_examples(spark):
    lines = ['a,b,c', '', 'a,"b,c",d', 'a,"b""c,d",e', 'a,"b,c', '"",""', ',,', '"x""",y']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.n for r in df.select(field_count("line").alias("n")).collect()]
    assert got == [3, 1, 3, 3, 2, 2, 3, 2]
    assert got == [brute_field_count(s) for s in lines]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"é\t', max_size=30), min_size=200, max_size=200))
def test_field_count_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.n for r in df.select(field_count("line").alias("n")).collect()]
    assert got == [brute_field_count(s) for s in lines]


def test_greater_than_without_a_type_never_raises(spark):
    df = spark.createDataFrame([("NA",), ("31",), ("NaN",), (None,)], "s string")
    kept = [r.s for r in df.filter(greater_than("s", 30)).collect()]
    assert kept == ["31", "NaN"]


def _python_number(text, integral, bits=64):
    """Brute-force form of the numeric text rule."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if integral:
        if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
            return None
        exact = decimal.Decimal(t)
        if exact and not -30 < exact.adjusted() < 30 or exact != exact.to_integral_value():
            return None
        value = int(exact)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
    if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t) or t in ("NaN", "Infinity", "-Infinity"):
        return float(t)
    return None


@settings(max_examples=3, deadline=None)
@given(st.lists(
    st.one_of(
        st.text(alphabet="0123456789.+- eE", max_size=12),
        st.sampled_from(["NaN", "nan", "Infinity", "-Infinity", "inf", " 7.5 ", "\t7", "2147483648",
                         "-2147483648", "9223372036854775808", "", None]),
        st.integers(-10**12, 10**12).map(str),
        st.floats(allow_nan=False, allow_infinity=False).map(lambda f: f"{f:.6f}"),
    ),
    min_size=300, max_size=300,
))
def test_parse_text_numbers_match_brute_force(spark, values):
    got_double = _parsed(spark, values, T.DoubleType())
    got_int = _parsed(spark, values, T.IntegerType())
    got_long = _parsed(spark, values, T.LongType())
    for value, d, i, n in zip(values, got_double, got_int, got_long):
        expected = _python_number(value, False)
        if expected is not None and math.isnan(expected):
            assert d is not None and math.isnan(d), value
        else:
            assert d == expected, value
        assert i == _python_number(value, True, 32), value
        assert n == _python_number(value, True, 64), value


@settings(max_examples=3, deadline=None)
@given(st.lists(
    st.one_of(
        st.datetimes(min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31)).map(
            lambda d: d.strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")),
        st.from_regex(r"[0-9]{4,5}-[0-9]{1,2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fullmatch=True),
        st.sampled_from(["unknown", "0000-00-00 00:00:00", "2026-13-40 25:61:00", "2026-02-29 00:00:00",
                         "2024-02-29 23:59:59", " 2026-03-14 09:31:07", "2026-03-14T09:31:07", ""]),
    ),
    min_size=200, max_size=200,
))
def test_parse_timestamp_matches_strptime(spark, values):
    import re

    def python_parse(text):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            parsed = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return parsed.replace(tzinfo=dt.timezone.utc)

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.e for r in df.select(
        F.unix_micros(parse_text(F.col("s"), T.TimestampType())).alias("e")).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    expected = [
        None if p is None else (p - epoch) // dt.timedelta(microseconds=1)
        for p in map(python_parse, values)
    ]
    assert got == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(
    st.one_of(
        st.floats(allow_nan=True, allow_infinity=True),
        st.floats(min_value=-3e9, max_value=3e9),
        st.sampled_from([2147483647.0, 2147483647.999, 2147483648.0, -2147483648.0,
                         -2147483648.999, -2147483649.0, -0.0, 0.5, -0.5, None]),
    ),
    min_size=300, max_size=300,
))
def test_to_int_key_matches_truncation(spark, values):
    def python_key(x):
        if x is None or math.isnan(x) or math.isinf(x):
            return None
        t = math.trunc(x)
        return t if -(2 ** 31) <= t <= 2 ** 31 - 1 else None

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.k for r in df.select(to_int_key("x", T.DoubleType()).alias("k")).collect()]
    assert got == [python_key(v) for v in values]

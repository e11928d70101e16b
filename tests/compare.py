"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("test_records", "record_lines", "cohort_snapshot", "degree_codes")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalise(value):
    """A hashable, comparable form of one value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in records)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, rows_of(cursor.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """Assert the Spark frame and the SQL give the same columns and multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        missing = list((d_rows - s_rows).items())[:5]
        extra = list((s_rows - d_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} Spark rows vs {sum(d_rows.values())} SQL rows; "
            f"missing {missing}; extra {extra}"
        )

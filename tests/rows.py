"""Small tables built by the tests themselves; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RECORD_TYPES = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("education_level", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("raw_score", T.DoubleType()),
        T.StructField("grand_index", T.DoubleType()),
    ]
)

# Made-up edge cases around every cohort condition: users 8-10 sit on a strict
# bound, 11-13 fail a text match, 14-18 have a NULL in a filtered column.
EDGE_RECORDS = [
    (1, 31.0, "f", 7.0, "US", 301.0, 110.5),
    (1, 31.0, "f", 7.0, "US", 301.0, 110.5),
    (2, 30.5, "f", 7.0, "US", 300.5, None),
    (3, 45.0, "f", 8.0, "US", 400.0, 101.0),
    (4, 45.0, "f", 99.0, "US", 400.0, 102.0),
    (5, 45.0, "f", 9.0, "US", 400.0, 103.0),
    (6, 45.0, "f", 6.5, "US", 400.0, 104.0),
    (7, 45.0, "f", 7.75, "US", 400.0, 105.0),
    (8, 30.0, "f", 7.0, "US", 400.0, 100.0),
    (9, 45.0, "f", 6.0, "US", 400.0, 100.0),
    (10, 45.0, "f", 7.0, "US", 300.0, 100.0),
    (11, 45.0, "m", 7.0, "US", 400.0, 100.0),
    (12, 45.0, "F", 7.0, "US", 400.0, 100.0),
    (13, 45.0, "f", 7.0, "us", 400.0, 100.0),
    (14, None, "f", 7.0, "US", 400.0, 100.0),
    (15, 45.0, None, 7.0, "US", 400.0, 100.0),
    (16, 45.0, "f", None, "US", 400.0, 100.0),
    (17, 45.0, "f", 7.0, None, 400.0, 100.0),
    (18, 45.0, "f", 7.0, "US", None, 100.0),
]

# Expected cohort of EDGE_RECORDS: (user_id, int code, label).
EDGE_COHORT = [
    (1, 7, "label 7"),
    (1, 7, "label 7"),
    (2, 7, "label 7"),
    (3, 8, "label 8"),
    (4, 99, "label 99"),
    (5, 9, None),
    (6, 6, "label 6"),
    (7, 7, "label 7"),
]

LOOKUP_TYPES = T.StructType(
    [
        T.StructField("education_level", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

# Labels of a few codes; code 9 has none.
DEGREES = [(code, f"label {code}") for code in (6, 7, 8, 99)]

EDGE_CSV_HEADER = "user_id,age,gender,education_level,country,raw_score,grand_index"


def edge_csv() -> str:
    """EDGE_RECORDS as CSV text, NULL written as an empty field."""

    def text(value):
        return "" if value is None else str(value)

    lines = [EDGE_CSV_HEADER]
    lines += [",".join(text(v) for v in row) for row in EDGE_RECORDS]
    return "\n".join(lines) + "\n"


def degrees_csv() -> str:
    lines = ["education_level,description"]
    lines += [f'{code},"{label}"' for code, label in DEGREES]
    return "\n".join(lines) + "\n"


UTC = dt.timezone.utc

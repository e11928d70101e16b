"""CSV readers: declared schema with strict parsing, inference, odd lines."""

from __future__ import annotations

import csv
import io
import math
import os

import pytest

from cohortlake.sources import RECORD_SCHEMA, read_csv, read_csv_declared
from cohortlake.sources.csv import LOOKUP_SCHEMA

HEADER = "user_id,age,gender,education_level,country,raw_score,grand_index,attempt_id,taken_at,form,duration_s,device,notes"

# Made-up delivery lines for the test, one of each oddity.
ODD_LINES = [
    '1,34.0,f,7.0,US,301.0,100.5,11,2026-03-14 09:31:07,A,900,desktop,',
    '2, 34.5 ,f , 7.75 ,US,NaN,nan,12,2026-03-14 09:31:07,B,-5,mobile,"Noisy room, said ""fine""."',
    '3,NA,F,N/A,us,null,,13,unknown,C,12x,tablet," padded "',
    '',
    '4,40.0,m,99.0,USA,400.0,90.0,14,2026-13-40 25:61:00,A2,100',
    '5,41.0,f,1000000000000.0,US,401.0,91.0,15,0000-00-00 00:00:00,A,7,desktop,note,EXTRA',
    '1,34.0,f,7.0,US,301.0,100.5,11,2026-03-14 09:31:07,A,900,desktop,',
    '6,Infinity,f,-Infinity,US,-1.0,0,16,2026-01-01 00:00:00,B-rev, 3 ,kiosk,"ünïcode, text"',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_declared_read_parses_strictly(spark, workdir):
    _write(f"{workdir}/incoming/2026-03-15", "records_a.csv", [HEADER] + ODD_LINES)
    df = read_csv_declared(spark, f"{workdir}/incoming")
    assert df.schema == RECORD_SCHEMA
    rows = df.collect()
    assert len(rows) == 7
    by_attempt = {}
    for r in rows:
        by_attempt.setdefault(r.attempt_id, []).append(r)
    assert len(by_attempt[11]) == 2
    r2 = by_attempt[12][0]
    assert (r2.age, r2.gender, r2.education_level, r2.duration_s) == (34.5, "f ", 7.75, -5)
    assert math.isnan(r2.raw_score) and r2.grand_index is None
    assert r2.notes == 'Noisy room, said "fine".'
    r3 = by_attempt[13][0]
    assert (r3.age, r3.education_level, r3.raw_score, r3.grand_index, r3.taken_at, r3.duration_s) == (
        None, None, None, None, None, None)
    assert r3.notes == " padded "
    r4 = by_attempt[14][0]
    assert (r4.taken_at, r4.duration_s, r4.device, r4.notes) == (None, 100, None, None)
    r5 = by_attempt[15][0]
    assert r5.education_level == 1e12 and r5.notes == "note" and r5.taken_at is None
    r6 = by_attempt[16][0]
    assert r6.age == math.inf and r6.education_level == -math.inf and r6.duration_s == 3
    assert r6.notes == "ünïcode, text"
    assert by_attempt[11][0].notes is None


def test_declared_read_matches_python_csv(spark, workdir):
    _write(workdir, "a.csv", [HEADER] + ODD_LINES[:3])
    _write(workdir, "b.csv", [HEADER] + ODD_LINES[5:])
    got = sorted(r.notes or "" for r in read_csv_declared(spark, workdir).collect())
    expected = []
    for line in ODD_LINES[:3] + ODD_LINES[5:]:
        fields = next(csv.reader(io.StringIO(line)))
        expected.append(fields[12] if len(fields) > 12 else "")
    assert got == sorted(expected)


def test_each_file_header_is_skipped(spark, workdir):
    _write(workdir, "a.csv", [HEADER, ODD_LINES[0]])
    _write(workdir, "b.csv", [HEADER, ODD_LINES[1]])
    assert read_csv_declared(spark, workdir).count() == 2


def test_lookup_reads_back_with_blanks_and_commas(spark, workdir):
    _write(workdir, "degrees.csv", ["education_level,description", '8,"Associate award, two-year "', "7,Doctorate"])
    rows = sorted(tuple(r) for r in read_csv_declared(spark, workdir, LOOKUP_SCHEMA).collect())
    assert rows == [(7, "Doctorate"), (8, "Associate award, two-year ")]


def test_inferred_read(spark, workdir):
    _write(workdir, "a.csv", ["a,b,c,_x", "7,7.0,x,1", "8,NaN,y,2"])
    df = read_csv(spark, workdir)
    assert df.dtypes[:3] == [("a", "int"), ("b", "double"), ("c", "string")]
    assert df.count() == 2


def test_header_only_input_is_empty(spark, workdir):
    _write(workdir, "a.csv", [HEADER])
    df = read_csv_declared(spark, workdir)
    assert df.count() == 0 and df.schema == RECORD_SCHEMA


def _brute_force_declared(lines_by_file):
    """Parse delivery lines with Python's csv module under the declared rules."""
    import datetime as dt
    import re

    decimal = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
    whole = re.compile(r"[+-]?[0-9]+")
    stamp = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

    def number(text, integral, bits):
        if text is None:
            return None
        t = text.strip(" ")
        if integral:
            if not whole.fullmatch(t):
                return None
            value = int(t)
            return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
        if decimal.fullmatch(t) or t in ("NaN", "Infinity", "-Infinity"):
            return float(t)
        return None

    def timestamp(text):
        if text is None or not stamp.fullmatch(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None

    kinds = ["i32", "f", "s", "f", "s", "f", "f", "i64", "t", "s", "i32", "s", "s"]
    rows = []
    for lines in lines_by_file.values():
        for line in lines[1:]:
            if line.strip() == "":
                continue
            fields = next(csv.reader([line]))
            fields = (fields + [None] * 13)[:13]
            fields = [None if f == "" else f for f in fields]
            row = []
            for kind, value in zip(kinds, fields):
                if kind == "s":
                    row.append(value)
                elif kind == "t":
                    row.append(timestamp(value))
                elif kind == "f":
                    row.append(number(value, False, 0))
                else:
                    row.append(number(value, True, 32 if kind == "i32" else 64))
            rows.append(tuple(row))
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_declared_read_of_real_deliveries_matches_brute_force(spark, workdir, data_root, tables):
    import pyarrow.parquet as pq

    from tests.compare import rows_of

    table = pq.read_table(f"{data_root}/{tables}/record_lines.parquet").to_pylist()
    lines_by_file = {}
    for row in sorted(table, key=lambda r: (r["file_name"], r["line_no"])):
        lines_by_file.setdefault(row["file_name"], []).append(row["line"])
    for number, (name, lines) in enumerate(lines_by_file.items()):
        _write(f"{workdir}/deliveries/{number}", os.path.basename(name), lines)
    got = rows_of(read_csv_declared(spark, f"{workdir}/deliveries").collect())
    expected = rows_of(_brute_force_declared(lines_by_file))
    assert got == expected


def test_unnamed_first_column_passes_through(spark, workdir):
    from cohortlake.plans import build_cohort
    from tests.rows import DEGREES, LOOKUP_TYPES

    # Made-up export with an unnamed first column.
    _write(workdir, "a.csv", [",user_id,age,gender,education_level,country,raw_score,grand_index",
                              "x,1,31.0,f,7.0,US,301.0,1.0", "y,2,31.0,m,7.0,US,301.0,1.0"])
    facts = read_csv(spark, workdir)
    assert facts.columns[0] == "_c0"
    result = build_cohort(facts, spark.createDataFrame(DEGREES, LOOKUP_TYPES))
    assert result.columns[:2] == ["education_level", "_c0"]
    assert [(r._c0, r.degree_description) for r in result.collect()] == [("x", "label 7")]


def test_resent_header_line_is_a_row(spark, workdir):
    _write(workdir, "a.csv", [HEADER, ODD_LINES[0], HEADER])
    rows = read_csv_declared(spark, workdir).collect()
    assert len(rows) == 2
    assert sorted(r.gender for r in rows) == ["f", "gender"]
    assert [r.user_id for r in rows if r.gender == "gender"] == [None]


def test_byte_order_mark_and_crlf_line_ends(spark, workdir):
    from cohortlake.sources.csv import LOOKUP_SCHEMA

    # Made-up lookup export with a UTF-8 byte-order mark and Windows line ends.
    with open(f"{workdir}/lookup.csv", "wb") as handle:
        handle.write(b'\xef\xbb\xbfeducation_level,description\r\n7,Doctorate\r\n8,"Two-year, associate "\r\n')
    rows = sorted(tuple(r) for r in read_csv_declared(spark, workdir, LOOKUP_SCHEMA).collect())
    assert rows == [(7, "Doctorate"), (8, "Two-year, associate ")]


def test_multiline_fields_when_asked(spark, workdir):
    from cohortlake.sources.csv import LOOKUP_SCHEMA

    # Made-up lookup export whose quoted label spans two lines.
    _write(workdir, "a.csv", ["education_level,description", '7,"Doctorate', 'degree"', "8,Other"])
    rows = sorted(tuple(r) for r in read_csv_declared(spark, workdir, LOOKUP_SCHEMA, multiline=True).collect())
    assert rows == [(7, "Doctorate\ndegree"), (8, "Other")]
    single = read_csv_declared(spark, workdir, LOOKUP_SCHEMA).collect()
    assert len(single) == 3


def test_columns_are_found_by_header_name(spark, workdir):
    # Made-up exports whose headers name the columns in another order and case.
    _write(f"{workdir}/one", "a.csv", ["Description,site.code,education_level", "Doctorate,x,7", "Other,y"])
    rows = read_csv_declared(spark, f"{workdir}/one", LOOKUP_SCHEMA)
    assert rows.columns == ["education_level", "description"]
    assert sorted(map(tuple, rows.collect()), key=str) == [(7, "Doctorate"), (None, "Other")]
    _write(f"{workdir}/lacking", "a.csv", ["description", "Doctorate"])
    with pytest.raises(Exception, match="education_level"):
        read_csv_declared(spark, f"{workdir}/lacking", LOOKUP_SCHEMA)


def test_files_of_one_read_share_a_header_unless_unchecked(spark, workdir):
    # Made-up exports with the same columns in two orders.
    _write(workdir, "a.csv", ["education_level,description", "7,Doctorate"])
    _write(workdir, "b.csv", ["description,education_level", "8,Other"])
    with pytest.raises(Exception):
        read_csv_declared(spark, workdir, LOOKUP_SCHEMA).collect()
    rows = read_csv_declared(spark, workdir, LOOKUP_SCHEMA, check_header=False).collect()
    assert sorted(tuple(r) for r in rows) == [(7, "Doctorate"), (8, "Other")]


def test_parse_rejects_counts_non_empty_fields_that_do_not_parse(spark, workdir):
    from cohortlake.sources import parse_rejects, read_csv_text

    _write(workdir, "a.csv", [HEADER] + ODD_LINES)
    got = {r.column_name: r.rejected_fields
           for r in parse_rejects(read_csv_text(spark, workdir), RECORD_SCHEMA).collect()}
    # From ODD_LINES: 'nan' (grand_index), 'NA'/'N/A'/'null' (line 3), '12x' (duration),
    # 'unknown' and two impossible timestamps.
    assert got == {"user_id": 0, "age": 1, "education_level": 1, "raw_score": 1,
                   "grand_index": 1, "attempt_id": 0, "taken_at": 3, "duration_s": 1}

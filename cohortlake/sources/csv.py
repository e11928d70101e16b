"""CSV deliveries: header-first files, comma-separated, double-quote quoting.

Two readers:

* :func:`read_csv` infers column types from the data, as a first look at an
  unknown export does.  Inference is an extra pass over the input.
* :func:`read_csv_declared` applies a declared schema in a single pass.  It
  finds the columns by the header's names, reads every field as text and converts it with the strict rule of
  :mod:`cohortlake.functions.parsing`, so a field that does not parse becomes
  NULL instead of failing the job under ANSI mode.

Both accept a file, a folder or a glob, and read folders recursively, so a
delivery tree such as ``incoming/<date>/records_*.csv`` is one input.  Each
file's first line is its header.  Short lines are padded with NULL, extra
fields are dropped and blank lines give no row.  Lines are never split
across partitions mid-record, since a data line holds no line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.parsing import parse_text

# Declared schema of a test-record delivery, in file column order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("education_level", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("raw_score", T.DoubleType()),
        T.StructField("grand_index", T.DoubleType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("form", T.StringType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

# Declared schema of the education code lookup.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("education_level", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)


def _csv_options(recursive: bool, multiline: bool = False) -> dict[str, str]:
    return {
        # A quoted field may span lines only when asked: such files cannot be
        # split, so each one is read by a single task.
        "multiLine": "true" if multiline else "false",
        "header": "true",
        "sep": ",",
        "quote": '"',
        # A doubled quote inside a quoted field stands for one quote.
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "recursiveFileLookup": "true" if recursive else "false",
    }


def text_schema(schema: T.StructType) -> T.StructType:
    """The same column names with every type replaced by string."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])


def _quoted(name: str) -> str:
    """A header's name as one identifier, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def typed_fields(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """``raw`` with its text columns converted to the types that ``schema`` gives them.

    Columns are matched by name, in any case, and keep their place; those that
    ``schema`` does not declare pass through as text.
    """
    declared = {f.name.lower(): f for f in schema}

    def typed(name: str) -> Column:
        text, field = F.col(_quoted(name)), declared.get(name.lower())
        return text if field is None else parse_text(text, field.dataType).alias(field.name)

    return raw.select(*[typed(name) for name in raw.columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    recursive: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header, inferring the column types from the data.

    With a ``schema`` this is :func:`read_csv_declared` instead.
    """
    if schema is not None:
        return read_csv_declared(spark, path, schema, recursive=recursive, multiline=multiline)
    return (
        spark.read.options(**_csv_options(recursive, multiline))
        .option("inferSchema", "true")
        .csv(path)
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RECORD_SCHEMA,
    *,
    recursive: bool = True,
    multiline: bool = False,
    check_header: bool = True,
) -> DataFrame:
    """The fields of a CSV, all as text, under the column names of its header.

    The columns come in the header's order, whether ``schema`` declares them or
    not.  The files of one read must share a header: Spark checks each one, so
    a file with another header fails the read instead of being misread.
    Without ``check_header`` headers are skipped unread, and field i fills the
    schema's i-th column.  Empty fields are NULL.  ``multiline`` allows line
    breaks inside quoted fields, at the cost of one task per file.
    """
    reader = spark.read.options(**_csv_options(recursive, multiline))
    if check_header:
        # Without type inference Spark reads one line for the names.
        named = reader.option("enforceSchema", "false").csv(path)
        if named.columns:
            return named
    return reader.schema(text_schema(schema)).option("enforceSchema", "true").csv(path)


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RECORD_SCHEMA,
    *,
    recursive: bool = True,
    multiline: bool = False,
    check_header: bool = True,
) -> DataFrame:
    """Read the declared columns of a CSV with a header, in one pass.

    The text read of :func:`read_csv_text`, converted to the declared types.
    The header may name the columns in any order and others besides, which are
    left out; one that lacks a declared column fails the read.
    A filter on the result is evaluated before the conversions it does not
    need, so only kept rows pay for converting the other columns.
    """
    text = read_csv_text(
        spark, path, schema, recursive=recursive, multiline=multiline, check_header=check_header
    )
    return typed_fields(text, schema).select(*schema.fieldNames())


def read_csv_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RECORD_SCHEMA,
    *,
    files_per_batch: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Watch a folder for CSV files and read each new file under ``schema``.

    Files are taken oldest first; ``files_per_batch`` caps how many one
    micro-batch takes (no cap by default).  The file source ignores a new
    file whose modification time is more than ``max_file_age`` older than the
    newest file it has seen (Spark's default is a week), so a delivery copied
    with its original time could be skipped; the default here is a hundred years, so files
    dated 1970 are read too.  Subfolders are watched as well.  Headers must
    name the schema's columns in its order.
    """
    reader = (
        spark.readStream.schema(text_schema(schema))
        .options(**_csv_options(True))
        .option("enforceSchema", "false")
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return typed_fields(reader.csv(path), schema)


def parse_rejects(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Fields that hold text but give NULL under the declared types, per column.

    ``text`` is a read from :func:`read_csv_text`.  One row per column of
    ``schema`` that is not text: column_name and rejected_fields, the number
    of non-empty fields that the strict rule turned into NULL.  The counts are
    one global aggregate, combined inside each task before the final sum.
    """
    typed = [f for f in schema if not isinstance(f.dataType, T.StringType)]
    if not typed:
        raise ValueError("the schema has no typed columns to check")
    counts = text.agg(
        *[
            F.count(
                F.when(
                    F.col(f.name).isNotNull() & parse_text(F.col(f.name), f.dataType).isNull(),
                    F.lit(1),
                )
            ).alias(f.name)
            for f in typed
        ]
    )
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in typed)
    return counts.selectExpr(
        f"stack({len(typed)}, {pairs}) AS (column_name, rejected_fields)"
    )


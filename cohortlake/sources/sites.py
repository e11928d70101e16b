"""CSV deliveries of sites that each name and order their columns in their own way.

All files of a folder are read in one distributed pass.  Every file has its own
mapping from its header to the declared columns, made from one row per file,
which is joined to the file's lines.  A file whose header can't be used is set
aside whole, with the reason, and doesn't stop the others.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.parsing import parse_text
from cohortlake.operators.joins import enrich
from cohortlake.session import scratch_path
from cohortlake.sources.csv import RECORD_SCHEMA

log = logging.getLogger(__name__)

# Columns without which a delivery is of no use to a cohort.
NEEDED = ("gender", "age", "country", "education_level", "raw_score")

# A field: quoted if a quote is its first character, up to the closing quote or
# the line's end, else up to the next comma.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)'
_FIELD = rf",({_QUOTED}(?:\"[^,]*+)?|[^,]*+)"
# Lines are read whole: no file holds this.
_NO_SEPARATOR = "\u0001\ufffe\u0001"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of texts, without their quotes.

    Two quotes in a quoted field are one; text after a closing quote is left
    out.  Quotes inside other fields are text.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, f"^{_QUOTED}", 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).otherwise(field)

    return F.transform(fields, plain)


@dataclass(frozen=True)
class SiteDeliveries:
    """``records`` of the usable files, and ``files`` (file_name, reason) with a null reason for these."""

    records: DataFrame
    files: DataFrame

    def rejected(self) -> DataFrame:
        return self.files.where("reason IS NOT NULL")


def _file_name(folder: str) -> Column:
    """A file's path below ``folder``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.split("://", 1)[-1].removeprefix("file:").strip("/")
    return F.substring_index(path, f"/{root}/", -1).alias("file_name")


def _headers(spark: SparkSession, folder: str, schema: T.StructType, needed: Sequence[str]) -> DataFrame:
    """(file_name, reason, names, places, others): each file's header and how to use it.

    ``places`` holds the place of every declared column, -1 where it is
    missing, and ``others`` the places of all further ones.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder)
        .where("_metadata.file_block_start = 0")
        # Grows along a file's lines.
        .select(_file_name(folder), "value", F.monotonically_increasing_id().alias("line"))
    )
    first = lines.groupBy("file_name").agg(F.min_by("value", "line").alias("value"))
    names = csv_fields(F.regexp_replace("value", "^\ufeff", ""))
    declared = [f.name.lower() for f in schema]
    known = F.array(*map(F.lit, declared))

    def listed(condition, columns: Sequence[str]) -> Column:
        """Those of ``columns`` whose number of places in the header meets a condition."""
        wanted = F.array(*map(F.lit, columns))
        return F.filter(wanted, lambda c: condition(F.size(F.filter("lowered", lambda n: n == c))))

    read = first.select("file_name", names.alias("names")).withColumn("lowered", F.transform("names", F.lower))
    missing = read.withColumn("missing", listed(lambda n: n == 0, [c.lower() for c in needed])).withColumn(
        "twice", listed(lambda n: n > 1, declared)
    )
    return missing.select(
        "file_name",
        F.when(F.size("missing") > 0, F.concat(F.lit("no column "), F.array_join("missing", ", ")))
        .when(F.size("twice") > 0, F.concat(F.lit("more than one column "), F.array_join("twice", ", ")))
        .alias("reason"),
        "names",
        F.transform(known, lambda c: F.array_position("lowered", c).cast("int") - 1).alias("places"),
        F.filter(
            F.sequence(F.lit(0), F.size("names") - 1), lambda i: ~F.array_contains(known, F.get("lowered", i))
        ).alias("others"),
    )


def read_sites(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = RECORD_SCHEMA,
    needed: Sequence[str] = NEEDED,
    shown: int = 20,
) -> SiteDeliveries:
    """The records of all deliveries below ``folder``, by the names in their headers.

    Names match in any case and order, blanks count.  A file that lacks one of
    the ``needed`` columns or has a declared column twice is rejected whole and
    logged.  Each other line that isn't blank gives a row: file_name, the
    declared columns (null where the header lacks them or the text doesn't
    parse), and ``other_columns``, the names and texts of all further columns.
    """
    # One row for each file, written once for all later steps.
    path = scratch_path(spark, "site-headers")
    _headers(spark, folder, schema, needed).write.parquet(path)
    headers = spark.read.parquet(path)
    rejected = headers.where("reason IS NOT NULL").select("file_name", "reason")
    for row in rejected.orderBy("file_name").limit(shown).collect():
        log.warning("delivery %s is not used: %s", row.file_name, row.reason)
    lines = (
        # This reader leaves each file's first line and blank lines out.
        spark.read.schema("line string")
        .options(header=True, enforceSchema=True, sep=_NO_SEPARATOR, quote="", recursiveFileLookup=True)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
        .select(_file_name(folder), "line")
    )
    used = enrich(lines, headers, "file_name").where("reason IS NULL AND names IS NOT NULL")
    fields = used.withColumn("fields", csv_fields(F.col("line")))

    def text(place: Column) -> Column:
        return F.nullif(F.get("fields", place), F.lit(""))

    records = fields.select(
        "file_name",
        *(
            parse_text(F.when(F.get("places", F.lit(i)) >= 0, text(F.get("places", F.lit(i)))), f.dataType).alias(f.name)
            for i, f in enumerate(schema)
        ),
        F.transform(
            "others", lambda i: F.struct(F.get("names", i).alias("name"), text(i).alias("value"))
        ).alias("other_columns"),
    )
    return SiteDeliveries(records, headers.select("file_name", "reason"))

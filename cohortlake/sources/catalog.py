"""Catalog tables: session views, databases and replaceable tables.

Replacing a table keeps the previous version readable until the new one is
complete.  Catalogs that implement atomic replacement (``REPLACE TABLE AS
SELECT``) get it through ``DataFrameWriterV2.createOrReplace``.  Spark's
built-in session catalog does not support that for file tables, so there the
replacement is staged:

1. the rows are written as a new table under a staging name, stored in a new
   subfolder of the table's location;
2. the table properties are set on the staging table, and it can be checked;
3. the table is pointed at the new subfolder by one ``SET LOCATION``, so
   readers find the old rows or the new ones whenever a run is killed.

A failed write therefore leaves the earlier table and its files untouched.
Tables are external (their data lives at the given location), and no step
deletes files that another reader may still be scanning.

``SET LOCATION`` can't change a schema.  If that differs, or the table is not an
external one of the same format, the old entry is renamed aside and the staging
table takes its name.  Between these two renames there is no table of the name;
a run killed there leaves the old one as ``<name>__previous``, and
:func:`restore_interrupted` or the next replacement gives it its name back.  A
managed table is kept under another name rather than dropped.  A table has a
single writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Table properties of a published cohort: Parquet data with Snappy
# compression and gzip-compressed metadata.
TABLE_PROPERTIES = {
    "format": "parquet",
    "write.parquet.compression-codec": "snappy",
    "write.metadata.compression-codec": "gzip",
}

SESSION_CATALOG = "spark_catalog"

log = logging.getLogger(__name__)


def quote_identifier(name: str) -> str:
    """Quote every part of a dotted name with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a session view, replacing any earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified name."""
    return spark.table(quote_identifier(name))


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database (namespace) if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")


# Folder of one version of a table: the time it was written and a random part.
VERSION_FOLDER = r"v[0-9]{8}T[0-9]+-[0-9a-f]{8}"
# Table property naming the folder of the version that was replaced.
PREVIOUS = "previous.location"

# Ending of the name that the old table has while the new one takes its place.
ASIDE = "__previous"


def _uses_session_catalog(spark: SparkSession, name: str) -> bool:
    parts = name.split(".")
    if len(parts) < 3:
        return spark.catalog.currentCatalog() == SESSION_CATALOG
    return parts[0] == SESSION_CATALOG


def text_literal(text: object) -> str:
    """A text as a SQL literal."""
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def properties_sql(properties: Mapping[str, str]) -> str:
    """Table properties as SQL writes them between brackets."""
    return ", ".join(f"{text_literal(k)} = {text_literal(v)}" for k, v in properties.items())


def _session_parts(name: str) -> list[str]:
    """The parts of a table's name within the session catalog."""
    parts = name.split(".")
    return parts[1:] if parts[0] == SESSION_CATALOG and len(parts) > 2 else parts


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    """The catalog's details of an external table; none for other tables or a missing one."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
        return {}
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}").collect()
    # The table's details follow its columns, which may have the same names.
    return {r.col_name: r.data_type for r in details}


def _data_folder(spark: SparkSession, name: str) -> str | None:
    """Where an external table's data lies; None for other tables or none."""
    return _details(spark, name).get("Location", "").rstrip("/") or None


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties stored with a table."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect()}


def _take_over(spark: SparkSession, parts: list[str], staging: str, properties: Mapping[str, str], token: str) -> None:
    """Give the table ``parts`` the rows, schema and properties of the staged one."""
    name, new = ".".join(parts), staging.replace("`", "")
    old_details, new_details = _details(spark, name), _details(spark, new)
    same = old_details and old_details.get("Provider") == new_details.get("Provider")
    if not same or spark.table(quote_identifier(name)).schema != spark.table(staging).schema:
        _swap_in(spark, parts, staging, token)
        return
    table = quote_identifier(name)
    stale = ", ".join(text_literal(k) for k in table_properties(spark, name) if k not in properties)
    # Properties come first: with the old rows they say no more than that there is no earlier version.
    if properties:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql(properties)})")
    if stale:
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({stale})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {text_literal(new_details['Location'])}")
    spark.catalog.refreshTable(table)
    try:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    except Exception as error:
        log.warning("the new rows of %s are still listed as %s too: %s", name, staging, error)


def _swap_in(spark: SparkSession, parts: list[str], staging: str, token: str) -> None:
    """Give the staged table the name ``parts``; on failure the old table has it again.

    The old entry is renamed aside first.  If a run stops between the two
    renames, the next replacement finds that entry and restores it.
    """
    name = ".".join(parts)
    target, aside = quote_identifier(name), f"{name}{ASIDE}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
        return
    _retire(spark, aside, token)
    spark.sql(f"ALTER TABLE {target} RENAME TO {quote_identifier(aside)}")
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
    except Exception:
        spark.sql(f"ALTER TABLE {quote_identifier(aside)} RENAME TO {target}")
        raise
    try:
        _retire(spark, aside, token)
    except Exception as error:
        log.warning("the replaced table is still listed as %s: %s", aside, error)


def restore_interrupted(spark: SparkSession, name: str) -> None:
    """Give a table its name back that a stopped replacement had renamed aside."""
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(f"{name}{ASIDE}"):
        spark.sql(f"ALTER TABLE {quote_identifier(name + ASIDE)} RENAME TO {quote_identifier(name)}")


def _retire(spark: SparkSession, name: str, token: str) -> None:
    """Remove the entry of a table that has been replaced.

    An external table (as this module writes them) is dropped: that removes
    its catalog entry and leaves its files.  A managed table owns its files,
    so dropping it would delete data this module did not write; it is
    renamed aside instead and kept, with a warning.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType.upper() == "MANAGED":
        kept = f"{name.removesuffix(ASIDE)}__replaced_{token}"
        spark.sql(f"ALTER TABLE {quote_identifier(name)} RENAME TO {quote_identifier(kept)}")
        log.warning("managed table %s was kept as %s; drop it when no longer needed", name, kept)
        return
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def replace_table(
    df: DataFrame,
    name: str,
    location: str,
    *,
    provider: str = "parquet",
    properties: Mapping[str, str] = TABLE_PROPERTIES,
    compression: str = "snappy",
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Create or replace table ``name`` with the rows and schema of ``df``.

    The table is stored under ``location``; its database must exist.
    Returns the folder holding the new table's data.  On the session catalog
    each replacement writes a new subfolder ``<location>/v<time>-<id>``;
    earlier subfolders are left in place for readers that still hold them.
    ``check`` receives the new table read back by its staging name before it
    replaces the old one; if it raises, the old table stays and the staging
    entry is dropped.  Other catalogs get one ``CREATE OR REPLACE TABLE ...
    AS SELECT``, and ``check`` then runs on the replaced table.
    """
    spark = df.sparkSession
    location = location.rstrip("/")
    token = uuid.uuid4().hex[:8]
    if not _uses_session_catalog(spark, name):
        source = f"replace_source_{token}"
        df.createOrReplaceTempView(source)
        try:
            spark.sql(
                f"CREATE OR REPLACE TABLE {quote_identifier(name)} USING {provider} "
                f"LOCATION {text_literal(location)} "
                f"TBLPROPERTIES ({properties_sql(properties)}) "
                f"AS SELECT * FROM {source}"
            )
        finally:
            spark.catalog.dropTempView(source)
        if check is not None:
            check(read_table(spark, name))
        return location

    data_path = f"{location}/v{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{token}"
    parts = _session_parts(name)
    restore_interrupted(spark, ".".join(parts))
    replaced = _data_folder(spark, ".".join(parts))
    if replaced:
        properties = {**properties, PREVIOUS: replaced}
    staging = quote_identifier(".".join([*parts[:-1], f"{parts[-1]}__staging_{token}"]))
    (
        df.write.format(provider)
        .option("compression", compression)
        .option("path", data_path)
        .mode("errorifexists")
        .saveAsTable(staging)
    )
    try:
        if properties:
            spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ({properties_sql(properties)})")
        if check is not None:
            check(spark.table(staging))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    try:
        _take_over(spark, parts, staging, properties, token)
    except Exception as error:
        raise RuntimeError(
            f"{staging} could not take the place of {name}, which keeps its earlier rows; "
            f"the new rows are complete in {staging} at {data_path}"
        ) from error
    return data_path


def restore_previous(
    spark: SparkSession, name: str, *, properties: Mapping[str, str] = TABLE_PROPERTIES
) -> str:
    """Return a table to the rows and schema it had before its last replacement.

    Returns the folder of those rows.  They are read where that replacement
    left them; nothing is copied or deleted.  Without an earlier version, or if
    its files are gone, this raises an error and the table stays as it is.  A
    restored table has no earlier version of its own.
    """
    parts, token = _session_parts(name), uuid.uuid4().hex[:8]
    restore_interrupted(spark, ".".join(parts))
    found = table_properties(spark, ".".join(parts))
    # A replacement killed before its last step names the folder still in use.
    if found.get(PREVIOUS) in (None, _data_folder(spark, ".".join(parts))):
        raise LookupError(f"{name} has no earlier version")
    staging = quote_identifier(".".join([*parts[:-1], f"{parts[-1]}__staging_{token}"]))
    schema = spark.read.parquet(found[PREVIOUS]).schema
    spark.catalog.createTable(staging, found[PREVIOUS], "parquet", schema)
    try:
        spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ({properties_sql(properties)})")
        _take_over(spark, parts, staging, properties, token)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    return found[PREVIOUS]


def superseded_versions(spark: SparkSession, name: str) -> DataFrame:
    """(version, row_count, folder, bytes) of the copies a table no longer uses, oldest first.

    These are the complete copies that :func:`replace_table` wrote beside the
    current one, also those of replacements that failed afterwards.  Nothing is
    deleted or changed.
    """
    current = _data_folder(spark, ".".join(_session_parts(name)))
    root, _, used = (current or "").rpartition("/")
    if not re.fullmatch(VERSION_FOLDER, used):
        raise LookupError(f"{name} is not a table with version folders")

    def version(path: str) -> Column:
        return F.regexp_extract(path, f"/({VERSION_FOLDER})/[^/]+$", 1).alias("copy")

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{root}/v*")
    sizes = files.groupBy(version("path")).agg(F.sum("length").alias("bytes")).where(~F.col("copy").isin("", used))
    # No column is read: the rows are counted from the files' footers.
    rows = spark.read.schema("unread int").parquet(f"{root}/v*").groupBy(version("_metadata.file_path")).count()
    return sizes.join(rows, "copy", "left").select(
        F.row_number().over(Window.orderBy("copy")).alias("version"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
        F.concat(F.lit(f"{root}/"), "copy").alias("folder"),
        "bytes",
    )

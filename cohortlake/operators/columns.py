"""Column-level operators: replace in place, rename, project."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from cohortlake.functions.predicates import all_of


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows for which every predicate holds; a NULL predicate drops the row."""
    return df.filter(all_of(list(predicates)))


def replace_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns by expressions, keeping their positions."""
    missing = [name for name in expressions if name not in df.columns]
    if missing:
        raise ValueError(f"cannot replace missing columns {missing}")
    return df.withColumns(dict(expressions))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; positions and values are unchanged."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; rows are never merged."""
    return df.select(*columns)

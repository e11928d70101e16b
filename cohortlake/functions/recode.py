"""Value recoding: map codes to readable labels, pass everything else through."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(column: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace each exact key of ``mapping`` by its label.

    Matching is exact (case, blanks and Unicode form count).  Values that are
    not keys, including NULL, keep their value.
    """
    source = F.col(column) if isinstance(column, str) else column
    if not mapping:
        return source
    items = list(mapping.items())
    expr = F.when(source == F.lit(items[0][0]), F.lit(items[0][1]))
    for code, label in items[1:]:
        expr = expr.when(source == F.lit(code), F.lit(label))
    return expr.otherwise(source)

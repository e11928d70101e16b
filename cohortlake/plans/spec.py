"""Cohort specifications: which rows to keep and how to label them.

A :class:`CohortSpec` is a frozen value holding the predicates, the value
recodes, the join key and the label column.  The jobs take one as a
parameter, so a different cohort is a different spec, not different code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.predicates import all_of, equals, greater_than


@dataclass(frozen=True)
class Condition:
    """One predicate on a column: exact equality or a strict lower bound."""

    column: str
    op: Literal["==", ">"]
    value: object

    def bind(self, schema: T.StructType) -> Column:
        """The predicate as a Column, using the column's type in ``schema``."""
        dtype = schema[self.column].dataType if self.column in schema.fieldNames() else None
        if self.op == "==":
            if isinstance(dtype, T.StringType) and not isinstance(self.value, str):
                return F.col(self.column).try_cast("double") == F.lit(self.value)
            return equals(self.column, self.value)
        if self.op == ">":
            return greater_than(self.column, self.value, dtype)
        raise ValueError(f"unsupported operator {self.op!r}")


@dataclass(frozen=True)
class CohortSpec:
    """Everything the cohort job needs to know about one cohort."""

    conditions: tuple[Condition, ...]
    # (column, ((code, label), ...)) pairs, applied after the filter.
    recodes: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = ()
    join_key: str = "education_level"
    lookup_label: str = "description"
    label: str = "degree_description"

    def condition(self, schema: T.StructType) -> Column:
        """Conjunction of all conditions, bound to ``schema``."""
        return all_of([c.bind(schema) for c in self.conditions])

    def describe(self) -> str:
        """The conditions as text, for logs: ``gender == 'f' AND age > 30 ...``."""
        return " AND ".join(f"{c.column} {c.op} {c.value!r}" for c in self.conditions)

    def recode_maps(self) -> dict[str, dict[str, str]]:
        return {column: dict(pairs) for column, pairs in self.recodes}

    def with_conditions(self, *conditions: Condition) -> CohortSpec:
        return replace(self, conditions=tuple(conditions))


# Readable labels for the gender codes.
GENDER_LABELS = (("m", "Male"), ("f", "Female"))

# US women over 30 with an education code above 6 and a raw score above 300.
COHORT = CohortSpec(
    conditions=(
        Condition("gender", "==", "f"),
        Condition("age", ">", 30),
        Condition("country", "==", "US"),
        Condition("education_level", ">", 6),
        Condition("raw_score", ">", 300),
    ),
    recodes=(("gender", GENDER_LABELS),),
)

# The same cohort limited to doctorate holders: the code must equal 7.
PHD_ONLY = COHORT.with_conditions(
    Condition("gender", "==", "f"),
    Condition("age", ">", 30),
    Condition("country", "==", "US"),
    Condition("education_level", "==", 7),
    Condition("raw_score", ">", 300),
)

# Columns shown when previewing a published cohort table, in display order.
PREVIEW_COLUMNS = (
    "user_id",
    "age",
    "gender",
    "degree_description",
    "country",
    "raw_score",
    "grand_index",
)

__all__ = ["COHORT", "PHD_ONLY", "PREVIEW_COLUMNS", "CohortSpec", "Condition"]

"""Column expressions: predicates, recodes, key casts and text parsing.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never run Python per row.
"""

from cohortlake.functions.casts import to_int_key
from cohortlake.functions.csvtext import field_count
from cohortlake.functions.parsing import parse_text
from cohortlake.functions.predicates import all_of, equals, greater_than, is_finite
from cohortlake.functions.recode import recode

__all__ = [
    "all_of",
    "equals",
    "field_count",
    "greater_than",
    "is_finite",
    "parse_text",
    "recode",
    "to_int_key",
]

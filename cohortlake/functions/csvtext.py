"""Field counting for raw CSV lines, as a column expression.

A line splits into fields at commas.  A double quote opens a quoted run in
which commas do not split; the next quote closes it, so a doubled quote
inside a quoted field closes and reopens the run and changes nothing.  An
unclosed quote runs to the end of the line.  Removing every quoted run and
splitting what is left at commas therefore gives exactly the field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted run: from a double quote to the next one, or to the end of the line.
QUOTED_RUN = r'"[^"]*("|$)'


def field_count(line: str | Column) -> Column:
    """Number of CSV fields in ``line`` (1 for the empty string)."""
    text = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(text, QUOTED_RUN, "")
    return F.size(F.split(unquoted, ",", -1)).cast("int")

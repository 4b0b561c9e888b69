"""Column expressions for parsing raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none raises on bad input (ANSI mode is on, so plain casts
would), bad values become null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs and carriage returns trimmed from both ends of an edge line.
EDGE_TRIM_PATTERN = r"^[ \t\r]+|[ \t\r]+$"
# Base-10 integer token, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def trim_edge_line(col: Column) -> Column:
    """The line without leading or trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(col, EDGE_TRIM_PATTERN, "")


def epoch_millis_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds (UTC) as a timestamp."""
    return F.timestamp_millis(col.cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1_000_000.0


def millis_diff_seconds(start_ms: Column, end_ms: Column) -> Column:
    """(end - start) / 1000 for epoch-millisecond columns."""
    return (end_ms.cast("long") - start_ms.cast("long")).cast("double") / 1000.0

"""Column expressions that validate and type raw report lines.

A raw line is ``time,vid,speed,xway,lane,dir,seg,pos``: headerless,
integers only.  After one trailing carriage return is dropped, a line is
valid when it starts with eight comma-separated fields, each an optional
sign followed by ASCII digits, and then ends or continues with a comma and
anything (extra fields are ignored); every one of the eight values must
also fit a signed 32-bit integer.  Everything else (blank lines, headers,
short lines, empty fields, spaces, quotes, decimals, letters, non-ASCII
digits, other separators) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schemas import REPORT_FIELDS

# Eight optionally signed ASCII integers, then the end or ",anything".
# (?s) lets the tail contain any character; \z anchors at the very end.
REPORT_LINE_PATTERN = r"(?s)^[+-]?[0-9]+(?:,[+-]?[0-9]+){7}(?:,.*)?\z"
# The same shape with at most nine significant digits per value: such a
# line is valid without parsing, since every value fits 32 bits.
SHORT_REPORT_LINE_PATTERN = r"^(?:[+-]?0*[0-9]{1,9},){7}[+-]?0*[0-9]{1,9}(?:,|\z)"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return (only the last one)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def report_values(line: Column) -> list[Column]:
    """The eight integer values of a line, null where a field is not a 32-bit integer."""
    parts = F.split(line, ",", len(REPORT_FIELDS) + 1)
    return [F.try_element_at(parts, F.lit(i + 1)).try_cast("int") for i in range(len(REPORT_FIELDS))]


def is_valid_report_line(line: Column) -> Column:
    """True for a line (already without its trailing CR) that the ingest accepts.

    Almost every line is decided by one regular expression; only lines
    with a ten-digit value are split and range-checked.  The range check is
    a single higher-order expression, which keeps the generated code of the
    filter small enough for whole-stage code generation.
    """
    fields = F.slice(F.split(line, ",", len(REPORT_FIELDS) + 1), 1, len(REPORT_FIELDS))
    in_range = F.forall(fields, lambda v: v.try_cast("int").isNotNull())
    long_ok = line.rlike(REPORT_LINE_PATTERN) & in_range
    return F.coalesce(line.rlike(SHORT_REPORT_LINE_PATTERN) | long_ok, F.lit(False))

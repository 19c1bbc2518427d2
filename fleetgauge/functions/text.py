"""Text helpers for raw tool output: lines, white-space fields, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lines(text: Column) -> Column:
    """Split text on LF into an array of lines, each without a trailing CR."""
    return F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


def is_blank(line: Column) -> Column:
    return F.regexp_replace(line, r"\s", "") == F.lit("")


def non_blank_lines(text: Column) -> Column:
    """Lines of ``text`` that hold something other than white space."""
    return F.filter(lines(text), lambda line: ~is_blank(line))


def last_non_blank_line(text: Column) -> Column:
    """The last line with any non-space character; null for null text or text
    without one.  Trailing white space is cut, then the text after the last
    LF is taken: no per-line arrays and no backtracking regex."""
    trimmed = F.regexp_replace(text, r"(?<!\s)\s++$", "")
    line = F.substring_index(trimmed, "\n", -1)
    return F.when(line != "", line)


def fields(line: Column) -> Column:
    """Split a line on runs of white space, ignoring leading and trailing space.

    An awk-style field split: ``'  a  b '`` gives ``['a', 'b']``.
    """
    stripped = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+")
    )


def field(line: Column, position: int) -> Column:
    """The 1-based white-space field ``position`` of ``line``; negative counts
    from the end.  Empty when the line is too short, null when it is null.

    A single regex per field, without building an array.  It starts at the
    beginning of a field only and never goes back, so its time stays linear.
    """
    if position > 0:
        pattern = r"^\s*+(?:\S++\s++){%d}(\S++)" % (position - 1)
    else:
        pattern = r"(?<!\S)(\S++)(?:\s++\S++){%d}\s*+$" % (-position - 1)
    return F.regexp_extract(line, pattern, 1)


def first_line_containing(text: Column, label: str) -> Column:
    """The first line of ``text`` that contains ``label``; empty if none."""
    return F.regexp_extract(text, r"(?md)^.*" + _quote_regex(label) + r".*$", 0)


def _quote_regex(literal: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in literal)


# A line with an odd number of double quotes: multiline mode with LF as the
# only line end (as lines are split).  Possessive repeats scan in linear time
# and constant stack, however many quotes a line holds.
ODD_QUOTE_LINE = r'(?md)^[^"\n]*+(?:"[^"\n]*+"[^"\n]*+)*+"[^"\n]*+$'


def has_odd_quote_line(text: Column) -> Column:
    """Whether any line of ``text`` has an odd number of ``"``."""
    return F.coalesce(text.rlike(ODD_QUOTE_LINE), F.lit(False))

"""Lenient number parsing and rounding, as JVM-side column expressions.

Gauges come from hand-edited or truncated text.  A value is read the way a
forgiving scripting-language ``to_f`` reads it: the longest numeric prefix
counts, anything else is 0.0, and parsing never fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading white space, then sign, digits with optional '_' separators,
# optional fraction, optional exponent; or a bare fraction such as ".5".
LENIENT_NUMBER_PATTERN = (
    r"^\s*([+-]?(?:\d+(?:_\d+)*(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)"
)


def lenient_number(text: Column) -> Column:
    """Parse ``text`` as a double from its longest numeric prefix; 0.0 otherwise.

    ``'12abc'`` is 12, ``'-3.5M'`` is -3.5, ``'1_000'`` is 1000, ``' 7'`` is 7;
    null, empty, ``'NaN'``, ``'Infinity'`` and ``'n/a'`` are 0.0.
    """
    prefix = F.regexp_extract(text, LENIENT_NUMBER_PATTERN, 1)
    digits = F.regexp_replace(prefix, "_", "")
    return F.coalesce(digits.try_cast("double"), F.lit(0.0))


def lenient_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer; junk, null or empty gives 0."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round halves away from zero (16.125 gives 16.13), never to even."""
    return F.round(value, scale)

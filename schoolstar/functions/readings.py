"""Readings that turn raw text into typed values.

All readings are JVM-side column expressions (regular expressions plus
``try_cast``), so they stay inside whole-stage code generation and never
raise on bad input, whatever the session's ANSI setting. A value that does
not read gives NULL.

* integer reading: trim, then an optional sign, digits and an optional
  fraction; the integer part is kept (``'85.7'`` -> 85, ``'-85.7'`` -> -85,
  ``'007'`` -> 7); anything else, or a value outside 32 bits, is NULL.
* date reading: trim, then ``yyyy-M-d`` (one or two digit month and day)
  optionally followed by a space or ``T`` and anything; impossible dates
  are NULL.
* datetime reading: trim, then ``yyyy-MM-ddTHH:mm:ss`` forming a valid date
  and time; the date part is returned, ignoring anything after the seconds
  and applying no time-zone shift. Date-only text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three readings.
INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"
DATE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$"
DATETIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Characters trimmed from both ends: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with outer white space (spaces, tabs, line breaks) removed."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = trimmed(c)
    return t.isNull() | (t == F.lit(""))


def read_int(c: Column | str) -> Column:
    """Integer reading of raw text, NULL when the text is not an integer.

    Plain integers (sign and ASCII digits) take the cheap ``try_cast`` path,
    which ignores outer white space itself; only the rest is trimmed and
    matched by the pattern, whose non-match gives an empty string and so NULL.
    """
    other = F.regexp_extract(trimmed(c), INTEGER_PATTERN, 1)
    return F.coalesce(_col(c).try_cast("int"), other.try_cast("int"))


def read_date(c: Column | str) -> Column:
    """Date reading of raw text, NULL for other shapes and impossible dates.

    Text shaped exactly ``dddd-dd-dd`` is cast directly; other text must
    match the pattern, whose non-match gives an empty string and so NULL.
    """
    t = trimmed(c)
    canonical = (
        (F.length(t) == 10)
        & (F.substring(t, 5, 1) == "-")
        & (F.substring(t, 8, 1) == "-")
        & (F.translate(F.substring(t, 1, 4), "0123456789", "") == "")
    )
    return F.when(canonical, t.try_cast("date")).otherwise(
        F.regexp_extract(t, DATE_PATTERN, 1).try_cast("date")
    )


def read_datetime_date(c: Column | str) -> Column:
    """Date part of an ISO ``yyyy-MM-ddTHH:mm:ss`` text, NULL otherwise."""
    return F.regexp_extract(trimmed(c), DATETIME_PATTERN, 1).try_cast("date")


def as_key_text(c: Column | str) -> Column:
    """An integer id printed in plain decimal, to meet a text natural key."""
    return _col(c).cast("string")

"""Column expressions for reading the text values of aid records.

All values arrive as text (codes keep their leading zeros). These helpers turn
text into numbers and wall-clock date-times without raising under ANSI mode,
and collapse multilingual narratives into one display string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Accepted date-time text: a date, optionally a time, optionally Z or a negative
# offset (which is ignored). A positive offset is not accepted.
ISO_DATETIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|-[0-9]{2}:[0-9]{2})?)?$"

# Text that the catalog counts as a date-time (also accepts a space separator and
# fractions of a second; impossible dates still match).
DATETIME_TYPE_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d*)?(-\d{2}:\d{2}|Z)?)?$"
# How such text begins, white space included: a quick test that spares most values the full one.
DATE_START_RE = r"^\s*\d{4}-"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    s = strip(c)
    return F.when(s != "", s)


def to_number(c) -> Column:
    """Text to double when it is a plain decimal, else null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL_RE), s.try_cast("double"))


def to_datetime(c) -> Column:
    """Text to a wall-clock timestamp; offsets are ignored, impossible dates are null."""
    s = strip(c)
    day = F.regexp_extract(s, ISO_DATETIME_RE, 1)
    time = F.regexp_extract(s, ISO_DATETIME_RE, 3)
    text = F.concat(day, F.lit("T"), F.when(time == "", F.lit("00:00:00")).otherwise(time))
    return F.when(s.rlike(ISO_DATETIME_RE), text.try_cast("timestamp_ntz"))


def collapse_narratives(arr) -> Column:
    """Collapse narratives into one string.

    Empty narratives are skipped; one with a language becomes ``LANG: text``;
    the rest stay bare; parts are joined by ``", "`` in document order. Null when
    nothing is left.
    """
    a = col_of(arr)
    kept = F.filter(a, lambda n: strip(n["$"]) != "")
    parts = F.transform(
        kept,
        lambda n: F.when(
            F.coalesce(strip(n["@xml:lang"]), F.lit("")) != "",
            F.concat(F.upper(strip(n["@xml:lang"])), F.lit(": "), strip(n["$"])),
        ).otherwise(strip(n["$"])),
    )
    return F.when(F.size(parts) > 0, F.array_join(parts, ", "))


def year_month(c) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")

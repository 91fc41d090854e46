"""Column expressions that normalise keys and time stamps.

Every function returns a built-in Spark ``Column`` expression, so the work stays inside
whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clock_to_hours(col) -> Column:
    """Elapsed ``HH:MM`` text to hours as a double; hours may run past 23 (``48:00`` is 48.0).

    Timestamp parsing rejects hours above 23, so the two fields are split and cast instead.
    """
    c = _c(col)
    hours = F.split(c, ":").getItem(0).cast("double")
    minutes = F.split(c, ":").getItem(1).cast("double")
    return hours + minutes / F.lit(60.0)


def duration_to_hours(col) -> Column:
    """Duration text ``D days HH:MM:SS`` (or ``HH:MM:SS``) to elapsed hours as a double."""
    c = _c(col)
    pattern = r"^\s*(?:(-?\d+)\s+days?\s*)?(\d+):(\d+):(\d+(?:\.\d+)?)\s*$"
    days = F.coalesce(F.regexp_extract(c, pattern, 1).try_cast("double"), F.lit(0.0))
    hh = F.regexp_extract(c, pattern, 2).try_cast("double")
    mm = F.regexp_extract(c, pattern, 3).try_cast("double")
    ss = F.regexp_extract(c, pattern, 4).try_cast("double")
    return days * 24.0 + hh + mm / 60.0 + ss / 3600.0


def quantize(col, q: float | None) -> Column:
    """Snap times to a grid of step ``q``: ``rint(t / q) * q`` (halves go to the even step).

    ``q`` of 0 or None leaves the times as they are.
    """
    c = _c(col)
    if not q:
        return c
    return F.rint(c / F.lit(float(q))) * F.lit(float(q))


def ticks_to_ms(tick_col, origin_col) -> Column:
    """100-ns ticks to whole milliseconds since ``origin``, rounding halves to even.

    The subtraction stays in 64-bit integers so no digits of the 18-digit ticks are lost; only the
    small difference is divided.
    """
    diff = _c(tick_col) - _c(origin_col)
    return F.rint(diff.cast("double") / F.lit(10000.0)).cast("long")


def epoch_seconds_to_text(col) -> Column:
    """Epoch seconds to UTC calendar text (``yyyy-MM-dd HH:mm:ss``), whatever the session time zone is.

    The seconds are added to a date without a zone, so clock changes play no part.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.substring((start + F.make_dt_interval(secs=_c(col).cast("decimal(18,6)"))).cast("string"), 1, 19)


def canonical_id(col) -> Column:
    """Id text with surrounding white space removed and a trailing ``.000`` removed.

    ``'200010.0'`` and ``' 200010 '`` both give ``'200010'``; zeros inside the id stay.
    """
    return F.regexp_replace(F.regexp_replace(_c(col), r"^\s+|\s+$", ""), r"\.0*$", "")


def integer_id_text(col) -> Column:
    """A numeric id (double or long) as integer decimal text, e.g. 200010.0 -> '200010'."""
    return _c(col).cast("decimal(38,0)").cast("string")


def subject_index(col) -> Column:
    """Person number from a session id: code of its first character minus 65 (A is 0)."""
    return (F.ascii(_c(col)) - F.lit(65)).cast("int")


def nan_to_null(col) -> Column:
    """Treat NaN like a missing value."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)

"""Text, time-of-day and date expressions shared by the jobs.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Key for names and SKUs that compare ignoring case and trailing blanks."""
    return F.upper(F.rtrim(col_(c)))


def trimmed(c) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def nan_to_empty(c) -> Column:
    """Trimmed text, with NULL and a whole-value 'nan' turned into ''."""
    t = trimmed(F.coalesce(col_(c), F.lit("")))
    return F.when(t == "nan", F.lit("")).otherwise(t)


def hhmm_minutes(c) -> Column:
    """Minutes after midnight of valid ``HH:MM`` text (00-23, 00-59), else NULL."""
    c = col_(c)
    ok = c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    mins = F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")
    return F.when(ok, mins)


def minutes_lit(hhmm: str | None) -> Column:
    """A literal ``HH:MM`` as integer minutes after midnight."""
    if hhmm is None:
        return F.lit(None).cast("int")
    h, m = hhmm.split(":")
    return F.lit(int(h) * 60 + int(m))


def minutes_of(hhmm: str | None) -> int | None:
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def sheet_date(c) -> Column:
    """Date from a sheet cell: ``yyyy-MM-dd`` text (optionally with a time),
    ``dd/MM/yyyy`` text, or a spreadsheet serial number (days after
    1899-12-30). Anything else is NULL.
    """
    c = F.trim(col_(c))
    iso = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*|T.*)?$"),
        F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")).cast("date"),
    )
    dmy = F.when(
        c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_timestamp(c, F.lit("d/M/yyyy")).cast("date"),
    )
    serial = F.when(
        c.rlike(r"^[0-9]+(\.[0-9]+)?$"),
        F.date_add(F.lit("1899-12-30").cast("date"), F.floor(c.cast("double")).cast("int")),
    )
    return F.coalesce(iso, dmy, serial)


def sheet_number(c, dtype: str = "decimal(18,6)") -> Column:
    """Numeric value of a sheet cell, NULL when the text is not a number."""
    return F.trim(col_(c)).try_cast(dtype)

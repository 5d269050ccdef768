"""Scalar column expressions.

All helpers return ``pyspark.sql.Column`` objects made of built-in functions, so
they stay inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Feed timestamps are wall-clock text in exactly this shape.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Wide decimal used as an exact intermediate: casting a double to it goes through
# the double's shortest decimal form, so rounding below is decimal rounding.
_WIDE = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; NULL when not valid.

    ``try_cast`` alone also accepts a ``T`` separator, single digits and
    fractions, so the exact shape is checked first.  Impossible dates such as
    February 30th fail the cast and give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def round_half_away(c: Column | str, precision: int, scale: int) -> Column:
    """Round to ``scale`` decimals, half away from zero, as ``decimal(precision, scale)``.

    Values that do not fit the target type give NULL.
    """
    return F.round(_col(c).try_cast(_WIDE), scale).try_cast(DecimalType(precision, scale))


def round_to_int(c: Column | str) -> Column:
    """Round half away from zero to an int (4.5 gives 5, -4.5 gives -5)."""
    return F.round(_col(c).try_cast(_WIDE), 0).try_cast("int")


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points of a string (an emoji counts 1)."""
    return F.length(_col(c)).cast("int")


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing blanks (U+0020) only; tabs are kept."""
    return F.trim(_col(c))


def hour_key(ts: Column | str) -> Column:
    """``yyyyMMddHH`` as an int, by arithmetic so no time zone is involved."""
    ts = _col(ts)
    return (
        F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)
    ).cast("int")


def day_key(ts: Column | str) -> Column:
    """Hour key of the midnight of the day of ``ts`` (ends in ``00``)."""
    ts = _col(ts)
    return (F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100).cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, by wall clock.

    Computed from the date and the parts of the time, as differences of
    timestamps go through the session time zone and jump at its clock changes.
    """
    ts = _col(ts)
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + seconds

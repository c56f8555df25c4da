"""Column builders for the coded accident records.

Every function returns a ``Column`` made only of built-in Spark expressions, so
it stays inside whole-stage code generation and never raises on dirty text:
invalid input becomes NULL through ``try_`` casts guarded by patterns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Plain integer text: optional minus sign and digits, nothing else (no spaces).
PLAIN_INTEGER = r"^-?[0-9]+$"
# Integer text as a code comparison reads it: surrounding spaces allowed.
LOOSE_INTEGER = r"^ *[-+]?[0-9]+ *$"
# Strict date and time texts.
DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
HOUR_MINUTE = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"

# Weekday codes count Sunday as 1, so Monday to Friday are 2 to 6.
WEEKDAY_CODES = (2, 6)
# Peak hours: the morning window 07:00-09:59 and the evening window 16:00-18:59.
PEAK_HOURS = (7, 8, 9, 16, 17, 18)


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(c: ColumnOrName, data_type: T.DataType) -> Column:
    """Text to a number only when it is a plain integer within the type's range."""
    c = col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(data_type))


def code_number(c: ColumnOrName, data_type: T.DataType = T.IntegerType()) -> Column:
    """Text code as an integer, ignoring surrounding spaces; anything else is NULL.

    ``' 3'``, ``'03'`` and ``'3'`` all give 3; ``'X'`` and NULL give NULL.
    """
    c = col(c)
    return F.when(c.rlike(LOOSE_INTEGER), F.trim(c).try_cast(data_type))


def chars(c: ColumnOrName, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of a text."""
    return F.substring(col(c), start, length)


def year_text(date: ColumnOrName) -> Column:
    """Year of a dd/MM/yyyy text: characters 7-10, whatever they hold."""
    return chars(date, 7, 4)


def hour_text(time: ColumnOrName) -> Column:
    """Hour of an HH:mm text: characters 1-2, leading zero kept."""
    return chars(time, 1, 2)


def parsed_date(date: ColumnOrName) -> Column:
    """A strict dd/MM/yyyy text as a DATE; NULL unless it is a real calendar date."""
    d = col(date)
    ts = F.try_make_timestamp_ntz(
        years=chars(d, 7, 4).try_cast("int"),
        months=chars(d, 4, 2).try_cast("int"),
        days=chars(d, 1, 2).try_cast("int"),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.when(d.rlike(DAY_MONTH_YEAR), F.to_date(ts))


def valid_time(time: ColumnOrName) -> Column:
    """True when the text is HH:mm with hour 00-23 and minute 00-59."""
    return F.coalesce(col(time).rlike(HOUR_MINUTE), F.lit(False))


def event_timestamp(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Local date-time of a dd/MM/yyyy date and an HH:mm time, as TIMESTAMP_NTZ.

    NULL unless both texts are valid. No time zone is involved, so a time in a
    daylight-saving gap is kept as written.
    """
    d, t = col(date), col(time)
    ts = F.try_make_timestamp_ntz(
        years=chars(d, 7, 4).try_cast("int"),
        months=chars(d, 4, 2).try_cast("int"),
        days=chars(d, 1, 2).try_cast("int"),
        hours=chars(t, 1, 2).try_cast("int"),
        mins=chars(t, 4, 2).try_cast("int"),
        secs=F.lit(0),
    )
    return F.when(d.rlike(DAY_MONTH_YEAR) & t.rlike(HOUR_MINUTE), ts)


def weekday_code(date: Column) -> Column:
    """Weekday of a DATE with Sunday as 1 and Saturday as 7."""
    return F.dayofweek(date)


def weekday_flag(day_code: ColumnOrName, weekdays: tuple[int, int] = WEEKDAY_CODES) -> Column:
    """1 for a weekday code, else NULL (never 0). The supplied code is trusted."""
    return F.when(col(day_code).between(*weekdays), F.lit(1))


def peak_flag(
    day_code: ColumnOrName,
    time: ColumnOrName,
    weekdays: tuple[int, int] = WEEKDAY_CODES,
    peak_hours: Iterable[int] = PEAK_HOURS,
) -> Column:
    """1 on a weekday whose hour text, read as an integer, is a peak hour; else NULL."""
    hour = code_number(hour_text(time))
    return F.when(
        col(day_code).between(*weekdays) & hour.isin(*list(peak_hours)), F.lit(1)
    )


def casualty_key(
    accident: ColumnOrName, vehicle: ColumnOrName, casualty: ColumnOrName, sep: str = ":"
) -> Column:
    """Composite casualty key; NULL when any part is NULL.

    With ``sep=""`` the parts run together, so vehicle 1 casualty 11 and vehicle
    11 casualty 1 give the same key: that is the separator-free form.
    """
    return F.concat(col(accident), F.lit(sep), col(vehicle), F.lit(sep), col(casualty))


def when_year(key: ColumnOrName, date: ColumnOrName, year: str) -> Column:
    """The key on rows whose date text has ``year`` in characters 7-10, else NULL."""
    return F.when(year_text(date) == F.lit(year), col(key))


def label_is(label: ColumnOrName, wanted: str) -> Column:
    """Case-sensitive match of a trimmed label, NULL-safe (NULL is never a match)."""
    return F.coalesce(F.trim(col(label)) == F.lit(wanted), F.lit(False))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def ingest_stamp_values(run_date) -> dict[str, str]:
    """Zero-padded year, month and day texts of a run date."""
    return {
        "IngestYear": f"{run_date.year:04d}",
        "IngestMonth": f"{run_date.month:02d}",
        "IngestDay": f"{run_date.day:02d}",
    }


def ingest_stamp(run_date) -> dict[str, Column]:
    """Literal columns that stamp rows with a run date, for ``withColumns``."""
    return {k: F.lit(v) for k, v in ingest_stamp_values(run_date).items()}


def ingest_day(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The DATE named by stored ingest year, month and day texts."""
    return F.make_date(col(year).cast("int"), col(month).cast("int"), col(day).cast("int"))

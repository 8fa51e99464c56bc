"""Typed reads of raw text and numbers.

Every parser returns NULL for input it cannot read instead of failing the
job, whatever the session's ANSI setting: the raw zone is dirty by nature and
one bad record must not stop a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_TIME_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """yyyy-MM-dd text to a date; other shapes and impossible days give NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE), c.try_cast("date"))


def parse_timestamp(c) -> Column:
    """yyyy-MM-dd HH:mm:ss text to a zone-less timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_time_of_day(date_text, time_text) -> Column:
    """Combine a yyyy-MM-dd date and an exact HH:mm:ss time; a bare date stays NULL."""
    d, t = _col(date_text), _col(time_text)
    return F.when(
        d.rlike(_DATE) & t.rlike(_TIME_OF_DAY),
        F.concat(d, F.lit(" "), t).try_cast("timestamp_ntz"),
    )


def as_int(c) -> Column:
    """32-bit integer; values beyond its range give NULL."""
    return _col(c).try_cast("int")


def as_decimal(c, precision: int, scale: int) -> Column:
    """Exact decimal rounded half-up; overflow gives NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def clean_lower(c) -> Column:
    return F.lower(F.trim(_col(c)))


def clean_upper(c) -> Column:
    return F.upper(F.trim(_col(c)))


def clean_initcap(c) -> Column:
    """Trim, then upper-case each space-separated word's first letter and lower the rest."""
    return F.initcap(F.trim(_col(c)))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, a date or ISO text.

    The value goes through its text form, so neither the driver's local zone
    nor the session zone can shift it.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")

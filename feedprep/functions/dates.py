"""Date and time expressions.

Everything stays in ``DATE`` and ``TIMESTAMP_NTZ`` so results never depend
on the session time zone: epoch milliseconds are UTC instants and are
decoded to UTC wall-clock time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Strict text forms accepted for timestamps: ``yyyy-MM-dd HH:mm:ss`` or
# ``yyyy-MM-dd``.
ISO_TIMESTAMP_RE = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"
ISO_DATE_RE = r"^(\d{4})-(\d{2})-(\d{2})$"
DMY_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds (UTC) -> UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch_ntz())


def to_epoch_ms(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` read as UTC -> epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), _col(c))


def epoch_ms_of(value: dt.date | dt.datetime) -> int:
    """Epoch milliseconds of a UTC date or naive UTC datetime (a parameter)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return (value - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def _sunday_of_unix_day(days: Column) -> Column:
    # 1970-01-01 was a Thursday: (days + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date((days + 6 - F.pmod(days + 3, F.lit(7))).cast("int"))


def week_ending(c: Column | str) -> Column:
    """Sunday that ends the Monday-to-Sunday week holding a date or timestamp."""
    return _sunday_of_unix_day(F.unix_date(F.to_date(_col(c))).cast("long"))


def week_ending_from_epoch_ms(c: Column | str) -> Column:
    """Week-ending Sunday straight from epoch ms, with integer arithmetic only."""
    ms = _col(c)
    days = (ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return _sunday_of_unix_day(days.cast("long"))


def week_ending_of(day: dt.date) -> dt.date:
    """Python twin of :func:`week_ending` for parameters."""
    return day + dt.timedelta(days=6 - day.weekday())


def week_start_ms(start: dt.date) -> int:
    """Epoch ms of the Monday opening the week that ``start`` falls in.

    A row's week label is on or after ``week_ending_of(start)`` exactly when
    its instant is on or after this bound, so the bound can filter raw rows
    at the scan while giving the same rows as a filter on the label.
    """
    monday = week_ending_of(start) - dt.timedelta(days=6)
    return epoch_ms_of(monday)


def shift_days(c: Column | str, days: int) -> Column:
    """Move a timestamp or date by whole days."""
    return F.timestamp_add("DAY", F.lit(days), _col(c))


def format_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Date -> text with a Spark datetime pattern (``d/M/yyyy`` has no padding)."""
    return F.date_format(_col(c), pattern)


def _fail_unless_blank(text: Column, parsed: Column, what: str) -> Column:
    bad = text.isNotNull() & (F.trim(text) != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{what}: cannot parse "), text))).otherwise(parsed)


def try_parse_iso_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` -> ``TIMESTAMP_NTZ``; else null.

    The pattern check makes the cast exact (no other text form gets
    through) and the cast turns an impossible day into null.
    """
    t = _col(c)
    return F.when(t.rlike(ISO_TIMESTAMP_RE), t.try_cast("timestamp_ntz"))


def parse_iso_timestamp(c: Column | str, what: str = "timestamp") -> Column:
    """Like :func:`try_parse_iso_timestamp`; blank gives null, junk raises."""
    return _fail_unless_blank(_col(c), try_parse_iso_timestamp(c), what)


def try_parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` -> ``DATE``; anything else, an invalid day included, null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_RE), t.try_cast("date"))


def parse_iso_date(c: Column | str, what: str = "date") -> Column:
    """Strict ISO date: blank gives null, junk raises."""
    return _fail_unless_blank(_col(c), try_parse_iso_date(c), what)


def try_parse_dmy_date(c: Column | str) -> Column:
    """``d/M/yyyy`` (leading zeros optional) -> ``DATE``; else null."""
    t = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DMY_RE, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(DMY_RE), F.to_date(ts))


def parse_dmy_date(c: Column | str, what: str = "date") -> Column:
    """Strict ``d/M/yyyy``: blank gives null, junk raises."""
    return _fail_unless_blank(_col(c), try_parse_dmy_date(c), what)


def parse_decimal(c: Column | str, what: str = "amount", precision: int = 12, scale: int = 2) -> Column:
    """Money text -> ``DECIMAL``; blank gives null, junk raises."""
    t = _col(c)
    parsed = F.trim(t).try_cast(f"decimal({precision},{scale})")
    return _fail_unless_blank(t, parsed, what)


def coerce_timestamp(df, col: str):
    """Make ``col`` a UTC wall-clock ``TIMESTAMP_NTZ`` whatever it holds:
    epoch milliseconds (integers), ISO text, a date or a timestamp. Null and
    blank give null, other text raises. An instant gives its UTC time, whatever
    zone the session is in."""
    from pyspark.sql import types as T

    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.TimestampNTZType):
        return df
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        out = from_epoch_ms(c.cast("long"))
    elif isinstance(dtype, T.StringType):
        out = parse_iso_timestamp(c, col)
    elif isinstance(dtype, T.TimestampType):
        out = F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())
    else:
        out = c.cast("timestamp_ntz")
    return df.withColumn(col, out)

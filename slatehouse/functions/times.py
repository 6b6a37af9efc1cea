"""Date and timestamp expressions that are independent of the session time zone.

``date_format``, ``date_trunc`` and the epoch functions convert through the session time zone, which
shifts values that fall in a daylight saving gap. These helpers give the same result in any session.
"""

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel expiration date for the current version of a dimension record.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)

# Dates use yyyy-MM-dd; event times use yyyy-MM-dd HH:mm:ss.f with one to six fractional digits.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EVENT_TIME_PATTERN = _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load times are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def subtract_period(dt: datetime, *, months: int = 0, days: int = 0) -> datetime:
    """Subtract ``months`` from ``dt``, clamping to the end of the month, then subtract ``days``."""
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    day = min(dt.day, monthrange(year, month + 1)[1])
    return dt.replace(year, month + 1, day) - timedelta(days=days)


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def in_period(time: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``time`` is in ``[start, end)``; None leaves that side unbounded."""
    start_condition = F.lit(True) if start is None else time >= timestamp_literal(start)
    return (
        start_condition
        if end is None
        else start_condition & (time < timestamp_literal(end))
    )


def parse_event_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp in the senders' format, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_EVENT_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def is_day(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict yyyy-MM-dd format."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()


def to_event_date(time: Column) -> Column:
    return time.cast("date")


def day_text(time: Column) -> Column:
    """Format ``time`` as yyyy-MM-dd."""
    return to_event_date(time).cast("string")


def to_sortable_date(time: Column) -> Column:
    """Return the date clamped to years 0001-9999, so its string form sorts chronologically."""
    min_date, max_date = (
        F.lit(day.isoformat()).cast("date") for day in (date.min, date.max)
    )
    return F.least(F.greatest(to_event_date(time), min_date), max_date)


def month_text(time: Column) -> Column:
    """Format ``time`` as yyyy-MM."""
    return F.substring_index(day_text(time), "-", 2)


def week_start(time: Column) -> Column:
    """Truncate ``time`` to the Monday of its week, as a date."""
    return F.trunc(to_event_date(time), "week")


def hour_start(time: Column) -> Column:
    return to_event_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def to_seconds(time: Column) -> Column:
    """Return the seconds since 0001-01-01, so that valid timestamps are never negative."""
    return (time - timestamp_literal(datetime.min)).cast("bigint")


def time_bucket(time: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time``."""
    return F.floor(to_seconds(time) / int(bucket_width.total_seconds()))

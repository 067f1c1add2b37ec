"""Event-time parsing and rendering, all in UTC.

The wire format of an event time is ``yyyy-MM-dd HH:mm:ss+00:00``, with
``.ffffff`` after the seconds when the microseconds are not zero.  Parsing
accepts a space or ``T`` between date and time, a fraction of 1 to 6 digits and
an optional ``Z`` or ``±HH:MM`` offset (none means UTC).  Anything else,
including impossible dates, parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(s: str | Column) -> Column:
    """Parse an event-time string into a timestamp; null when it does not parse.

    A string without an offset is read in the session time zone, which is UTC here.
    """
    c = _col(s)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp"))


def date_parts(ts: str | Column) -> dict[str, Column]:
    """UTC year, month, day and hour of a timestamp (session time zone is UTC)."""
    c = _col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
    }


def format_event_time(ts: str | Column) -> Column:
    """Render a timestamp as the wire string the producer sends."""
    c = _col(ts)
    frac = F.when(
        F.unix_micros(c) % 1_000_000 != 0, F.concat(F.lit("."), F.date_format(c, "SSSSSS"))
    ).otherwise(F.lit(""))
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00"))


def ingest_hour_start(year="year", month="month", day="day", hour="hour") -> Column:
    """The UTC start of an ingest hour given its partition values."""
    return F.make_timestamp(_col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0))


def ingest_date(year="year", month="month", day="day") -> Column:
    return F.make_date(_col(year), _col(month), _col(day))


def lag_hours(event_ts: str | Column, ingest_ts: str | Column) -> Column:
    """Ingest time minus event time, in hours, exact to the microsecond."""
    return (F.unix_micros(_col(ingest_ts)) - F.unix_micros(_col(event_ts))) / F.lit(3_600_000_000.0)

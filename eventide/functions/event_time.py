"""Event time: the ``timestamp`` text of an event read as a local date-time.

Producers send ``yyyy-MM-ddTHH:mm:ss``, sometimes with a fraction of a second
and sometimes with a ``Z`` or ``+hh:mm`` suffix. The suffix is ignored (times
are local), the fraction is kept to the microsecond, and any other text,
including dates that do not exist such as 30 February, reads as null. The
original text is never changed; the parsed value only drives ordering and
dating.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event time: ISO date and time to the second, an
# optional fraction, and an optional ignored zone suffix ('Z' or '+hh:mm').
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+]\d{2}:\d{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: str | Column = "timestamp") -> Column:
    """Parse event time text into ``timestamp_ntz``; null when unreadable."""
    # text of another shape gives '', which reads as null
    return F.regexp_extract(_col(ts), TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def iso_timestamp(ts: str | Column = "timestamp") -> Column:
    """Event time as ISO text with whole seconds (fraction truncated)."""
    return F.when(event_time(ts).isNotNull(), F.substring(_col(ts), 1, 19))


def local_time(moment: datetime | str) -> Column:
    """A local date-time as ``timestamp_ntz``. A plain literal would be shifted
    when the machine's and the session's time zones differ."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def event_date(ts: str | Column = "timestamp") -> Column:
    """Calendar date of the event time."""
    return F.to_date(event_time(ts))


def date_parts(ts: str | Column = "timestamp") -> dict[str, Column]:
    """Integer year, month and day of the event time, each null when it is."""
    t = event_time(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)}


def timestamp_problem(ts: str | Column = "timestamp") -> Column:
    """'missing' for null or blank text, 'unreadable' for other text that does
    not parse, null when the event time is readable."""
    c = _col(ts)
    return (
        F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit("missing"))
        .when(event_time(c).isNull(), F.lit("unreadable"))
    )

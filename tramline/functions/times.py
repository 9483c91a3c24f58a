"""Service times: seconds since the start of the service day.

A GTFS service time may pass 24:00:00 (a trip that runs after midnight still
belongs to the previous service day), so it is kept as integer seconds rather
than a time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.functions.text import col_of

DAY_SECONDS = 86400
HMS_PATTERN = r"^([0-9]+):([0-9]+):([0-9]+)$"
HM_PATTERN = r"^([0-9]+):([0-9]+)$"
SECONDS_PATTERN = r"^[0-9]+$"


def service_seconds(c) -> Column:
    """Seconds from 'H:M:S', 'H:M' or bare digits (trimmed); null otherwise."""
    t = F.trim(col_of(c))

    def part(pattern, i):
        return F.regexp_extract(t, pattern, i).try_cast("double")

    secs = (
        F.when(t.rlike(HMS_PATTERN),
               part(HMS_PATTERN, 1) * 3600 + part(HMS_PATTERN, 2) * 60 + part(HMS_PATTERN, 3))
        .when(t.rlike(HM_PATTERN), part(HM_PATTERN, 1) * 3600 + part(HM_PATTERN, 2) * 60)
        .when(t.rlike(SECONDS_PATTERN), t.try_cast("long"))
    )
    return secs.try_cast("int")


def service_time_invalid(c) -> Column:
    """True when the cell holds text that is not a service time.

    Blank and null cells are valid (an untimed stop); a negative value, a
    fourth part or any other text is not.
    """
    c = col_of(c)
    t = F.trim(c)
    return (c.isNotNull() & (t != "") & service_seconds(c).isNull())


def hms(secs) -> Column:
    """Seconds as zero-padded HH:MM:SS; hours are not wrapped (25:10:00)."""
    s = col_of(secs)
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("long"),
                        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"),
                        F.pmod(s, F.lit(60)).cast("long")))


def wrapped_seconds(secs) -> Column:
    """Seconds folded onto one day (24:10:00 becomes 00:10:00)."""
    return F.pmod(col_of(secs), F.lit(DAY_SECONDS))


def clock_hms(secs) -> Column:
    """Wall-clock HH:MM:SS of a service time, wrapped at 24 hours."""
    return hms(wrapped_seconds(secs))

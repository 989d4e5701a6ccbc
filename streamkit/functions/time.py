"""Time expressions that do not depend on the session time zone.

Days, hours and report text are always UTC here, computed from epoch
arithmetic, so results are the same whatever zone a session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DAY_US = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_col(seconds))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    s = _col(seconds)
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))


def floor_seconds(seconds: Column | str, step: int) -> Column:
    """Epoch seconds floored to a multiple of ``step`` seconds, as a timestamp."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(step)))


def floor_ts(ts: Column | str, step_seconds: int) -> Column:
    """A timestamp floored to a multiple of ``step_seconds`` since the epoch."""
    us = F.unix_micros(_col(ts))
    step = step_seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_text(ts: Column | str, fmt: str = REPORT_FORMAT) -> Column:
    """Render a timestamp as UTC wall-clock text in any session zone.

    The report format is built from epoch arithmetic (the date from the day
    number, the time from the seconds of the day), so no zone offset and no
    daylight-saving change is ever involved.  Other formats shift by the
    session zone's offset, which is exact away from its daylight-saving
    changes.
    """
    c = _col(ts)
    if fmt == REPORT_FORMAT:
        secs = F.floor(F.unix_micros(c) / F.lit(1_000_000))
        in_day = F.pmod(secs, F.lit(86400))

        def two(x: Column) -> Column:
            return F.lpad(x.cast("string"), 2, "0")

        return F.when(c.isNotNull(), F.concat(
            F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")).cast("string"),
            F.lit(" "), two(F.floor(in_day / 3600)), F.lit(":"),
            two(F.floor(F.pmod(in_day, F.lit(3600)) / 60)), F.lit(":"),
            two(F.pmod(in_day, F.lit(60)))))
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), fmt)

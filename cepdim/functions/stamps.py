"""Load stamps: one run timestamp, converted to UTC on the driver."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_instant(run_ts: datetime | str | None) -> datetime:
    """``run_ts`` as an aware UTC datetime.  Naive values are taken as UTC; None means now."""
    if run_ts is None:
        return datetime.now(timezone.utc)
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def stamp_values(run_ts: datetime | str | None) -> tuple[date, str]:
    """The UTC date and the UTC time of day ``HH:mm:ss.SSSSSS`` of ``run_ts``."""
    instant = run_instant(run_ts)
    return instant.date(), instant.strftime("%H:%M:%S.%f")


def ingestion_stamps(run_ts: datetime | str | None) -> tuple[Column, Column]:
    """Literal ``ingestion_date`` and ``ingestion_hour`` columns for one run.

    The values are computed once on the driver, so every row of a run gets the
    same stamps whatever the session time zone.
    """
    day, hour = stamp_values(run_ts)
    return F.lit(day).cast("date").alias("ingestion_date"), F.lit(hour).alias("ingestion_hour")


def time_of_day_micros(hour_text: Column) -> Column:
    """Microseconds since midnight of a ``HH:mm:ss[.ffffff]`` text; a missing fraction is zero.

    Null when the text is not a time of day, so such rows sort after real times.
    """
    pattern = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,6}))?$"
    ok = hour_text.rlike(pattern)
    hours = F.regexp_extract(hour_text, pattern, 1).cast("bigint")
    minutes = F.regexp_extract(hour_text, pattern, 2).cast("bigint")
    seconds = F.regexp_extract(hour_text, pattern, 3).cast("bigint")
    fraction = F.rpad(F.regexp_extract(hour_text, pattern, 4), 6, "0").cast("bigint")
    return F.when(ok, ((hours * 60 + minutes) * 60 + seconds) * 1_000_000 + fraction)

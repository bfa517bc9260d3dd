"""Clock expressions: local wall-clock fields, run ids, whole seconds, HH:MM:SS.

None of them depends on the session time zone: instants are converted to a
zone's wall clock with ``convert_timezone`` and formatted from their fields.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Sao_Paulo"

_HMS = r"\A([0-9]+):([0-5][0-9]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant's wall-clock time in ``zone`` as TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_fields(ts: Column | str, zone: str = DEFAULT_ZONE) -> dict[str, Column]:
    w = local_wall_clock(ts, zone)
    return {
        "year": F.year(w),
        "month": F.month(w),
        "day": F.dayofmonth(w),
        "hour": F.hour(w),
        "minute": F.minute(w),
        "second": F.second(w),
    }


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local calendar date of an instant."""
    return local_wall_clock(ts, zone).cast("date")


def local_time_text(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local time of an instant as 24-hour ``HH:mm:ss``."""
    f = local_fields(ts, zone)
    return F.format_string("%02d:%02d:%02d", f["hour"], f["minute"], f["second"])


def run_id_text(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Run id of an instant: its local time as ``yyyyMMdd_HHmmss``."""
    f = local_fields(ts, zone)
    return F.format_string(
        "%04d%02d%02d_%02d%02d%02d",
        f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"],
    )


def whole_second(ts: Column | str) -> Column:
    """Truncate an instant down to the whole second (UTC epoch arithmetic)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))


def elapsed_hms(seconds: Column | str) -> Column:
    """Format non-negative whole seconds as ``HH:MM:SS``; hours do not wrap."""
    s = _col(seconds).cast("long")
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600).cast("long"),
        F.pmod(F.floor(s / 60).cast("long"), F.lit(60)),
        F.pmod(s, F.lit(60)),
    )


def hms_seconds(text: Column | str) -> Column:
    """Read ``H+:MM:SS`` (minutes and seconds below 60) as seconds, else null."""
    t = _col(text)
    h = F.regexp_extract(t, _HMS, 1).try_cast("bigint")
    m = F.regexp_extract(t, _HMS, 2).try_cast("bigint")
    s = F.regexp_extract(t, _HMS, 3).try_cast("bigint")
    total = F.try_add(F.try_multiply(h, F.lit(3600)), m * 60 + s)
    return F.when(t.rlike(_HMS), total)


def instant_literal(instant: datetime) -> Column:
    """A TIMESTAMP literal for an aware ``datetime`` (naive means UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def run_id_for(instant: datetime, zone: str = DEFAULT_ZONE) -> str:
    """Run id text of an instant, computed on the driver for a parameter."""
    from zoneinfo import ZoneInfo

    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(ZoneInfo(zone)).strftime("%Y%m%d_%H%M%S")


def instant_for_run_id(run_id: str, zone: str = DEFAULT_ZONE) -> datetime:
    """The UTC instant whose local time in ``zone`` is the run id's stamp."""
    from zoneinfo import ZoneInfo

    local = datetime.strptime(run_id[:15], "%Y%m%d_%H%M%S").replace(tzinfo=ZoneInfo(zone))
    return local.astimezone(timezone.utc)


def run_id_instant(run_id: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant whose local time in ``zone`` a run id states, or null if its
    text isn't a real local time written ``yyyyMMdd_HHmmss``."""
    text = _col(run_id)
    parts = [F.substring(text, at, size).try_cast("int") for at, size in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))]
    instant = F.try_make_timestamp(*parts, F.lit(zone))
    return F.when(run_id_text(instant, zone) == text, instant)

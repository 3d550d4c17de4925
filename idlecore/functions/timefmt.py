"""Time handling for Unix-second columns.

Local times are computed from the epoch value and the zone's offset, so the
results do not depend on the session time zone. ``from_utc_timestamp``
shifts an instant by the zone offset valid at that instant (daylight saving
included) without consulting the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idlecore.functions.expressions import col_or

DEFAULT_TZ = "Europe/Berlin"


def local_epoch(seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Seconds since the epoch of the wall-clock time in ``tz``."""
    s = col_or(seconds)
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(s), tz))


def local_date(seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(local_epoch(seconds, tz) / 86400).cast("int"))


def utc_date(seconds: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(col_or(seconds) / 86400).cast("int"))


def local_text(seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in ``tz``; NULL stays NULL."""
    le = local_epoch(seconds, tz)
    day = F.date_from_unix_date(F.floor(le / 86400).cast("int"))
    sec = F.pmod(le, F.lit(86400))
    return F.when(
        le.isNotNull(),
        F.concat(
            F.date_format(day, "yyyy-MM-dd"),
            F.lit(" "),
            F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int"), (sec % 60).cast("int")),
        ),
    )


def month_index(seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """``year * 12 + month - 1`` of the local calendar month."""
    d = local_date(seconds, tz)
    return F.year(d) * 12 + F.month(d) - 1


def month_text(index: str | Column) -> Column:
    """``yyyy-MM`` from a month index."""
    i = col_or(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


def month_start(index: Column, tz: str = DEFAULT_TZ) -> Column:
    """The first second of a month, given as in ``month_index``."""
    day = F.make_date(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1))
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(day).cast("long") * 86400), tz))


def month_name_year(month: str | Column) -> Column:
    """``December 2023`` from ``2023-12``."""
    d = F.to_date(F.concat(col_or(month), F.lit("-01")), "yyyy-MM-dd")
    return F.concat(F.date_format(d, "MMMM"), F.lit(" "), F.date_format(d, "yyyy"))


def containing_months(start_s: str | Column, end_s: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Array of the local months M with ``start_s >= first instant of M`` and
    ``end_s <= 23:59:59 on M's last day``.

    For a normal job that is its month when it starts and ends in the same
    month, and nothing otherwise. A job whose end precedes its start lies in
    every month from its end's month to its start's month. NULL times give
    an empty array.
    """
    ms, me = month_index(start_s, tz), month_index(end_s, tz)
    return F.when(
        ms.isNotNull() & me.isNotNull() & (me <= ms),
        F.transform(F.sequence(me, ms), month_text),
    ).otherwise(F.array().cast("array<string>"))


def local_month_bounds(month: str, tz: str = DEFAULT_TZ) -> tuple[int, int]:
    """First and last second (local 00:00:00 to 23:59:59) of a ``yyyy-MM`` month."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    y, m = (int(p) for p in month.split("-"))
    zone = ZoneInfo(tz)
    first = dt.datetime(y, m, 1, tzinfo=zone)
    nxt = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=zone)
    return int(first.timestamp()), int(nxt.timestamp()) - 1


def previous_month(as_of: int, tz: str = DEFAULT_TZ) -> str:
    """The local calendar month before the one containing ``as_of``."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    t = dt.datetime.fromtimestamp(as_of, ZoneInfo(tz))
    y, m = (t.year, t.month - 1) if t.month > 1 else (t.year - 1, 12)
    return f"{y:04d}-{m:02d}"


def recent_days_bounds(as_of: int, days: int = 30, tz: str = DEFAULT_TZ) -> tuple[int, int]:
    """Local days from ``days`` days before ``as_of`` 00:00:00 to ``as_of``'s day 23:59:59."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(tz)
    today = dt.datetime.fromtimestamp(as_of, zone).date()
    lo_day = today - dt.timedelta(days=days)
    lo = dt.datetime(lo_day.year, lo_day.month, lo_day.day, tzinfo=zone)
    nxt = today + dt.timedelta(days=1)
    hi = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    if lo >= hi:
        raise ValueError("the start of the period lies after its end")
    return int(lo.timestamp()), int(hi.timestamp()) - 1


def duration_text(seconds: str | Column) -> Column:
    """Seconds as ``{d}T {h}:{m}:{s}``, unpadded; NULL or negative gives NULL."""
    s = F.floor(col_or(seconds)).cast("long")
    return F.when(
        s >= 0,
        F.format_string(
            "%dT %d:%d:%d",
            F.floor(s / 86400).cast("long"),
            F.floor(F.pmod(s, F.lit(86400)) / 3600).cast("long"),
            F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"),
            F.pmod(s, F.lit(60)).cast("long"),
        ),
    )


def _int_field(text: Column) -> Column:
    t = F.trim(text)
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long")), F.lit(0))


def duration_seconds(text: str | Column) -> Column:
    """Parse ``[dT ]h[:m[:s]]`` text into seconds.

    Fields are read from the left (``5:30`` is 5 h 30 min). A field that is
    not an integer counts as 0, as do NULL and blank text; fields beyond the
    third are ignored.
    """
    t = F.coalesce(col_or(text), F.lit(""))
    has_day = t.contains("T ")
    day = F.when(has_day, _int_field(F.substring_index(t, "T", 1))).otherwise(F.lit(0))
    clock = F.when(has_day, F.substring(t, F.instr(t, "T ") + 2, 1 << 30)).otherwise(t)
    parts = F.split(clock, ":")
    h = _int_field(F.coalesce(F.get(parts, 0), F.lit("")))
    m = _int_field(F.coalesce(F.get(parts, 1), F.lit("")))
    sec = _int_field(F.coalesce(F.get(parts, 2), F.lit("")))
    return (day * 86400 + h * 3600 + m * 60 + sec).cast("long")


def minutes_label(minutes: str | Column) -> Column:
    """Whole minutes, truncated, as ``Nd Nh``, ``Nd``, ``Nh Nm``, ``Nh`` or ``Nm``."""
    m = F.floor(col_or(minutes)).cast("long")
    d = F.floor(m / 1440).cast("long")
    h = F.floor(F.pmod(m, F.lit(1440)) / 60).cast("long")
    n = F.pmod(m, F.lit(60)).cast("long")
    return (
        F.when(d > 0, F.when(h > 0, F.format_string("%dd %dh", d, h)).otherwise(F.format_string("%dd", d)))
        .when(h > 0, F.when(n > 0, F.format_string("%dh %dm", h, n)).otherwise(F.format_string("%dh", h)))
        .otherwise(F.format_string("%dm", n))
    )

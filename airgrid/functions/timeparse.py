"""Parsing of logger date-time text, as built-in expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.functions.text import utrim

# d/M/yyyy with an optional H:mm, day first.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}))?$"
# yyyy-MM-dd HH:mm with optional seconds.
ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"
MIDNIGHT_TEXT = "24:00"


def _int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def parse_logger_time(text: Column) -> Column:
    """Timestamp of trimmed text `d/M/yyyy H:mm`, `d/M/yyyy` or ISO; null otherwise
    (impossible dates, hours above 23, words)."""
    t = utrim(text)
    hour = F.coalesce(_int(t, DAY_FIRST, 5), F.lit(0))
    minute = F.coalesce(_int(t, DAY_FIRST, 6), F.lit(0))
    day_first = F.try_make_timestamp_ntz(
        _int(t, DAY_FIRST, 3), _int(t, DAY_FIRST, 2), _int(t, DAY_FIRST, 1), hour, minute, F.lit(0))
    iso = F.try_make_timestamp_ntz(
        _int(t, ISO, 1), _int(t, ISO, 2), _int(t, ISO, 3), _int(t, ISO, 4), _int(t, ISO, 5),
        F.coalesce(_int(t, ISO, 7), F.lit(0)))
    # Seconds must stay below 60 (make_timestamp would read 60 as the next minute).
    iso_ok = t.rlike(ISO) & (F.coalesce(_int(t, ISO, 7), F.lit(0)) < 60)
    return (F.when(t.rlike(DAY_FIRST), day_first)
            .when(iso_ok, iso))


def date_part(text: Column) -> Column:
    """Trimmed text before the first space."""
    t = utrim(text)
    return F.when(F.instr(t, " ") > 0, F.substring_index(t, " ", 1)).otherwise(t)


def time_part(text: Column) -> Column:
    """Trimmed text after the first space, null when there is none."""
    t = utrim(text)
    pos = F.instr(t, " ")
    return F.when(pos > 0, t.substr(pos + 1, F.length(t)))


def is_midnight_24(text: Column) -> Column:
    return F.coalesce(time_part(text) == MIDNIGHT_TEXT, F.lit(False))


def year_text(text: Column) -> Column:
    """Text after the last '/' of the date part (the year of a d/M/yyyy date)."""
    return F.substring_index(date_part(text), "/", -1)


def repaired_midnight(text: Column, year: Column) -> Column:
    """00:00 of the day after the date of `text`, whose year is replaced by `year`."""
    d = date_part(text)
    parts = F.split(d, "/")
    day = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    ok = (F.size(parts) == 3) & d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[^/]*$") & year.rlike(r"^[0-9]{4}$")
    base = F.try_make_timestamp_ntz(year.try_cast("int"), month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.timestamp_add("DAY", F.lit(1), base))

"""Air times, break codes and broadcast minutes, as Spark column expressions.

A broadcast day starts at 06:00: a spot aired at 01:10 belongs to the
broadcast day of the previous evening, so its broadcast minute is
25 x 60 + 10 = 1510.  Minutes therefore run from 360 (06:00) to 1799 (05:59)
and the calendar date of the row is never moved.

Break codes name the booked break as hour and minute digits (``2030`` is
20:30, ``730`` is 07:30, ``2530`` is 01:30 the night after).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrecon.config import RECON
from adrecon.functions.text import WS_CLASS, trim_ws

_TIME_IN_TEXT = rf"(\d{{1,2}}){WS_CLASS}*[:hH]{WS_CLASS}*(\d{{2}})"


def broadcast_minute(seconds: Column, cutoff_hour: int = RECON.day_cutoff_hour) -> Column:
    """Minute of the broadcast day for a time of day given in seconds since midnight."""
    minute = F.floor(seconds / 60).cast("int")
    return F.when(minute < cutoff_hour * 60, minute + 1440).otherwise(minute)


def text_air_seconds(text: Column) -> Column:
    """Seconds since midnight of the earliest plausible ``H:MM`` / ``HhMM`` time in a text.

    Every non-overlapping match of 1-2 digits, ':' or 'h', 2 digits is read
    left to right; those with hour <= 29 and minute <= 59 are kept and the
    smallest (hour, minute) wins.  The hour is taken modulo 24 and seconds in
    the text are ignored.  Text without such a time gives null.
    """
    hours = F.regexp_extract_all(text, F.lit(_TIME_IN_TEXT), 1)
    minutes = F.regexp_extract_all(text, F.lit(_TIME_IN_TEXT), 2)
    pairs = F.transform(
        F.arrays_zip(hours.alias("h"), minutes.alias("m")),
        lambda p: F.struct(p["h"].cast("int").alias("h"), p["m"].cast("int").alias("m")),
    )
    kept = F.filter(pairs, lambda p: (p["h"] <= 29) & (p["m"] <= 59))
    best = F.array_min(kept)
    return ((best["h"] % 24) * 3600 + best["m"] * 60).cast("int")


def fraction_air_seconds(fraction: Column) -> Column:
    """Seconds since midnight of a day fraction: rounded half to even, clamped to the day."""
    secs = F.bround(fraction * 86400, 0)
    clamped = F.least(F.greatest(secs, F.lit(0.0)), F.lit(86399.0))
    return F.when(fraction.isNull() | F.isnan(fraction), None).otherwise(clamped.cast("int"))


def code_digits(code: Column) -> Column:
    """Digits of a break code, as written in the plan or on screen.

    Upper-cased with 'H' read as ':'.  The first run of 3 or 4 digits is taken
    as is (a longer run gives its first 4, 3 digits are not padded); failing
    that, ``H:MM`` or ``H-MM`` gives the hour padded to 2 and the minute.
    """
    s = F.replace(F.upper(trim_code(code)), F.lit("H"), F.lit(":"))
    run = F.regexp_extract(s, r"(\d{3,4})", 1)
    sep = rf"(\d{{1,2}}){WS_CLASS}*[:\-]{WS_CLASS}*(\d{{2}})"
    hh = F.regexp_extract(s, sep, 1)
    mm = F.regexp_extract(s, sep, 2)
    clock = F.when(hh != "", F.concat(F.lpad(hh, 2, "0"), mm))
    return F.when(code.isNull(), None).otherwise(F.coalesce(F.nullif(run, F.lit("")), clock))


def trim_code(code: Column) -> Column:
    return trim_ws(code)


def code_parts(digits: Column, cutoff_hour: int = RECON.day_cutoff_hour) -> Column:
    """Struct of raw_minutes, clock_minute, overnight and plan_minute for code digits.

    Three digits are hour then minute, four are two and two.  A minute above
    59 makes the code unusable: minutes are null and overnight is false.  The
    hour has no upper limit; 24 and above means after midnight.
    """
    n = F.length(digits)
    hour = F.when(n == 3, F.substring(digits, 1, 1)).otherwise(F.substring(digits, 1, 2)).cast("int")
    minute = F.when(n == 3, F.substring(digits, 2, 2)).otherwise(F.substring(digits, 3, 2)).cast("int")
    valid = digits.isNotNull() & (minute <= 59)
    raw = F.when(valid, hour * 60 + minute)
    clock = F.when(valid, (hour % 24) * 60 + minute)
    overnight = F.when(valid, hour >= 24).otherwise(F.lit(False))
    plan_minute = F.when(valid, F.when(hour < cutoff_hour, raw + 1440).otherwise(raw))
    return F.struct(
        raw.cast("int").alias("raw_minutes"),
        clock.cast("int").alias("clock_minute"),
        overnight.alias("overnight"),
        plan_minute.cast("int").alias("plan_minute"),
    )


def air_seconds_of(col: Column, dtype: T.DataType) -> Column:
    """Seconds since midnight of an air-time column, whatever way the export typed it.

    Times and timestamps give their time of day (seconds kept); numbers are a
    fraction of a day; text is searched for its earliest ``H:MM`` time.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return (F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)).cast("int")
    if isinstance(dtype, T.NumericType):
        return fraction_air_seconds(col.cast("double"))
    return text_air_seconds(col.cast("string"))

"""UTC calendar expressions built on epoch microseconds.

All calendar features are defined in UTC. Deriving them from
``unix_micros`` with integer arithmetic keeps them independent of the
session time zone and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num: Column, den: Column | int) -> Column:
    """Integer division rounding toward minus infinity, as a long."""
    den_c = den if isinstance(den, Column) else F.lit(den)
    return ((num - F.pmod(num, den_c)) / den_c).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_micros(_col(ts))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return floor_div(epoch_micros(ts), MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour 0-23 of ``ts`` in UTC."""
    return floor_div(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def hour_bucket(ts: Column | str, width_micros: int = MICROS_PER_HOUR) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return floor_div(epoch_micros(ts), width_micros)


def night_flag(ts: Column | str) -> Column:
    """1 before 08:00 or from 20:00 UTC, else 0; null for a null time."""
    h = utc_hour(ts)
    return F.when(h.isNull(), None).when((h < 8) | (h >= 20), 1).otherwise(0).cast("int")


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday or Sunday (UTC), else 0; null for a null time."""
    dow = F.dayofweek(utc_date(ts))
    return F.when(dow.isNull(), None).when(dow.isin(1, 7), 1).otherwise(0).cast("int")


def night_day_label(flag: Column) -> Column:
    """'night' for flag 1, 'day' for flag 0, null otherwise."""
    return F.when(flag == 1, F.lit("night")).when(flag == 0, F.lit("day"))


def weekend_label(flag: Column) -> Column:
    """'wkend' for flag 1, 'wkday' for flag 0, null otherwise."""
    return F.when(flag == 1, F.lit("wkend")).when(flag == 0, F.lit("wkday"))


def utc_day_of_year(ts: Column | str) -> Column:
    """Day of the year, 1-366, of the UTC date of ``ts``."""
    return F.dayofyear(utc_date(ts))


def seconds_half_up(micros: Column) -> Column:
    """A non-negative microsecond difference as whole seconds, halves rounded up."""
    return floor_div(micros + F.lit(MICROS_PER_SECOND // 2), MICROS_PER_SECOND)


def seconds_truncated(micros: Column) -> Column:
    """A microsecond difference as whole seconds, truncated toward zero."""
    secs = floor_div(F.abs(micros), MICROS_PER_SECOND)
    return F.when(micros < 0, -secs).otherwise(secs)


def render_utc_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]+00`` in UTC; the fraction only when non-zero,
    without trailing zeros."""
    us = epoch_micros(ts)
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    secs = floor_div(in_day, MICROS_PER_SECOND)
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    hh = F.lpad(floor_div(secs, 3600).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(floor_div(secs, 60), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    frac_txt = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")))
    return F.when(us.isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss,
        frac_txt, F.lit("+00")))

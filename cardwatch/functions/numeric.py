"""Numeric expressions: exact cent arithmetic, rounding rules, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.time import floor_div


def to_cents(amount: Column) -> Column:
    """A whole-cent money amount as an exact long number of cents."""
    return F.round(amount * F.lit(100.0)).cast("long")


def mean_cents_half_away(cents_sum: Column, n: Column) -> Column:
    """Mean of whole-cent amounts, rounded to the cent half away from zero.

    Works on the exact long sum of cents, so two engines always agree;
    null when ``n`` is 0 or null.
    """
    mag = floor_div(F.abs(cents_sum) * 2 + n, n * 2)
    signed = F.when(cents_sum < 0, -mag).otherwise(mag)
    return F.when(n > 0, signed / F.lit(100.0))


def round_half_even_int(score: Column) -> Column:
    """A score rounded to the nearest integer, halves to even, as an int."""
    return F.rint(score).cast("int")


def distance_from_origin(x: Column, y: Column, origin_x: float = 0.0, origin_y: float = 0.0) -> Column:
    """Euclidean distance of (x, y) from the origin; null if a coordinate is null."""
    dx = x - F.lit(origin_x)
    dy = y - F.lit(origin_y)
    return F.sqrt(dx * dx + dy * dy)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))

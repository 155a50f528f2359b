"""Numeric coercion and regulatory rounding as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.functions.text import utrim

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Significant digits that survive adding a day of hours in any order.
SUM_DIGITS = 14


def coerce_number(cell: Column) -> Column:
    """Cell text as a finite double; words, decimal commas, NaN and infinities become null."""
    t = utrim(cell)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def settled_mean(total: Column, count: Column) -> Column:
    """Mean from a sum of doubles, without the last bits that depend on the order of adding.

    Decimals of the sum beyond SUM_DIGITS significant digits are rounded off, so a mean that lies
    on the edge of a band in decimal arithmetic lies on it here too. Digits before the point stay."""
    decimals = F.greatest(F.lit(SUM_DIGITS - 1) - F.floor(F.log10(F.abs(total))), F.lit(0))
    scale = F.pow(F.lit(10.0), decimals)
    # Zero has no magnitude, and the scale of the very smallest doubles is not a finite number.
    return F.when((total != 0) & (decimals <= 300), F.rint(total * scale) / scale).otherwise(total) / count


def round_half_even_exact(x: Column, decimals: int) -> Column:
    """Round like Python's round(x, decimals): judged on the double's exact binary value,
    exact ties to even. Non-negative inputs; the product x * 10^d is split exactly
    (Dekker) so the comparison with the half way point carries no rounding error."""
    if decimals == 0:
        return F.rint(x)
    scale = F.lit(float(10 ** decimals))
    split = F.lit(134217729.0)  # 2^27 + 1
    c = x * split
    x_hi = c - (c - x)
    x_lo = x - x_hi
    p = x * scale
    err = (x_hi * scale - p) + x_lo * scale  # p + err == x * 10^d exactly
    f = F.floor(p).cast("double")
    t = (p - f) - F.lit(0.5)
    side = t + err  # sign of (exact fraction - 1/2)
    up = F.when(side > 0, F.lit(True)).when(side < 0, F.lit(False)).otherwise(F.pmod(f, F.lit(2.0)) == 1.0)
    return F.when(x.isNull(), None).otherwise((f + F.when(up, 1.0).otherwise(0.0)) / scale)

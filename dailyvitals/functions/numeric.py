"""Rounding and means that give the same doubles on every engine.

Spark's ``round`` works on the decimal expansion of a double, so a value
such as 3.3499999999999996 rounds down while other engines round the
product ``x * 10^n`` and go up. ``rnd`` fixes one rule for all callers:
scale, add one half, floor, unscale, with the sign restored (half away
from zero).

Means of measures with few decimals are computed from exact integer
sums: each value is scaled by 10^4 and rounded to an integer, the integers
are summed (a fixed-width long buffer, so the hash aggregate stays in
codegen), and a single double division gives the correctly rounded mean.
Three days of 7.4 hours of sleep therefore average exactly 7.4, which
matters where a mean is compared with a threshold. A group that holds any
value this form cannot (more decimals, very large, not a number) takes the
plain mean of all its values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means are exact for values with at most this many decimals and below this
# size, whose integer sums stay far from overflow.
MEAN_DECIMALS = 4
LARGEST_EXACT = 1e8

# Means of means (weekly figures pooled per person) are summed at 1e-9, if all
# are below this size.
MEAN_OF_MEANS_SCALE = 1e9
LARGEST_POOLED = 1e6

# Doubles from here on are whole numbers, so rounding has nothing to do.
WHOLE_NUMBERS = float(2**53)


def rnd(x: Column, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` decimals; NULL stays NULL, and
    so do NaN and values too large to have that many decimals.

    The trailing ``+ 0.0`` turns a negative zero into a positive one.
    """
    scale = float(10**digits)
    rounded = F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + 0.0
    return F.when(F.abs(x) * scale < WHOLE_NUMBERS, rounded).otherwise(x.cast("double"))


def scaled_units(x: Column, decimals: int = MEAN_DECIMALS) -> Column:
    """``x`` as an integer count of 10^-decimals units; NULL for NULL and for
    values too large to be summed that way."""
    return F.when(F.abs(x) < LARGEST_EXACT, F.floor(x * float(10**decimals) + 0.5))


def is_exact(x: Column, decimals: int) -> Column:
    """Whether the integer units of ``x`` hold its very value."""
    back = scaled_units(x, decimals) / float(10**decimals)
    return x.isNull() | F.coalesce(back == x, F.lit(False))


def mean_of(x: Column, decimals: int = MEAN_DECIMALS) -> Column:
    """Exact mean of the non-NULL values of a double column; NULL if none.

    Usable as an aggregate or, with ``.over(window)``, a window function
    (use :func:`window_mean` for that).
    """
    exact = F.try_divide(
        F.sum(scaled_units(x, decimals)).cast("double"),
        F.count(x) * 10**decimals,
    )
    return F.when(F.bool_and(is_exact(x, decimals)), exact).otherwise(F.avg(x))


def window_mean(x: Column, window, decimals: int = MEAN_DECIMALS) -> Column:
    """:func:`mean_of` evaluated over a window frame."""
    exact = F.try_divide(
        F.sum(scaled_units(x, decimals)).over(window).cast("double"),
        F.count(x).over(window) * 10**decimals,
    )
    return F.when(F.bool_and(is_exact(x, decimals)).over(window), exact).otherwise(F.avg(x).over(window))


def mean_long(x: Column) -> Column:
    """Mean of the non-NULL values of an integer column; NULL if none."""
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def window_mean_long(x: Column, window) -> Column:
    """:func:`mean_long` evaluated over a window frame."""
    return F.try_divide(F.sum(x).over(window).cast("double"), F.count(x).over(window))


def mean_of_means(x: Column, pooled: bool = False) -> Column:
    """Unweighted mean of already averaged doubles, summed at 1e-9.

    Summing integers keeps the result independent of row order, so
    repartitioning never changes the last digit. ``pooled`` sums in a
    38-digit decimal, for means over everyone's weeks whose integer
    total could exceed a long. A group with a value that is not a number or
    too large for this takes the plain mean.
    """
    fits = F.abs(x) < LARGEST_POOLED
    units = F.when(fits, F.floor(x * MEAN_OF_MEANS_SCALE + 0.5))
    if pooled:
        units = units.cast("decimal(38,0)")
    exact = F.try_divide(F.sum(units).cast("double"), F.count(x)) / MEAN_OF_MEANS_SCALE
    return F.when(F.bool_and(x.isNull() | fits), exact).otherwise(F.avg(x))


def ratio(numerator: Column, denominator: Column) -> Column:
    """True division; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

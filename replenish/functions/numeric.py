"""Numeric column expressions with reproducible results.

A sum of doubles depends on the order in which partitions are merged, so a
sum that feeds a threshold or an output is taken over fixed-point integers.
This is exact and keeps the aggregate on the fast ``bigint`` path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantities are summed in millionths of a unit, so that decimals add up as
# written, and what a value holds beyond its millionths in units of 2**-56.
SUM_SCALE = 1_000_000.0
_REST_SCALE = float(2**56)
# A quantity from here on (a barcode typed into a quantity field) would soon
# overflow a sum of millionths.
_LARGE = float(2**23)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Rounds like NumPy and pandas: scale, round half to even, scale back.

    ``bround`` rounds the decimal expansion of the double instead, which gives a
    different answer on values such as 2.675 that print as ties."""
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    factor = float(10**digits)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def exact_sum(c: Column | str) -> Column:
    """Sum of quantities that does not depend on row or partition order; null over no rows.

    Values of 2**23 and more are added as doubles, exactly as long as they are
    whole and their total stays under 2**53."""
    x = _col(c)
    ordinary = F.abs(x) < F.lit(_LARGE)
    millionths = F.rint(x * F.lit(SUM_SCALE))
    rest = F.rint((x - millionths / F.lit(SUM_SCALE)) * F.lit(_REST_SCALE))
    fixed = F.sum(F.when(ordinary, millionths).cast("bigint"))
    finer = F.sum(F.when(ordinary, rest).cast("bigint"))
    small = fixed.cast("double") / F.lit(SUM_SCALE) + finer.cast("double") / F.lit(_REST_SCALE)
    large = F.sum(F.when(~ordinary, x))
    return F.coalesce(small + large, small, large)


def exact_sum_if(cond: Column, c: Column | str) -> Column:
    """Exact sum over the rows where ``cond`` holds; 0 when there are none."""
    return F.coalesce(exact_sum(F.when(cond, _col(c))), F.lit(0.0))


# Sums of arbitrary doubles split each value into its whole part, a fraction
# counted in units of 2**-60 and a rest below that; the fraction count is split
# again into two 30-bit halves so that each half's sum converts to a double exactly.
_FRACTION_SCALE = float(2**60)
_HALF_BITS = 30


def exact_double_sum(c: Column | str) -> Column:
    """Aggregate sum of doubles that gives the same double whatever the row and
    partition order, and still combines partial sums map-side (no key's rows are
    gathered in one place).

    Null and NaN are skipped; any +inf gives inf, any -inf gives -inf, both give
    NaN. Whole parts and fractions are summed exactly as ``bigint`` (the fast
    primitive path). Values of 2**52 and more, and what lies below 2**-60, are
    added as doubles, so a total keeps its digits however small it is. Null when
    there is nothing to sum."""
    x = F.when(~F.isnan(_col(c)), _col(c))
    split = F.abs(x) < F.lit(float(2**52))
    whole = F.when(split, x).cast("bigint")
    fraction = F.when(split, x) - whole.cast("double")
    units = F.rint(fraction * F.lit(_FRACTION_SCALE)).cast("bigint")
    high = F.shiftright(units, _HALF_BITS)
    low = units.bitwiseAND(F.lit((1 << _HALF_BITS) - 1))
    rest = F.sum(F.when(split, fraction - units.cast("double") / F.lit(_FRACTION_SCALE)).otherwise(x))
    parts = F.sum(high).cast("double") * F.lit(2.0**-_HALF_BITS) + (F.sum(low).cast("double") / F.lit(_FRACTION_SCALE) + rest)
    return F.coalesce(F.sum(whole).cast("double") + parts, rest)


def ceil_long(c: Column | str) -> Column:
    return F.ceil(_col(c)).cast("bigint")


def multiplier_map(pairs: tuple[tuple[str, float], ...]) -> Column:
    """Literal map from demand class to safety multiplier."""
    flat = []
    for name, value in pairs:
        flat += [F.lit(name), F.lit(float(value))]
    return F.create_map(*flat)


def category_multiplier(category: Column | str, pairs: tuple[tuple[str, float], ...]) -> Column:
    """Multiplier of a demand class, falling back to the ``Default`` entry."""
    default = dict(pairs)["Default"]
    return F.coalesce(F.try_element_at(multiplier_map(pairs), _col(category)), F.lit(float(default)))

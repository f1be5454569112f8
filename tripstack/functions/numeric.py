"""Rounding and exact decimal arithmetic.

Two rounding rules are in play. Values derived in the cleaning step follow
the array-library convention: scale the double, round half to even, scale
back (``np_round``). Warehouse figures are exact decimals rounded half away
from zero; their means are computed from integer cents so that no
intermediate rounding can move the last digit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in the source files; make it SQL NULL."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def np_round(c: str | Column, digits: int) -> Column:
    """Round half to even on the scaled double: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def to_decimal_checked(c: str | Column, precision: int, scale: int, name: str) -> Column:
    """Cast to DECIMAL(p, s) rounding half away from zero; fail on overflow.

    The failure is raised inside the task, so a load never writes a value
    that does not fit, whatever the session's ANSI setting.
    """
    c = col_(c)
    target = T.DecimalType(precision, scale)
    casted = c.try_cast(target)
    return (F.when(c.isNotNull() & casted.isNull(),
                   F.raise_error(F.concat(F.lit(f"value out of range for {name} "
                                                f"decimal({precision},{scale}): "),
                                          c.cast("string"))))
            .otherwise(casted)).cast(target)


def cents(c: str | Column, scale: int = 2) -> Column:
    """Exact unscaled integer of a decimal with ``scale`` places."""
    return (col_(c) * F.lit(10 ** scale)).cast("long")


def sum_cents(c: str | Column, scale: int = 2) -> Column:
    return F.sum(cents(c, scale))


def cents_to_decimal(units: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Unscaled integer back to DECIMAL(precision, scale), exactly."""
    return (col_(units).cast("decimal(38,0)") / F.lit(10 ** scale)).cast(
        T.DecimalType(precision, scale))


def snap_half_up(value: str | Column, grid: int, scale: int = 2, precision: int = 18) -> Column:
    """Round a double known to be a multiple of 1/grid units (after scaling
    by 10^scale) half away from zero at ``scale`` places, exactly.

    Used for interpolated percentiles of cent values: their exact value is a
    multiple of 1/grid cents, so snapping removes floating-point noise before
    the half-up rounding.
    """
    units = F.rint(col_(value) * F.lit(float(10 ** scale) * grid)).cast("decimal(38,0)")
    return cents_to_decimal(half_up_div(units, F.lit(grid)), scale, precision)


def half_up_div(num: str | Column, den: str | Column) -> Column:
    """Integer num / den rounded half away from zero, exactly (den != 0).

    sign * floor((2|num| + |den|) / (2|den|)) in DECIMAL(38,0); the floor is
    taken with a modulo so no decimal or floating division can round it.
    """
    num = col_(num).cast("decimal(38,0)")
    den = col_(den).cast("decimal(38,0)")
    x = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)")
    d = (F.abs(den) * 2).cast("decimal(38,0)")
    floor_q = ((x - F.pmod(x, d)) / d).cast("decimal(38,0)")
    sign = (F.signum(num) * F.signum(den)).cast("decimal(38,0)")
    return (sign * floor_q).cast("decimal(38,0)")


def half_up_mean(units_sum: str | Column, count: str | Column, scale: int = 2,
                 precision: int = 18) -> Column:
    """Mean of values held as unscaled integers, rounded half away from zero.

    ``units_sum`` is the exact sum of the unscaled values and ``count`` the
    number of non-NULL values; NULL when the count is 0.
    """
    count = col_(count)
    units = half_up_div(units_sum, count)
    return F.when(count > 0, cents_to_decimal(units, scale, precision))


def try_pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as double, NULL when whole is 0 or NULL."""
    return F.try_divide(col_(part).cast("double") * F.lit(100.0), col_(whole).cast("double"))


def dec_lit(value: float | str, precision: int = 18, scale: int = 6) -> Column:
    return F.lit(Decimal(str(value))).cast(T.DecimalType(precision, scale))

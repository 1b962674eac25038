"""Exact arithmetic on litre readings.

Readings carry two decimal places. Summing them as doubles makes the last
bits depend on summation order, which in Spark depends on partitioning, and a
ward-day sitting exactly on a threshold (10 L, 50 L, 20 %) could then land in
either band.  Every measure is therefore accumulated in integer hundredths
(centilitres) as ``bigint``: sums stay exact, stay inside whole-stage codegen
and never need ``DecimalType``'s slow wide path.  Results are converted back to
``double`` only at the end.

Rounding follows SQL ``ROUND``: half away from zero, on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings are stored with two decimal places.
LITRE_SCALE = 2


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that ``NaN > 20`` can never be true and sums skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def to_units(c: Column, scale: int = LITRE_SCALE) -> Column:
    """A reading as an exact ``bigint`` count of ``10**-scale`` units; NaN gives NULL."""
    return F.round(nan_to_null(c) * F.lit(10**scale)).cast("bigint")


def from_units(c: Column, scale: int = LITRE_SCALE) -> Column:
    """Back from integer units to a ``double`` (the nearest double to the exact value)."""
    return c.cast("double") / F.lit(float(10**scale))


def wide(c: Column) -> Column:
    """A whole number with room for 38 digits, so that products of network totals don't overflow."""
    return c.cast("decimal(38,0)")


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    Both arguments are whole numbers.  NULL when either is NULL or ``den`` is 0.
    """
    a = F.abs(wide(num))
    b = F.nullif(F.abs(wide(den)), F.lit(0))
    q = F.call_function("div", a * 2 + b, b * 2)
    sign = F.signum(num) * F.signum(den)
    return F.when(den == 0, F.lit(None).cast("bigint")).otherwise((q * sign.cast("bigint")).cast("bigint"))


def pct_hundredths(part_units: Column, whole_units: Column) -> Column:
    """``part / whole * 100`` in hundredths of a percent, rounded half away from zero.

    NULL when ``whole`` is 0 or NULL (the safe divide of the ledger views).
    """
    return round_ratio(wide(part_units) * F.lit(10000), whole_units)


def mean_hundredths(sum_units: Column, n: Column) -> Column:
    """Mean of two-place values, in hundredths, rounded half away from zero."""
    return round_ratio(sum_units, n)


def non_negative(c: Column) -> Column:
    """A reading clamped at 0; NULL stays NULL (``greatest`` would turn it into 0)."""
    return F.when(c < F.lit(0), F.lit(0.0)).otherwise(c)

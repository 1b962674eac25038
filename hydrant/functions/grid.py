"""Device ids and the hourly grid of a set of wards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(c: Column) -> Column:
    """A calendar date from a date, a timestamp (its local day) or ``yyyy-mm-dd`` text."""
    return F.to_date(c)


def device_id(prefix: str, ward: Column, n: Column) -> Column:
    """``<prefix>_<last character of the ward><n, zero-padded to 2 digits>``, e.g. ``PUMP_A01``."""
    return F.format_string(f"{prefix}_%s%02d", F.substring(ward, -1, 1), n.cast("int"))


def hourly_grid(wards: DataFrame, first: _dt.date | str | Column, last: _dt.date | str | Column,
                ward_col: str = "village_ward") -> DataFrame:
    """One row per (date, hour, ward) from ``first`` to ``last`` inclusive, hours 0 to 23.

    Each ward row is expanded on its own executor with ``explode``; the grid
    grows with the number of wards without any join.
    """
    lo = first if isinstance(first, Column) else F.lit(first).cast("date")
    hi = last if isinstance(last, Column) else F.lit(last).cast("date")
    return (
        wards.select(F.col(ward_col).alias("village_ward"))
        .select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date"), "village_ward")
        .select("date", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour"),
                "village_ward")
    )

"""Cheap measures for very large ledgers.

Quantiles come from a mergeable sketch computed with partial aggregation (the
Greenwald-Khanna summary behind ``percentile_approx``), so their cost per group
does not grow with the number of readings.  Ward-days have few meters each, so
these are counted exactly: a count for each meter is smaller than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.exact import nan_to_null

# Rank accuracy of quantile sketches: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_meters_daily(meters: DataFrame) -> DataFrame:
    """Per ward-day: the number of distinct meters and of readings.

    Readings are reduced to one row per meter and day before they are shuffled.
    """
    per_meter = meters.groupBy("date", "village_ward", "meter_id").agg(F.count(F.lit(1)).alias("readings"))
    return per_meter.groupBy("date", "village_ward").agg(
        F.count("meter_id").cast("bigint").alias("meters_estimate"),
        F.sum("readings").cast("bigint").alias("readings"),
    )


def consumption_quantiles(meters: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ward: approximate median and 95th percentile of the readings, and their exact number."""
    v = nan_to_null(F.col("liters_consumed"))
    g = meters.groupBy("village_ward").agg(
        F.percentile_approx(v, [0.5, 0.95], accuracy).alias("q"),
        F.count(v).cast("bigint").alias("readings"),
    )
    return g.select("village_ward", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "readings")


def approx_cut(flags: DataFrame, q: float = 0.04, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Stored flags whose ml_confidence lies strictly below an approximate ``q`` quantile.

    The cut is one scalar from a sketch aggregate; the filter then runs where the rows lie.
    """
    cut = flags.agg(F.percentile_approx(nan_to_null(F.col("ml_confidence")), q, accuracy).alias("cut")).first()["cut"]
    if cut is None:
        return flags.where(F.lit(False))
    return flags.where(F.col("ml_confidence") < F.lit(cut))


def heavy_ward_days(flags: DataFrame, support: float = 0.002) -> DataFrame:
    """Ward-days holding more than ``support`` of all stored flags, with their flag counts.

    Counts come from a partial aggregate per ward-day (exact, hence never above
    the true count); the total is one scalar aggregate.
    """
    n = flags.count()
    counts = flags.groupBy("date", "village_ward").agg(F.count(F.lit(1)).cast("bigint").alias("flags_estimate"))
    return counts.where(F.col("flags_estimate") > F.lit(support * n))

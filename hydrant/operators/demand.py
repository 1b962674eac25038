"""Night flow and demand-hour operators over the meter readings.

Both reduce raw readings with a partial (map-side) aggregate before any
shuffle, so a ward holding a large share of all meters costs one partial row
per map task and key, not one shuffled row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrant.functions import bands
from hydrant.functions.exact import from_units, mean_hundredths, nan_to_null, to_units

# Night window of the night-flow report, inclusive hours.
NIGHT_HOURS = (1, 4)


def midnight_flow(
    meters: DataFrame,
    hours: tuple[int, int] = NIGHT_HOURS,
    suspected: float = 10,
    confirmed: float = 50,
    ordered: bool = False,
) -> DataFrame:
    """Night-time flow per ward-day with a leak status.

    One row per (date, village_ward) having readings in ``hours`` (inclusive);
    ward-days without such readings have no row.  ``active_meters_at_night``
    counts *readings* above 0 (so one meter can count several times), repeated
    rows included.  Status: above ``confirmed`` litres CONFIRMED_LEAK, above
    ``suspected`` SUSPECTED_LEAK, else NORMAL (NULL volume included).
    The hour filter reaches the Parquet scan.  ``ordered`` lists the largest
    night volume first (a global sort: leave it off when the result feeds
    further aggregation).
    """
    lo, hi = hours
    units = to_units(F.col("liters_consumed"))
    night = (
        meters.where(F.col("hour").between(lo, hi))
        .groupBy("date", "village_ward")
        .agg(F.sum(units).alias("night_units"),
             F.count_if(nan_to_null(F.col("liters_consumed")) > 0).alias("active_meters_at_night"))
    )
    vol = from_units(F.col("night_units"))
    out = night.select(
        "date",
        "village_ward",
        vol.alias("midnight_consumption"),
        F.col("active_meters_at_night").cast("bigint").alias("active_meters_at_night"),
        bands.leak_status(F.col("night_units") / F.lit(100.0), suspected, confirmed).alias("leak_status"),
    )
    if ordered:
        out = out.orderBy(F.col("midnight_consumption").desc_nulls_last(), "date", "village_ward")
    return out


def demand_units(meters: DataFrame) -> DataFrame:
    """Per (hour, village_ward) over all days: exact sum of readings and their number."""
    return meters.groupBy("hour", "village_ward").agg(
        F.sum(to_units(F.col("liters_consumed"))).alias("sum_units"),
        F.count(to_units(F.col("liters_consumed"))).alias("n"),
    )


def peak_demand(meters: DataFrame) -> DataFrame:
    """Rank the hours of each ward by mean litres per reading, over all days.

    ``avg_consumption`` is the mean rounded half away from zero to 2 places;
    ``demand_rank`` ranks the *unrounded* mean within the ward, highest first,
    ties sharing a rank with a gap and NULL means last.  A ward has at most one
    row per hour of day, so the window sorts a bounded number of rows per ward.
    """
    return _rank_demand(demand_units(meters))


def _rank_demand(units: DataFrame) -> DataFrame:
    mean = F.when(F.col("n") > 0, F.col("sum_units") / F.col("n"))
    w = Window.partitionBy("village_ward").orderBy(F.col("mean").desc_nulls_last())
    return (
        units.select("hour", "village_ward",
                     (mean_hundredths(F.col("sum_units"), F.col("n")) / F.lit(100.0)).alias("avg_consumption"),
                     mean.alias("mean"))
        .withColumn("demand_rank", F.rank().over(w).cast("bigint"))
        .select("hour", "village_ward", "avg_consumption", "demand_rank")
    )


def peak_hours(demand: DataFrame, k: int = 1) -> DataFrame:
    """Each ward's top ``k`` ranked demand hours, ties at the cut kept."""
    return demand.where(F.col("demand_rank") <= k)


def night_from_stats(stats: DataFrame, hours: tuple[int, int] = NIGHT_HOURS, suspected: float = 10,
                     confirmed: float = 50) -> DataFrame:
    """:func:`midnight_flow` from the per ward-hour meter summary of ``balance.meter_hour_stats``."""
    lo, hi = hours
    night = stats.where(F.col("hour").between(lo, hi)).groupBy("date", "village_ward").agg(
        F.sum("c_units").alias("night_units"), F.sum("positive").alias("active_meters_at_night"))
    return night.select(
        "date", "village_ward",
        from_units(F.col("night_units")).alias("midnight_consumption"),
        F.col("active_meters_at_night").cast("bigint").alias("active_meters_at_night"),
        bands.leak_status(F.col("night_units") / F.lit(100.0), suspected, confirmed).alias("leak_status"),
    )


def demand_from_stats(stats: DataFrame) -> DataFrame:
    """:func:`peak_demand` from the per ward-hour meter summary of ``balance.meter_hour_stats``."""
    units = stats.groupBy("hour", "village_ward").agg(F.sum("c_units").alias("sum_units"),
                                                      F.sum("n_values").alias("n"))
    return _rank_demand(units)

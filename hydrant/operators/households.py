"""What single meters and households tell: culprits behind flags, dry taps, and when water is needed.

All operators read settled meter readings (:func:`hydrant.operators.readings.settle_readings`),
so every meter-hour counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrant.functions import keysets
from hydrant.functions.exact import from_units, to_units
from hydrant.functions.text import conform_ward
from hydrant.operators.hourly import METER_SPIKE, MIDNIGHT_FLOW
from hydrant.operators.readings import hour_of_day, usable_readings
from hydrant.schemas import KEY_DAY, KEY_HOUR
from hydrant.session import materialize

#: Flag types that more consumption than usual explains.
CONSUMPTION_FLAGS = (METER_SPIKE, MIDNIGHT_FLOW)
#: Sums of means carry rounding errors of this size; closer litres count as equal.
NOISE = 1e-7


def flagged_incidents(flags: DataFrame) -> DataFrame:
    """The ward-hours flagged for high consumption, once for each type."""
    return flags.where(F.col("anomaly_type").isin(*CONSUMPTION_FLAGS)).select(
        "date", "hour", conform_ward(F.col("village_ward")).alias("village_ward"), "anomaly_type").distinct()


def readings_to_trace(flags: DataFrame, meters: DataFrame) -> DataFrame:
    """The stored readings that matter for :func:`trace_flags`, to be settled for it.

    A meter read in an incident is compared with its own readings at that hour of day, so
    all of these stay, and no other reading has a part in the result.  The keys are told
    apart where the readings lie; a few readings too many may stay.
    """
    # Each stored spelling of a ward is conformed once, not with every reading.
    spellings = materialize(meters.select("village_ward").distinct(), "wards").select(
        F.col("village_ward").alias("stored"), conform_ward(F.col("village_ward")).alias("village_ward"))
    incidents = materialize(flagged_incidents(flags).join(spellings, "village_ward").select(
        "date", "hour", F.col("stored").alias("village_ward")).distinct(), "incidents")
    seen = keysets.possible_partners(usable_readings(meters).select(*KEY_HOUR, "meter_id"), incidents, KEY_HOUR)
    suspects = materialize(seen.join(incidents, KEY_HOUR, "left_semi").select(
        "meter_id", F.col("hour").alias("_hour")).distinct(), "suspects")
    return keysets.possible_partners(meters.withColumn("_hour", hour_of_day()), suspects, ["meter_id", "_hour"]).drop(
        "_hour")


def trace_flags(flags: DataFrame, readings: DataFrame, k: int = 3) -> DataFrame:
    """For each flagged consumption incident, the ``k`` meters that rose most above their usual reading.

    ``usual_liters`` is the mean of the meter's readings at that hour of day on all other
    dates; meters without one are left out.  Only meters above their usual reading are
    ranked; equal excess shares a rank.  Incidents that no meter explains have no row, and
    repeated flags change nothing.
    """
    incidents = flagged_incidents(flags)
    units = readings.withColumn("units", to_units(F.col("liters_consumed")))
    habit = units.groupBy("meter_id", "hour").agg(F.sum("units").alias("all_units"), F.count("units").alias("days"))
    suspects = units.join(incidents, KEY_HOUR).join(habit, ["meter_id", "hour"]).where(F.col("days") > 1)
    others, days = F.col("all_units") - F.col("units"), F.col("days") - 1
    # One division of whole numbers each: equal excess gives equal doubles.
    suspects = suspects.withColumn("usual_liters", others / (days * 100)).withColumn(
        "excess_liters", (F.col("units") * days - others) / (days * 100)).where(F.col("excess_liters") > 0)
    place = Window.partitionBy(*KEY_HOUR, "anomaly_type").orderBy(F.col("excess_liters").desc())
    return suspects.withColumn("rank", F.rank().over(place).cast("bigint")).where(F.col("rank") <= k).select(
        *KEY_HOUR, "anomaly_type", "meter_id", "household_id", "liters_consumed", "usual_liters", "excess_liters",
        "rank")


def compare_households(readings: DataFrame) -> DataFrame:
    """Each household's litres against its ward's average household in the same hours.

    Only hours in which the household was read count, on both sides, so missing readings
    don't make it look dry.  ``low_days`` counts the dates on which it got less than half
    of the average.  Over the households of a ward both totals are equal.
    """
    # One shuffle by ward-day serves the sums by hour, the averages and the sums by day.
    hours = readings.where(F.col("village_ward").isNotNull() & F.col("household_id").isNotNull()).select(
        *KEY_HOUR, "household_id", to_units(F.col("liters_consumed")).alias("units")).repartition(*KEY_DAY).groupBy(
        *KEY_HOUR, "household_id").agg(F.sum("units").alias("units"))
    ward = Window.partitionBy(*KEY_HOUR)
    averages = hours.withColumn("ward_units", F.sum("units").over(ward) / F.count("units").over(ward))
    days = averages.groupBy("village_ward", "household_id", "date").agg(
        F.sum("units").alias("units"), F.sum("ward_units").alias("ward_units"))
    low = 2 * F.col("units") < F.col("ward_units") - F.lit(NOISE)
    total = days.groupBy("village_ward", "household_id").agg(
        F.count(F.lit(1)).alias("days_read"), F.sum("units").alias("units"), F.sum("ward_units").alias("ward_units"),
        F.count_if(low).alias("low_days"))
    return total.select(
        "village_ward", "household_id", "days_read", from_units(F.col("units")).alias("liters_consumed"),
        from_units(F.col("ward_units")).alias("ward_liters"),
        F.try_divide(F.col("units"), F.col("ward_units")).alias("share"), "low_days")


def plan_pumping(pumps: DataFrame, readings: DataFrame) -> DataFrame:
    """Litres each ward should pump in each hour of the day, following its household demand.

    ``pumps`` are settled pump readings.  Every ward with one gets 24 rows.  The plan pumps
    the volume of an average day of today, shared out by the litres that households draw
    in each hour over all dates; a ward without any demand has no plan (NULL).
    """
    hour_units = pumps.groupBy("village_ward", "date", "hour").agg(
        F.sum(to_units(F.col("liters_pumped"))).alias("units"))
    wards = hour_units.groupBy("village_ward").agg(
        F.countDistinct("date").alias("days"), F.sum("units").alias("all_units"))
    pumped = hour_units.groupBy("village_ward", "hour").agg(F.sum("units").alias("units"))
    # A ward's hours of the day lie in one row with their total, so the readings are settled and summed once.
    hours = F.collect_list(F.when(F.col("hour").isNotNull(), F.struct("hour", "drawn")))
    demand = readings.where(F.col("village_ward").isNotNull()).groupBy("village_ward", "hour").agg(
        F.sum(to_units(F.col("liters_consumed"))).alias("drawn")).groupBy("village_ward").agg(
        F.sum("drawn").alias("all_drawn"), F.map_from_entries(hours).alias("drawn"))
    grid = wards.join(demand, "village_ward", "left").select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour"))
    share = F.try_divide(F.coalesce(F.try_element_at("drawn", F.col("hour")), F.lit(0)), F.col("all_drawn"))
    daily = F.col("all_units") / (F.col("days") * 100)
    return grid.join(pumped, ["village_ward", "hour"], "left").select(
        "village_ward", "hour",
        (F.coalesce("units", F.lit(0)) / (F.col("days") * 100)).alias("usual_pumped"),
        share.alias("demand_share"), (share * daily).alias("planned_liters"))

"""One trusted value for each meter and hour, as the base of household-level jobs.

Stored readings hold repeats, re-sent values, stuck meters and midnight written as hour 24.
Every stored row is either usable, and then counts for its meter-hour, or set aside with
the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions import keysets
from hydrant.functions.text import blank_to_null, conform_ward

#: What a stuck meter reports.
STUCK_LITRES = 99999.99
#: Ward names that :func:`conform_ward` would keep; most are, and testing once is cheaper than cleaning.
CONFORMED_WARD = r"^Ward_[A-Z0-9][a-z0-9]*$"


def unusable_reason() -> Column:
    """The first rule a stored reading breaks; NULL when it is usable."""
    litres = F.col("liters_consumed")
    return (
        F.when(F.col("date").isNull(), F.lit("missing_date"))
        .when(F.col("meter_id").isNull(), F.lit("missing_meter"))
        .when(F.col("hour").isNull() | ~F.col("hour").between(0, 24), F.lit("bad_hour"))
        .when(litres.isNull() | F.isnan(litres), F.lit("missing_liters"))
        .when((litres < 0) | (litres == F.lit(float("inf"))), F.lit("bad_liters"))
        .when(litres == F.lit(STUCK_LITRES), F.lit("stuck_meter"))
    )


def set_aside(meters: DataFrame) -> DataFrame:
    """The stored rows that can't be used, as they are, each with its ``reason``."""
    return meters.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())


def usable_readings(meters: DataFrame) -> DataFrame:
    """The stored rows that count, with hour 24 as hour 0 of the next day and names as they are stored."""
    late = F.col("hour") == 24
    return meters.where(unusable_reason().isNull()).select(
        F.when(late, F.date_add("date", 1)).otherwise(F.col("date")).alias("date"), hour_of_day().alias("hour"),
        "village_ward", "meter_id", "household_id", "liters_consumed")


def hour_of_day() -> Column:
    """The hour that a stored reading counts for: midnight may be written as hour 24."""
    return F.when(F.col("hour") == 24, F.lit(0)).otherwise(F.col("hour")).cast("bigint")


def split_by_repeats(rows: DataFrame, device: str = "meter_id") -> tuple[DataFrame, DataFrame]:
    """The readings that are surely alone in their device's hour, and those that may share it with others.

    A device's day has no repeat when it has as many different hours as rows.  Counting that moves
    one short row for each device and day instead of its readings.
    """
    days = rows.groupBy(device, "date").agg(
        F.count(F.lit(1)).alias("rows"), F.expr("bit_or(shiftleft(1L, int(pmod(hour, 64))))").alias("hours"))
    repeated = days.where(F.coalesce(F.bit_count("hours"), F.lit(0)) < F.col("rows")).select(device, "date")
    return keysets.split_by_keys(rows, repeated, [device, "date"])


def settle_readings(meters: DataFrame) -> DataFrame:
    """One row per date, hour and meter that has a usable reading.

    Hour 24 is hour 0 of the next day.  Re-sent readings carry no order, so the largest
    value counts; ``distinct_values`` tells how many there were.  Where rows differ in ward
    or household, the first name in code point order is taken.  Repeats and row order
    change nothing.
    """
    ward = F.col("village_ward")
    names = {"village_ward": F.when(ward.rlike(CONFORMED_WARD), ward).otherwise(blank_to_null(conform_ward(ward))),
             "household_id": blank_to_null(F.col("household_id"))}
    single, shared = (part.withColumns(names) for part in split_by_repeats(usable_readings(meters)))
    # Nearly every reading is settled as it is.  Of the others, most are a meter-hour of their own too, so
    # combining before the shuffle would only fill memory; shuffled once, the rows serve both steps.
    values = shared.repartition("meter_id", "hour").groupBy("date", "hour", "meter_id", "liters_consumed").agg(
        F.min("village_ward").alias("village_ward"), F.min("household_id").alias("household_id"))
    settled = values.groupBy("date", "hour", "meter_id").agg(
        F.min("village_ward").alias("village_ward"), F.min("household_id").alias("household_id"),
        F.max("liters_consumed").alias("liters_consumed"), F.count(F.lit(1)).alias("distinct_values"))
    # abs: a stored -0.0 is 0.0, as it is among compared values.
    return single.withColumns({"liters_consumed": F.abs("liters_consumed"), "distinct_values": F.lit(1).cast("bigint")}
                              ).unionByName(settled).select(
        "date", "hour", "village_ward", "meter_id", "household_id", "liters_consumed", "distinct_values")


def settle_pump_readings(pumps: DataFrame) -> DataFrame:
    """Usable pump readings under conformed ward names, exact repeats once; rows without a ward are left out."""
    litres = F.col("liters_pumped")
    single, shared = split_by_repeats(pumps.where(
        F.col("date").isNotNull() & F.col("hour").between(0, 23) & (litres >= 0) & (litres < F.lit(float("inf")))),
        "pump_id")
    return single.unionByName(shared.distinct()).withColumn(
        "village_ward", blank_to_null(conform_ward(F.col("village_ward")))).where(F.col("village_ward").isNotNull())

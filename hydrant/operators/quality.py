"""Data-quality checks of the stored readings and the landed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions.exact import nan_to_null, round_ratio, to_units
from hydrant.functions.grid import hourly_grid
from hydrant.functions.text import conform_ward
from hydrant.operators.balance import meter_hours
from hydrant.operators.readings import split_by_repeats
from hydrant.session import materialize
from hydrant.schemas import HOUSEHOLD_CONSUMPTION, KEY_HOUR

METER_COLUMNS = [f.name for f in HOUSEHOLD_CONSUMPTION.fields]

# Energy drawn per litre pumped, kWh.
KWH_PER_LITRE = 0.0008


def dedup_readings(meters: DataFrame) -> DataFrame:
    """One row per distinct reading over all columns (NULL equals NULL, NaN equals NaN).

    Copies meet in one range of days, hours and meters.  The result stays in these
    ranges, so a table written by day from it needs no further shuffle.
    """
    return meters.select(*METER_COLUMNS).repartitionByRange("date", "hour", "meter_id").distinct()


def reading_quality(meters: DataFrame) -> DataFrame:
    """Per ward: rows, NULL / NaN / negative litres, bad hours, extra copies and conflicting re-sends.

    Marks of single rows are counted where the rows lie.  Copies and re-sends share a
    meter-hour, so only readings of meter-days with a repeated hour are shuffled to find
    them, once, by the key of the meter-hours.
    """
    litres, hour, copies = F.col("liters_consumed"), F.col("hour"), F.col("copies")

    def mark(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    marks = meters.select(
        "village_ward", F.lit(1).alias("rows"), mark(litres.isNull()).alias("null_liters"),
        mark(F.isnan(litres)).alias("nan_liters"), mark(nan_to_null(litres) < 0).alias("negative_liters"),
        mark(~hour.between(0, 23) | hour.isNull()).alias("bad_hour"),
        F.lit(0).alias("extra_copies"), F.lit(0).alias("conflicting_meter_hours"))
    _, shared = split_by_repeats(meters)
    key = ["village_ward", "date", "hour", "meter_id"]
    distinct = shared.repartition(*key).groupBy(*METER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    # At least two values: the extremes differ, or some are missing and some are not.
    differ = (F.coalesce(F.min(litres) != F.max(litres), F.lit(False))
              | F.count(litres).between(1, F.count(F.lit(1)) - 1))
    keyed = F.col("date").isNotNull() & hour.isNotNull() & F.col("meter_id").isNotNull()
    repeats = distinct.groupBy(*key).agg(
        F.sum(copies - 1).alias("extra_copies"), differ.alias("differ")).select(
        "village_ward", "extra_copies", mark(keyed & F.col("differ")).alias("conflicting_meter_hours"))
    # Every ward has marks, so no sum is NULL.
    return marks.unionByName(repeats, allowMissingColumns=True).groupBy("village_ward").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in marks.columns[1:]])


def grid_gaps(pumps: DataFrame) -> DataFrame:
    """Ward-hours of the full hourly grid with no pump row.

    Wards are the non-NULL wards of the pump rows; the grid runs over every day
    from the first to the last pump date.  The date range is one scalar
    aggregate; the grid is generated per ward with ``explode`` and compared
    with the pump keys by an anti join.
    """
    span = pumps.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span["lo"] is None:
        return pumps.select(*KEY_HOUR).where(F.lit(False))
    wards = pumps.where(F.col("village_ward").isNotNull()).select("village_ward").distinct()
    grid = hourly_grid(wards, span["lo"], span["hi"])
    present = pumps.select(*KEY_HOUR).where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    return grid.join(present, KEY_HOUR, "left_anti").select(*KEY_HOUR)


def expected_energy(litres: Column) -> Column:
    """``litres * 0.0008`` kWh rounded half away from zero to 4 places, exactly; NULL for NULL or NaN."""
    return round_ratio(to_units(litres) * F.lit(8), F.lit(100).cast("bigint")) / F.lit(10000.0)


def energy_mismatches(pumps: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Pump rows whose recorded energy is missing or differs from the expected energy."""
    exp = expected_energy(F.col("liters_pumped"))
    p = pumps.select("date", "hour", "village_ward", "pump_id", "liters_pumped", "power_kwh", exp.alias("expected_kwh"))
    off = F.col("power_kwh").isNull() | (F.abs(F.col("power_kwh") - F.col("expected_kwh")) > F.lit(tolerance))
    return p.where(F.col("expected_kwh").isNotNull() & off)


def fanout_hours(pumps: DataFrame, meters: DataFrame) -> DataFrame:
    """Ward-hours with several pump rows, with their pump, equal-volume and meter row counts.

    Equal volumes are counted from one aggregate per (ward-hour, volume); the
    pump-side aggregates share the ward-hour partitioning, so joining them and
    the meter-hour aggregate adds no shuffle of raw rows.
    """
    keyed = pumps.where(F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("village_ward").isNotNull())
    rows = keyed.groupBy(*KEY_HOUR).agg(F.count(F.lit(1)).alias("pump_rows"),
                                        F.countDistinct("pump_id").alias("distinct_pumps"))
    vols = keyed.groupBy(*KEY_HOUR, nan_to_null(F.col("liters_pumped")).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    equal = vols.groupBy(*KEY_HOUR).agg(
        F.sum(F.when(F.col("v").isNotNull() & (F.col("c") >= 2), F.col("c")).otherwise(0)).alias("equal_volume_rows"))
    many = rows.where(F.col("pump_rows") >= 2).join(equal, KEY_HOUR).join(meter_hours(meters), KEY_HOUR, "left")
    return many.select(
        *KEY_HOUR,
        F.col("pump_rows").cast("bigint").alias("pump_rows"),
        F.col("distinct_pumps").cast("bigint").alias("distinct_pumps"),
        F.col("equal_volume_rows").cast("bigint").alias("equal_volume_rows"),
        F.coalesce(F.col("meter_rows"), F.lit(0)).cast("bigint").alias("meter_rows"),
    )


def arrival_delays(valid_lines: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per reading day: lines, lines arriving more than ``late_after_hours`` late, and the largest delay.

    The delay runs from the end of the reading's hour (date + hour + 1 h, no
    zone) to ``received_at``.
    """
    end = F.to_timestamp_ntz(F.col("date")) + F.make_dt_interval(hours=F.col("hour") + F.lit(1))
    micros = F.timestamp_diff("MICROSECOND", end, F.col("received_at"))
    return valid_lines.withColumn("delay_us", micros).groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("delay_us") > F.lit(late_after_hours * 3_600_000_000)).cast("bigint").alias("late_lines"),
        (F.max("delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def meter_coverage(meters: DataFrame) -> DataFrame:
    """Per ward and day with any reading in the network: usable meters against those known for the ward.

    A ward that is silent on a day has a row with no reporting meters.

    ``meters_reporting`` counts distinct meters with at least one non-NULL,
    non-NaN reading that day; ``meters_known`` distinct meters seen in the ward
    on any day; ``coverage_pct`` their ratio in percent, 2 places.  Readings
    are first reduced to one row per (ward, day, meter), so both distinct
    counts are plain counts of a small relation.
    """
    keyed = meters.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull() & F.col("meter_id").isNotNull())
    per_meter = materialize(keyed.groupBy("village_ward", "date", "meter_id").agg(
        F.max(nan_to_null(F.col("liters_consumed")).isNotNull().cast("int")).alias("usable")), "meter-days")
    days = [row.date for row in per_meter.select("date").distinct().collect()]  # one for each day of the history
    daily = per_meter.groupBy("village_ward", "date").agg(F.sum("usable").alias("meters_reporting"))
    known = per_meter.groupBy("village_ward").agg(F.countDistinct("meter_id").alias("meters_known"))
    every_day = known.withColumn("date", F.explode(F.lit(days).cast("array<date>") if days else F.array().cast("array<date>")))
    j = every_day.join(daily, ["village_ward", "date"], "left").withColumn(
        "meters_reporting", F.coalesce("meters_reporting", F.lit(0)))
    return j.select(
        "date", "village_ward",
        F.col("meters_reporting").cast("bigint").alias("meters_reporting"),
        F.col("meters_known").cast("bigint").alias("meters_known"),
        (round_ratio(F.col("meters_reporting") * F.lit(10000), F.col("meters_known")) / F.lit(100.0))
        .alias("coverage_pct"),
    )


def energy_intensity(pumps: DataFrame) -> DataFrame:
    """Per pump-day: litres, kWh and kWh per cubic metre, with the ward-day's own figure for comparison.

    Litres are summed in exact hundredths and energy in exact ten-thousandths
    of a kWh; intensities are rounded half away from zero to 4 places and are
    NULL when no positive volume was pumped.  Only readings that have both litres
    and energy count towards an intensity.
    """
    keyed = pumps.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull() & F.col("pump_id").isNotNull())
    both = nan_to_null(F.col("liters_pumped")).isNotNull() & nan_to_null(F.col("power_kwh")).isNotNull()
    per_pump = keyed.groupBy("date", "village_ward", "pump_id").agg(
        F.sum(to_units(F.col("liters_pumped"))).alias("l_units"),
        F.sum(to_units(F.col("power_kwh"), 4)).alias("k_units"),
        F.sum(F.when(both, to_units(F.col("liters_pumped")))).alias("l_both"),
        F.sum(F.when(both, to_units(F.col("power_kwh"), 4))).alias("k_both"))
    ward = per_pump.groupBy("date", "village_ward").agg(F.sum("l_both").alias("wl"), F.sum("k_both").alias("wk"))

    def intensity(k: Column, litres: Column) -> Column:
        # kWh / m3 = (k / 1e4) / (l / 1e5) = 10 k / l, kept to 4 places.
        return F.when(litres > 0, round_ratio(k * F.lit(100000), litres) / F.lit(10000.0))

    return per_pump.join(ward, ["date", "village_ward"]).select(
        "date", "village_ward", "pump_id",
        (F.col("l_units") / F.lit(100.0)).alias("liters_pumped"),
        (F.col("k_units") / F.lit(10000.0)).alias("power_kwh"),
        intensity(F.col("k_both"), F.col("l_both")).alias("kwh_per_m3"),
        intensity(F.col("wk"), F.col("wl")).alias("ward_kwh_per_m3"),
    )


def runtime_profile(pumps: DataFrame) -> DataFrame:
    """Per pump and hour of day: days with a reading, days with zero output, and their share.

    A pump-day counts once per hour however many rows it has; a day is a zero
    day when every reading of that pump-hour with a value is 0.  Rows with NULL
    keys or hours outside 0 to 23 are left out.  Shares are percentages to 2
    places, half away from zero.
    """
    keyed = pumps.where(F.col("date").isNotNull() & F.col("pump_id").isNotNull() & F.col("hour").between(0, 23))
    v = nan_to_null(F.col("liters_pumped"))
    days = keyed.groupBy("pump_id", "hour", "date").agg(
        F.count(v).alias("values"), F.count_if(v == 0).alias("zeros"))
    prof = days.where(F.col("values") > 0).groupBy("pump_id", "hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("zeros") == F.col("values")).alias("zero_days"))
    return prof.select(
        "pump_id", "hour",
        F.col("days").cast("bigint").alias("days"),
        F.col("zero_days").cast("bigint").alias("zero_days"),
        (round_ratio(F.col("zero_days") * F.lit(10000), F.col("days")) / F.lit(100.0)).alias("zero_share_pct"),
    )


def ward_name_variants(meters: DataFrame, pumps: DataFrame) -> DataFrame:
    """Stored ward spellings that differ from their conformed form, per table, with row counts.

    The conformed form is the one the loads write (trimmed, NFKC-normalised,
    ``Ward_`` plus a capitalised rest).  Each table is reduced to its distinct
    spellings first, so the normalisation runs once per spelling.
    """
    parts = []
    for name, df in (("household_consumption", meters), ("pump_inflow", pumps)):
        spellings = df.where(F.col("village_ward").isNotNull()).groupBy("village_ward").agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(spellings.select(F.lit(name).alias("table_name"), F.col("village_ward").alias("stored_ward"),
                                      conform_ward(F.col("village_ward")).alias("conformed_ward"),
                                      F.col("rows").cast("bigint").alias("rows")))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("stored_ward") != F.col("conformed_ward"))

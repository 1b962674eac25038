"""Daily water balance per ward and the measures graded from it.

The balance reconciles what pumps put into a ward with what its household
meters record, per ward-day.  Meter readings are the large table, so both sides
are reduced to one row per ward-hour *before* they are joined: the join then
never touches raw meter rows, a hot ward collapses to one partial row per map
task, and the join reuses the hash partitioning of the two aggregates.

Two accounting modes share that one plan:

``conserving`` (default)
    every litre counted once: pumped = sum of pump rows, consumed = sum of
    meter rows of ward-hours that have at least one pump row.
``as_written``
    the figures of a plain one-to-many hourly join of raw rows, where a pump
    hour counts once per meter reading and a reading once per pump row.  It is
    computed from the same aggregates (pumped times meter rows, consumed times
    pump rows) rather than by materialising the pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrant.functions import bands
from hydrant.functions.exact import LITRE_SCALE, from_units, nan_to_null, pct_hundredths, round_ratio, to_units, wide
from hydrant.schemas import KEY_DAY, KEY_HOUR

BALANCE_COLUMNS = ["date", "village_ward", "total_pumped", "total_consumed", "non_revenue_water", "leakage_pct"]


def pump_hours(pumps: DataFrame, scale: int = LITRE_SCALE) -> DataFrame:
    """Pump rows reduced to ward-hours: exact pumped units and the number of pump rows."""
    return (
        pumps.select(*KEY_HOUR, to_units(F.col("liters_pumped"), scale).alias("p_units"))
        .groupBy(*KEY_HOUR)
        .agg(F.sum("p_units").alias("p_units"), F.count(F.lit(1)).alias("pump_rows"))
    )


def meter_hours(meters: DataFrame, matchable_only: bool = True, scale: int = LITRE_SCALE) -> DataFrame:
    """Meter rows reduced to ward-hours: exact consumed units and the number of readings.

    With ``matchable_only`` rows with a NULL key part are dropped first (they can
    never equal a pump hour); the ``IsNotNull`` filters reach the Parquet scan.
    """
    if matchable_only:
        meters = meters.where(F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("village_ward").isNotNull())
    return (
        meters.select(*KEY_HOUR, to_units(F.col("liters_consumed"), scale).alias("c_units"))
        .groupBy(*KEY_HOUR)
        .agg(F.sum("c_units").alias("c_units"), F.count(F.lit(1)).alias("meter_rows"))
    )


def balance_units(pumps: DataFrame, meters: DataFrame, mode: str = "conserving",
                  scale: int = LITRE_SCALE) -> DataFrame:
    """Ward-day balance in exact units of ``10**-scale`` litres: ``date, village_ward, p_units, c_units``."""
    hours = pump_hours(pumps, scale).join(meter_hours(meters, scale=scale), KEY_HOUR, "left")
    if mode == "conserving":
        p, c = F.col("p_units"), F.col("c_units")
    elif mode == "as_written":
        p = wide(F.col("p_units")) * F.coalesce(F.col("meter_rows"), F.lit(1))
        c = wide(F.col("c_units")) * F.col("pump_rows")
    else:
        raise ValueError(f"unknown balance mode {mode!r}; use 'conserving' or 'as_written'")
    return hours.groupBy(*KEY_DAY).agg(F.sum(p).alias("p_units"), F.sum(c).alias("c_units"))


def finish_balance(units: DataFrame, scale: int = LITRE_SCALE) -> DataFrame:
    """Turn exact ward-day units into the six published balance columns."""
    nrw = F.col("p_units") - F.col("c_units")
    return units.select(
        "date",
        "village_ward",
        from_units(F.col("p_units"), scale).alias("total_pumped"),
        from_units(F.col("c_units"), scale).alias("total_consumed"),
        from_units(nrw, scale).alias("non_revenue_water"),
        (pct_hundredths(nrw, F.col("p_units")) / F.lit(100.0)).alias("leakage_pct"),
    )


def water_balance(pumps: DataFrame, meters: DataFrame, mode: str = "conserving") -> DataFrame:
    """Per ward-day: litres pumped, litres metered, their difference and the loss percentage.

    One row per (date, village_ward) of the pump rows; NULL date or ward is its own
    group.  Ward, date and hour match only when equal as stored.  Meter hours with no
    pump row are left out, and a ward-day whose hours have no readings keeps NULL
    consumption, loss and percentage.  ``leakage_pct`` is rounded half away from
    zero to 2 places and is NULL when nothing (or zero) was pumped.
    """
    return finish_balance(balance_units(pumps, meters, mode))


def _pct_units(leakage_pct: Column) -> Column:
    return to_units(leakage_pct)


def waste_score(leakage_pct: Column) -> Column:
    """``leakage_pct * 0.05`` to 2 places, half away from zero; not clamped."""
    return round_ratio(_pct_units(leakage_pct), F.lit(20).cast("bigint")) / F.lit(100.0)


def waste_index(balance: DataFrame) -> DataFrame:
    """Grade each ward-day's rounded loss percentage into a waste band and score."""
    pct = F.col("leakage_pct")
    return balance.select(
        "date",
        "village_ward",
        "leakage_pct",
        bands.waste_category(pct).alias("waste_category"),
        waste_score(pct).alias("waste_index_score"),
    )


def leakage_alert(balance: DataFrame, threshold: float = 20) -> DataFrame:
    """Mark each ward-day above or within a query-time leakage threshold (percent)."""
    return balance.select(
        "date", "village_ward", "leakage_pct",
        bands.leakage_alert_status(F.col("leakage_pct"), threshold).alias("leakage_alert_status"),
    )


def pump_schedule(balance: DataFrame) -> DataFrame:
    """Pump schedule advice for each ward-day from its loss percentage."""
    return balance.select(
        "date", "village_ward", "leakage_pct",
        bands.pump_schedule_recommendation(F.col("leakage_pct")).alias("recommendation"),
    )


def with_waste(balance: DataFrame, waste: DataFrame | None = None) -> DataFrame:
    """Balance rows with their waste band and score: one row per ward-day.

    The waste grade is a pure function of the row's own ``leakage_pct``, so when
    the waste relation is derived from the same balance the join is replaced by a
    projection; rows with a NULL date or ward get NULL grades, as an equi-join
    would give them.
    """
    if waste is None:
        keyed = F.col("date").isNotNull() & F.col("village_ward").isNotNull()
        return balance.select(
            *BALANCE_COLUMNS,
            F.when(keyed, bands.waste_category(F.col("leakage_pct"))).alias("waste_category"),
            F.when(keyed, waste_score(F.col("leakage_pct"))).alias("waste_index_score"),
        )
    w = waste.select("date", "village_ward", "waste_category", "waste_index_score")
    return balance.join(w, KEY_DAY, "left").select(*BALANCE_COLUMNS, "waste_category", "waste_index_score")


def worst_wards(balance: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the wards with the highest loss percentage; ties share a rank and are kept.

    Spark plans the rank filter as a partial top-k on each partition before
    the shuffle by day, so a day's task receives at most about k rows per
    upstream partition however many wards there are.
    """
    w = Window.partitionBy("date").orderBy(F.col("leakage_pct").desc())
    ranked = (
        balance.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull() & F.col("leakage_pct").isNotNull())
        .select("date", "village_ward", "leakage_pct", bands.waste_category(F.col("leakage_pct")).alias("waste_category"))
        .withColumn("loss_rank", F.rank().over(w).cast("bigint"))
    )
    return ranked.where(F.col("loss_rank") <= k)


def day_balance(pumps: DataFrame, meters: DataFrame, day: _dt.date | str) -> DataFrame:
    """The balance of one day, reading only that day's rows of both inputs.

    Matching needs equal dates, so the filtered inputs give exactly the full
    balance's rows of that day; the filter reaches the scans (and prunes date
    partitions where the tables are partitioned).
    """
    d = F.lit(day).cast("date")
    return water_balance(pumps.where(F.col("date") == d), meters.where(F.col("date") == d))


def conservation_check(pumps: DataFrame, meters: DataFrame) -> DataFrame:
    """One row comparing balance totals with the raw inputs; ``ok`` when no litre is made or lost.

    Laws: pumped input = pumped in the balance, and consumed input = consumed in
    the balance + consumed in meter hours that match no pump hour.
    """
    names = ("pumped_input", "pumped_balance", "consumed_input", "consumed_balance", "consumed_unmatched")
    bal = balance_units(pumps, meters).select(
        F.col("p_units").alias("pumped_balance"), F.col("c_units").alias("consumed_balance"))
    pumped_in = pumps.select(to_units(F.col("liters_pumped")).alias("pumped_input"))
    pump_keys = pump_hours(pumps).select(*KEY_HOUR, F.lit(True).alias("has_pump"))
    metered = meter_hours(meters, matchable_only=False).join(pump_keys, KEY_HOUR, "left").select(
        F.col("c_units").alias("consumed_input"),
        F.when(F.col("has_pump").isNull(), F.col("c_units")).alias("consumed_unmatched"),
    )
    # One aggregate over the union of the three sides: no join between the totals.
    parts = bal.unionByName(pumped_in, allowMissingColumns=True).unionByName(metered, allowMissingColumns=True)
    zero = F.lit(0).cast("bigint")
    row = parts.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in names])
    ok = (F.col("pumped_input") == F.col("pumped_balance")) & (
        F.col("consumed_input") == F.col("consumed_balance") + F.col("consumed_unmatched"))
    return row.select(*[from_units(F.col(c)).alias(c) for c in names], ok.alias("ok"))


def loss_trend(balance: DataFrame, threshold: float = 20) -> DataFrame:
    """Per ward-day: the loss percentage, its change from the ward's previous day and the run above threshold.

    ``prev_leakage_pct`` is the percentage of the calendar day before, NULL when
    the ward has no row for it; ``change_pct`` the difference (exact, 2 places);
    ``days_above_threshold`` the number of calendar days in a row up to this one
    whose loss exceeds ``threshold`` (0 when this one does not; a missing day or
    a NULL percentage ends a run).
    The window is per ward and ordered by day, so it holds one row per day.
    """
    keyed = balance.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull()).select(
        "date", "village_ward", "leakage_pct")
    w = Window.partitionBy("village_ward").orderBy("date")
    above = F.coalesce(F.col("leakage_pct") > F.lit(threshold), F.lit(False))
    runs = (keyed.withColumn("above", above)
            .withColumn("adjacent", F.lag("date").over(w).eqNullSafe(F.date_sub("date", 1)))
            .withColumn("prev_leakage_pct", F.when(F.col("adjacent"), F.lag("leakage_pct").over(w)))
            .withColumn("starts", ~F.col("adjacent") | ~F.coalesce(F.lag("above").over(w), F.lit(False)))
            .withColumn("run", F.sum(F.col("starts").cast("int")).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    in_run = F.count(F.lit(1)).over(Window.partitionBy("village_ward", "run").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    change = (to_units(F.col("leakage_pct")) - to_units(F.col("prev_leakage_pct"))) / F.lit(100.0)
    return runs.select(
        "date", "village_ward", "leakage_pct", "prev_leakage_pct", change.alias("change_pct"),
        F.when(F.col("above"), in_run).otherwise(0).cast("bigint").alias("days_above_threshold"),
    )


def meter_hour_stats(meters: DataFrame) -> DataFrame:
    """One pass over the meter rows: per (date, hour, village_ward), NULL keys kept as their own groups.

    ``c_units`` (exact sum), ``n_values`` (readings with a value), ``meter_rows``
    (all readings) and ``positive`` (readings above 0).  The balance, the night
    flow and the demand ranking can all be derived from this small relation, so
    jobs that need all three read the meter table once.
    """
    litres = nan_to_null(F.col("liters_consumed"))
    units = to_units(F.col("liters_consumed"))
    return meters.groupBy(*KEY_HOUR).agg(
        F.sum(units).alias("c_units"), F.count(units).alias("n_values"),
        F.count(F.lit(1)).alias("meter_rows"), F.count_if(litres > 0).alias("positive"))


def balance_from_stats(pumps: DataFrame, stats: DataFrame, mode: str = "conserving") -> DataFrame:
    """The water balance from pump rows and :func:`meter_hour_stats`."""
    matchable = stats.where(F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("village_ward").isNotNull())
    hours = pump_hours(pumps).join(matchable.select(*KEY_HOUR, "c_units", "meter_rows"), KEY_HOUR, "left")
    if mode == "conserving":
        p, c = F.col("p_units"), F.col("c_units")
    else:
        p = wide(F.col("p_units")) * F.coalesce(F.col("meter_rows"), F.lit(1))
        c = wide(F.col("c_units")) * F.col("pump_rows")
    return finish_balance(hours.groupBy(*KEY_DAY).agg(F.sum(p).alias("p_units"), F.sum(c).alias("c_units")))

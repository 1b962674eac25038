"""Explores: measures grouped by any chosen dimensions.

The balance explore joins three relations: the ward-day balance, its waste
grade (one to one) and the anomaly flags (one ward-day to many flags).  To
keep a ward-day's litres from being counted once per flag, flags are first
reduced to one row per ward-day and chosen flag dimensions (count, severity
and confidence sums), and the measures carry those sums and counts, never
means, to the final grouping.  The flag side is joined only when a flag
measure or flag dimension is asked for.

Measures are :class:`Measure` values in :data:`BALANCE_MEASURES`,
:data:`DEMAND_MEASURES` and :data:`NIGHT_MEASURES`, keyed ``view.measure``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions import bands
from hydrant.functions.exact import nan_to_null
from hydrant.plans.reports import exact_mean, exact_sum
from hydrant.schemas import KEY_DAY


@dataclass(frozen=True)
class Measure:
    """An aggregate over the explore's rows; ``needs_flags`` when it reads the flag sums."""

    make: Callable[[], Column]
    needs_flags: bool = False


def _flag_count() -> Column:
    return F.coalesce(F.sum("flag_rows"), F.lit(0)).cast("bigint")


BALANCE_MEASURES: dict[str, Measure] = {
    "water_balance.total_pumped": Measure(lambda: exact_sum(F.col("total_pumped"))),
    "water_balance.total_consumed": Measure(lambda: exact_sum(F.col("total_consumed"))),
    "water_balance.avg_leakage_pct": Measure(lambda: exact_mean(F.col("leakage_pct"))),
    "water_balance.total_non_revenue_water": Measure(lambda: exact_sum(F.col("non_revenue_water"))),
    "waste_index.waste_index_score": Measure(lambda: exact_mean(F.col("waste_index_score"))),
    "waste_index.avg_leakage_pct": Measure(
        lambda: exact_mean(F.when(F.col("waste_category").isNotNull(), F.col("leakage_pct")))),
    "water_balance.ward_days": Measure(lambda: F.count(F.lit(1)).cast("bigint")),
    "anomaly_flags.total_anomalies": Measure(_flag_count, needs_flags=True),
    "anomaly_flags.avg_severity": Measure(lambda: F.sum("sev_sum") / F.sum("sev_n"), needs_flags=True),
    "anomaly_flags.avg_ml_confidence": Measure(lambda: F.sum("conf_sum") / F.sum("conf_n"), needs_flags=True),
}

DEMAND_MEASURES: dict[str, Measure] = {
    "peak_demand.avg_consumption": Measure(lambda: exact_mean(F.col("avg_consumption"))),
    "peak_demand.ward_hours": Measure(lambda: F.count(F.lit(1)).cast("bigint")),
}

NIGHT_MEASURES: dict[str, Measure] = {
    "midnight_flow.total_midnight_consumption": Measure(lambda: exact_sum(F.col("midnight_consumption"))),
    "midnight_flow.confirmed_leak_days": Measure(
        lambda: F.count_if(F.col("leak_status") == F.lit("CONFIRMED_LEAK")).cast("bigint")),
    "midnight_flow.suspected_leak_days": Measure(
        lambda: F.count_if(F.col("leak_status") == F.lit("SUSPECTED_LEAK")).cast("bigint")),
    "midnight_flow.night_days": Measure(lambda: F.count(F.lit(1)).cast("bigint")),
}

# Dimensions that come from the flag side of the balance explore.
FLAG_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "anomaly_type": lambda: F.col("anomaly_type"),
    "flag_hour": lambda: F.col("hour"),
    "severity_tier": lambda: bands.severity_tier(F.col("severity")),
}


#: Measures whose own name another view uses too.
_RENAMED = {"waste_index.avg_leakage_pct": "waste_avg_leakage_pct"}


def _short(name: str) -> str:
    return _RENAMED.get(name, name.split(".", 1)[1])


def flags_by_ward_day(flags: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Flags reduced to one row per ward-day (and flag dimensions): count and severity/confidence sums."""
    sev, conf = nan_to_null(F.col("severity")), nan_to_null(F.col("ml_confidence"))
    return (
        flags.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull())
        .select(*KEY_DAY, *[FLAG_DIMENSIONS[d]().alias(d) for d in dims], sev.alias("sev"), conf.alias("conf"))
        .groupBy(*KEY_DAY, *dims)
        .agg(F.count(F.lit(1)).alias("flag_rows"), F.sum("sev").alias("sev_sum"), F.count("sev").alias("sev_n"),
             F.sum("conf").alias("conf_sum"), F.count("conf").alias("conf_n"))
    )


def _filtered_with_flags(days: DataFrame, flags: DataFrame, dims: Sequence[str], where: Column) -> DataFrame:
    """Ward-days next to their flags, filtered flag by flag, then again one row per ward-day and ``dims``."""
    sides = flags.select(*KEY_DAY, *[make().alias(name) for name, make in FLAG_DIMENSIONS.items()],
                         *[c for c in flags.columns if c not in (*KEY_DAY, *FLAG_DIMENSIONS)], F.lit(1).alias("flag"))
    sev, conf = nan_to_null(F.col("severity")), nan_to_null(F.col("ml_confidence"))
    return (days.join(sides, KEY_DAY, "left").where(where).groupBy(*days.columns, *dims)
            .agg(F.count("flag").alias("flag_rows"), F.sum(sev).alias("sev_sum"), F.count(sev).alias("sev_n"),
                 F.sum(conf).alias("conf_sum"), F.count(conf).alias("conf_n")))


def _selects_days(days: DataFrame, where: Column) -> bool:
    """Whether ``where`` uses columns of the ward-days only."""
    try:
        days.where(where)
    except AnalysisException:
        return False
    return True


def explore_balance(balance_waste: DataFrame, flags: DataFrame | None, by: Sequence[str],
                    measures: Sequence[str] | None = None, where: Column | None = None,
                    threshold: float = 20) -> DataFrame:
    """Balance measures grouped by ``by`` (balance, waste or flag dimensions).

    Besides the columns of the ward-days there are the dimensions
    ``leakage_alert_status``, which tells days above ``threshold`` percent loss from the
    others, ``pump_schedule_recommendation``, and those of :data:`FLAG_DIMENSIONS`.

    ``balance_waste`` has one row per ward-day with its waste grade.  ``where`` may use
    any dimension and any flag column.  A filter on flags keeps the ward-days that have
    such flags, and counts those flags only.  Each output row holds ``by`` and the requested
    measures under their short names.
    """
    names = list(measures or BALANCE_MEASURES)
    flag_dims = [d for d in by if d in FLAG_DIMENSIONS]
    need_flags = bool(flag_dims) or any(BALANCE_MEASURES[m].needs_flags for m in names)
    days = balance_waste.withColumn(
        "leakage_alert_status", bands.leakage_alert_status(F.col("leakage_pct"), threshold)).withColumn(
        "pump_schedule_recommendation", bands.pump_schedule_recommendation(F.col("leakage_pct")))
    on_flags = where is not None and not _selects_days(days, where)
    if (need_flags or on_flags) and flags is None:
        raise ValueError("flag measures, dimensions and filters need the anomaly flags")
    if on_flags:
        days = _filtered_with_flags(days, flags, flag_dims, where)
    else:
        days = days if where is None else days.where(where)
        if need_flags:
            days = days.join(flags_by_ward_day(flags, flag_dims), KEY_DAY, "left")
    return days.groupBy(*by).agg(*[BALANCE_MEASURES[m].make().alias(_short(m)) for m in names])


def explore_balance_by_ward(balance_waste: DataFrame, flags: DataFrame) -> DataFrame:
    """The balance explore per ward."""
    return explore_balance(balance_waste, flags, ["village_ward"], [
        "water_balance.total_pumped", "water_balance.total_consumed", "water_balance.total_non_revenue_water",
        "water_balance.avg_leakage_pct", "waste_index.waste_index_score", "anomaly_flags.total_anomalies",
        "anomaly_flags.avg_severity", "anomaly_flags.avg_ml_confidence"])


def explore_balance_by_category(balance_waste: DataFrame, flags: DataFrame) -> DataFrame:
    """The balance explore per waste band."""
    return explore_balance(balance_waste, flags, ["waste_category"], [
        "water_balance.ward_days", "water_balance.total_pumped", "water_balance.total_non_revenue_water",
        "water_balance.avg_leakage_pct", "anomaly_flags.total_anomalies"])


def explore_demand(demand: DataFrame, by: Sequence[str], measures: Sequence[str] | None = None,
                   where: Column | None = None) -> DataFrame:
    """Demand measures grouped by hour, ward or rank position."""
    names = list(measures or DEMAND_MEASURES)
    rows = demand if where is None else demand.where(where)
    return rows.groupBy(*by).agg(*[DEMAND_MEASURES[m].make().alias(_short(m)) for m in names])


def night_leaks(night: DataFrame, by: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """Night-flow measures grouped by date, ward or leak status."""
    names = list(measures or NIGHT_MEASURES)
    return night.groupBy(*by).agg(*[NIGHT_MEASURES[m].make().alias(_short(m)) for m in names])


def anomaly_summary(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag count, mean severity and mean confidence grouped by type, tier, date or ward."""
    rows = flags.withColumn("severity_tier", bands.severity_tier(F.col("severity")))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_anomalies"),
        F.avg(nan_to_null(F.col("severity"))).alias("avg_severity"),
        F.avg(nan_to_null(F.col("ml_confidence"))).alias("avg_ml_confidence"),
    )

"""Report tables of the ledger.

These are the relations behind the report pages (executive summary, leakage
heatmap, demand profile, night leaks, anomalies).

Measures follow two rules:

* balance measures are summed over *ward-days*, each ward-day once, however
  many anomaly flags it has: flags are reduced to one row per ward-day (count,
  sums) before they meet the balance, so the flag join can never repeat a
  ward-day's litres;
* means of published daily figures are unweighted means of the *rounded*
  values, computed exactly from integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrant.functions import bands
from hydrant.functions.exact import from_units, nan_to_null, round_ratio, to_units
from hydrant.schemas import KEY_DAY

ALL_TYPES = "ALL"


def exact_sum(c: Column) -> Column:
    """Exact sum of two-place values, as ``double``; NULL when nothing is summed."""
    return from_units(F.sum(to_units(c)))


def exact_mean(c: Column) -> Column:
    """Exact unweighted mean of two-place values (NULL skipped), not re-rounded."""
    u = to_units(c)
    return F.sum(u).cast("double") / (F.count(u) * F.lit(100.0))


def mean_of(c: Column) -> Column:
    """Mean of non-NULL, non-NaN values."""
    return F.avg(nan_to_null(c))


def _with_tier(flags: DataFrame) -> DataFrame:
    return flags.withColumn("severity_tier", bands.severity_tier(F.col("severity")))


# --- anomaly flags -------------------------------------------------------------------------

def anomaly_breakdown(flags: DataFrame, ordered: bool = False) -> DataFrame:
    """Count and mean severity of stored flags per type, plus an ``ALL`` row over every flag.

    ``ordered`` lists types by count, largest first, after the ``ALL`` row.
    """
    measures = [F.count(F.lit(1)).cast("bigint").alias("flag_count"), mean_of(F.col("severity")).alias("avg_severity")]
    # A rollup has no total row when there are no flags; an aggregate without keys always has.
    out = flags.groupBy("anomaly_type").agg(*measures, F.lit(0).alias("is_all")).unionByName(
        flags.agg(*measures, F.lit(1).alias("is_all"), F.lit(ALL_TYPES).alias("anomaly_type")))
    if ordered:
        out = out.orderBy(F.col("is_all").desc(), F.col("flag_count").desc(), "anomaly_type")
    return out.drop("is_all")


def severity_tiers(flags: DataFrame) -> DataFrame:
    """Every stored flag, repeats kept, with its HIGH / MEDIUM / LOW tier."""
    return _with_tier(flags)


def _flag_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_anomalies"),
        mean_of(F.col("severity")).alias("avg_severity"),
        mean_of(F.col("ml_confidence")).alias("avg_ml_confidence"),
    ]


def anomaly_summary_by_type(flags: DataFrame) -> DataFrame:
    """Per anomaly type: count, share of all flags (percent, 2 places), mean severity and confidence.

    The share's denominator is one scalar count of all flags.
    """
    g = flags.groupBy("anomaly_type").agg(*_flag_measures())
    total = F.lit(flags.count()).cast("bigint")
    share = round_ratio(F.col("total_anomalies") * F.lit(10000), total) / F.lit(100.0)
    return g.select("anomaly_type", "total_anomalies", share.alias("share_pct"), "avg_severity", "avg_ml_confidence")


def anomaly_summary_by_tier(flags: DataFrame) -> DataFrame:
    """Per severity tier: count, mean severity and mean confidence."""
    return _with_tier(flags).groupBy("severity_tier").agg(*_flag_measures())


def anomaly_summary_by_date(flags: DataFrame) -> DataFrame:
    """Per day: count of flags, distinct flagged wards, mean severity and confidence."""
    m = _flag_measures()
    return flags.groupBy("date").agg(
        m[0], F.countDistinct("village_ward").cast("bigint").alias("wards_flagged"), m[1], m[2])


def flags_per_ward_day(flags: DataFrame) -> DataFrame:
    """Stored flags reduced to one row per ward-day: count, severity and confidence sums.

    NULL keys are dropped first: they can never match a ward-day.
    """
    sev = nan_to_null(F.col("severity"))
    conf = nan_to_null(F.col("ml_confidence"))
    return (
        flags.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull())
        .groupBy(*KEY_DAY)
        .agg(
            F.count(F.lit(1)).alias("flag_rows"),
            F.sum(sev).alias("sev_sum"), F.count(sev).alias("sev_n"),
            F.sum(conf).alias("conf_sum"), F.count(conf).alias("conf_n"),
            F.max(sev).alias("sev_max"),
        )
    )


# --- night flow ----------------------------------------------------------------------------

def _status_count(status: str) -> Column:
    return F.count_if(F.col("leak_status") == F.lit(status)).cast("bigint")


def night_leak_summary(night: DataFrame) -> DataFrame:
    """Per ward: total night flow, confirmed and suspected leak days, and night days."""
    return night.groupBy("village_ward").agg(
        exact_sum(F.col("midnight_consumption")).alias("total_midnight_consumption"),
        _status_count("CONFIRMED_LEAK").alias("confirmed_leak_days"),
        _status_count("SUSPECTED_LEAK").alias("suspected_leak_days"),
        F.count(F.lit(1)).cast("bigint").alias("night_days"),
    )


def night_leak_by_status(night: DataFrame) -> DataFrame:
    """Per leak status across the network: ward-days and night litres."""
    return night.groupBy("leak_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("ward_days"),
        exact_sum(F.col("midnight_consumption")).alias("total_midnight_consumption"),
    )


def night_leak_by_date(night: DataFrame) -> DataFrame:
    """Per day: night litres across wards and the number of ward-days with a confirmed leak."""
    return night.groupBy("date").agg(
        exact_sum(F.col("midnight_consumption")).alias("total_midnight_consumption"),
        _status_count("CONFIRMED_LEAK").alias("confirmed_leak_days"),
    )


# --- demand --------------------------------------------------------------------------------

def demand_profile(demand: DataFrame) -> DataFrame:
    """Demand curve by hour: each ward's ranked hours (``WARD``) and the cross-ward mean (``ALL``)."""
    wards = demand.select(F.lit("WARD").alias("scope"), "hour", "village_ward", "avg_consumption", "demand_rank")
    overall = demand.groupBy("hour").agg(exact_mean(F.col("avg_consumption")).alias("avg_consumption")).select(
        F.lit("ALL").alias("scope"), "hour", F.lit(None).cast("string").alias("village_ward"),
        "avg_consumption", F.lit(None).cast("bigint").alias("demand_rank"))
    return wards.unionByName(overall)


def explore_demand(demand: DataFrame) -> DataFrame:
    """Mean rounded demand and number of ward-hours per rank position."""
    return demand.groupBy("demand_rank").agg(
        exact_mean(F.col("avg_consumption")).alias("avg_consumption"),
        F.count(F.lit(1)).cast("bigint").alias("ward_hours"),
    )


# --- balance reports -----------------------------------------------------------------------

def _balance_measures() -> list[Column]:
    return [
        exact_sum(F.col("total_pumped")).alias("total_pumped"),
        exact_sum(F.col("total_consumed")).alias("total_consumed"),
        exact_sum(F.col("non_revenue_water")).alias("total_non_revenue_water"),
    ]


def executive_summary(balance: DataFrame) -> DataFrame:
    """Network totals per day (``is_total`` false) and over all ward-days (``is_total`` true)."""
    measures = [F.count(F.lit(1)).cast("bigint").alias("ward_days"), *_balance_measures(),
                exact_mean(F.col("leakage_pct")).alias("avg_leakage_pct")]
    # A rollup has no total row when there are no ward-days; an aggregate without keys always has.
    both = balance.groupBy("date").agg(*measures, F.lit(False).alias("is_total")).unionByName(
        balance.agg(*measures, F.lit(True).alias("is_total"), F.lit(None).cast("date").alias("date")))
    return both.select("date", "is_total", "ward_days", "total_pumped", "total_consumed",
                       "total_non_revenue_water", "avg_leakage_pct")


def leakage_heatmap(waste: DataFrame) -> DataFrame:
    """Per ward: mean loss percentage and waste score, and the number of days in each band."""
    def days(label: str) -> Column:
        return F.count_if(F.col("waste_category") == F.lit(label)).cast("bigint")

    return waste.groupBy("village_ward").agg(
        exact_mean(F.col("leakage_pct")).alias("avg_leakage_pct"),
        exact_mean(F.col("waste_index_score")).alias("waste_index_score"),
        days("CRITICAL").alias("critical_days"),
        days("HIGH").alias("high_days"),
        days("MODERATE").alias("moderate_days"),
        days("ACCEPTABLE").alias("acceptable_days"),
    )


def balance_with_anomalies(balance: DataFrame, flags: DataFrame) -> DataFrame:
    """Each ward-day's balance next to every flag of that ward-day; days without flags kept once."""
    f = flags.select("date", "village_ward", "hour", "anomaly_type", "severity")
    return balance.select("date", "village_ward", "total_pumped", "leakage_pct").join(f, KEY_DAY, "left").select(
        "date", "village_ward", "total_pumped", "leakage_pct", "hour", "anomaly_type", "severity")


def ward_anomaly_days(waste: DataFrame, flags: DataFrame) -> DataFrame:
    """Per ward: ward-days, flagged ward-days, flagged critical ward-days and the worst severity."""
    days = waste.join(flags_per_ward_day(flags), KEY_DAY, "left")
    flagged = F.col("flag_rows").isNotNull()
    return days.groupBy("village_ward").agg(
        F.count(F.lit(1)).cast("bigint").alias("ward_days"),
        F.count_if(flagged).cast("bigint").alias("flagged_days"),
        F.count_if(flagged & (F.col("waste_category") == F.lit("CRITICAL"))).cast("bigint").alias(
            "critical_flagged_days"),
        F.max("sev_max").alias("max_severity"),
    )


def _fixed2(hundredths: Column) -> Column:
    """Integer hundredths written with exactly two decimals, e.g. 1230 -> ``12.30``."""
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")


def formatted_measures(balance_waste: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Per ward, the balance measures as display text.

    ``total_pumped`` is rounded half away from zero to whole litres with a comma
    every three digits; the mean loss percentage gets two decimals and ``%``;
    the mean waste score two decimals.  All rounding is on exact values.
    """
    pct_u = to_units(F.col("leakage_pct"))
    score_u = to_units(F.col("waste_index_score"))
    g = balance_waste.groupBy("village_ward").agg(
        F.sum(to_units(F.col("total_pumped"))).alias("p_units"),
        F.sum(pct_u).alias("pct_sum"), F.count(pct_u).alias("pct_n"),
        F.sum(score_u).alias("score_sum"), F.count(score_u).alias("score_n"),
    )
    litres = round_ratio(F.col("p_units"), F.lit(100).cast("bigint"))
    return g.select(
        "village_ward",
        F.format_number(litres, 0).alias("total_pumped_text"),
        F.concat(_fixed2(round_ratio(F.col("pct_sum"), F.col("pct_n"))), F.lit("%")).alias("avg_leakage_pct_text"),
        _fixed2(round_ratio(F.col("score_sum"), F.col("score_n"))).alias("waste_index_score_text"),
    )


def ledger_totals(balance_waste: DataFrame, night: DataFrame, flags: DataFrame, demand: DataFrame) -> DataFrame:
    """One row of every headline measure.

    Each source is aggregated on its own and the one-row results are stacked
    and collapsed in a single aggregate, so no join between totals is needed.
    """
    parts = [
        balance_waste.agg(*_balance_measures(),
                          exact_mean(F.col("leakage_pct")).alias("avg_leakage_pct"),
                          exact_mean(F.col("waste_index_score")).alias("waste_index_score")),
        night.agg(exact_sum(F.col("midnight_consumption")).alias("total_midnight_consumption"),
                  _status_count("CONFIRMED_LEAK").alias("confirmed_leak_days")),
        flags.agg(*_flag_measures()),
        demand.agg(exact_mean(F.col("avg_consumption")).alias("avg_demand")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = ["total_pumped", "total_consumed", "total_non_revenue_water", "avg_leakage_pct", "waste_index_score",
             "total_midnight_consumption", "confirmed_leak_days", "total_anomalies", "avg_severity",
             "avg_ml_confidence", "avg_demand"]
    return stacked.agg(*[F.max(n).alias(n) for n in names])


# --- night flow against the ward's usual nights ---------------------------------------------

def night_against_usual(night: DataFrame, nights: int = 14) -> DataFrame:
    """Each ward-night's flow against the median of the ward's previous ``nights`` nights.

    The usual night is the median (mean of the middle two for an even count) of
    the ward's night volumes on the ``nights`` calendar days before, over the
    nights that have a value; NULL when there are none.  The window is per ward and ordered by day number, so it
    holds one row per night of that ward.
    """
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("village_ward").orderBy("day_no").rangeBetween(-nights, -1)
    rows = night.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull()).select(
        "date", "village_ward", "midnight_consumption", day_no.alias("day_no"))
    # The frame holds at most ``nights`` values: its sorted list gives the median directly.
    vals = F.array_sort(F.collect_list("midnight_consumption").over(w))
    n = F.size(vals)
    mid = F.element_at(vals, ((n + 1) / 2).cast("int"))
    pair = (F.element_at(vals, (n / 2).cast("int")) + F.element_at(vals, (n / 2 + 1).cast("int"))) / F.lit(2.0)
    usual = F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, mid).otherwise(pair)
    counted = n
    return rows.select(
        "date", "village_ward", "midnight_consumption",
        usual.alias("usual_night"),
        counted.cast("bigint").alias("nights_in_baseline"),
        (F.col("midnight_consumption") - usual).alias("excess_litres"),
    )


def flag_persistence(flags: DataFrame) -> DataFrame:
    """Per ward: flagged ward-hours, runs of consecutive flagged hours, and the longest run.

    Repeated flags of one ward-hour count once; hours outside 0 to 23 and NULL
    keys are left out.  Runs are found by the gaps-and-islands rule (hour index
    minus its rank is constant within a run) in a per-ward window.
    """
    hours = (flags.where(F.col("date").isNotNull() & F.col("village_ward").isNotNull()
                         & F.col("hour").between(0, 23))
             .select("village_ward", (F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")) * 24
                                      + F.col("hour")).alias("t"))
             .distinct())
    w = Window.partitionBy("village_ward").orderBy("t")
    runs = (hours.withColumn("grp", F.col("t") - F.row_number().over(w))
            .groupBy("village_ward", "grp").agg(F.count(F.lit(1)).alias("len"), F.min("t").alias("start")))
    per_ward = runs.groupBy("village_ward").agg(
        F.sum("len").cast("bigint").alias("flagged_hours"),
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max(F.struct("len", (-F.col("start")).alias("neg_start"))).alias("best"),
    )
    start = -F.col("best.neg_start")
    start_ts = F.to_timestamp_ntz(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(start / 24).cast("int"))) \
        + F.make_dt_interval(hours=F.pmod(start, F.lit(24)))
    return per_ward.select("village_ward", "flagged_hours", "runs",
                           F.col("best.len").cast("bigint").alias("longest_run_hours"),
                           start_ts.alias("longest_run_start"))

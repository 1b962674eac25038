"""Ledger queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the ledger tables
(``<folder>/<table>.parquet``) and returns the query's result as a lazy
DataFrame.  They bind the operators of :mod:`hydrant.operators` and
:mod:`hydrant.plans.reports` to stored tables; parameters keep the ledger's
defaults.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.functions import bands
from hydrant.operators import (anomalies, approx, balance, demand, faults, forest, hourly, households, quality,
                               readings)
from hydrant.operators.hourly import FEATURES, model_frame
from hydrant.plans import daily, explores, jobs, reports, scoring, updates
from hydrant.session import materialize
from hydrant.sources import csv, feeds, store
from hydrant.sources.tables import Ledger, read_table


# --- balance -------------------------------------------------------------------------------

def water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily supply against consumption per ward, each litre counted once."""
    t = Ledger(spark, folder)
    return balance.water_balance(t.pumps, t.meters)


def water_balance_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ward balance with the one-to-many hourly join's repeated litres."""
    t = Ledger(spark, folder)
    return balance.water_balance(t.pumps, t.meters, mode="as_written")


def waste_index(spark: SparkSession, folder: str) -> DataFrame:
    """Waste band and score of each ward-day."""
    return balance.waste_index(water_balance(spark, folder))


def leakage_alert_status(spark: SparkSession, folder: str, threshold: float = 20) -> DataFrame:
    """Ward-days above or within the leakage threshold."""
    return balance.leakage_alert(water_balance(spark, folder), threshold)


def pump_schedule_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Pump schedule advice per ward-day."""
    return balance.pump_schedule(water_balance(spark, folder))


def balance_with_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-day balance with its waste grade."""
    return balance.with_waste(water_balance(spark, folder))


def worst_wards_daily(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per day, the wards losing the largest share of their pumped water."""
    return balance.worst_wards(water_balance(spark, folder), k)


def balance_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the balance against the raw inputs."""
    t = Ledger(spark, folder)
    return balance.conservation_check(t.pumps, t.meters)


def hourly_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Metered litres and loss per ward-hour and pumped volume."""
    t = Ledger(spark, folder)
    return hourly.hourly_loss(t.pumps, t.meters)


def anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features per ward-hour and pumped volume."""
    t = Ledger(spark, folder)
    return hourly.anomaly_features(t.pumps, t.meters)


def anomaly_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based anomaly type per ward-hour and pumped volume."""
    t = Ledger(spark, folder)
    return hourly.anomaly_rules(t.pumps, t.meters)


# --- night flow and demand -----------------------------------------------------------------

def midnight_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Night flow and leak status per ward-day."""
    return demand.midnight_flow(Ledger(spark, folder).meters)


def peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of each ward ranked by mean litres per reading."""
    return demand.peak_demand(Ledger(spark, folder).meters)


def peak_hours(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Each ward's top-ranked demand hours."""
    return demand.peak_hours(peak_demand(spark, folder), k)


# --- anomaly flag reports ------------------------------------------------------------------

def anomaly_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flags per type and overall, with mean severity."""
    return reports.anomaly_breakdown(Ledger(spark, folder).flags)


def severity_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored flag with its severity tier."""
    return reports.severity_tiers(Ledger(spark, folder).flags)


def anomaly_summary_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flags per anomaly type: count, share of all flags, mean severity and confidence."""
    return reports.anomaly_summary_by_type(Ledger(spark, folder).flags)


def anomaly_summary_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flags per severity tier: count, mean severity and confidence."""
    return reports.anomaly_summary_by_tier(Ledger(spark, folder).flags)


def anomaly_summary_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flags per day: count, distinct flagged wards, mean severity and confidence."""
    return reports.anomaly_summary_by_date(Ledger(spark, folder).flags)


# --- night-leak and demand pages -----------------------------------------------------------

def night_leak_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward: night litres, confirmed and suspected leak days, and night days."""
    return reports.night_leak_summary(midnight_flow(spark, folder))


def night_leak_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-days and night litres per leak status across the network."""
    return reports.night_leak_by_status(midnight_flow(spark, folder))


def night_leak_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: night litres across wards and ward-days with a confirmed leak."""
    return reports.night_leak_by_date(midnight_flow(spark, folder))


def demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Demand by hour of day: each ward's ranked hours and the cross-ward mean."""
    return reports.demand_profile(peak_demand(spark, folder))


def explore_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rounded demand and number of ward-hours per rank position."""
    return reports.explore_demand(peak_demand(spark, folder))


# --- balance pages and explores ------------------------------------------------------------

def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Network totals per day and overall: litres pumped, consumed, lost and mean loss percentage."""
    return reports.executive_summary(water_balance(spark, folder))


def leakage_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward: mean loss percentage and waste score, and the days in each waste band."""
    return reports.leakage_heatmap(waste_index(spark, folder))


def explore_balance_by_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward: supply, consumption, loss, waste score and flag measures, each ward-day counted once."""
    return explores.explore_balance_by_ward(balance_with_waste(spark, folder), Ledger(spark, folder).flags)


def explore_balance_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per waste band: ward-days, supply, loss and the flags on those ward-days."""
    days = water_balance(spark, folder)
    # Graded from its own percentage, a ward-day without a ward still has its band.
    graded = days.withColumn("waste_category", bands.waste_category(F.col("leakage_pct"))).withColumn(
        "waste_index_score", balance.waste_score(F.col("leakage_pct")))
    return explores.explore_balance_by_category(graded, Ledger(spark, folder).flags)


def explore_balance(spark: SparkSession, folder: str,
                    dimensions: tuple[str, ...] = ("leakage_alert_status", "anomaly_type"),
                    measures: tuple[str, ...] = (
                        "water_balance.total_pumped", "water_balance.total_consumed",
                        "water_balance.total_non_revenue_water", "water_balance.avg_leakage_pct",
                        "waste_index.avg_leakage_pct", "waste_index.waste_index_score",
                        "anomaly_flags.total_anomalies", "anomaly_flags.avg_severity",
                        "anomaly_flags.avg_ml_confidence"),
                    where: str | None = None, threshold: float = 20) -> DataFrame:
    """Chosen balance, waste and flag measures by chosen dimensions, each ward-day counted once."""
    return explores.explore_balance(balance_with_waste(spark, folder), Ledger(spark, folder).flags, dimensions,
                                    measures, F.expr(where) if where else None, threshold)


def balance_with_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each ward-day's balance next to every flag of that ward-day; days without flags kept."""
    return reports.balance_with_anomalies(water_balance(spark, folder), Ledger(spark, folder).flags)


def ward_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward: ward-days, flagged ward-days, flagged critical ward-days and the worst severity."""
    return reports.ward_anomaly_days(waste_index(spark, folder), Ledger(spark, folder).flags)


def formatted_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward, the balance explore's measures as display text."""
    return reports.formatted_measures(balance_with_waste(spark, folder))


def ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline measure in one row; the meter table is read once for all of them."""
    t = Ledger(spark, folder)
    # Written once: each branch would otherwise push its own filter below the aggregate and rescan.
    stats = materialize(balance.meter_hour_stats(t.meters), "meter_hours")
    return reports.ledger_totals(balance.with_waste(balance.balance_from_stats(t.pumps, stats)),
                                 demand.night_from_stats(stats), t.flags, demand.demand_from_stats(stats))


# --- anomaly model -------------------------------------------------------------------------

def _detection(spark: SparkSession, folder: str) -> anomalies.Detection:
    t = Ledger(spark, folder)
    return anomalies.detect(t.pumps, t.meters)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The isolation forest fitted on all ward-hour feature rows, as node rows."""
    t = Ledger(spark, folder)
    rows = anomalies.checkpointed(model_frame(t.pumps, t.meters))
    fit = forest.fit_forest(rows.select(*anomalies.ROW_KEY, *FEATURES), FEATURES, anomalies.ROW_KEY)
    return anomalies.checkpointed(fit.nodes)


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forest score and ml_confidence of every ward-hour feature row."""
    return anomalies.scores_frame(_detection(spark, folder))


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows in the most isolated 4 percent."""
    return anomalies.outliers_frame(_detection(spark, folder))


def detect_anomalies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Detect, label and replace the stored anomaly flags; the stored flags are returned.

    The flags are written under the declared six-column schema to ``target``
    (by default ``anomaly_flags`` in the ledger folder of the session) and the
    count per anomaly type is logged.
    """
    path = target or store.table_location(spark, "anomaly_flags")
    flags = anomalies.flags_frame(_detection(spark, folder))
    store.replace_table(flags, path, schemas.ANOMALY_FLAGS)
    written = store.read_stored(spark, path, schemas.ANOMALY_FLAGS)
    store.log_counts("anomaly_type", written.groupBy("anomaly_type").count())
    return written


def outlier_scores_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Isolation-forest outliers among order lines, on quantity, price, discount and tax."""
    items = read_table(spark, folder, "lineitem")
    return anomalies.outlier_scores(items, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
                                    ["l_orderkey", "l_linenumber"])


# --- loads, quarantine and merges ----------------------------------------------------------
#
# Jobs that write keep their tables under ``<ledger folder>/<job name>/`` unless a
# ``root`` is given, one for each source folder, so that no job overwrites the output of another.

def _root(spark: SparkSession, job: str, root: str | None, folder: str) -> str:
    return root or f"{store.table_location(spark, job)}/{zlib.crc32(folder.encode()):08x}"


def load_meter_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed meter readings from landed lines, replacing the day-partitioned table."""
    target = _root(spark, "load_meter_readings", root, folder) + "/household_consumption"
    return jobs.load_readings(spark, Ledger(spark, folder).meter_feed, feeds.METER, target)


def load_pump_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed pump readings from landed lines, replacing the day-partitioned table."""
    target = _root(spark, "load_pump_readings", root, folder) + "/pump_inflow"
    return jobs.load_readings(spark, Ledger(spark, folder).pump_feed, feeds.PUMP, target)


def quarantine_meter_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rejected meter lines with their reason, appended to the quarantine table."""
    target = _root(spark, "quarantine", root, folder) + "/meter_lines"
    return jobs.quarantine(spark, Ledger(spark, folder).meter_feed, feeds.METER, target)


def quarantine_pump_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rejected pump lines with their reason, appended to the quarantine table."""
    target = _root(spark, "quarantine", root, folder) + "/pump_lines"
    return jobs.quarantine(spark, Ledger(spark, folder).pump_feed, feeds.PUMP, target)


def _merge(spark: SparkSession, folder: str, kind: feeds.FeedKind, job: str, root: str | None) -> DataFrame:
    t = Ledger(spark, folder)
    base = _root(spark, job, root, folder)
    name = "household_consumption" if kind is feeds.METER else "pump_inflow"
    schema = schemas.HOUSEHOLD_CONSUMPTION if kind is feeds.METER else schemas.PUMP_INFLOW
    target = f"{base}/{name}"
    # The stored snapshot is copied into the writable, day-partitioned table first.
    store.replace_partitioned(t.table(name), target, schema)
    feed = t.meter_feed if kind is feeds.METER else t.pump_feed
    return jobs.upsert_readings(spark, feed, kind, target, quarantine_target=f"{base}/quarantine")


def upsert_meter_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Meter readings after merging the landed lines (latest arrival per meter-hour wins)."""
    return _merge(spark, folder, feeds.METER, "upsert_meter_feed", root)


def upsert_pump_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Pump readings after merging the landed lines (latest arrival per pump-hour wins)."""
    return _merge(spark, folder, feeds.PUMP, "upsert_pump_feed", root)


def refresh_report_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the four report relations and return their row counts."""
    t = Ledger(spark, folder)
    return jobs.refresh_report_tables(spark, t.pumps, t.meters, _root(spark, "refresh_report_tables", root, folder))


def daily_ledger_run(spark: SparkSession, folder: str, root: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """The scheduled daily run over the folder's landed lines; restartable by ``run_id``.

    ``run_id`` defaults to the current UTC date, so a restart on the same day
    resumes the day's run and the next day starts a new one.  The ledger
    folder's tables are created from the stored snapshots on first use; the
    result lists each completed step with its row count.
    """
    run_id = run_id or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    t = Ledger(spark, folder)
    # One ledger per source folder: runs over different folders never share recorded steps.
    base = root or store.table_location(spark, "daily_ledger_run") + "/" + hashlib.sha1(folder.encode()).hexdigest()[:12]
    daily.prepare(spark, base, t.meters, t.pumps, t.flags)
    return daily.DailyRun(spark, base, run_id).run(t.meter_feed, t.pump_feed)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored ledger table."""
    t = Ledger(spark, folder)
    return store.row_counts({"household_consumption": t.meters, "pump_inflow": t.pumps, "anomaly_flags": t.flags})


def flags_rerun_dates(spark: SparkSession, folder: str, first: str = "2025-03-10", last: str = "2025-03-16",
                      root: str | None = None) -> DataFrame:
    """The anomaly flags after re-detecting the dates ``first`` to ``last`` only."""
    t = Ledger(spark, folder)
    target = _root(spark, "flags_rerun_dates", root, folder) + "/anomaly_flags"
    # The stored flags are copied into the writable, day-partitioned table first.
    store.replace_partitioned(t.flags, target, schemas.ANOMALY_FLAGS)
    return jobs.rerun_flags(spark, t.pumps, t.meters, target, first, last)


def one_day_balance(spark: SparkSession, folder: str, day: str = "2025-03-15", root: str | None = None) -> DataFrame:
    """The balance of one day, computed from that day's rows and written over that day's partition."""
    t = Ledger(spark, folder)
    target = _root(spark, "one_day_balance", root, folder) + "/water_balance"
    day_rows = balance.day_balance(t.pumps, t.meters, day)
    # The day's folder is replaced as a whole, so a day that lost all its rows ends up empty.
    store.replace_table(day_rows.drop("date"), f"{target}/date={day}")
    return store.read_partitioned(spark, target, day_rows.schema).where(F.col("date") == F.lit(day).cast("date"))


def flag_new_day(spark: SparkSession, folder: str, day: str = "2025-03-31", model: str | None = None,
                 root: str | None = None) -> DataFrame:
    """Unusual ward-hours of a newly landed day, by a forest fitted and saved on earlier days.

    ``model`` names the folder of a saved forest.  Without one, a forest is fitted on the
    days before ``day`` and saved first.  The day's flags replace that day in the stored
    flags; other days stay.
    """
    t = Ledger(spark, folder)
    base = _root(spark, "flag_new_day", root, folder)
    pumps = jobs.merged_view(t.pumps, t.pump_feed, feeds.PUMP)
    meters = jobs.merged_view(t.meters, t.meter_feed, feeds.METER)
    if model is None:
        model = f"{base}/forest"
        scoring.fit_before(pumps, meters, day, model)
    # The stored flags are copied into the writable, day-partitioned table first.
    store.replace_partitioned(t.flags, f"{base}/anomaly_flags", schemas.ANOMALY_FLAGS)
    return scoring.flag_new_day(spark, pumps, meters, day, model, f"{base}/anomaly_flags")


def _report_store(spark: SparkSession, folder: str, job: str, root: str | None) -> updates.ReportStore:
    """A writable copy of the stored readings with the relations published from them."""
    t = Ledger(spark, folder)
    reports_at = updates.ReportStore(spark, _root(spark, job, root, folder))
    reports_at.build(t.pumps, t.meters)
    return reports_at


def balance_restatement(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ward-days whose published balance changes with the landed lines, old figures next to new."""
    t = Ledger(spark, folder)
    return updates.restate_balance(_report_store(spark, folder, "balance_restatement", root), t.meter_feed, t.pump_feed)


def update_report_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows added, removed and changed in the four report relations by the landed lines."""
    t = Ledger(spark, folder)
    return updates.update_reports(_report_store(spark, folder, "update_report_tables", root), t.meter_feed, t.pump_feed)


# --- data quality --------------------------------------------------------------------------

def dedup_meter_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored meter readings without exact repeats, written as a new day-partitioned table."""
    target = _root(spark, "dedup_meter_readings", root, folder) + "/household_consumption"
    store.replace_partitioned(quality.dedup_readings(Ledger(spark, folder).meters), target,
                              schemas.HOUSEHOLD_CONSUMPTION)
    return store.read_partitioned(spark, target, schemas.HOUSEHOLD_CONSUMPTION)


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty meter readings counted per ward."""
    return quality.reading_quality(Ledger(spark, folder).meters)


def hourly_grid_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-hours of the hourly grid with no pump reading."""
    return quality.grid_gaps(Ledger(spark, folder).pumps)


def pump_energy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pump rows whose energy disagrees with litres times 0.0008 kWh."""
    return quality.energy_mismatches(Ledger(spark, folder).pumps)


def fanout_ward_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-hours with several pump rows."""
    t = Ledger(spark, folder)
    return quality.fanout_hours(t.pumps, t.meters)


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay of valid meter lines per reading day."""
    lines = feeds.valid_readings(feeds.checked(Ledger(spark, folder).meter_feed, feeds.METER), feeds.METER,
                                 with_arrival=True)
    return quality.arrival_delays(lines)


# --- round trips ---------------------------------------------------------------------------

def csv_round_trip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Meter readings written as CSV with a header and read back with the declared schema."""
    target = _root(spark, "csv_round_trip", root, folder) + "/household_consumption_csv"
    csv.write_csv(Ledger(spark, folder).meters, target)
    return csv.read_csv(spark, target, schemas.HOUSEHOLD_CONSUMPTION)


def flags_round_trip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Anomaly flags written under the declared schema and read back."""
    target = _root(spark, "flags_round_trip", root, folder) + "/anomaly_flags"
    store.replace_table(Ledger(spark, folder).flags, target, schemas.ANOMALY_FLAGS)
    return store.read_stored(spark, target, schemas.ANOMALY_FLAGS)


def partitioned_reload(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Meter readings stored one partition per day and read back in their column order."""
    target = _root(spark, "partitioned_reload", root, folder) + "/household_consumption"
    store.replace_partitioned(Ledger(spark, folder).meters, target, schemas.HOUSEHOLD_CONSUMPTION)
    return store.read_partitioned(spark, target, schemas.HOUSEHOLD_CONSUMPTION)


# Planted faults multiply two-place readings by factors, so their litres are summed
# exactly in millionths.
FAULT_SCALE = 6


# --- planted faults ------------------------------------------------------------------------

def _faulted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Ledger(spark, folder)
    plan = t.fault_plan
    return (faults.inject_faults(t.pumps, plan, "pump", "pump_id", "liters_pumped"),
            faults.inject_faults(t.meters, plan, "meter", "meter_id", "liters_consumed"))


def inject_faults_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Meter readings with the planned meter faults planted."""
    return _faulted(spark, folder)[1]


def inject_faults_pumps(spark: SparkSession, folder: str) -> DataFrame:
    """Pump readings with the planned pump faults planted."""
    return _faulted(spark, folder)[0]


def faulted_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balance over the readings with planned faults planted.

    Planted values are not rounded, so litres are accumulated exactly at a
    finer scale than the two places of stored readings.
    """
    pumps, meters = _faulted(spark, folder)
    return balance.finish_balance(balance.balance_units(pumps, meters, scale=FAULT_SCALE), scale=FAULT_SCALE)


def fault_detection_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Which planned faults the anomaly detection catches on the faulted readings."""
    pumps, meters = _faulted(spark, folder)
    flags = anomalies.detect_anomalies(pumps, meters, scale=FAULT_SCALE)
    return faults.recall(Ledger(spark, folder).fault_plan, flags)


def fault_label_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How many hourly rows in each planted fault's window get the label of that incident."""
    t = Ledger(spark, folder)
    return faults.label_accuracy(t.fault_plan, hourly.anomaly_rules(*_faulted(spark, folder), FAULT_SCALE),
                                 hourly.anomaly_rules(t.pumps, t.meters))


# --- meters and households -----------------------------------------------------------------

def clean_meter_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One trusted value per meter-hour, written by day; unusable rows go to a quarantine table."""
    base = _root(spark, "clean_meter_readings", root, folder)
    meters = Ledger(spark, folder).meters
    settled = readings.settle_readings(meters)
    store.replace_partitioned(settled, f"{base}/meter_hours")
    store.replace_table(readings.set_aside(meters), f"{base}/unusable_readings")
    out = store.read_partitioned(spark, f"{base}/meter_hours", settled.schema)
    store.log_counts("meter readings", store.row_counts({
        "read": meters, "settled": out, "set aside": spark.read.parquet(f"{base}/unusable_readings")}))
    return out


def trace_flagged_meters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each flagged consumption incident, the meters that rose most above their usual reading."""
    t = Ledger(spark, folder)
    # Written once: the readings are joined with sums over themselves.
    settled = materialize(readings.settle_readings(households.readings_to_trace(t.flags, t.meters)), "settled")
    return households.trace_flags(t.flags, settled, k)


def underserved_households(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's water against its ward's average household in the same hours."""
    return households.compare_households(readings.settle_readings(Ledger(spark, folder).meters))


def demand_pump_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Litres to pump per ward and hour of day, following household demand at today's daily volume."""
    t = Ledger(spark, folder)
    return households.plan_pumping(readings.settle_pump_readings(t.pumps), readings.settle_readings(t.meters))


# --- approximate measures ------------------------------------------------------------------

def approx_distinct_meters_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward-day: the number of distinct meters and of readings."""
    return approx.distinct_meters_daily(Ledger(spark, folder).meters)


def approx_consumption_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per ward: approximate median and 95th percentile of the readings."""
    return approx.consumption_quantiles(Ledger(spark, folder).meters)


def approx_flag_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flags below an approximate 4th-percentile cut of ml_confidence."""
    return approx.approx_cut(Ledger(spark, folder).flags)


def approx_flags_per_ward_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-days holding more than 0.2 percent of all stored flags."""
    return approx.heavy_ward_days(Ledger(spark, folder).flags)


# --- trends, coverage and energy -----------------------------------------------------------

def ward_loss_trend(spark: SparkSession, folder: str, threshold: float = 20) -> DataFrame:
    """Day-over-day change of each ward's loss and its run of days above the alert threshold."""
    return balance.loss_trend(water_balance(spark, folder), threshold)


def meter_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Meters reporting per ward-day against the meters known for the ward."""
    return quality.meter_coverage(Ledger(spark, folder).meters)


def pump_energy_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """kWh per cubic metre per pump-day, next to its ward-day's figure."""
    return quality.energy_intensity(Ledger(spark, folder).pumps)


def night_flow_against_usual(spark: SparkSession, folder: str) -> DataFrame:
    """Each ward-night's flow against the median of the ward's previous 14 nights."""
    return reports.night_against_usual(midnight_flow(spark, folder))


def flag_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive flagged hours per ward and the longest of them."""
    return reports.flag_persistence(Ledger(spark, folder).flags)


def pump_runtime_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per pump and hour of day, the share of days with zero output."""
    return quality.runtime_profile(Ledger(spark, folder).pumps)


def ward_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ward spellings that differ from the conformed name, with row counts per table."""
    t = Ledger(spark, folder)
    return quality.ward_name_variants(t.meters, t.pumps)

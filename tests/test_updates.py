"""Saved forests and relations kept up to date from touched days: the laws they keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrant.operators import balance, demand, forest, households, readings
from hydrant.plans import jobs, runs, scoring, updates
from hydrant.sources import feeds
from hydrant.sources.tables import Ledger

from conftest import data_root, rows_equal


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_new_day_is_flagged_by_a_saved_forest_it_does_not_change(spark, folder, tmp_path):
    day = dt.date(2025, 3, 31)
    flagged = runs.flag_new_day(spark, folder, root=str(tmp_path / "a")).collect()
    assert flagged and {r.date for r in flagged} == {day}
    assert all(r.severity == -r.ml_confidence and 0 < r.severity <= 1 for r in flagged)

    t = Ledger(spark, folder)
    pumps = jobs.merged_view(t.pumps, t.pump_feed, feeds.PUMP)
    meters = jobs.merged_view(t.meters, t.meter_feed, feeds.METER)
    # A made-up incident: every pump of the new day runs ten times as hard.
    wild = pumps.withColumn("liters_pumped", F.when(F.col("date") == F.lit(day), F.col("liters_pumped") * 10)
                            .otherwise(F.col("liters_pumped")))
    scoring.fit_before(wild, meters, day, str(tmp_path / "b"))
    (fit, cut), (again, cut_again) = (forest.load_forest(spark, str(tmp_path / p)) for p in ("a/forest", "b"))
    assert cut == cut_again
    rows_equal(rows(fit.nodes), rows(again.nodes))

    # With the saved forest given, nothing is fitted and the same rows come back.
    second = runs.flag_new_day(spark, folder, model=str(tmp_path / "b"), root=str(tmp_path / "c"))
    rows_equal(rows(second), [tuple(r) for r in flagged])
    stored = spark.read.parquet(str(tmp_path / "a/anomaly_flags"))
    assert stored.where(F.col("date") == F.lit(day)).count() == len(flagged)
    assert stored.where(F.col("date") != F.lit(day)).count() == t.flags.where(F.col("date") != F.lit(day)).count()


def test_a_day_without_flags_clears_its_partition(spark, folder, tmp_path):
    t = Ledger(spark, folder)
    day = t.flags.where(F.col("date").isNotNull()).first()["date"]
    target = str(tmp_path / "flags")
    jobs.store.replace_partitioned(t.flags, target)
    scoring.store_day_flags(t.flags.where(F.lit(False)), day, target)
    left = jobs.store.read_partitioned(spark, target, t.flags.schema)
    rows_equal(rows(left), rows(t.flags.where(~F.col("date").eqNullSafe(F.lit(day)))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_relations_equal_a_full_rebuild(spark, scale, tmp_path):
    t = Ledger(spark, str(data_root() / scale))
    reports = updates.ReportStore(spark, str(tmp_path))
    reports.build(t.pumps, t.meters)
    before = {name: {tuple(r) for r in reports.relation(name).collect()} for name in jobs.REPORT_RELATIONS}
    counts = {r.table_name: r for r in updates.update_reports(reports, t.meter_feed, t.pump_feed).collect()}

    pumps, meters = reports.readings(feeds.PUMP), reports.readings(feeds.METER)
    rows_equal(rows(pumps), rows(jobs.merged_view(t.pumps, t.pump_feed, feeds.PUMP)))
    full = balance.water_balance(pumps, meters)
    rebuilt = {"v_water_balance": full, "v_midnight_flow": demand.midnight_flow(meters),
               "v_peak_demand": demand.peak_demand(meters), "v_waste_index": balance.waste_index(full)}
    for name, expected in rebuilt.items():
        stored = reports.relation(name).select(expected.columns)
        rows_equal(rows(stored), rows(expected))
        # The counts follow from the rows before and after, told apart by their key.
        columns = reports.relation(name).columns
        key = [columns.index(c) for c in (("hour", "village_ward") if name == "v_peak_demand"
                                          else ("date", "village_ward"))]
        old, new = ({tuple(r[i] for i in key): r for r in table}
                    for table in (before[name], {tuple(r) for r in reports.relation(name).collect()}))
        assert (counts[name].row_count, counts[name].added_rows, counts[name].removed_rows) == (
            len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()))
        assert counts[name].changed_rows == sum(old[k] != new[k] for k in new.keys() & old.keys())

    again = updates.update_reports(reports, t.meter_feed, t.pump_feed).collect()
    assert {r.table_name: r.row_count for r in again} == {n: c.row_count for n, c in counts.items()}
    assert all(r.added_rows == r.removed_rows == r.changed_rows == 0 for r in again)


def test_a_restated_balance_is_stored_and_restated_once(spark, folder, tmp_path):
    t = Ledger(spark, folder)
    reports = updates.ReportStore(spark, str(tmp_path))
    reports.build(t.pumps, t.meters)
    assert updates.restate_balance(reports, t.meter_feed, t.pump_feed).count() > 0
    new = balance.water_balance(reports.readings(feeds.PUMP), reports.readings(feeds.METER))
    rows_equal(rows(reports.relation("v_water_balance").select(new.columns)), rows(new))
    assert updates.restate_balance(reports, t.meter_feed, t.pump_feed).count() == 0


def test_only_touched_days_are_read(spark, folder, tmp_path):
    t = Ledger(spark, folder)
    reports = updates.ReportStore(spark, str(tmp_path))
    jobs.store.replace_partitioned(t.meters, reports.path("household_consumption"))
    days = [dt.date(2025, 3, 2), dt.date(2025, 3, 5)]
    read = reports.readings(feeds.METER, days)
    plan = balance.meter_hour_stats(read)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [date" in plan and "2025-03-02,2025-03-05" in plan.replace(" ", "")


METERS = "date date, hour bigint, village_ward string, meter_id string, household_id string, liters_consumed double"
D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def test_every_reading_is_settled_or_set_aside(spark):
    raw = [(D1, 24, "ward_a", "m", "h", 1.0), (D2, 0, None, "m", " ", 3.0), (D2, 0, "Ward_A", "m", "g", 3.0),
           (None, 1, "Ward_A", "m", "h", 1.0), (D1, 1, "Ward_A", None, "h", 1.0), (D1, 25, "Ward_A", "m", "h", 1.0),
           (D1, None, "Ward_A", "m", "h", 1.0), (D1, 1, "Ward_A", "m", "h", None), (D1, 1, "Ward_A", "m", "h", -1.0),
           (D1, 1, "Ward_A", "m", "h", float("nan")), (D1, 1, "Ward_A", "m", "h", float("inf")),
           (D1, 1, "Ward_A", "m", "h", 99999.99)]
    meters = spark.createDataFrame(raw + raw[::-1], METERS)
    assert rows(readings.settle_readings(meters)) == [(D2, 0, "Ward_A", "m", "g", 3.0, 2)]
    reasons = sorted(r.reason for r in readings.set_aside(meters).collect())
    assert reasons == sorted(2 * ["missing_date", "missing_meter", "bad_hour", "bad_hour", "missing_liters",
                                  "bad_liters", "missing_liters", "bad_liters", "stuck_meter"])


def test_readings_without_a_repeat_are_settled_like_the_others(spark):
    raw = [(D1, 24, "ward_north ", "m", "h ", 1.5), (D2, 1, " ", "m", " ", 2.0), (D2, 2, None, "m", None, -0.0),
           (D2, 3, "Ward_\uff21", "m", "h", 0.004), (D2, 4, "Tank 3", "m", "h", 3.0), (D2, 5, "Ward_AB", "m", "h", 3.0)]
    once = rows(readings.settle_readings(spark.createDataFrame(raw, METERS)))
    twice = rows(readings.settle_readings(spark.createDataFrame(raw + raw, METERS)))
    assert sorted(once, key=str) == sorted(twice, key=str)
    assert sorted((r[1], r[2], r[4], str(r[5])) for r in once) == [
        (0, "Ward_North", "h", "1.5"), (1, None, None, "2.0"), (2, None, None, "0.0"), (3, "Ward_A", "h", "0.004"),
        (4, "Tank 3", "h", "3.0"), (5, "Ward_Ab", "h", "3.0")]


def test_household_totals_and_planned_volume_are_kept(spark, folder):
    totals = runs.underserved_households(spark, folder).groupBy("village_ward").agg(
        F.sum("liters_consumed"), F.sum("ward_liters")).collect()
    assert totals and all(r[1] == pytest.approx(r[2]) for r in totals)
    plan = runs.demand_pump_plan(spark, folder).groupBy("village_ward").agg(
        F.sum("demand_share"), F.sum("usual_pumped"), F.sum("planned_liters"), F.count("*")).collect()
    assert plan and all(r[4] == 24 for r in plan)
    assert all(r[1] == pytest.approx(1) and r[2] == pytest.approx(r[3]) for r in plan if r[1] is not None)


def test_repeated_flags_change_no_trace(spark, folder):
    t = Ledger(spark, folder)
    settled = readings.settle_readings(t.meters)
    rows_equal(rows(households.trace_flags(t.flags.union(t.flags), settled)),
               rows(households.trace_flags(t.flags, settled)))


def test_a_trace_settles_the_readings_of_suspects_alone(spark):
    meters = spark.range(60_000).selectExpr(
        "date_add(date'2025-03-01', int(id % 3)) AS date", "if(id div 3 % 20 = 0, 24, id div 3 % 20) AS hour",
        "concat(if(id % 2 = 0, 'ward_', 'Ward_'), id div 60 % 100) AS village_ward", "concat('m', id div 60) AS meter_id",
        "concat('h', id div 60) AS household_id", "double(id % 7) AS liters_consumed")
    flags = spark.createDataFrame([(D2, 0, "Ward_7", "midnight_flow"), (D2, 5, "ward_8", "meter_spike"),
                                   (D2, 5, "Ward_9", "pump_dropout"), (None, 5, "Ward_9", "meter_spike")],
                                  "date date, hour bigint, village_ward string, anomaly_type string")
    needed = households.readings_to_trace(flags, meters)
    # Ten meters of each ward on three days, and at most the tenth that can't be told apart where the readings lie.
    assert 60 <= needed.count() < 6000
    found = rows(households.trace_flags(flags, readings.settle_readings(needed)))
    assert {r[2] for r in found} == {"Ward_7", "Ward_8"}
    assert found == rows(households.trace_flags(flags, readings.settle_readings(meters)))

"""Small inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.functions.exact import pct_hundredths
from hydrant.functions.text import parse_hour
from hydrant.operators import balance, quality
from hydrant.plans import explores, reports, runs
from hydrant.sources import csv, store

DAY = dt.date(2025, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n - 1)


def test_percentages_of_very_large_volumes_are_exact(spark):
    rows = [(4_307_245_754_760, 7_002_855_539_244, 6151), (10**15, 3 * 10**15, 3333), (-5, 1000, -50), (1, 0, None)]
    df = spark.createDataFrame(rows, "part long, whole long, expected long")
    got = df.select(pct_hundredths(F.col("part"), F.col("whole")).alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]


@pytest.mark.parametrize("mode, pumped, pct", [("conserving", 1e13, 50.0), ("as_written", 1e13, 50.0)])
def test_a_ward_day_of_very_large_volume(spark, mode, pumped, pct):
    pumps = spark.createDataFrame([(DAY, 1, "W", "P", 1e13, 1.0)], schemas.PUMP_INFLOW)
    meters = spark.createDataFrame([(DAY, 1, "W", "M", "H", 5e12)], schemas.HOUSEHOLD_CONSUMPTION)
    row = balance.water_balance(pumps, meters, mode).first()
    assert (row.total_pumped, row.leakage_pct) == (pumped, pct)


def test_hours_with_many_leading_zeros(spark):
    rows = [("0000000007", 7), ("0", 0), ("00", 0), ("23.0", 23), ("24", None), ("123", None), ("7.5", None)]
    df = spark.createDataFrame(rows, "raw string, expected long")
    assert [r.h for r in df.select(parse_hour(F.col("raw")).alias("h")).collect()] == [e for _, e in rows]


def test_csv_keeps_empty_texts_nulls_and_line_breaks(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "a\nb"), (4, 'say "x", y'), (5, " padded "), (6, "\\")]
    df = spark.createDataFrame(rows, "id long, t string")
    csv.write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, csv.read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == rows


def test_totals_of_empty_tables(spark):
    flags = spark.createDataFrame([], schemas.ANOMALY_FLAGS)
    assert [tuple(r) for r in reports.anomaly_breakdown(flags).collect()] == [("ALL", 0, None)]
    empty = balance.water_balance(spark.createDataFrame([], schemas.PUMP_INFLOW),
                                  spark.createDataFrame([], schemas.HOUSEHOLD_CONSUMPTION))
    assert [(r.date, r.is_total, r.ward_days) for r in reports.executive_summary(empty).collect()] == [(None, True, 0)]


def test_energy_without_a_reading_does_not_flatter_a_pump(spark):
    rows = [(DAY, 1, "W", "P", 1000.0, 0.8), (DAY, 2, "W", "P", 1000.0, None)]
    row = quality.energy_intensity(spark.createDataFrame(rows, schemas.PUMP_INFLOW)).first()
    assert (row.liters_pumped, row.power_kwh, row.kwh_per_m3, row.ward_kwh_per_m3) == (2000, 0.8, 0.8, 0.8)


def test_a_missing_day_ends_a_run_of_losses(spark):
    rows = [(day(1), "W", 30.0), (day(2), "W", 25.0), (day(6), "W", 40.0), (day(7), "W", 10.0), (day(8), "W", 21.0)]
    found = balance.loss_trend(spark.createDataFrame(rows, "date date, village_ward string, leakage_pct double"))
    got = [(r.date.day, r.prev_leakage_pct, r.change_pct, r.days_above_threshold) for r in found.orderBy("date").collect()]
    assert got == [(1, None, None, 1), (2, 30.0, -5.0, 2), (6, None, None, 1), (7, 40.0, -30.0, 0), (8, 10.0, 11.0, 1)]


def test_a_silent_ward_is_listed_with_no_coverage(spark):
    rows = [(day(1), 1, "A", "M1", "H", 1.0), (day(1), 1, "B", "M2", "H", 1.0), (day(2), 1, "A", "M1", "H", 1.0),
            (day(2), 1, "A", "M3", "H", None)]
    found = quality.meter_coverage(spark.createDataFrame(rows, schemas.HOUSEHOLD_CONSUMPTION)).collect()
    assert sorted((r.date.day, r.village_ward, r.meters_reporting, r.meters_known, r.coverage_pct) for r in found) == [
        (1, "A", 1, 2, 50.0), (1, "B", 1, 1, 100.0), (2, "A", 1, 2, 50.0), (2, "B", 0, 1, 0.0)]


def test_a_day_that_lost_its_rows_has_no_balance(spark, tmp_path):
    for name, schema, rows in (
            ("pump_inflow", schemas.PUMP_INFLOW, [(DAY, 1, "W", "P", 10.0, 1.0), (day(2), 1, "W", "P", 10.0, 1.0)]),
            ("household_consumption", schemas.HOUSEHOLD_CONSUMPTION, [(DAY, 1, "W", "M", "H", 5.0)])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"full/{name}.parquet"))
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"none/{name}.parquet"))
    root = str(tmp_path / "out")
    for source, expected in (("full", [50.0]), ("none", []), ("full", [50.0])):
        got = runs.one_day_balance(spark, str(tmp_path / source), "2025-03-01", root).collect()
        assert [r.leakage_pct for r in got] == expected


def test_a_table_name_moves_to_a_new_path(spark, tmp_path):
    for value in (1, 2):
        path = str(tmp_path / str(value))
        df = spark.createDataFrame([(value,)], "v long")
        df.write.parquet(path)
        store.register_table(spark, "moved", "t", path, df.schema)
        assert [r.v for r in spark.table("moved.t").collect()] == [value]


def test_explore_measures_have_names_of_their_own(spark, tmp_path):
    pumps = spark.createDataFrame([(DAY, 1, "W", "P", 100.0, 1.0), (DAY, 1, None, "P", 100.0, 1.0)], schemas.PUMP_INFLOW)
    meters = spark.createDataFrame([(DAY, 1, "W", "M", "H", 60.0)], schemas.HOUSEHOLD_CONSUMPTION)
    flags = spark.createDataFrame([(DAY, 1, "W", "meter_spike", 0.5, -0.5)] * 2, schemas.ANOMALY_FLAGS)
    days = balance.with_waste(balance.water_balance(pumps, meters))
    explores.explore_balance(days, flags, ["village_ward"]).write.parquet(str(tmp_path / "explore"))
    found = explores.explore_balance(days, flags, ["leakage_alert_status", "anomaly_type"], threshold=45).collect()
    assert {(r.leakage_alert_status, r.anomaly_type, r.total_pumped, r.total_anomalies) for r in found} == {
        ("WITHIN LIMIT", "meter_spike", 100.0, 2), ("WITHIN LIMIT", None, 100.0, 0)}

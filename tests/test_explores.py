"""General explores agree with the report tables; display formats; CSV inference."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrant.functions.exact import non_negative
from hydrant.functions.formats import format_measure
from hydrant.operators import balance
from hydrant.plans import explores, jobs, reports, runs
from hydrant.sources import csv
from hydrant.sources.tables import Ledger

from conftest import data_root, rows_equal


D = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def two_wards(spark):
    bal = spark.createDataFrame([(D, "A", 100.0, 60.0, 40.0, 40.0), (D, "B", 50.0, 45.0, 5.0, 10.0)],
                                "date date, village_ward string, total_pumped double, total_consumed double, "
                                "non_revenue_water double, leakage_pct double")
    flags = spark.createDataFrame(
        [(D, 1, "A", "x", 0.7, -0.7), (D, 2, "A", "x", 0.5, -0.5), (D, 3, "A", "y", 0.6, -0.6), (D, 3, "C", "x", 1.0, -1.0)],
        "date date, hour bigint, village_ward string, anomaly_type string, severity double, ml_confidence double")
    return balance.with_waste(bal), flags


@pytest.mark.parametrize("dimension, values", [
    ("date", {D}), ("village_ward", {"A", "B"}), ("non_revenue_water", {40.0, 5.0}), ("leakage_pct", {40.0, 10.0}),
    ("waste_category", {"CRITICAL", "ACCEPTABLE"}), ("leakage_alert_status", {"ABOVE THRESHOLD", "WITHIN LIMIT"}),
    ("pump_schedule_recommendation", {"PUMP ON \u2014 CRITICAL LOSS DETECTED", "PUMP STANDBY \u2014 NORMAL"}),
    ("anomaly_type", {"x", "y", None}), ("flag_hour", {1, 2, 3, None}),
    ("severity_tier", {"HIGH", "MEDIUM", "LOW", None}),
])
def test_every_dimension_groups_the_balance(two_wards, dimension, values):
    rows = explores.explore_balance(*two_wards, [dimension]).collect()
    assert {r[0] for r in rows} == values


@pytest.mark.parametrize("where, pumped, anomalies", [
    ("anomaly_type = 'x'", 100.0, 2), ("severity > 0.55", 100.0, 2), ("hour = 3", 100.0, 1),
    ("severity_tier = 'HIGH' and leakage_pct > 20", 100.0, 1), ("anomaly_type is null", 50.0, 0),
    ("anomaly_type = 'y' or village_ward = 'B'", 150.0, 1), ("pump_schedule_recommendation like '%CRITICAL%'", 100.0, 3),
    ("anomaly_type = 'none such'", None, 0),
])
def test_filters_on_flags_and_days(two_wards, where, pumped, anomalies):
    row = explores.explore_balance(*two_wards, [], ["water_balance.total_pumped", "anomaly_flags.total_anomalies"],
                                   F.expr(where)).first()
    assert tuple(row) == (pumped, anomalies)


def test_explore_by_flag_dimension_counts_each_ward_day_once_per_group(spark):
    d = dt.date(2024, 6, 1)
    bal = spark.createDataFrame([(d, "A", 100.0, 80.0, 20.0, 20.0)],
                                "date date, village_ward string, total_pumped double, total_consumed double, "
                                "non_revenue_water double, leakage_pct double")
    flags = spark.createDataFrame([(d, h, "A", t, 0.6, -0.6) for h, t in ((1, "x"), (2, "x"), (3, "y"))],
                                  "date date, hour bigint, village_ward string, anomaly_type string, severity double, "
                                  "ml_confidence double")
    out = {r.anomaly_type: (r.total_pumped, r.total_anomalies) for r in explores.explore_balance(
        balance.with_waste(bal), flags, ["anomaly_type"],
        ["water_balance.total_pumped", "anomaly_flags.total_anomalies"]).collect()}
    assert out == {"x": (100.0, 2), "y": (100.0, 1)}


def test_night_and_demand_explores_match_reports(spark):
    folder = str(data_root() / "sf0.01")
    night = runs.midnight_flow(spark, folder)
    rows_equal([tuple(r) for r in explores.night_leaks(night, ["village_ward"]).collect()],
               [tuple(r) for r in reports.night_leak_summary(night).collect()])
    demand = runs.peak_demand(spark, folder)
    rows_equal([tuple(r) for r in explores.explore_demand(demand, ["demand_rank"]).collect()],
               [tuple(r) for r in reports.explore_demand(demand).collect()])


def test_formats_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1234567.5,), (-2.5,), (0.125,), (None,)], "v double")
    got = df.select(format_measure(F.col("v"), "#,##0").alias("a"), format_measure(F.col("v"), '0.00"%"').alias("b"),
                    format_measure(F.col("v"), "0.0000").alias("c")).collect()
    assert [tuple(r) for r in got] == [("1,234,568", "1234567.50%", "1234567.5000"), ("-3", "-2.50%", "-2.5000"),
                                       ("0", "0.13%", "0.1250"), (None, None, None)]


def test_non_negative_keeps_null(spark):
    got = spark.createDataFrame([(-1.0,), (2.0,), (None,)], "v double").select(non_negative(F.col("v"))).collect()
    assert [r[0] for r in got] == [0.0, 2.0, None]


def test_csv_inference_widens_types(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a")], "n int, x float, s string")
    csv.write_csv(df, str(tmp_path / "c"))
    back = csv.read_csv(spark, str(tmp_path / "c"))
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "double", "string"]


def test_views_chain(spark):
    folder = str(data_root() / "sf0.01")
    t = Ledger(spark, folder)
    jobs.register_views(spark, t.pumps, t.meters)
    assert spark.table("v_waste_index").count() == spark.table("v_water_balance").count()


def test_named_scan_and_as_date(spark):
    from hydrant.functions.grid import as_date
    from hydrant.sources.tables import read_named

    folder = str(data_root() / "sf0.001")
    Ledger(spark, folder).flags.createOrReplaceTempView("stored_flags")
    assert read_named(spark, "stored_flags", "anomaly_flags").columns == [
        "date", "hour", "village_ward", "anomaly_type", "severity", "ml_confidence"]
    got = spark.createDataFrame([("2025-03-05",)], "d string").select(as_date(F.col("d"))).first()[0]
    assert got == dt.date(2025, 3, 5)


def test_ordering_options_and_grouped_decimals(spark):
    from hydrant.operators import demand

    folder = str(data_root() / "sf0.01")
    t = Ledger(spark, folder)
    night = demand.midnight_flow(t.meters, ordered=True).collect()
    vols = [r.midnight_consumption for r in night if r.midnight_consumption is not None]
    assert vols == sorted(vols, reverse=True)
    breakdown = reports.anomaly_breakdown(t.flags, ordered=True).collect()
    assert breakdown[0].anomaly_type == "ALL"
    counts = [r.flag_count for r in breakdown[1:]]
    assert counts == sorted(counts, reverse=True)
    df = spark.createDataFrame([(1234567.005,), (-0.125,)], "v double")
    got = [r[0] for r in df.select(format_measure(F.col("v"), "#,##0.00")).collect()]
    assert got == ["1,234,567.01", "-0.13"]

"""Hand-computed cases on small tables built here (one day, four wards)."""

import datetime as dt

import pytest

from hydrant import schemas
from hydrant.operators import balance, demand, hourly
from hydrant.plans import explores, reports

D = dt.date(2024, 6, 1)


def pumps_df(spark, rows):
    return spark.createDataFrame([(D, h, w, f"PUMP_{w}{i:02d}", v, None) for i, (w, h, v) in enumerate(rows)],
                                 schemas.PUMP_INFLOW)


def meters_df(spark, rows):
    return spark.createDataFrame([(D, h, w, f"MTR_{w}{i:02d}", f"HH_{w}{i:02d}", v) for i, (w, h, v) in enumerate(rows)],
                                 schemas.HOUSEHOLD_CONSUMPTION)


@pytest.fixture(scope="module")
def day(spark):
    pumps = pumps_df(spark, [("A", 2, 100.0), ("A", 7, 100.0), ("A", 8, 50.0), ("B", 7, 0.0), ("B", 8, 0.0),
                             ("C", 7, 40.0)])
    meters = meters_df(spark, [("A", 2, 30.0), ("A", 2, 30.0), ("A", 7, 70.0), ("A", 7, 70.0), ("B", 7, 5.0),
                               ("D", 3, 10.0)])
    return pumps, meters


def by_ward(df, *cols):
    return {r["village_ward"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_hourly_loss_and_labels(day):
    pumps, meters = day
    loss = {(r.village_ward, r.hour): r.loss for r in hourly.hourly_loss(pumps, meters).collect()}
    assert loss == {("A", 2): 40.0, ("A", 7): -40.0, ("A", 8): None, ("B", 7): -5.0, ("B", 8): None, ("C", 7): None}
    labels = {(r.village_ward, r.hour): r.anomaly_type for r in hourly.anomaly_rules(pumps, meters).collect()}
    assert labels == {("A", 2): "midnight_flow", ("A", 7): "meter_spike", ("A", 8): "unclassified",
                      ("B", 7): "meter_spike", ("B", 8): "pump_dropout", ("C", 7): "unclassified"}


def test_balance_both_modes(day):
    pumps, meters = day
    cols = ("total_pumped", "total_consumed", "non_revenue_water", "leakage_pct")
    cons = balance.water_balance(pumps, meters)
    assert by_ward(cons, *cols) == {"A": (250.0, 200.0, 50.0, 20.0), "B": (0.0, 5.0, -5.0, None),
                                    "C": (40.0, None, None, None)}
    written = balance.water_balance(pumps, meters, mode="as_written")
    assert by_ward(written, *cols)["A"] == (450.0, 200.0, 250.0, 55.56)
    waste = by_ward(balance.waste_index(cons), "waste_category", "waste_index_score")
    assert waste == {"A": ("MODERATE", 1.0), "B": ("ACCEPTABLE", None), "C": ("ACCEPTABLE", None)}
    assert by_ward(balance.waste_index(written), "waste_category", "waste_index_score")["A"] == ("CRITICAL", 2.78)


def test_night_flow_and_demand(day):
    _, meters = day
    night = by_ward(demand.midnight_flow(meters), "midnight_consumption", "active_meters_at_night", "leak_status")
    assert night == {"A": (60.0, 2, "CONFIRMED_LEAK"), "D": (10.0, 1, "NORMAL")}
    peak = {(r.village_ward, r.hour): (r.avg_consumption, r.demand_rank) for r in demand.peak_demand(meters).collect()}
    assert peak[("A", 7)] == (70.0, 1) and peak[("A", 2)] == (30.0, 2)


def test_thresholds_take_the_lower_band(spark):
    meters = meters_df(spark, [("A", 1, 10.0), ("B", 1, 10.01), ("C", 1, 50.0), ("E", 1, 50.01)])
    status = by_ward(demand.midnight_flow(meters), "leak_status")
    assert status == {"A": ("NORMAL",), "B": ("SUSPECTED_LEAK",), "C": ("SUSPECTED_LEAK",), "E": ("CONFIRMED_LEAK",)}
    pct = spark.createDataFrame([(D, w, p) for w, p in [("a", 10.0), ("b", 10.01), ("c", 20.0), ("d", 20.01),
                                                        ("e", 30.0), ("f", 30.01), ("g", None)]],
                                "date date, village_ward string, leakage_pct double")
    cats = by_ward(balance.waste_index(pct), "waste_category")
    assert [cats[w][0] for w in "abcdefg"] == ["ACCEPTABLE", "MODERATE", "MODERATE", "HIGH", "HIGH", "CRITICAL",
                                              "ACCEPTABLE"]
    flags = spark.createDataFrame([(D, 1, "A", "x", s, -s) for s in (0.55, 0.5501, 0.65, 0.6501)],
                                  schemas.ANOMALY_FLAGS)
    tiers = [r.severity_tier for r in reports.severity_tiers(flags).orderBy("severity").collect()]
    assert tiers == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_night_window_and_readings_not_meters(spark):
    meters = meters_df(spark, [("A", h, 5.0) for h in (0, 1, 4, 5)])
    assert by_ward(demand.midnight_flow(meters), "midnight_consumption")["A"] == (10.0,)
    same_meter = spark.createDataFrame([(D, h, "B", "MTR_B01", "HH_B01", v) for h, v in ((1, 1.0), (2, 1.0), (3, 0.0))],
                                       schemas.HOUSEHOLD_CONSUMPTION)
    assert by_ward(demand.midnight_flow(same_meter), "active_meters_at_night")["B"] == (2,)


def test_rank_ties_and_rank_before_rounding(spark):
    ties = meters_df(spark, [("A", 1, 9.0), ("A", 2, 9.0), ("A", 3, 5.0)])
    ranks = {r.hour: r.demand_rank for r in demand.peak_demand(ties).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}
    close = meters_df(spark, [("A", 1, 1.0), ("A", 1, 1.0), ("A", 1, 1.01), ("A", 2, 1.0)])
    got = {r.hour: (r.avg_consumption, r.demand_rank) for r in demand.peak_demand(close).collect()}
    assert got == {1: (1.0, 1), 2: (1.0, 2)}


def test_dropout_window(spark):
    pumps = pumps_df(spark, [("A", h, 0.0) for h in (5, 6, 19, 20)])
    meters = meters_df(spark, [])
    labels = {r.hour: r.anomaly_type for r in hourly.anomaly_rules(pumps, meters).collect()}
    assert labels == {5: "unclassified", 6: "pump_dropout", 19: "pump_dropout", 20: "unclassified"}


def test_pumps_sharing_an_hour(spark):
    meters = meters_df(spark, [("A", 7, 30.0)])
    different = hourly.hourly_loss(pumps_df(spark, [("A", 7, 100.0), ("A", 7, 60.0)]), meters)
    assert sorted((r.liters_pumped, r.total_consumed, r.loss) for r in different.collect()) == [
        (60.0, 30.0, 30.0), (100.0, 30.0, 70.0)]
    equal = hourly.hourly_loss(pumps_df(spark, [("A", 7, 100.0), ("A", 7, 100.0)]), meters)
    assert [(r.liters_pumped, r.total_consumed, r.loss) for r in equal.collect()] == [(100.0, 60.0, 40.0)]


def test_explore_does_not_repeat_litres(spark):
    bal = spark.createDataFrame([(D, "A", 250.0, 200.0, 50.0, 20.0), (dt.date(2024, 6, 2), "A", 40.0, None, None, None)],
                                "date date, village_ward string, total_pumped double, total_consumed double, "
                                "non_revenue_water double, leakage_pct double")
    flags = spark.createDataFrame([(D, h, "A", "unclassified", 0.6, -0.6) for h in (1, 2, 3)], schemas.ANOMALY_FLAGS)
    row = explores.explore_balance_by_ward(balance.with_waste(bal), flags).first()
    assert row.total_pumped == 290.0 and row.total_anomalies == 3
    assert row.avg_severity == pytest.approx(0.6)


def test_as_written_join_matches_plain_join(spark):
    pumps = pumps_df(spark, [("A", 1, 10.0), ("A", 1, 20.0), ("A", 2, 5.0), ("B", 1, None)])
    meters = meters_df(spark, [("A", 1, 1.0), ("A", 1, 2.0), ("A", 1, 3.0), ("B", 1, 4.0), ("B", 1, None)])
    pairs = pumps.alias("p").join(meters.alias("m"), ["date", "hour", "village_ward"], "left")
    plain = {r.village_ward: (r.p, r.c) for r in pairs.groupBy("village_ward").agg(
        {"liters_pumped": "sum", "liters_consumed": "sum"}).withColumnRenamed("sum(liters_pumped)", "p")
        .withColumnRenamed("sum(liters_consumed)", "c").collect()}
    ours = by_ward(balance.water_balance(pumps, meters, mode="as_written"), "total_pumped", "total_consumed")
    assert ours["A"] == pytest.approx(plain["A"]) == (95.0, 12.0)
    assert ours["B"] == plain["B"] == (None, 4.0)


def test_loss_trend_runs(spark):
    days = [dt.date(2024, 6, i) for i in range(1, 7)]
    pct = [25.0, 30.0, 5.0, 21.0, 22.5, None]
    bal = spark.createDataFrame([(d, "A", p) for d, p in zip(days, pct)],
                                "date date, village_ward string, leakage_pct double")
    got = [(r.days_above_threshold, r.change_pct) for r in balance.loss_trend(bal).orderBy("date").collect()]
    assert got == [(1, None), (2, 5.0), (0, -25.0), (1, 16.0), (2, 1.5), (0, None)]

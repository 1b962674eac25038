"""Physical plans: filters reach the scans, columns are pruned, the SQL operators stay in the JVM."""

import pytest

from hydrant.plans import runs

from conftest import data_root

NO_PYTHON = ["water_balance", "water_balance_as_written", "waste_index", "midnight_flow", "peak_demand",
             "hourly_loss", "anomaly_rules", "anomaly_features", "explore_balance_by_ward", "executive_summary"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_operator(spark, folder, name):
    text = plan(getattr(runs, name)(spark, folder))
    assert "Python" not in text and "ArrowEval" not in text, text


def test_night_hours_reach_the_scan(spark, folder):
    text = plan(runs.midnight_flow(spark, folder))
    assert "(hour#" in text and ">= 1)" in text and "<= 4)" in text
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(hour), GreaterThanOrEqual(hour,1), LessThanOrEqual(hour,4)]" in scan


def test_one_day_filter_reaches_both_scans(spark, folder):
    from hydrant.operators import balance
    from hydrant.sources.tables import Ledger
    t = Ledger(spark, folder)
    text = plan(balance.day_balance(t.pumps, t.meters, "2025-03-15"))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    assert all("EqualTo(date,2025-03-15)" in s for s in scans), scans


def test_balance_reads_only_needed_columns(spark, folder):
    text = plan(runs.water_balance(spark, folder))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    meter_scan = [s for s in scans if "household_consumption" in s][0]
    assert "meter_id" not in meter_scan and "household_id" not in meter_scan
    pump_scan = [s for s in scans if "pump_inflow" in s][0]
    assert "power_kwh" not in pump_scan and "pump_id" not in pump_scan


def test_balance_aggregates_meters_before_the_join(spark, folder):
    text = plan(runs.water_balance(spark, folder))
    lines = text.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join_at:])
    assert below.count("HashAggregate") >= 4  # partial and final aggregate on both sides of the join


def test_worst_wards_limits_before_the_shuffle(spark, folder):
    text = plan(runs.worst_wards_daily(spark, folder))
    lines = text.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    by_day = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(date#" in line and "," in line)
    assert by_day < partial  # the partial limit sits below (runs before) the exchange by day


def test_explore_reduces_flags_before_the_join(spark, folder):
    text = plan(runs.explore_balance_by_ward(spark, folder))
    lines = text.splitlines()
    flag_scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "anomaly_flags" in line)
    # Walking up from the flag scan, an aggregate over the flags comes before any join with the balance.
    above = lines[:flag_scan][::-1]
    first_agg = next(i for i, line in enumerate(above) if "HashAggregate" in line)
    first_join = next(i for i, line in enumerate(above) if "Join" in line)
    assert first_agg < first_join

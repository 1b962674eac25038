"""Laws of the queries whose output is not fixed: detection, re-runs, approximations, restarts."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.operators import balance
from hydrant.plans import runs
from hydrant.sources.tables import Ledger

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="module")
def detected(spark, folder):
    return runs.detect_anomalies(spark, folder).toPandas()


def test_detection_flags_about_four_percent(spark, folder, detected):
    n = runs.hourly_loss(spark, folder).count()
    assert 0.035 * n <= len(detected) <= 0.04 * n + 1
    assert ((detected.severity > 0) & (detected.severity <= 1)).all()
    assert np.allclose(detected.ml_confidence, -detected.severity)
    assert set(detected.anomaly_type) <= {"midnight_flow", "meter_spike", "pump_dropout", "unclassified"}


def test_detection_labels_follow_the_rules(spark, folder, detected):
    rules = runs.anomaly_rules(spark, folder).toPandas()
    labelled = set(zip(rules.date, rules.hour, rules.village_ward, rules.anomaly_type))
    # Every flagged ward-hour carries the label some feature row of that ward-hour has.
    assert all(k in labelled for k in zip(detected.date, detected.hour, detected.village_ward, detected.anomaly_type))


def test_scores_law_and_outlier_cut(spark, folder):
    scores = runs.forest_scores(spark, folder).toPandas()
    assert ((scores.score > 0) & (scores.score <= 1)).all()
    q = np.quantile(scores.ml_confidence, 0.04)
    expected = int((scores.ml_confidence < q).sum())
    assert runs.flag_outliers(spark, folder).count() == expected


def test_rerun_keeps_other_dates(spark, folder):
    after = runs.flags_rerun_dates(spark, folder, "2025-03-10", "2025-03-12").toPandas()
    stored = Ledger(spark, folder).flags.toPandas()
    lo, hi = dt.date(2025, 3, 10), dt.date(2025, 3, 12)
    inside = after.date.apply(lambda d: d is not None and lo <= d <= hi)
    outside_after = after[~inside].sort_values(list(after.columns)).reset_index(drop=True)
    keep = stored.date.apply(lambda d: d is None or not (lo <= d <= hi))
    outside_stored = stored[keep].sort_values(list(stored.columns)).reset_index(drop=True)
    assert len(outside_after) == len(outside_stored)
    assert (outside_after.fillna(-1).values == outside_stored.fillna(-1).values).all()
    assert inside.sum() > 0 and ((after[inside].severity > 0) & (after[inside].severity <= 1)).all()


def test_distinct_meter_estimate_within_five_percent(spark, folder):
    est = runs.approx_distinct_meters_daily(spark, folder)
    exact = Ledger(spark, folder).meters.groupBy("date", "village_ward").agg(
        F.countDistinct("meter_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = est.join(exact, est["date"].eqNullSafe(exact["date"]) & est["village_ward"].eqNullSafe(exact["village_ward"]))
    for r in j.collect():
        assert abs(r.meters_estimate - r.exact) <= 0.05 * r.exact
        assert r.readings == r.n


def test_quantile_ranks_within_one_percent(spark, folder):
    est = {r.village_ward: r for r in runs.approx_consumption_quantiles(spark, folder).collect()}
    m = Ledger(spark, folder).meters.toPandas()
    m = m[m.liters_consumed.notna()]
    for ward, g in m.groupby("village_ward", dropna=False):
        vals = np.sort(g.liters_consumed.to_numpy())
        n = len(vals)
        r = est[ward if isinstance(ward, str) else None]
        assert r.readings == n
        for value, target in ((r.p50, 0.5 * n), (r.p95, 0.95 * n)):
            lo, hi = np.searchsorted(vals, value, "left"), np.searchsorted(vals, value, "right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_flag_cut_between_third_and_fifth_percentile(spark, folder):
    flags = Ledger(spark, folder).flags.toPandas()
    got = runs.approx_flag_cut(spark, folder).toPandas()
    c = flags.ml_confidence.to_numpy()
    assert (got.ml_confidence < np.quantile(c, 0.05)).all() or len(got) <= math.ceil(0.05 * len(c))
    assert (flags.ml_confidence < np.quantile(c, 0.03)).sum() <= len(got)


def test_fault_recall_windows(spark, folder):
    rec = runs.fault_detection_recall(spark, folder).toPandas()
    plan = Ledger(spark, folder).fault_plan.toPandas()
    assert sorted(rec.fault_id) == sorted(plan.fault_id)
    merged = rec.merge(plan, on="fault_id")
    assert (merged.window_hours == merged.hour_to - merged.hour_from + 1).all()
    assert (merged.flagged_hours <= merged.window_hours).all()
    assert (merged.detected == (merged.flagged_hours > 0)).all()


def test_daily_run_restarts_without_redoing(spark, folder, tmp_path):
    root = str(tmp_path / "ledger")
    first = sorted(map(tuple, runs.daily_ledger_run(spark, folder, root=root, run_id="r1").collect()))
    assert [s for s, _ in first] == sorted(["merge_meters", "merge_pumps", "report_relations", "detection",
                                            "report_tables"])
    again = sorted(map(tuple, runs.daily_ledger_run(spark, folder, root=root, run_id="r1").collect()))
    assert again == first
    # A new run over the same lines merges them again and leaves the same tables.
    before = spark.read.parquet(root + "/household_consumption").count()
    runs.daily_ledger_run(spark, folder, root=root, run_id="r2").collect()
    assert spark.read.parquet(root + "/household_consumption").count() == before


readings = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 3), st.sampled_from(["A", "B", None]),
              st.one_of(st.none(), st.integers(-500, 50000).map(lambda c: c / 100))),
    max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pumps=readings, meters=readings)
def test_conserving_balance_keeps_every_litre(spark, pumps, meters):
    base = dt.date(2025, 3, 1)
    p = spark.createDataFrame([(base + dt.timedelta(d), h, w, "P", v, None) for d, h, w, v in pumps],
                              schemas.PUMP_INFLOW)
    m = spark.createDataFrame([(base + dt.timedelta(d), h, w, "M", "H", v) for d, h, w, v in meters],
                              schemas.HOUSEHOLD_CONSUMPTION)
    row = balance.conservation_check(p, m).first()
    assert row.ok
    assert row.pumped_input == pytest.approx(sum(v for *_, v in pumps if v is not None), abs=1e-9)
    again = balance.water_balance(p.repartition(3), m.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, balance.water_balance(p, m).collect()))


def test_daily_run_resumes_after_a_failed_step(spark, folder, tmp_path):
    from hydrant.plans import daily

    t = Ledger(spark, folder)
    clean_root, broken_root = str(tmp_path / "clean"), str(tmp_path / "broken")
    for root in (clean_root, broken_root):
        daily.prepare(spark, root, t.meters, t.pumps, t.flags)
    clean = daily.DailyRun(spark, clean_root, "r").run(t.meter_feed, t.pump_feed)
    # A pump feed without its litres column makes the pump merge fail after the meter merge is recorded.
    broken = daily.DailyRun(spark, broken_root, "r")
    with pytest.raises(Exception):
        broken.run(t.meter_feed, t.pump_feed.drop("liters_pumped"))
    assert broken.done("merge_meters") and not broken.done("merge_pumps")
    resumed = broken.run(t.meter_feed, t.pump_feed)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, clean.collect()))
    for table in ("household_consumption", "pump_inflow", "anomaly_flags"):
        a = spark.read.parquet(f"{clean_root}/{table}")
        b = spark.read.parquet(f"{broken_root}/{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_run_stopped_while_partitions_are_replaced(spark, folder, tmp_path, monkeypatch):
    from hydrant.plans import daily
    from hydrant.sources import store

    t = Ledger(spark, folder)
    roots = [str(tmp_path / "clean"), str(tmp_path / "stopped")]
    for root in roots:
        daily.prepare(spark, root, t.meters, t.pumps, t.flags)
    # One made-up line far in the past: only its own date is touched besides the others.
    old = t.meter_feed.where(F.col("date") == "2025-03-05").limit(1).withColumn("date", F.lit("1925-03-31"))
    lines = t.meter_feed.unionByName(old)
    daily.DailyRun(spark, roots[0], "r").run(lines, t.pump_feed)
    replace = store.overwrite_partitions

    def stop_half_way(df, path, schema=None, by="date"):
        # Every touched partition has lost its rows when the run stops.
        for row in df.select(by).distinct().collect():
            df.limit(0).drop(by).write.mode("overwrite").parquet(f"{path}/{by}={row[0]}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "overwrite_partitions", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        daily.DailyRun(spark, roots[1], "r").run(lines, t.pump_feed)
    monkeypatch.setattr(store, "overwrite_partitions", replace)
    daily.DailyRun(spark, roots[1], "r").run(lines, t.pump_feed)
    for table in ("household_consumption", "pump_inflow", "anomaly_flags", "quarantine/meter"):
        a, b = (spark.read.parquet(f"{root}/{table}") for root in roots)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_reading_quality_by_hand(spark):
    from hydrant.operators import quality

    day = dt.date(2025, 3, 1)
    rows = [(day, 1, "A", "M1", "H", 5.0), (day, 1, "A", "M1", "H", 5.0), (day, 1, "A", "M1", "H", 6.0),
            (day, 2, "A", "M1", "H", None), (day, 2, "A", "M1", "H", 1.0), (day, 3, "A", "M1", "H", None),
            (day, 3, "A", "M1", "H2", None), (None, 3, "A", "M1", "H", 1.0), (None, 3, "A", "M1", "H", 2.0),
            (day, 30, None, "M2", "H", float("nan")), (day, None, None, "M2", "H", -1.0)]
    found = {r.village_ward: tuple(r)[1:] for r in quality.reading_quality(
        spark.createDataFrame(rows, schemas.HOUSEHOLD_CONSUMPTION)).collect()}
    # rows, missing, NaN, negative, bad hours, extra copies, conflicting meter-hours
    assert found == {"A": (9, 3, 0, 0, 0, 1, 2), None: (2, 0, 1, 1, 2, 0, 0)}

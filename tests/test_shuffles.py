"""Full readings are shuffled no more often than the result needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.functions import keysets
from hydrant.operators import households, quality, readings
from hydrant.plans import jobs
from hydrant.sources import feeds, store

DAY = dt.date(2025, 3, 1)


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line and "BroadcastExchange" not in line for line in plan.splitlines())


@pytest.fixture(scope="module")
def meters(spark):
    return spark.createDataFrame([(DAY, 1, "Ward_A", "M1", "H1", 2.0), (DAY, 1, "Ward_A", "M1", "H1", 2.0)],
                                 schemas.HOUSEHOLD_CONSUMPTION)


def test_repeats_are_removed_in_one_shuffle(meters):
    assert shuffles(quality.dedup_readings(meters)) == 1 and quality.dedup_readings(meters).count() == 1


def test_readings_are_settled_in_one_shuffle(meters):
    assert shuffles(readings.settle_readings(meters)) == 1


def test_only_days_with_a_repeated_hour_are_shuffled_to_be_settled(spark):
    day = spark.range(24).selectExpr("DATE'2025-03-01' AS date", "id AS hour", "'Ward_A' AS village_ward")
    meters = day.crossJoin(spark.range(500).selectExpr("'M' || id AS meter_id", "'H' || id AS household_id"))
    meters = meters.withColumn("liters_consumed", F.lit(2.0))
    single, shared = readings.split_by_repeats(meters.union(meters.where("meter_id = 'M7' AND hour = 3")))
    assert shuffles(single) == 0 and single.where("meter_id = 'M7'").isEmpty()
    assert 25 <= shared.count() < 1000 and single.count() + shared.count() == 12_001


def test_quality_counts_shuffle_rows_once_and_then_wards(meters):
    assert shuffles(quality.reading_quality(meters)) == 2


def test_quality_counts_shuffle_only_days_with_a_repeated_hour(spark):
    # Made up for the test: missing keys, bad hours and values, a copy and a re-sent value.
    raw = [(DAY, 1, "A", "M1", "H", None), (DAY, 2, "A", "M1", "H", float("nan")), (DAY, 3, "A", "M1", "H", -1.0),
           (DAY, 99, "A", "M1", "H", 1.0), (DAY, None, "A", "M2", "H", 1.0), (DAY, None, "A", "M2", "H", 2.0),
           (None, 1, "A", None, None, 1.0), (None, 1, "A", None, None, 1.0), (DAY, 1, None, "M3", "H", 0.0),
           (DAY, 1, None, "M3", "H", -0.0), (DAY, 1, None, "M3", "H", None), (DAY, 65, "B", "M4", "H", 1.0),
           (DAY, 1, "B", "M4", "H", 2.0)]
    report = quality.reading_quality(spark.createDataFrame(raw, schemas.HOUSEHOLD_CONSUMPTION))
    assert {tuple(r) for r in report.collect()} == {
        ("A", 8, 1, 1, 1, 3, 1, 0), (None, 3, 1, 0, 0, 0, 1, 1), ("B", 2, 0, 0, 0, 1, 0, 0)}
    assert "LeftSemi" in report._jdf.queryExecution().executedPlan().toString()


def test_households_are_compared_in_one_shuffle_by_day_and_one_in_all(meters):
    assert shuffles(households.compare_households(readings.settle_readings(meters))) == 3


def test_a_pump_plan_settles_the_readings_once(spark, meters):
    pumps = spark.createDataFrame([(DAY, 1, "Ward_A", "P1", 4.0, 0.0)], schemas.PUMP_INFLOW)
    plan = households.plan_pumping(pumps, readings.settle_readings(meters))
    assert plan._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert [(r.hour, r.planned_liters) for r in plan.collect() if r.planned_liters] == [(1, 4.0)]


def test_only_pump_days_with_a_repeated_hour_are_shuffled_to_drop_copies(spark):
    pumps = spark.range(12_000).selectExpr(
        "DATE'2025-03-01' AS date", "id % 24 AS hour", "if(id = 5, NULL, 'ward_a') AS village_ward",
        "if(id < 24, NULL, 'P' || id div 24) AS pump_id", "double(id) AS liters_pumped", "0D AS power_kwh")
    again = pumps.where("pump_id = 'P7' AND hour = 3")
    settled = readings.settle_pump_readings(pumps.union(again).union(again.withColumn("liters_pumped", F.lit(1.0))))
    assert shuffles(settled) == 1 and settled.where("village_ward = 'Ward_A'").count() == settled.count() == 12_000
    plan = settled._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan.split("Exchange hashpartitioning")[0]  # single readings join the result unshuffled


def test_merged_rows_are_written_without_another_join(spark, meters, tmp_path):
    store.replace_partitioned(meters, str(tmp_path / "meters"))
    feed = spark.createDataFrame([("f", 1, dt.datetime(2025, 3, 2), "2025-03-01", "1", "Ward_A", "M1", "H1", "3")],
                                 schemas.METER_FEED)
    merged = jobs.merged_partitions(spark, feed, feeds.METER, str(tmp_path / "meters"))
    assert shuffles(merged) == 0
    assert [tuple(r) for r in merged.collect()] == [(DAY, 1, "Ward_A", "M1", "H1", 3.0)]


def test_only_rows_that_may_be_replaced_are_left_to_the_join(spark):
    stored = spark.range(100_000).selectExpr("id", "if(id % 7 = 0, NULL, string(id)) AS device")
    keys = stored.where("id % 50 = 0 AND device IS NOT NULL")
    blocks = keysets.block_count(keys.count())
    bits = keysets.key_bits(keys, ["id", "device"], blocks)
    kept, candidates = keysets.split_by_bits(stored, ["id", "device"], bits, blocks)
    assert shuffles(kept) == shuffles(bits)
    assert kept.join(keys, "id").count() == 0
    assert kept.count() + candidates.count() == 100_000
    assert keys.count() <= candidates.count() < 12_000


def test_few_rows_without_a_partner_are_left_to_the_join(spark):
    stored = spark.range(100_000).selectExpr("id", "id % 7 AS device")
    keys = stored.where("id % 50 = 0")
    assert 2000 <= keysets.possible_partners(stored, keys, ["id", "device"]).count() < 3500


def test_copies_of_a_line_are_merged_and_quarantined_once(spark, meters, tmp_path):
    store.replace_partitioned(meters, str(tmp_path / "meters"))
    # Made-up lines: a valid one and one with a bad hour, each landed twice.
    lines = [("f", n, dt.datetime(2025, 3, 2), "2025-03-01", hour, "Ward_A", "M1", "H1", "3")
             for n, hour in ((1, "1"), (2, "77"))]
    feed = spark.createDataFrame(lines + lines, schemas.METER_FEED)
    merged = jobs.merged_partitions(spark, feed, feeds.METER, str(tmp_path / "meters"), str(tmp_path / "bad"))
    assert [tuple(r) for r in merged.collect()] == [(DAY, 1, "Ward_A", "M1", "H1", 3.0)]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(2, "bad_hour")]

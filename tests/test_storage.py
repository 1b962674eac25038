"""Partition-level behaviour of writes and reads on day-partitioned tables."""

import os
import pathlib

from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.operators import balance
from hydrant.plans import jobs
from hydrant.sources import csv, store
from hydrant.sources.tables import Ledger

from conftest import data_root


def _files(root: pathlib.Path) -> dict[str, float]:
    return {str(p.relative_to(root)): os.stat(p).st_mtime_ns for p in root.rglob("*.parquet")}


def test_rerun_touches_only_its_dates(spark, tmp_path):
    t = Ledger(spark, str(data_root() / "sf0.01"))
    target = tmp_path / "anomaly_flags"
    store.replace_partitioned(t.flags, str(target), schemas.ANOMALY_FLAGS)
    before = _files(target)
    jobs.rerun_flags(spark, t.pumps, t.meters, str(target), "2025-03-10", "2025-03-12")
    after = _files(target)
    inside = ("date=2025-03-10", "date=2025-03-11", "date=2025-03-12")
    untouched = {k: v for k, v in before.items() if not k.startswith(inside)}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
    assert any(k.startswith(inside) for k in after)


def test_one_day_reads_one_partition(spark, tmp_path):
    t = Ledger(spark, str(data_root() / "sf0.01"))
    for name, df, schema in (("m", t.meters, schemas.HOUSEHOLD_CONSUMPTION), ("p", t.pumps, schemas.PUMP_INFLOW)):
        store.replace_partitioned(df, str(tmp_path / name), schema)
    meters = store.read_partitioned(spark, str(tmp_path / "m"), schemas.HOUSEHOLD_CONSUMPTION)
    pumps = store.read_partitioned(spark, str(tmp_path / "p"), schemas.PUMP_INFLOW)
    day = balance.day_balance(pumps, meters, "2025-03-15")
    text = day._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan" in line]
    partition_filters = [s[s.index("PartitionFilters: ["):].split("]", 1)[0] for s in scans]
    assert len(scans) == 2 and all("= 2025-03-15)" in f for f in partition_filters), partition_filters
    full = balance.water_balance(t.pumps, t.meters).where(F.col("date") == F.lit("2025-03-15").cast("date"))
    assert sorted(map(tuple, day.collect())) == sorted(map(tuple, full.collect()))


def test_any_text_survives_csv(spark, tmp_path):
    texts = [None, "", " ", "\x01", "null", '"', "a,b", "line\nbreak", "\\", "NaN"]
    df = spark.createDataFrame(list(enumerate(texts)), "n bigint, t string")
    csv.write_csv(df, str(tmp_path / "texts"))
    assert sorted(map(tuple, csv.read_csv(spark, str(tmp_path / "texts"), df.schema).collect())) == list(enumerate(texts))


def test_device_names_take_little_room_in_each_file(spark, tmp_path):
    day = spark.range(0, 80_000, 1, 8).selectExpr(
        "date'2025-03-01' AS date", "id div 10000 AS hour", "'Ward_A' AS village_ward",
        "format_string('MTR_%010d', id % 10000 * 7919 % 1000003) AS meter_id",
        "format_string('HH_%010d', id % 10000 * 7919 % 1000003) AS household_id", "1.5D AS liters_consumed")
    for write in (store.replace_partitioned, store.overwrite_partitions, store.replace_table):
        target = tmp_path / write.__name__
        write(day, str(target), schemas.HOUSEHOLD_CONSUMPTION)
        files = [p.stat().st_size for p in target.rglob("*.parquet")]
        assert len(files) == 8 and sum(files) < 10 * 80_000, (write.__name__, sum(files))

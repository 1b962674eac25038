"""Keep published report relations up to date from the days that landed lines touch.

A balance, a night flow or an hourly summary of one day depends on that day's readings
alone.  So after a merge only the touched date partitions of the stored readings are read
again, and only those partitions of the relations are replaced.  The demand ranking covers
all days; it is made from the stored hourly summaries, which are small, not from readings.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant import schemas
from hydrant.functions import bands
from hydrant.operators import balance, demand
from hydrant.plans import jobs
from hydrant.schemas import KEY_DAY
from hydrant.session import materialize
from hydrant.sources import feeds, store

HOURS = "meter_hours"
BY_DAY = ("v_water_balance", "v_midnight_flow", "v_waste_index")


class ReportStore:
    """Day-partitioned readings under ``root`` and the report relations kept beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, T.StructType] = {}  # of the relations built here; an empty one has no file to tell it

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def readings(self, kind: feeds.FeedKind, days: list[_dt.date] | None = None) -> DataFrame:
        """Stored readings, of ``days`` only where given: other partitions are not read."""
        name, schema = ("household_consumption", schemas.HOUSEHOLD_CONSUMPTION) if kind is feeds.METER else (
            "pump_inflow", schemas.PUMP_INFLOW)
        rows = store.read_partitioned(self.spark, self.path(name), schema)
        return rows if days is None else rows.where(F.col("date").isin(days))

    def relation(self, name: str) -> DataFrame:
        if name in self.schemas:
            return store.read_partitioned(self.spark, self.path(name), self.schemas[name])
        return self.spark.read.parquet(self.path(name))

    def compute(self, days: list[_dt.date] | None = None) -> dict[str, DataFrame]:
        """The relations that go by day, for ``days`` or for all readings, from the hourly meter summary.

        The summary is stored at once and read back, rather than written here and stored later:
        nothing compares it with the one before.
        """
        hours = balance.meter_hour_stats(self.readings(feeds.METER, days))
        self.schemas[HOURS] = hours.schema
        if days is None:
            store.replace_partitioned(hours, self.path(HOURS))
            hours = self.relation(HOURS)
        else:
            self.replace_days(HOURS, hours)
            hours = self.relation(HOURS).where(F.col("date").isin(days))
        days_balance = materialize(balance.balance_from_stats(self.readings(feeds.PUMP, days), hours), "balance",
                                   store.WRITE_OPTIONS)
        return {"v_water_balance": days_balance, "v_midnight_flow": demand.night_from_stats(hours),
                "v_waste_index": balance.waste_index(days_balance)}

    def build(self, pumps: DataFrame, meters: DataFrame) -> None:
        """Store the readings and all relations from scratch."""
        store.replace_partitioned(meters, self.path("household_consumption"), schemas.HOUSEHOLD_CONSUMPTION)
        store.replace_partitioned(pumps, self.path("pump_inflow"), schemas.PUMP_INFLOW)
        for name, rows in self.compute().items():
            store.replace_partitioned(rows, self.path(name))
            self.schemas[name] = rows.schema
        self.store_demand()

    def merge(self, feed: DataFrame, kind: feeds.FeedKind) -> list[_dt.date]:
        """Merge landed lines into the readings, quarantine invalid ones and return the dates touched."""
        name = "household_consumption" if kind is feeds.METER else "pump_inflow"
        merged, days = jobs.merge_lines(self.spark, feed, kind, self.path(name), self.path(f"quarantine/{kind.name}"))
        store.overwrite_partitions(merged, self.path(name), merged.schema)
        return days

    def replace_days(self, name: str, rows: DataFrame) -> None:
        store.overwrite_partitions(rows, self.path(name))

    def store_demand(self) -> None:
        store.replace_table(demand.demand_from_stats(self.relation(HOURS)), self.path("v_peak_demand"))


def _same(columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])


def compared(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Old and new rows side by side as structs ``old`` and ``new``; NULL keys match each other."""
    a = old.select(F.struct(*old.columns).alias("old"))
    b = new.select(F.struct(*old.columns).alias("new"))
    return a.join(b, _same(key), "full_outer")


def restate_balance(reports: ReportStore, meter_feed: DataFrame, pump_feed: DataFrame) -> DataFrame:
    """Merge landed lines, correct the stored balance and list the ward-days whose litres changed.

    ``change`` is ``added``, ``removed`` or ``changed``, with the old and the new figures
    side by side.  A run that stopped after merging may be started again: the published
    balance is replaced last, so the list is still complete.  Once it has been replaced,
    the same lines change nothing and the list is empty.
    """
    days = sorted({*reports.merge(meter_feed, feeds.METER), *reports.merge(pump_feed, feeds.PUMP)})
    new = materialize(balance.water_balance(reports.readings(feeds.PUMP, days), reports.readings(feeds.METER, days)),
                      "balance")
    old = reports.relation("v_water_balance").where(F.col("date").isin(days))
    both = compared(old, new, KEY_DAY).where(~_same(["total_pumped", "total_consumed"])
                                             | F.col("old").isNull() | F.col("new").isNull())
    figures = []
    for name, column in (("pumped", "total_pumped"), ("consumed", "total_consumed"), ("leakage_pct", "leakage_pct")):
        figures += [F.col(f"{side}.{column}").alias(f"{side}_{name}") for side in ("old", "new")]
    grades = [F.when(F.col(side).isNotNull(), bands.waste_category(F.col(f"{side}.leakage_pct")))
              .alias(f"{side}_category") for side in ("old", "new")]
    changes = materialize(both.select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in KEY_DAY],
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        .alias("change"), *figures, *grades), "restated")
    reports.replace_days("v_water_balance", new)
    return changes


def update_reports(reports: ReportStore, meter_feed: DataFrame, pump_feed: DataFrame) -> DataFrame:
    """Merge landed lines and bring the four stored relations up to date from the touched days.

    Returns one row per relation with its rows and how many were added, removed or changed.
    The relations end up equal to those of a full rebuild; the same lines a second time
    change nothing.
    """
    days = sorted({*reports.merge(meter_feed, feeds.METER), *reports.merge(pump_feed, feeds.PUMP)})
    new = reports.compute(days)
    before = {name: reports.relation(name).where(F.col("date").isin(days)) for name in BY_DAY}
    counts = {name: _changes(before[name], new[name], KEY_DAY) for name in BY_DAY}
    demand_before = materialize(reports.relation("v_peak_demand"), "demand")
    for name, rows in new.items():
        reports.replace_days(name, rows)
    reports.store_demand()
    counts["v_peak_demand"] = _changes(demand_before, reports.relation("v_peak_demand"), ["hour", "village_ward"])
    totals = store.row_counts({name: reports.relation(name) for name in jobs.REPORT_RELATIONS})
    changed = reduce(DataFrame.unionByName, [rows.withColumn("table_name", F.lit(name))
                                             for name, rows in counts.items()])
    return totals.join(changed, "table_name").select("table_name", "row_count", "added_rows", "removed_rows",
                                                     "changed_rows")


def _changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """How many rows were added, removed or changed; stored, as ``old`` is about to be replaced."""
    rest = [c for c in old.columns if c not in key]
    gone, fresh = F.col("new").isNull(), F.col("old").isNull()
    return materialize(compared(old, new, key).agg(
        F.count_if(fresh).alias("added_rows"), F.count_if(gone).alias("removed_rows"),
        F.count_if(~fresh & ~gone & ~_same(rest)).alias("changed_rows")), "changes")

"""The scheduled daily run of the ledger.

Steps, in order:

1. ``merge_meters`` / ``merge_pumps``: quarantine invalid landed lines and merge
   the valid ones into the day-partitioned readings tables (latest arrival per
   device-hour wins; only touched date partitions are rewritten);
2. ``report_relations``: rebuild the balance, night-flow, peak-demand and
   waste-index relations from the merged tables;
3. ``detection``: re-run anomaly detection for the dates the landed lines
   touched and replace only those date partitions of the flags;
4. ``report_tables``: rebuild the report tables of the report pages.

Every step is idempotent, and each completed step is recorded under
``<root>/_runs/<run_id>/``; a run restarted with the same ``run_id`` after a
failure skips the steps already recorded and redoes the rest.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.operators import balance
from hydrant.plans import explores, jobs, reports
from hydrant.sources import feeds, store

log = logging.getLogger("hydrant")

STEPS = ("merge_meters", "merge_pumps", "report_relations", "detection", "report_tables")

_STEP_SCHEMA = "step string, rows bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


class DailyRun:
    """One daily run over a ledger folder ``root`` that holds the stored tables."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _marker(self, step: str) -> str:
        return f"{self.root}/_runs/{self.run_id}/{step}"

    def done(self, step: str) -> bool:
        return _exists(self.spark, self._marker(step))

    def _record(self, step: str, rows: int) -> None:
        self.spark.createDataFrame([(step, rows)], _STEP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self._marker(step))

    def status(self) -> DataFrame:
        """One row per recorded step of this run: ``step, rows``."""
        found = [s for s in STEPS if self.done(s)]
        if not found:
            return self.spark.createDataFrame([], _STEP_SCHEMA)
        return self.spark.read.schema(_STEP_SCHEMA).parquet(*[self._marker(s) for s in found])

    def table(self, name: str, schema) -> DataFrame:
        return store.read_partitioned(self.spark, self.path(name), schema)

    def _merge(self, step: str, kind: feeds.FeedKind, name: str, schema, feed: DataFrame) -> None:
        """Merge one feed; the merged partitions are stored and recorded before any stored one is replaced.

        A run stopped while partitions are replaced publishes the stored ones
        again, rather than merging into a table that is half replaced.
        """
        merged = self._marker(f"{step}_partitions")
        if not self.done(f"{step}_ready"):
            new = jobs.merged_partitions(self.spark, feed, kind, self.path(name), self.path(f"quarantine/{kind.name}"),
                                         self.run_id)
            store.replace_table(new, merged, schema)
            self._record(f"{step}_ready", 0)
        store.overwrite_partitions(store.read_stored(self.spark, merged, schema), self.path(name), schema)
        self._record(step, self.table(name, schema).count())

    def run(self, meter_feed: DataFrame, pump_feed: DataFrame, first_day: str | None = None,
            last_day: str | None = None) -> DataFrame:
        """Run the steps not yet recorded; returns the recorded steps with their row counts.

        Detection covers the dates of the landed lines, from ``first_day`` to
        ``last_day`` where these are given.
        """
        spark = self.spark
        for step, kind, name, schema, feed in (
            ("merge_meters", feeds.METER, "household_consumption", schemas.HOUSEHOLD_CONSUMPTION, meter_feed),
            ("merge_pumps", feeds.PUMP, "pump_inflow", schemas.PUMP_INFLOW, pump_feed),
        ):
            if not self.done(step):
                self._merge(step, kind, name, schema, feed)
        meters = self.table("household_consumption", schemas.HOUSEHOLD_CONSUMPTION)
        pumps = self.table("pump_inflow", schemas.PUMP_INFLOW)
        if not self.done("report_relations"):
            counts = jobs.refresh_report_tables(spark, pumps, meters, self.path("relations"))
            self._record("report_relations", int(counts.agg(F.sum("row_count")).first()[0] or 0))
        if not self.done("detection"):
            touched = feeds.valid_readings(feeds.checked(meter_feed, feeds.METER), feeds.METER).select("date") \
                .unionByName(feeds.valid_readings(feeds.checked(pump_feed, feeds.PUMP), feeds.PUMP).select("date"))
            if first_day is not None:
                touched = touched.where(F.col("date") >= F.lit(first_day).cast("date"))
            if last_day is not None:
                touched = touched.where(F.col("date") <= F.lit(last_day).cast("date"))
            flags = jobs.replace_flags(spark, pumps, meters, self.path("anomaly_flags"), touched)
            self._record("detection", flags.count())
        if not self.done("report_tables"):
            bal = spark.read.parquet(self.path("relations/v_water_balance"))
            waste = spark.read.parquet(self.path("relations/v_waste_index"))
            night = spark.read.parquet(self.path("relations/v_midnight_flow"))
            flags = self.table("anomaly_flags", schemas.ANOMALY_FLAGS)
            tables = {
                "executive_summary": reports.executive_summary(bal),
                "leakage_heatmap": reports.leakage_heatmap(waste),
                "night_leak_summary": reports.night_leak_summary(night),
                "anomaly_summary_by_type": reports.anomaly_summary_by_type(flags),
                "explore_balance_by_ward": explores.explore_balance_by_ward(balance.with_waste(bal), flags),
                "demand_profile": reports.demand_profile(spark.read.parquet(self.path("relations/v_peak_demand"))),
            }
            total = 0
            for name, df in tables.items():
                store.replace_table(df, self.path(f"reports/{name}"))
                total += spark.read.parquet(self.path(f"reports/{name}")).count()
            self._record("report_tables", total)
        return self.status()


def prepare(spark: SparkSession, root: str, meters: DataFrame, pumps: DataFrame, flags: DataFrame) -> None:
    """Create the ledger folder's stored tables from snapshots when they do not exist yet."""
    for name, df, schema in (("household_consumption", meters, schemas.HOUSEHOLD_CONSUMPTION),
                             ("pump_inflow", pumps, schemas.PUMP_INFLOW),
                             ("anomaly_flags", flags, schemas.ANOMALY_FLAGS)):
        path = f"{root.rstrip('/')}/{name}"
        if not _exists(spark, path):
            store.replace_partitioned(df, path, schema)


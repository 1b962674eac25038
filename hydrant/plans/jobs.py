"""Table-maintaining jobs of the ledger: loads, quarantine, merges, re-runs and refreshes.

Every job writes with Spark's own overwrite modes and is idempotent: running
it again after a failure, with the same inputs, leaves the same tables.  Jobs
that overwrite data they also read first cut the lineage by writing the new
content as a table in the session's shared checkpoint folder.  Merges do so for
the rows they change only: Spark replaces partitions after all rows are written.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.functions import keysets
from hydrant.operators import anomalies, balance, demand
from hydrant.session import materialize
from hydrant.sources import feeds, store
from hydrant.sources.tables import conform

log = logging.getLogger("hydrant")

NAMESPACE = "ledger"
QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string, raw_value string"


def _table_schema(kind: feeds.FeedKind):
    return schemas.HOUSEHOLD_CONSUMPTION if kind is feeds.METER else schemas.PUMP_INFLOW


def _table_name(kind: feeds.FeedKind) -> str:
    return "household_consumption" if kind is feeds.METER else "pump_inflow"


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "merge", store.WRITE_OPTIONS)


def load_readings(spark: SparkSession, feed: DataFrame, kind: feeds.FeedKind, target: str,
                  namespace: str = NAMESPACE) -> DataFrame:
    """Parse landed lines, skip invalid ones and replace the day-partitioned readings table.

    Returns the written table.  The namespace is created when missing and the
    table registered in it; the number of rows written is logged.
    """
    rows = feeds.valid_readings(feeds.checked(feed, kind), kind)
    store.replace_partitioned(rows, target, _table_schema(kind))
    store.register_table(spark, namespace, _table_name(kind), target, _table_schema(kind), "date")
    written = store.read_partitioned(spark, target, _table_schema(kind))
    log.info("%s rows written: %d", _table_name(kind), written.count())
    return written


def quarantine(spark: SparkSession, feed: DataFrame, kind: feeds.FeedKind, target: str | None = None,
               batch_id: str | None = None, checked: DataFrame | None = None) -> DataFrame:
    """The landed lines the load rejects, each with its first broken rule.

    When ``target`` is given the lines are appended to the quarantine table
    there, one folder per ``batch_id`` written in overwrite mode, so a retried
    batch replaces its own output instead of appending twice.  Counts per
    reason are logged.  ``checked`` reuses lines already checked by the caller, which
    may hold copies.
    """
    if checked is None:
        checked = feeds.checked(feed, kind, distinct_lines=False)
    bad = feeds.rejected_lines(checked).dropDuplicates(feeds.LINE_KEY)
    if target is not None:
        batch = batch_id or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        bad.write.mode("overwrite").parquet(f"{target}/batch={batch}")
        bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/batch={batch}")
    store.log_counts(f"{kind.name} quarantine", bad.groupBy("reason").count())
    return bad


def merge_lines(spark: SparkSession, feed: DataFrame, kind: feeds.FeedKind, target: str,
                quarantine_target: str | None = None, batch_id: str | None = None) -> tuple[DataFrame, list[_dt.date]]:
    """The new content of every date partition of ``target`` that landed lines touch, and those dates.

    For each (date, hour, device) of the valid lines the line with the greatest
    (received_at, source_file, line_no) is kept.  Stored rows with that key are
    left out (repeats included) and the kept line added; the other stored rows
    of those dates stay exactly as they are.  Rejected lines go to
    ``quarantine_target`` under ``batch_id``.  Nothing is replaced yet.  The rows are
    read from ``target`` when they are written; a dynamic overwrite of ``target``
    removes old partitions only after that, and the rows can't be read again then.
    """
    schema = _table_schema(kind)
    # Lines are checked once; quarantine and merge both read the checked table.
    # Each of them drops the copies of a line.
    checked = _cut(feeds.checked(feed, kind, distinct_lines=False))
    quarantine(spark, feed, kind, quarantine_target, batch_id, checked)
    latest = _cut(conform(feeds.latest_per_key(feeds.valid_readings(checked, kind, with_arrival=True), kind), schema))
    key = ["date", "hour", kind.device]
    # At most one row per calendar day.
    days = [row["date"] for row in latest.select("date").distinct().collect()]
    affected = store.read_partitioned(spark, target, schema).where(F.col("date").isin(days))
    # Most stored rows have no landed line and stay where they lie; only the others are shuffled.
    landed = latest.count()
    blocks = keysets.block_count(landed)
    kept, candidates = keysets.split_by_bits(affected, key, _cut(keysets.key_bits(latest, key, blocks)), blocks)
    # Landed keys grow with the feed, so they are merged, not broadcast.
    marked = _cut(candidates.join(latest.select(*key, F.lit(True).alias("_landed")).hint("merge"), key, "left"))
    replaced = marked.where("_landed").groupBy(*key).count().agg(
        F.count(F.lit(1)).alias("keys"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).first()
    log.info("%s merge: %d to insert, %d stored rows to replace", _table_name(kind), landed - replaced["keys"],
             replaced["rows"])
    columns = kind.table_columns
    return kept.select(*columns).unionByName(marked.where(F.col("_landed").isNull()).select(*columns)).unionByName(
        latest.select(*columns)), days


def merged_partitions(spark: SparkSession, feed: DataFrame, kind: feeds.FeedKind, target: str,
                      quarantine_target: str | None = None, batch_id: str | None = None) -> DataFrame:
    """The rows of :func:`merge_lines` alone."""
    return merge_lines(spark, feed, kind, target, quarantine_target, batch_id)[0]


def merged_view(stored: DataFrame, feed: DataFrame, kind: feeds.FeedKind) -> DataFrame:
    """``stored`` as :func:`upsert_readings` would leave it, without writing anything."""
    latest = _cut(feeds.latest_per_key(feeds.valid_readings(feeds.checked(feed, kind), kind, with_arrival=True), kind))
    key = ["date", "hour", kind.device]
    return stored.join(latest.select(*key), key, "left_anti").select(*kind.table_columns).unionByName(
        latest.select(*kind.table_columns))


def upsert_readings(spark: SparkSession, feed: DataFrame, kind: feeds.FeedKind, target: str,
                    quarantine_target: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Merge landed lines into a day-partitioned readings table; the latest arrival per device-hour wins.

    Only the date partitions holding kept lines are rewritten.  Merging the same
    lines twice gives the same table.  A run that must survive a stop while
    partitions are replaced stores :func:`merged_partitions` first, as the daily
    run does.
    """
    schema = _table_schema(kind)
    store.overwrite_partitions(merged_partitions(spark, feed, kind, target, quarantine_target, batch_id), target,
                               schema)
    return store.read_partitioned(spark, target, schema)


def replace_flags(spark: SparkSession, pumps: DataFrame, meters: DataFrame, target: str, days: DataFrame) -> DataFrame:
    """Re-detect anomalies for the dates in ``days`` (one ``date`` column) and replace only those partitions.

    Detection runs on the feature rows of those dates only.  Partitions of other
    dates (and the NULL-date partition) are not touched; a stored date that gets
    no flag any more is overwritten with an empty partition.
    """
    days = days.where(F.col("date").isNotNull()).distinct()
    d = anomalies.detect(pumps.join(days, "date", "left_semi"), meters.join(days, "date", "left_semi"))
    new = _cut(anomalies.flags_frame(d))
    # At most one row per stored day that lost all its flags.
    cleared = (store.read_partitioned(spark, target, schemas.ANOMALY_FLAGS).select("date").distinct()
               .join(days, "date", "left_semi").join(new.select("date").distinct(), "date", "left_anti").collect())
    store.overwrite_partitions(new, target, schemas.ANOMALY_FLAGS)
    empty = spark.createDataFrame([], schemas.ANOMALY_FLAGS).drop("date")
    for row in cleared:
        empty.write.mode("overwrite").parquet(f"{target}/date={row['date'].isoformat()}")
    return store.read_partitioned(spark, target, schemas.ANOMALY_FLAGS)


def rerun_flags(spark: SparkSession, pumps: DataFrame, meters: DataFrame, target: str,
                first: _dt.date | str, last: _dt.date | str) -> DataFrame:
    """:func:`replace_flags` for every date from ``first`` to ``last``."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day"))).alias("date"))
    inside = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return replace_flags(spark, pumps.where(inside), meters.where(inside), target, days)


REPORT_RELATIONS = ("v_water_balance", "v_midnight_flow", "v_peak_demand", "v_waste_index")


def register_views(spark: SparkSession, pumps: DataFrame, meters: DataFrame) -> None:
    """Create or replace the four report relations as session views; ``v_waste_index`` reads ``v_water_balance``.

    Views are lazy: each query over them plans from the base tables again.
    """
    balance.water_balance(pumps, meters).createOrReplaceTempView("v_water_balance")
    demand.midnight_flow(meters).createOrReplaceTempView("v_midnight_flow")
    demand.peak_demand(meters).createOrReplaceTempView("v_peak_demand")
    balance.waste_index(spark.table("v_water_balance")).createOrReplaceTempView("v_waste_index")


def refresh_report_tables(spark: SparkSession, pumps: DataFrame, meters: DataFrame, root: str,
                          namespace: str = NAMESPACE) -> DataFrame:
    """Rebuild the four report relations as stored tables and return their row counts.

    ``v_waste_index`` is computed from the stored ``v_water_balance``.  Each
    relation is registered in ``namespace`` and as a temporary view.
    """
    store.ensure_namespace(spark, namespace)
    # The meter table is read once; all three relations derive from its ward-hour summary.
    stats = materialize(balance.meter_hour_stats(meters), "meter_hours")
    built = {
        "v_water_balance": balance.balance_from_stats(pumps, stats),
        "v_midnight_flow": demand.night_from_stats(stats),
        "v_peak_demand": demand.demand_from_stats(stats),
    }
    counts = {}
    for name, df in built.items():
        path = f"{root}/{name}"
        store.replace_table(df, path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        store.register_table(spark, namespace, name, path)
        counts[name] = stored
    waste_path = f"{root}/v_waste_index"
    store.replace_table(balance.waste_index(spark.read.parquet(f"{root}/v_water_balance")), waste_path)
    waste = spark.read.parquet(waste_path)
    waste.createOrReplaceTempView("v_waste_index")
    store.register_table(spark, namespace, "v_waste_index", waste_path)
    counts["v_waste_index"] = waste
    return store.row_counts(counts)

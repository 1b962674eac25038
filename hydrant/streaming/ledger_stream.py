"""Continuous ingestion of landed meter and pump lines with Structured Streaming.

Landed CSV lines (already in columnar files, every field text) are read as a
file stream with a declared schema.  Each micro-batch, in ``foreachBatch``:

1. checks every line once (the rules of the batch loads);
2. writes rejected lines to ``quarantine/feed=<feed>/batch=<id>``;
3. writes valid readings to ``<feed>_readings/batch=<id>/date=<day>``;
4. recomputes the derived relations for the days the batch touched
   and overwrites just those partitions.

Exactly once: a micro-batch that is retried after a failure (Spark re-runs
it with the same id and the same files, as recorded in the checkpoint)
overwrites its own folders, so nothing is applied twice, and the source's
checkpointed progress means no file is skipped or read again.

Merge on read: the current reading of a device-hour is the valid line with
the greatest (received_at, source_file, line_no) over all batch folders.  That
order belongs to the lines themselves, so the result is the same for any
number of batches and any order of files, and no late line is ever dropped.
Derived partitions are recomputed from those current readings, so the last
recomputation of a day reflects every line received for it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hydrant import schemas
from hydrant.functions.exact import from_units, to_units
from hydrant.operators import demand
from hydrant.operators.hourly import UNCLASSIFIED, rule_label
from hydrant.sources import feeds

# Derived relations a ledger stream can keep up to date.
HOURLY_LOSS = "hourly_loss"
NIGHT_FLOW = "night_flow"

_READINGS = {"meter": "meter_readings", "pump": "pump_readings"}


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one ledger stream under ``root`` (a shared, durable location)."""

    root: str

    def readings(self, kind: feeds.FeedKind) -> str:
        return f"{self.root}/{_READINGS[kind.name]}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def derived(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _feed_schema(kind: feeds.FeedKind) -> T.StructType:
    return schemas.METER_FEED if kind is feeds.METER else schemas.PUMP_FEED


def _readings_schema(kind: feeds.FeedKind) -> T.StructType:
    base = schemas.HOUSEHOLD_CONSUMPTION if kind is feeds.METER else schemas.PUMP_INFLOW
    return T.StructType(base.fields + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ])


# Both feeds travel in one stream under a common all-text line layout.
def _to_common(lines: DataFrame, kind: feeds.FeedKind) -> DataFrame:
    null = F.lit(None).cast("string")
    return lines.select(
        F.lit(kind.name).alias("feed"), "source_file", "line_no", "received_at", "date", "hour", "village_ward",
        F.col(kind.device).alias("device_id"),
        F.col("household_id") if kind is feeds.METER else null.alias("household_id"),
        F.col(kind.litres).alias("litres"),
        F.col("power_kwh") if kind is feeds.PUMP else null.alias("power_kwh"),
    )


def _from_common(lines: DataFrame, kind: feeds.FeedKind) -> DataFrame:
    cols = [F.col(c) for c in ("source_file", "line_no", "received_at", "date", "hour", "village_ward")]
    cols.append(F.col("device_id").alias(kind.device))
    if kind is feeds.METER:
        cols += [F.col("household_id"), F.col("litres").alias(kind.litres)]
    else:
        cols += [F.col("litres").alias(kind.litres), F.col("power_kwh")]
    return lines.where(F.col("feed") == kind.name).select(*cols)


# --- reading the stream's tables -----------------------------------------------------------

def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # a stream that has not written yet has no folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def _base_path(layout: StreamLayout, kind: feeds.FeedKind) -> str:
    return f"{layout.readings(kind)}_base"


def _latest_base(spark: SparkSession, layout: StreamLayout, kind: feeds.FeedKind) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot and the last batch it covers (-1 when there is none)."""
    try:
        finished = spark.read.schema("upto bigint").parquet(f"{_base_path(layout, kind)}/finished")
        upto = finished.agg(F.max("upto")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, -1
        raise
    if upto is None:
        return None, -1
    base = spark.read.schema(_readings_schema(kind)).parquet(f"{_base_path(layout, kind)}/upto={int(upto)}")
    return base, int(upto)


def current_readings(spark: SparkSession, layout: StreamLayout, kind: feeds.FeedKind,
                     days: list[_dt.date] | None = None) -> DataFrame:
    """The latest valid reading per device-hour (merge on read).

    Reads the newest compacted snapshot, if any, plus the batch folders after
    it (batch partitions are pruned by the filter).  ``days`` restricts the scan to
    those date partitions.  It is a filter, not a join: a join would deal the readings
    by date, and most lines of a feed are of one day.
    """
    base, upto = _latest_base(spark, layout, kind)
    raw = _read_batches(spark, layout.readings(kind), _readings_schema(kind))
    raw = raw.where(F.col("batch") > F.lit(upto)).drop("batch")
    if base is not None:
        raw = base.unionByName(raw)
    if days is not None:
        raw = raw.where(F.col("date").isin(days))
    latest = feeds.latest_per_key(raw, kind)
    return latest.select(*kind.table_columns, "received_at")


def compact(spark: SparkSession, layout: StreamLayout, kind: feeds.FeedKind) -> int:
    """Write the current readings as a new snapshot covering every batch so far; returns that batch id.

    Later reads start from the snapshot and merge only newer batch folders, so
    their cost stops growing with the stream's age.  Nothing is deleted: older
    snapshots and batch folders are simply no longer read.  A snapshot counts only
    once its end is recorded, so one that was stopped half-way is written again.
    ``start(compact_every=...)`` runs it after every so many micro-batches; a
    scheduled job may run it between two, but not beside one.
    """
    batches = _read_batches(spark, layout.readings(kind), _readings_schema(kind))
    last = batches.agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    base, upto = _latest_base(spark, layout, kind)
    if upto >= last:
        return upto
    raw = batches.where(F.col("batch") <= F.lit(last)).where(F.col("batch") > F.lit(upto)).drop("batch")
    if base is not None:
        raw = base.unionByName(raw)
    snapshot = feeds.latest_per_key(raw, kind)
    snapshot.write.mode("overwrite").partitionBy("date").parquet(f"{_base_path(layout, kind)}/upto={int(last)}")
    spark.createDataFrame([(int(last),)], "upto bigint").coalesce(1).write.mode("append").parquet(
        f"{_base_path(layout, kind)}/finished")
    return int(last)


def quarantined_lines(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every rejected line once: ``feed, source_file, line_no, reason, raw_value``."""
    schema = T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()), T.StructField("raw_value", T.StringType()),
        T.StructField("feed", T.StringType()), T.StructField("batch", T.LongType())])
    # feed and batch are the partition folders feed=<feed>/batch=<id>.
    try:
        q = spark.read.schema(schema).parquet(layout.quarantine)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            q = spark.createDataFrame([], schema)
        else:
            raise
    return q.dropDuplicates(["feed", "source_file", "line_no"]).select(
        "feed", "source_file", "line_no", "reason", "raw_value")


HOURLY_LOSS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("hour", T.LongType()),
    T.StructField("village_ward", T.StringType()), T.StructField("pumped", T.DoubleType()),
    T.StructField("consumed", T.DoubleType()), T.StructField("loss", T.DoubleType()),
    T.StructField("p_units", T.LongType()), T.StructField("c_units", T.LongType()),
])

NIGHT_FLOW_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("village_ward", T.StringType()),
    T.StructField("midnight_consumption", T.DoubleType()), T.StructField("active_meters_at_night", T.LongType()),
    T.StructField("leak_status", T.StringType()),
])


def _read_derived(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def hourly_loss_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per ward-hour with pump readings: pumped, consumed (NULL when no meter reading) and loss."""
    return _read_derived(spark, layout.derived(HOURLY_LOSS), HOURLY_LOSS_SCHEMA).select(
        "date", "hour", "village_ward", "pumped", "consumed", "loss")


def anomaly_rules_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Ward-hours of the hourly loss whose rule label is not ``unclassified``.

    Labels are applied when read, so a ward-hour whose later lines make it
    ordinary simply stops being listed: the label is retracted.
    """
    t = _read_derived(spark, layout.derived(HOURLY_LOSS), HOURLY_LOSS_SCHEMA)
    labelled = t.select("date", "hour", "village_ward", "pumped", "consumed",
                        rule_label(F.col("hour"), F.col("p_units"), F.col("c_units")).alias("anomaly_type"))
    return labelled.where(F.col("anomaly_type") != F.lit(UNCLASSIFIED))


def night_flow_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return _read_derived(spark, layout.derived(NIGHT_FLOW), NIGHT_FLOW_SCHEMA)


# --- derived relations ---------------------------------------------------------------------

def hourly_loss_of(pumps: DataFrame, meters: DataFrame) -> DataFrame:
    """Per ward-hour with at least one pump reading: exact pumped and consumed sums and the loss."""
    key = ["date", "hour", "village_ward"]
    p = pumps.groupBy(*key).agg(F.sum(to_units(F.col("liters_pumped"))).alias("p_units"))
    m = meters.groupBy(*key).agg(F.sum(to_units(F.col("liters_consumed"))).alias("c_units"))
    j = p.join(m, key, "left")
    return j.select(*key, from_units(F.col("p_units")).alias("pumped"), from_units(F.col("c_units")).alias("consumed"),
                    from_units(F.col("p_units") - F.col("c_units")).alias("loss"), "p_units", "c_units")


def _refresh_hourly_loss(spark: SparkSession, layout: StreamLayout, days: list[_dt.date]) -> None:
    loss = hourly_loss_of(current_readings(spark, layout, feeds.PUMP, days),
                          current_readings(spark, layout, feeds.METER, days))
    # Whole days: a folder per hour would make hundreds of tiny files in every micro-batch.
    (loss.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(layout.derived(HOURLY_LOSS)))


def _refresh_night_flow(spark: SparkSession, layout: StreamLayout, days: list[_dt.date]) -> None:
    meters = current_readings(spark, layout, feeds.METER, days)
    night = demand.midnight_flow(meters)
    (night.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(layout.derived(NIGHT_FLOW)))


# --- the stream ----------------------------------------------------------------------------

BatchHook = Callable[[int, str], None]


def _process(spark: SparkSession, layout: StreamLayout, kinds: Sequence[feeds.FeedKind], outputs: Sequence[str],
             hook: BatchHook | None, compact_every: int | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cached = [batch]
        try:
            touched = []
            for kind in kinds:
                # A batch may be a few large files; its lines are spread, as checking them takes most of the time.
                lines = _from_common(batch, kind).repartition(*feeds.LINE_KEY)
                # Both writes below read the checked lines; a lost executor recomputes them from the batch.  Copies of a
                # line are dropped when the tables are read, as they may also lie in different batches.
                checked = feeds.checked(lines, kind, distinct_lines=False).persist()
                cached.append(checked)
                bad = feeds.rejected_lines(checked)
                bad.write.mode("overwrite").parquet(f"{layout.quarantine}/feed={kind.name}/batch={batch_id}")
                good = feeds.valid_readings(checked, kind, with_arrival=True)
                # Files follow the size of a day, not the number of tasks times days.
                (good.hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
                 .parquet(f"{layout.readings(kind)}/batch={batch_id}"))
                touched.append(good.select("date", "hour"))
            if hook is not None:
                hook(batch_id, "ingested")
            if touched and outputs:
                hours = touched[0]
                for t in touched[1:]:
                    hours = hours.unionByName(t)
                # The touched hours of one micro-batch are bounded by its calendar span (days x 24).
                hours = hours.distinct().collect()
                days = sorted({row["date"] for row in hours})
                if HOURLY_LOSS in outputs and days:
                    _refresh_hourly_loss(spark, layout, days)
                if NIGHT_FLOW in outputs:
                    first, last = demand.NIGHT_HOURS
                    night_days = sorted({row["date"] for row in hours if first <= row["hour"] <= last})
                    if night_days:
                        _refresh_night_flow(spark, layout, night_days)
            if compact_every and (batch_id + 1) % compact_every == 0:
                for kind in kinds:
                    compact(spark, layout, kind)
            if hook is not None:
                hook(batch_id, "derived")
        finally:
            for df in cached:
                df.unpersist()

    return run


def start(
    spark: SparkSession,
    layout: StreamLayout,
    meter_landing: str | None = None,
    pump_landing: str | None = None,
    outputs: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    hook: BatchHook | None = None,
    name: str | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Start a ledger stream over the landing folders given.

    ``available_now`` processes every landed file and stops (scheduled runs);
    otherwise ``processing_time`` sets the trigger interval of a continuous
    run.  ``hook(batch_id, stage)`` is called after the ingest writes and after
    the derived refresh of each micro-batch.  After every ``compact_every``
    micro-batches the current readings are written as one snapshot.
    """
    kinds, parts = [], []
    for kind, landing in ((feeds.METER, meter_landing), (feeds.PUMP, pump_landing)):
        if landing is None:
            continue
        reader = spark.readStream.schema(_feed_schema(kind))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(_to_common(reader.parquet(landing), kind))
        kinds.append(kind)
    if not parts:
        raise ValueError("a ledger stream needs at least one landing folder")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    writer = lines.writeStream.foreachBatch(_process(spark, layout, kinds, outputs, hook, compact_every)).option(
        "checkpointLocation", layout.checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed everything landed; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err

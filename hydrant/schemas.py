"""Declared schemas of the ledger tables.

Every column is nullable: the sources carry no constraints, so no operator may
assume a key is unique or a reading is present.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_HOUR = ["date", "hour", "village_ward"]
KEY_DAY = ["date", "village_ward"]

PUMP_INFLOW = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.LongType()),
    T.StructField("village_ward", T.StringType()),
    T.StructField("pump_id", T.StringType()),
    T.StructField("liters_pumped", T.DoubleType()),
    T.StructField("power_kwh", T.DoubleType()),
])

HOUSEHOLD_CONSUMPTION = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.LongType()),
    T.StructField("village_ward", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("household_id", T.StringType()),
    T.StructField("liters_consumed", T.DoubleType()),
])

ANOMALY_FLAGS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.LongType()),
    T.StructField("village_ward", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("ml_confidence", T.DoubleType()),
])

# Raw landed CSV lines: every field still text.
_FEED_HEAD = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("village_ward", T.StringType()),
]

METER_FEED = T.StructType(_FEED_HEAD + [
    T.StructField("meter_id", T.StringType()),
    T.StructField("household_id", T.StringType()),
    T.StructField("liters_consumed", T.StringType()),
])

PUMP_FEED = T.StructType(_FEED_HEAD + [
    T.StructField("pump_id", T.StringType()),
    T.StructField("liters_pumped", T.StringType()),
    T.StructField("power_kwh", T.StringType()),
])

FAULT_PLAN = T.StructType([
    T.StructField("fault_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("village_ward", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("fault_date", T.DateType()),
    T.StructField("hour_from", T.LongType()),
    T.StructField("hour_to", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "pump_inflow": PUMP_INFLOW,
    "household_consumption": HOUSEHOLD_CONSUMPTION,
    "anomaly_flags": ANOMALY_FLAGS,
    "meter_feed": METER_FEED,
    "pump_feed": PUMP_FEED,
    "fault_plan": FAULT_PLAN,
}

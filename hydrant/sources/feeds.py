"""Parsing landed meter and pump CSV lines.

Landed lines arrive with every field as text.  Each line is checked once, in a
single projection, and either conformed into a typed reading or given the
first rule it breaks.  The same checks serve the batch loads, the quarantine
lists, the merges and the streams, so a line is always either loaded or
quarantined, never both.

Rules, in order: ``bad_date`` (empty, unparseable or impossible date; only
``yyyy-mm-dd`` and ``dd/mm/yyyy``), ``bad_hour`` (integer 0 to 23, leading zeros
and a trailing ``.0`` allowed), ``missing_ward``, ``missing_meter`` /
``missing_pump``, ``bad_liters`` (must be a finite number of at least 0 once a
decimal comma becomes a point).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.text import blank_to_null, conform_ward, parse_date, parse_hour, parse_number

LINE_KEY = ["source_file", "line_no"]


@dataclass(frozen=True)
class FeedKind:
    name: str            # 'meter' or 'pump'
    device: str          # device id column
    litres: str          # litres column
    missing_device: str  # reason code for an empty device id
    table_columns: tuple[str, ...]


METER = FeedKind("meter", "meter_id", "liters_consumed", "missing_meter",
                 ("date", "hour", "village_ward", "meter_id", "household_id", "liters_consumed"))
PUMP = FeedKind("pump", "pump_id", "liters_pumped", "missing_pump",
                ("date", "hour", "village_ward", "pump_id", "liters_pumped", "power_kwh"))


def checked(feed: DataFrame, kind: FeedKind, distinct_lines: bool = True) -> DataFrame:
    """Every landed line (each ``(source_file, line_no)`` once) with parsed fields and its reason.

    ``reason`` is NULL for a valid line.  Copies of a line are identical, so
    which copy survives the de-duplication does not matter.
    """
    lines = feed.dropDuplicates(LINE_KEY) if distinct_lines else feed
    d = parse_date(F.col("date"))
    h = parse_hour(F.col("hour"))
    ward = blank_to_null(F.col("village_ward"))
    dev = blank_to_null(F.col(kind.device))
    litres = parse_number(F.col(kind.litres))
    reason = (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(h.isNull(), F.lit("bad_hour"))
        .when(ward.isNull(), F.lit("missing_ward"))
        .when(dev.isNull(), F.lit(kind.missing_device))
        .when(litres.isNull() | (litres < 0), F.lit("bad_liters"))
    )
    extra = []
    if kind is METER:
        extra.append(blank_to_null(F.col("household_id")).alias("household_id"))
    else:
        extra.append(parse_number(F.col("power_kwh")).alias("power_kwh"))
    return lines.select(
        "source_file", "line_no", "received_at",
        d.alias("date"), h.alias("hour"),
        conform_ward(F.col("village_ward")).alias("village_ward"),
        F.upper(F.trim(F.col(kind.device))).alias(kind.device),
        litres.alias(kind.litres),
        *extra,
        reason.alias("reason"),
        F.col(kind.litres).alias("raw_litres"),
    )


def valid_readings(checked_lines: DataFrame, kind: FeedKind, with_arrival: bool = False) -> DataFrame:
    """Valid lines as typed readings in the table's column order (plus arrival columns on request)."""
    cols = list(kind.table_columns)
    if with_arrival:
        cols += ["received_at", "source_file", "line_no"]
    return checked_lines.where(F.col("reason").isNull()).select(*cols)


def rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Invalid lines: ``source_file, line_no, reason, raw_value`` (litres text for ``bad_liters``)."""
    return checked_lines.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason",
        F.when(F.col("reason") == "bad_liters", F.col("raw_litres")).alias("raw_value"),
    )


def latest_per_key(readings: DataFrame, kind: FeedKind) -> DataFrame:
    """For each (date, hour, device) the reading with the greatest (received_at, source_file, line_no).

    A single aggregate with ``max_by`` over a struct: partial aggregation keeps
    one candidate per key and map task, so repeated re-sends of a key never
    travel the shuffle more than once per task.
    """
    key = ["date", "hour", kind.device]
    rest = [c for c in (*kind.table_columns, "received_at", "source_file", "line_no") if c not in key]
    order = F.struct("received_at", "source_file", "line_no")
    best = readings.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("b"))
    return best.select(*key, *[F.col(f"b.{c}").alias(c) for c in rest]).select(
        *kind.table_columns, "received_at", "source_file", "line_no")

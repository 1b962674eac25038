"""Hourly loss, model features and rule labels for anomaly detection.

The feature row is a ward-hour *and pumped volume*: pump rows of one ward-hour
with equal volume merge into one row, and each row is charged the whole
metered consumption of its hour (times the number of pump rows merged into
it).  This is how the detection job has always prepared its input, and the
stored flags are keyed the same way, so it is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions.exact import LITRE_SCALE, from_units, nan_to_null, to_units
from hydrant.operators.balance import meter_hours
from hydrant.schemas import KEY_HOUR

FEATURE_KEY = ["date", "hour", "village_ward", "liters_pumped"]

# Model features, in model order.
FEATURES = ["liters_pumped", "total_consumed", "loss", "loss_ratio", "hour_sin", "hour_cos", "is_night"]

# Labels of the rule-based classifier.
MIDNIGHT_FLOW = "midnight_flow"
METER_SPIKE = "meter_spike"
PUMP_DROPOUT = "pump_dropout"
UNCLASSIFIED = "unclassified"


def loss_units(pumps: DataFrame, meters: DataFrame, scale: int = LITRE_SCALE) -> DataFrame:
    """Feature rows in exact units of ``10**-scale`` litres: key, ``p_units``, ``c_units`` (k times the hour's sum)."""
    p = pumps.select(*KEY_HOUR, nan_to_null(F.col("liters_pumped")).alias("liters_pumped"))
    grouped = p.groupBy(*FEATURE_KEY).agg(F.count(F.lit(1)).alias("k"))
    joined = grouped.join(meter_hours(meters, scale=scale), KEY_HOUR, "left")
    return joined.select(
        *FEATURE_KEY,
        to_units(F.col("liters_pumped"), scale).alias("p_units"),
        (F.col("c_units") * F.col("k")).alias("c_units"),
    )


def hourly_loss(pumps: DataFrame, meters: DataFrame) -> DataFrame:
    """Per ward-hour and pumped volume: litres metered in that hour and the loss.

    One row per distinct (date, hour, village_ward, liters_pumped) of the pump
    rows (NaN as NULL).  With k pump rows in the group and S the hour's metered
    sum, ``total_consumed = k * S`` and ``loss = liters_pumped - total_consumed``.
    """
    u = loss_units(pumps, meters)
    return u.select(
        *FEATURE_KEY,
        from_units(F.col("c_units")).alias("total_consumed"),
        from_units(F.col("p_units") - F.col("c_units")).alias("loss"),
    )


def is_night(hour: Column) -> Column:
    """1 for hours 22 to 24 or 0 to 5, inclusive; else 0 (NULL hour too)."""
    return F.when(hour.between(22, 24) | hour.between(0, 5), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def cyclical(hour: Column, period: int = 24) -> tuple[Column, Column]:
    """Sine and cosine of the hour on a ``period``-hour circle; 0 for a NULL hour."""
    angle = hour.cast("double") * F.lit(2 * math.pi / period)
    return F.coalesce(F.sin(angle), F.lit(0.0)), F.coalesce(F.cos(angle), F.lit(0.0))


def with_features(hourly: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the seven unscaled model features to hourly-loss rows.

    Features are derived from the raw values and only then filled: NULL or
    undefined becomes 0, so an unmetered hour has loss 0.  The raw columns are
    replaced by their filled values; the raw pumped volume stays available as
    ``pumped_key`` and any ``keep`` columns pass through.
    """
    ratio = F.try_divide(F.col("loss"), F.col("liters_pumped") + F.lit(1.0))
    s, c = cyclical(F.col("hour"))
    zero = F.lit(0.0)
    return hourly.select(
        "date", "hour", "village_ward",
        F.coalesce(nan_to_null(F.col("liters_pumped")), zero).alias("liters_pumped"),
        F.coalesce(nan_to_null(F.col("total_consumed")), zero).alias("total_consumed"),
        F.coalesce(nan_to_null(F.col("loss")), zero).alias("loss"),
        F.coalesce(nan_to_null(ratio), zero).alias("loss_ratio"),
        s.alias("hour_sin"),
        c.alias("hour_cos"),
        is_night(F.col("hour")).alias("is_night"),
        F.col("liters_pumped").alias("pumped_key"),
        *keep,
    )


def model_frame(pumps: DataFrame, meters: DataFrame, scale: int = LITRE_SCALE) -> DataFrame:
    """Feature rows for the anomaly model with their raw exact units for the rule labels.

    Columns: date, hour, village_ward, the seven features, ``pumped_key`` (raw
    pumped volume, part of the row key), ``p_units`` and ``c_units``.
    """
    u = loss_units(pumps, meters, scale)
    hourly = u.select(
        *FEATURE_KEY, "p_units", "c_units",
        from_units(F.col("c_units"), scale).alias("total_consumed"),
        from_units(F.col("p_units") - F.col("c_units"), scale).alias("loss"),
    )
    return with_features(hourly, keep=("p_units", "c_units"))


def anomaly_features(pumps: DataFrame, meters: DataFrame) -> DataFrame:
    """The seven model features for every ward-hour and pumped volume, keyed like hourly loss."""
    return with_features(hourly_loss(pumps, meters)).drop("pumped_key")


def rule_label(hour: Column, pumped_units: Column, consumed_units: Column, scale: int = LITRE_SCALE) -> Column:
    """Rule-based anomaly type, first match wins; comparisons with NULL are false.

    1. hour 22, 23 or 0 to 5 and more than 20 L consumed: midnight flow;
    2. consumed above 1.3 times pumped, at any hour: meter spike;
    3. nothing pumped in hours 6 to 19: pump dropout;
    4. otherwise unclassified.
    Compared exactly on integer units of ``10**-scale`` litres (``10 * c > 13 * p`` is ``c > 1.3 p``), so
    the ratio test has no floating-point edge.  With nothing pumped, positive
    consumption is a meter spike before it can be a dropout.
    """
    night = hour.isin(22, 23) | hour.between(0, 5)
    return (
        F.when(night & (consumed_units > F.lit(20 * 10**scale)), F.lit(MIDNIGHT_FLOW))
        .when(consumed_units * F.lit(10) > pumped_units * F.lit(13), F.lit(METER_SPIKE))
        .when((pumped_units == F.lit(0)) & hour.between(6, 19), F.lit(PUMP_DROPOUT))
        .otherwise(F.lit(UNCLASSIFIED))
    )


def anomaly_rules(pumps: DataFrame, meters: DataFrame, scale: int = LITRE_SCALE) -> DataFrame:
    """Label every ward-hour and pumped volume with its rule-based anomaly type.

    Readings with more than two decimal places need a finer ``scale``: at two places,
    0.004 L pumped would pass for a dropout.
    """
    u = loss_units(pumps, meters, scale)
    return u.select(
        *FEATURE_KEY,
        from_units(F.col("c_units"), scale).alias("total_consumed"),
        rule_label(F.col("hour"), F.col("p_units"), F.col("c_units"), scale).alias("anomaly_type"),
    )

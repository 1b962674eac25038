"""Labels derived from a measure by descending thresholds.

Every band in the ledger works the same way: thresholds are strict ``>``,
the first match wins and NULL falls through to the last label.  One helper
builds all of them as a native ``CASE WHEN`` so the labels stay inside
whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Night-flow leak status: (threshold in litres, label), highest first, then the default.
LEAK_STATUS_BANDS = ((50, "CONFIRMED_LEAK"), (10, "SUSPECTED_LEAK"))
LEAK_STATUS_DEFAULT = "NORMAL"

# Waste band of a ward-day's loss percentage.
WASTE_CATEGORY_BANDS = ((30, "CRITICAL"), (20, "HIGH"), (10, "MODERATE"))
WASTE_CATEGORY_DEFAULT = "ACCEPTABLE"

# Pump schedule advice from the loss percentage; the dash is U+2014.
PUMP_SCHEDULE_BANDS = (
    (30, "PUMP ON — CRITICAL LOSS DETECTED"),
    (20, "PUMP ON — HIGH LOSS, INVESTIGATE"),
    (10, "PUMP STANDBY — MODERATE LOSS"),
)
PUMP_SCHEDULE_DEFAULT = "PUMP STANDBY — NORMAL"

# Severity tier of an anomaly flag.
SEVERITY_TIER_BANDS = ((0.65, "HIGH"), (0.55, "MEDIUM"))
SEVERITY_TIER_DEFAULT = "LOW"

# Leakage alert against a query-time threshold (percent).
ALERT_ABOVE = "ABOVE THRESHOLD"
ALERT_WITHIN = "WITHIN LIMIT"


def band(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold ``value`` strictly exceeds; ``default`` otherwise (NULL too)."""
    expr = None
    for threshold, label in bands:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def leak_status(night_litres: Column, suspected: float = 10, confirmed: float = 50) -> Column:
    return band(night_litres, ((confirmed, LEAK_STATUS_BANDS[0][1]), (suspected, LEAK_STATUS_BANDS[1][1])), LEAK_STATUS_DEFAULT)


def waste_category(leakage_pct: Column) -> Column:
    return band(leakage_pct, WASTE_CATEGORY_BANDS, WASTE_CATEGORY_DEFAULT)


def pump_schedule_recommendation(leakage_pct: Column) -> Column:
    return band(leakage_pct, PUMP_SCHEDULE_BANDS, PUMP_SCHEDULE_DEFAULT)


def severity_tier(severity: Column) -> Column:
    return band(severity, SEVERITY_TIER_BANDS, SEVERITY_TIER_DEFAULT)


def leakage_alert_status(leakage_pct: Column, threshold: float = 20) -> Column:
    return band(leakage_pct, ((threshold, ALERT_ABOVE),), ALERT_WITHIN)

"""Flag the readings of a new day with a forest that was fitted on earlier days.

Fitting on all readings each day lets a large incident shift the very model that should
flag it, and moves the flags of earlier days.  Here a forest and its cut are fitted once,
saved, and used day after day until a new one is fitted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant import schemas
from hydrant.functions.exact import from_units
from hydrant.operators import forest
from hydrant.operators.anomalies import ROW_KEY
from hydrant.operators.hourly import FEATURES, model_frame, rule_label
from hydrant.session import materialize
from hydrant.sources import store


def fit_before(pumps: DataFrame, meters: DataFrame, day: _dt.date | str, path: str, contamination: float = 0.04,
               n_trees: int = 200, seed: int = 42) -> None:
    """Fit a forest on all ward-hours before ``day`` and save it to ``path`` with its cut.

    The cut is the ``contamination`` quantile of ``ml_confidence`` over those ward-hours.
    """
    before = F.col("date") < F.lit(day).cast("date")
    rows = materialize(model_frame(pumps.where(before), meters.where(before)), "forest")
    fit = forest.fit_forest(rows.select(*ROW_KEY, *FEATURES), FEATURES, ROW_KEY, n_trees=n_trees, seed=seed)
    fit.nodes = materialize(fit.nodes, "forest")
    scored = materialize(forest.score_forest(rows, fit, keep=[]), "forest")
    cut = forest.exact_percentile(scored.select((-F.col("score")).alias("ml_confidence")), "ml_confidence",
                                  contamination, n=fit.n_rows)
    forest.save_forest(fit, cut, path)


def flag_day(pumps: DataFrame, meters: DataFrame, day: _dt.date | str, path: str) -> DataFrame:
    """Ward-hours of ``day`` below the cut of the forest saved at ``path``, labelled by rule.

    Only that day's readings are read.  One row per flagged ward-hour and pumped volume,
    with the raw pumped and metered litres.
    """
    fit, cut = forest.load_forest(pumps.sparkSession, path)
    today = F.col("date") == F.lit(day).cast("date")
    rows = model_frame(pumps.where(today), meters.where(today))
    scored = forest.score_forest(rows, fit, keep=[*ROW_KEY, *FEATURES, "p_units", "c_units"])
    flagged = scored.where(-F.col("score") < F.lit(cut)) if cut is not None else scored.where(F.lit(False))
    return flagged.select(
        "date", "hour", "village_ward", F.col("pumped_key").alias("liters_pumped"),
        from_units(F.col("c_units")).alias("total_consumed"),
        rule_label(F.col("hour"), F.col("p_units"), F.col("c_units")).alias("anomaly_type"),
        F.col("score").alias("severity"), (-F.col("score")).alias("ml_confidence"))


def store_day_flags(flags: DataFrame, day: _dt.date | str, target: str) -> None:
    """Replace the rows of ``day`` in the day-partitioned flags table ``target``; other days stay.

    A day without flags is left with an empty partition.
    """
    columns = [name for name in schemas.ANOMALY_FLAGS.fieldNames() if name != "date"]
    store.replace_table(flags.select(*columns), f"{target}/date={day}")


def flag_new_day(spark: SparkSession, pumps: DataFrame, meters: DataFrame, day: _dt.date | str, model: str,
                 target: str) -> DataFrame:
    """:func:`flag_day` with the flags stored in ``target``; the flagged rows are returned."""
    flags = materialize(flag_day(pumps, meters, day, model), "day-flags")
    store_day_flags(flags, day, target)
    return flags

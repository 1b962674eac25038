"""Anomaly detection over ward-hours: isolation forest scores, outlier cut and rule labels.

Feature rows are cut from their lineage by writing them as a table in the
session's shared checkpoint folder before the forest reads them several
times: counting, sampling, scoring and labelling then all see the same rows,
and a lost executor costs a re-read, not a recomputation of the meter join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.exact import LITRE_SCALE
from hydrant.operators import forest
from hydrant.operators.hourly import FEATURES, model_frame, rule_label
from hydrant.session import materialize

ROW_KEY = ["date", "hour", "village_ward", "pumped_key"]


@dataclass
class Detection:
    """Everything one detection run produces."""

    rows: DataFrame        # model rows (checkpointed)
    fit: forest.ForestFit
    scored: DataFrame      # rows with ``score`` (checkpointed)
    cut: float | None      # ml_confidence cut; rows strictly below are flagged
    n_rows: int
    scale: int = LITRE_SCALE

    def flagged(self) -> DataFrame:
        """Scored rows whose ``ml_confidence = -score`` is strictly below the cut."""
        if self.cut is None:
            return self.scored.where(F.lit(False))
        return self.scored.where(-F.col("score") < F.lit(self.cut))


def checkpointed(df: DataFrame, name: str = "forest") -> DataFrame:
    """Cut the lineage by writing ``df`` to the shared checkpoint folder."""
    return materialize(df, name)


def detect(
    pumps: DataFrame,
    meters: DataFrame,
    n_trees: int = 200,
    contamination: float = 0.04,
    seed: int = 42,
    sample_size: int = 256,
    scale: int = LITRE_SCALE,
) -> Detection:
    """Fit the forest on every ward-hour feature row, score them all and find the cut.

    ``scale`` is the number of decimal places that litres are told apart by.
    """
    rows = checkpointed(model_frame(pumps, meters, scale))
    n = rows.count()
    fit = forest.fit_forest(rows.select(*ROW_KEY, *FEATURES), FEATURES, ROW_KEY, n_trees=n_trees,
                            sample_size=sample_size, seed=seed, n_rows=n)
    scored = checkpointed(forest.score_forest(rows, fit, keep=[*ROW_KEY, *FEATURES, "p_units", "c_units"]))
    cut = forest.exact_percentile(scored.select((-F.col("score")).alias("ml_confidence")), "ml_confidence",
                                  contamination, n=n)
    return Detection(rows, fit, scored, cut, n, scale)


def scores_frame(d: Detection) -> DataFrame:
    """One row per feature row, keyed like hourly loss: score and ml_confidence = -score."""
    return d.scored.select("date", "hour", "village_ward", F.col("pumped_key").alias("liters_pumped"), "score",
                           (-F.col("score")).alias("ml_confidence"))


def outliers_frame(d: Detection) -> DataFrame:
    """Scored rows in the most isolated share, with severity = |ml_confidence|."""
    return d.flagged().select("date", "hour", "village_ward", F.col("pumped_key").alias("liters_pumped"), "score",
                              (-F.col("score")).alias("ml_confidence"), F.abs(-F.col("score")).alias("severity"))


def flags_frame(d: Detection) -> DataFrame:
    """Flagged rows in the stored flag layout, each labelled by the rules on raw values."""
    return d.flagged().select(
        "date", "hour", "village_ward",
        rule_label(F.col("hour"), F.col("p_units"), F.col("c_units"), d.scale).alias("anomaly_type"),
        F.col("score").alias("severity"),
        (-F.col("score")).alias("ml_confidence"),
    )


def detect_anomalies(pumps: DataFrame, meters: DataFrame, n_trees: int = 200, contamination: float = 0.04,
                     seed: int = 42, scale: int = LITRE_SCALE) -> DataFrame:
    """Flags of the most isolated ward-hours, labelled by rule (six-column flag layout)."""
    return flags_frame(detect(pumps, meters, n_trees, contamination, seed, scale=scale))


def outlier_scores(table: DataFrame, features: list[str], key: list[str], n_trees: int = 200,
                   contamination: float = 0.04, seed: int = 42, sample_size: int = 256) -> DataFrame:
    """Score any table's numeric columns with the isolation forest and mark the outliers.

    NULL and NaN features count as 0.  Every row is kept, repeats included;
    ``is_outlier`` is true when ``-score`` is strictly below the interpolated
    ``contamination`` quantile of ``-score``.
    """
    rows = checkpointed(table.select(*forest.model_rows(features, key)))
    n = rows.count()
    fit = forest.fit_forest(rows, features, key, n_trees=n_trees, sample_size=sample_size, seed=seed, n_rows=n)
    scored = checkpointed(forest.score_forest(rows, fit, keep=[*key]))
    cut = forest.exact_percentile(scored.select((-F.col("score")).alias("neg")), "neg", contamination, n=n)
    flag = F.lit(False) if cut is None else (-F.col("score") < F.lit(cut))
    return scored.select(*key, "score", flag.alias("is_outlier"))

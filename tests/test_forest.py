"""Isolation forest laws, checked on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest

from hydrant import schemas
from hydrant.operators import forest
from hydrant.operators.anomalies import detect, outlier_scores


def _frame(spark, n=600, seed=0, outliers=6):
    rng = np.random.default_rng(seed)
    rows = [(i, float(rng.normal(0, 1)), float(rng.normal(0, 1))) for i in range(n)]
    # A few far-away rows that a forest must isolate quickly.
    rows += [(n + j, 40.0 + j, -40.0 - j) for j in range(outliers)]
    return spark.createDataFrame(rows, "id bigint, a double, b double")


def test_tree_laws(spark):
    df = _frame(spark)
    fit = forest.fit_forest(df, ["a", "b"], ["id"], n_trees=20, sample_size=64, seed=7)
    nodes = fit.nodes.toPandas()
    assert fit.psi == 64
    assert sorted(nodes.tree_id.unique()) == list(range(20))
    for _, tree in nodes.groupby("tree_id"):
        by_id = tree.set_index("node_id")
        assert by_id.loc[0, "size"] == 64 and by_id.loc[0, "depth"] == 0
        assert tree.depth.max() <= math.ceil(math.log2(64))
        inner = tree[tree.feature.notna()]
        for nid, row in inner.set_index("node_id").iterrows():
            kids = by_id.loc[[2 * nid + 1, 2 * nid + 2]]
            assert kids["size"].sum() == row["size"]
            assert (kids["depth"] == row["depth"] + 1).all()
        leaves = tree[tree.feature.isna()]
        assert leaves.threshold.isna().all()
        assert leaves["size"].sum() == 64


def test_same_seed_same_trees_any_partitioning(spark):
    df = _frame(spark)
    a = forest.fit_forest(df.repartition(1), ["a", "b"], ["id"], n_trees=10, sample_size=32, seed=3).nodes
    b = forest.fit_forest(df.repartition(7), ["a", "b"], ["id"], n_trees=10, sample_size=32, seed=3).nodes
    cols = ["tree_id", "node_id", "depth", "feature", "threshold", "size"]
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)
    c = forest.fit_forest(df, ["a", "b"], ["id"], n_trees=10, sample_size=32, seed=4).nodes
    assert sorted(map(tuple, a.select(cols).collect()), key=str) != sorted(map(tuple, c.select(cols).collect()), key=str)


def test_scores_in_range_and_outliers_found(spark):
    df = _frame(spark)
    fit = forest.fit_forest(df, ["a", "b"], ["id"], n_trees=50, sample_size=128, seed=42)
    scored = forest.score_forest(df, fit, ["id", "a", "b"]).toPandas()
    assert ((scored.score > 0) & (scored.score <= 1)).all()
    top = set(scored.sort_values("score", ascending=False).head(6).id)
    assert top == {600, 601, 602, 603, 604, 605}
    again = forest.score_forest(df.repartition(5), fit, ["id"]).toPandas()
    merged = scored.merge(again, on="id", suffixes=("", "_2"))
    assert np.allclose(merged.score, merged.score_2, rtol=0, atol=0)


def test_identical_rows_score_alike_and_constant_data(spark):
    rows = [(i, 1.0, 2.0) for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double")
    fit = forest.fit_forest(df, ["a", "b"], ["id"], n_trees=5, sample_size=16, seed=1)
    s = forest.score_forest(df, fit, ["id"]).toPandas()
    # Every tree is a single leaf of 16 identical rows: h = c(16), so the score is exactly 0.5.
    assert np.allclose(s.score, 0.5)
    out = outlier_scores(df, ["a", "b"], ["id"], n_trees=5, sample_size=16)
    assert out.where("is_outlier").count() == 0


def test_path_length_of_hand_built_tree():
    c = forest.average_path(np.array([0, 1, 2, 3, 256]))
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert math.isclose(c[3], 2 * (math.log(2) + 0.5772156649) - 4 / 3)
    assert math.isclose(c[4], 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


@pytest.mark.parametrize("q", [0.0, 0.04, 0.5, 0.9, 1.0])
def test_exact_percentile_matches_numpy(spark, q):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    got = forest.exact_percentile(df, "v", q, accuracy=200)
    assert math.isclose(got, float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)
    # So rough a bracket holds many values, which are narrowed down before they are ranked.
    narrowed = forest.exact_percentile(df, "v", q, accuracy=4, ranked=100)
    assert math.isclose(narrowed, float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_outlier_share_near_contamination(spark):
    df = _frame(spark, n=2000, outliers=0)
    out = outlier_scores(df, ["a", "b"], ["id"], n_trees=40, sample_size=64)
    flagged = out.where("is_outlier").count()
    assert 0 < flagged <= 0.04 * 2000 + 1
    assert flagged >= 0.04 * 2000 - 5


def test_hand_built_tree_path_lengths(spark):
    # One tree on psi = 4 rows: the root splits a < 0; the right child splits b < 5.
    nodes = spark.createDataFrame(
        [(0, 0, 0, "a", 0.0, 4), (0, 1, 1, None, None, 1), (0, 2, 1, "b", 5.0, 3),
         (0, 5, 2, None, None, 2), (0, 6, 2, None, None, 1)], forest.NODE_SCHEMA)
    fit = forest.ForestFit(nodes, psi=4, features=["a", "b"], n_rows=4)
    rows = spark.createDataFrame([(1, -1.0, 9.0), (2, 1.0, 1.0), (3, 1.0, 7.0)], "id bigint, a double, b double")
    got = {r.id: r.score for r in forest.score_forest(rows, fit, ["id"]).collect()}
    c4 = float(forest.average_path(np.array([4]))[0])
    # Row 1 stops at depth 1 (leaf of 1), row 2 at depth 2 in a leaf of 2 (+ c(2) = 1), row 3 at depth 2.
    expected = {1: 2 ** (-1 / c4), 2: 2 ** (-(2 + 1) / c4), 3: 2 ** (-2 / c4)}
    assert got == pytest.approx(expected)

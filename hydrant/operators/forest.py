"""Isolation forest on Spark.

An isolation forest (Liu, Ting and Zhou, ICDM 2008; ACM TKDD 2012) isolates
rows by random axis-parallel splits; rows that are isolated in few splits are
anomalous.  Spark ML has no such model, so it is built here from Spark jobs:

1. **Sample** without copying the table per tree.  A pool of at most
   ``n_trees * psi`` rows is the set of rows with the smallest hash of
   (seed, row key, features); it is found by a hash-threshold filter (one
   pass, no sort of the whole table) followed by an exact top-K on the few
   survivors.  Each tree then draws ``psi`` distinct pool positions from a
   generator seeded by (seed, tree).  Nothing depends on partitioning.
2. **Fit** one tree per ``applyInPandas`` group (``psi`` rows each).  Every
   random choice of a node comes from a generator seeded by (seed, tree, node),
   so a tree is the same whichever executor grows it.  The output is one row
   per node, at most ``2**(max_depth + 1) - 1`` per tree whatever N is.
3. **Score** with no shuffle: the node table (size-bounded) is broadcast and
   whole Arrow batches walk the trees with NumPy, one tree at a time.
4. **Cut** at an exact, linearly interpolated percentile of the scores,
   computed distributively: an approximate percentile brackets the rank, and
   only the distinct values inside the bracket are ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.session import materialize

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("size", T.LongType()),
])


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n rows."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


def model_rows(features: Sequence[str], key: Sequence[str]) -> list[Column]:
    """Key columns plus the features as non-NULL doubles (NULL and NaN become 0)."""
    return [F.col(k) for k in key] + [
        F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(f)
        for f in features
    ]


def _row_hash(seed: int, cols: Sequence[str]) -> Column:
    """A uniform 53-bit rank in [0, 2**53) from a 64-bit hash of (seed, columns)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11)


def sample_pool(rows: DataFrame, n_rows: int, pool_size: int, seed: int, order_cols: Sequence[str]) -> DataFrame:
    """The ``pool_size`` rows with the smallest hash, numbered 0.. by hash as ``pool_rank``.

    A threshold on the hash keeps about ``pool_size + 6 sqrt(pool_size)`` rows
    in a single narrow pass, and is raised while it keeps too few.  Each task then
    ranks its own rows and passes on at most ``pool_size`` of them.
    """
    hashed = rows.withColumn("_h", _row_hash(seed, order_cols))
    share = min(1.0, (pool_size + 6.0 * math.sqrt(pool_size) + 100.0) / max(n_rows, 1))
    while True:
        survivors = materialize(hashed.where(F.col("_h") < F.lit(int(share * float(2**53)))), "forest_pool")
        if share >= 1.0 or survivors.count() >= pool_size:
            break
        share = min(1.0, 4 * share)
    # Repeated rows share a hash, so many rows may pass: the limit bounds what the window sorts.
    survivors = survivors.orderBy("_h", *order_cols).limit(pool_size)
    w = Window.orderBy("_h", *order_cols)
    return (survivors.withColumn("pool_rank", F.row_number().over(w) - 1)
            .where(F.col("pool_rank") < pool_size).drop("_h"))


def _draw_assignment(n_pool: int, psi: int, seed: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for t in b["id"].tolist():
                rng = np.random.default_rng([seed, int(t)])
                picks = rng.choice(n_pool, size=psi, replace=False)
                yield pd.DataFrame({"tree_id": np.full(psi, t, dtype=np.int64), "pool_rank": picks.astype(np.int64)})
    return draw


def _grow(features: Sequence[str], seed: int, max_depth: int):
    names = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pool_rank", kind="stable")
        tree = int(pdf["tree_id"].iloc[0])
        x = pdf[names].to_numpy(dtype=np.float64)
        out: list[tuple] = []
        stack = [(0, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            sub = x[idx]
            lo = sub.min(axis=0) if len(idx) else np.zeros(len(names))
            hi = sub.max(axis=0) if len(idx) else np.zeros(len(names))
            varying = np.flatnonzero(hi > lo)
            if len(idx) <= 1 or depth >= max_depth or len(varying) == 0:
                out.append((tree, node, depth, None, None, len(idx)))
                continue
            rng = np.random.default_rng([seed, tree, node])
            f = int(varying[rng.integers(len(varying))])
            a, b = lo[f], hi[f]
            thr = a + (b - a) * rng.random()
            if not (a < thr < b):
                thr = a + (b - a) / 2.0
                if not (a < thr < b):
                    thr = b
            left = sub[:, f] < thr
            out.append((tree, node, depth, names[f], float(thr), len(idx)))
            stack.append((2 * node + 2, depth + 1, idx[~left]))
            stack.append((2 * node + 1, depth + 1, idx[left]))
        return pd.DataFrame(out, columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"])

    return grow


class ForestFit:
    """A fitted forest: its node rows and the sample size it was grown with."""

    def __init__(self, nodes: DataFrame, psi: int, features: Sequence[str], n_rows: int):
        self.nodes = nodes
        self.psi = psi
        self.features = list(features)
        self.n_rows = n_rows


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    n_trees: int = 200,
    sample_size: int = 256,
    seed: int = 42,
    n_rows: int | None = None,
) -> ForestFit:
    """Grow ``n_trees`` isolation trees on ``psi = min(sample_size, N)`` rows each.

    ``rows`` must hold ``key`` and ``features`` with no NULLs in the features
    (see :func:`model_rows`).  Node rows: ``tree_id, node_id, depth, feature,
    threshold, size``; a node's children are ``2 id + 1`` (feature < threshold)
    and ``2 id + 2``; leaves have NULL feature and threshold.
    """
    spark = rows.sparkSession
    n = rows.count() if n_rows is None else n_rows
    psi = min(sample_size, n)
    if psi == 0:
        empty = spark.createDataFrame([], NODE_SCHEMA)
        return ForestFit(empty, 0, features, n)
    pool_size = min(n, n_trees * psi)
    order_cols = list(key) + list(features)
    pool = sample_pool(rows.select(*key, *features), n, pool_size, seed, order_cols)
    assignment = spark.range(n_trees).mapInPandas(_draw_assignment(pool_size, psi, seed),
                                                   "tree_id bigint, pool_rank bigint")
    sample = assignment.join(pool.select("pool_rank", *features), "pool_rank")
    # The sample is small (at most n_trees * psi rows) but growing trees is CPU
    # work: an explicit partition count keeps adaptive execution from packing
    # every tree into one task, and the grouping reuses this partitioning.
    parts = max(1, min(n_trees, spark.sparkContext.defaultParallelism * 2))
    nodes = sample.repartition(parts, "tree_id").groupBy("tree_id").applyInPandas(
        _grow(features, seed, max_depth_for(psi)), NODE_SCHEMA)
    return ForestFit(nodes, psi, features, n)


_FIT_SCHEMA = "psi long, n_rows long, features array<string>, cut double"


def save_forest(fit: ForestFit, cut: float | None, path: str) -> None:
    """Store a fitted forest and the ``ml_confidence`` cut that goes with it in the folder ``path``.

    The nodes are written first, so a folder with a ``fit`` table is complete.
    """
    spark = fit.nodes.sparkSession
    fit.nodes.write.mode("overwrite").parquet(f"{path}/nodes")
    spark.createDataFrame([(fit.psi, fit.n_rows, fit.features, cut)], _FIT_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/fit")


def load_forest(spark: SparkSession, path: str) -> tuple[ForestFit, float | None]:
    """The forest and the cut stored by :func:`save_forest`."""
    kept = spark.read.schema(_FIT_SCHEMA).parquet(f"{path}/fit").first()
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
    return ForestFit(nodes, kept["psi"], kept["features"], kept["n_rows"]), kept["cut"]


def _dense_model(node_rows: list, features: Sequence[str], psi: int):
    """Node rows as dense per-tree arrays indexed by node id."""
    depth_cap = max_depth_for(psi)
    width = 2 ** (depth_cap + 1) - 1
    trees = sorted({int(r["tree_id"]) for r in node_rows})
    pos = {t: i for i, t in enumerate(trees)}
    n_t = max(len(trees), 1)
    feat = np.full((n_t, width), -1, dtype=np.int64)
    thr = np.zeros((n_t, width), dtype=np.float64)
    leaf_len = np.zeros((n_t, width), dtype=np.float64)
    fidx = {f: i for i, f in enumerate(features)}
    for r in node_rows:
        t, node = pos[int(r["tree_id"])], int(r["node_id"])
        if r["feature"] is not None:
            feat[t, node] = fidx[r["feature"]]
            thr[t, node] = float(r["threshold"])
        else:
            leaf_len[t, node] = float(r["depth"]) + float(average_path(np.array([r["size"]]))[0])
    return feat, thr, leaf_len, depth_cap, len(trees)


def _scorer(model_b, features: Sequence[str], psi: int, out_cols: Sequence[str]):
    names = list(features)
    norm = float(average_path(np.array([psi]))[0])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        feat, thr, leaf_len, depth_cap, n_trees = model_b.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64)
            n = len(x)
            if n == 0 or n_trees == 0 or psi < 2:
                s = np.full(n, 0.5)
            else:
                rows = np.arange(n)
                total = np.zeros(n)
                # One tree at a time keeps the working set at a few vectors of length n.
                for t in range(feat.shape[0]):
                    f_t, thr_t = feat[t], thr[t]
                    node = np.zeros(n, dtype=np.int64)
                    for _ in range(depth_cap):
                        f = f_t[node]
                        inner = f >= 0
                        if not inner.any():
                            break
                        go_right = x[rows, np.maximum(f, 0)] >= thr_t[node]
                        node = np.where(inner, 2 * node + 1 + go_right, node)
                    total += leaf_len[t][node]
                s = np.power(2.0, -(total / feat.shape[0]) / norm)
            out = pdf[list(out_cols)].copy()
            out["score"] = s
            yield out

    return score


def score_forest(rows: DataFrame, fit: ForestFit, keep: Sequence[str]) -> DataFrame:
    """Score every row: ``score = 2 ** (-mean path length / c(psi))``, in (0, 1].

    The node table is collected once (at most ``n_trees * (2 ** (depth + 1) - 1)``
    rows, independent of the data size) and broadcast; rows are scored in Arrow
    batches where they lie, with no shuffle.
    """
    spark: SparkSession = rows.sparkSession
    node_rows = [r.asDict() for r in fit.nodes.collect()] if fit.psi >= 2 else []
    model = _dense_model(node_rows, fit.features, max(fit.psi, 1))
    model_b = spark.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])
    # Scoring is CPU-bound Python: a table stored in fewer parts than there are
    # cores is spread out first (large tables already have many partitions).
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInPandas(_scorer(model_b, fit.features, fit.psi, keep), schema)


#: Distinct values that one task may rank.
RANKED = 100_000


def exact_percentile(df: DataFrame, col: str, q: float, n: int | None = None, accuracy: int = 100_000,
                     ranked: int = RANKED) -> float | None:
    """The linearly interpolated ``q`` quantile of ``col`` (non-NULL, non-NaN), exactly.

    ``percentile_approx`` (rank error at most n / accuracy) brackets the two
    order statistics needed.  While the bracket holds more than ``ranked``
    distinct values, it is cut at quantiles of these and the rows of each cut are
    counted; only the values left are ranked, in one task.
    """
    v = F.nanvl(F.col(col), F.lit(None).cast("double"))
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = vals.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k0 = int(math.floor(pos))
    k1 = min(k0 + 1, n - 1)
    frac = pos - k0
    margin = 3.0 / accuracy
    ends = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.percentile_approx(
        "v", [max(0.0, q - margin), min(1.0, q + margin)], accuracy).alias("near")).first()
    lo, hi, below = ends["lo"], ends["hi"], 0
    counts = vals.agg(F.count_if(F.col("v") < ends["near"][0]).alias("below"),
                      F.count_if(F.col("v") <= ends["near"][1]).alias("upto")).first()
    if counts["below"] <= k0 and counts["upto"] > k1:
        (lo, hi), below = ends["near"], counts["below"]
    while True:
        distinct = vals.where(F.col("v").between(lo, hi)).groupBy("v").count()
        cuts = distinct.agg(F.count("v").alias("n"), F.percentile_approx(
            "v", [i / 50 for i in range(1, 50)], 1000).alias("at")).first()
        if cuts["n"] <= max(ranked, 100):
            break
        at = sorted(set(cuts["at"]))
        upto = distinct.agg(*[F.coalesce(F.sum(F.when(F.col("v") < x, F.col("count"))), F.lit(0)) for x in at]).first()
        start = 0
        # The last cut with at most k0 rows before it, and the first with more than k1.
        for x, before in zip(at, upto):
            if below + before <= k0:
                lo, start = x, before
            elif below + before > k1:
                hi = x
                break
        below += start
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulated = distinct.withColumn("cum", F.sum("count").over(w) + F.lit(below))
    # Order statistic k (0-based) is the smallest value whose cumulative count exceeds k.
    picks = cumulated.agg(
        F.min(F.when(F.col("cum") > k0, F.col("v"))).alias("v0"),
        F.min(F.when(F.col("cum") > k1, F.col("v"))).alias("v1"),
    ).first()
    v0, v1 = picks["v0"], picks["v1"]
    return float(v0 + (v1 - v0) * frac)

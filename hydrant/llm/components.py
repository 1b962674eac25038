"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``node, root`` for each node of ``links``; the root is the component's smallest node.

    Every round gives each node the smallest root among its neighbours and then
    the root of that root, so the number of rounds grows with the logarithm of the
    longest path.  Each round is written to the checkpoint folder.
    """
    both = materialize(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                       .union(links.select(F.col(b), F.col(a))).distinct(), "links")
    roots = materialize(both.groupBy("node").agg(F.min("other").alias("other"))
                        .select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("other"), "root"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"),
                                                F.least("root", "near").alias("root"))
        # A node that was the root of others passes its new root on to them.
        jumped = (lower.join(lower.select(F.col("node").alias("root"), F.col("root").alias("above")), "root", "left")
                  .select("node", "old", F.coalesce("above", "root").alias("root")))
        after = materialize(jumped, "roots")
        if after.where("root <> old").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")

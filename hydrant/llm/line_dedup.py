"""Remove lines that an earlier document already has.

Documents arrive in batches of ascending ids.  What earlier batches hold is kept
as levelled sorted runs of line hashes, each with the first document that had the
line.  A batch anti-joins the runs to find its new lines and adds them as a run of
its own; when a level holds ``fanout`` runs, they are merged into one run of the
next level, so a batch reads few runs however many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import materialize

from .texts import read_table

#: White space stripped from both ends of a line before lines are compared.
EDGE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(EDGE_SPACE)), UPPER, LOWER)


class LineRuns:
    """Levelled sorted runs of line hashes with the first document of each line."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``hash_a, hash_b, owner`` and return the owners of all its lines.

        A line that a run has keeps the owner stored there; the others join the
        runs with the smallest owner of the batch.
        """
        own = lines.groupBy(*HASH).agg(F.min("owner").alias("owner"))
        if not self.levels:
            return self._store(own, 0)
        own = materialize(own, "batch-lines")
        known = [run.join(own.select(*HASH), HASH, "left_semi") for run in self.runs()]
        fresh = reduce(lambda left, run: left.join(run.select(*HASH), HASH, "left_anti"), self.runs(), own)
        return reduce(DataFrame.unionByName, known, self._store(fresh, 0))

    def _store(self, run: DataFrame, level: int) -> DataFrame:
        stored = materialize(run.repartition(*HASH).sortWithinPartitions(*HASH), "line-run")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored)
        if len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)
        return stored


def id_ranges(docs: DataFrame, doc_id: str, batches: int) -> list[Column]:
    """Conditions on ``owner`` that cut the rows of ``docs`` into about equal batches of ascending ids."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx(owner_of(doc_id), shares, 10_000)).first()[0] if shares else None
    cuts, owner = sorted(set(cuts or [])), F.col("owner")
    return [(F.lit(True) if low is None else owner > low) & (F.lit(True) if high is None else owner <= high)
            for low, high in zip([None, *cuts], [*cuts, None])]


def find_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """For documents that lose lines: ``owner, print, dropped``, the sorted 0-based line numbers.

    ``owner`` is the id (the smallest long for a null id) and ``print`` a hash of
    the text, which together name a row of ``docs`` up to exact repeats.
    """
    body = F.coalesce(text, F.lit(""))
    # The texts are read once; the batches read only the hashes of their lines.
    lines = materialize(
        docs.select(owner_of(doc_id).alias("owner"), F.xxhash64(body).alias("print"),
                    F.posexplode(F.split(body, "\n", -1)).alias("line", "words"))
        .select("owner", "print", "line", line_key(F.col("words")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("owner", "print", "line", F.xxhash64("key").alias("hash_a"),
                F.xxhash64(F.lit(7), "key").alias("hash_b")), "lines")
    runs, found = LineRuns(fanout), []
    for wanted in id_ranges(docs, doc_id, batches):
        batch = lines.where(wanted)
        first = runs.add(batch.select(*HASH, "owner")).withColumnRenamed("owner", "first")
        found.append(batch.join(first, HASH).where("owner > first").select("owner", "print", "line"))
    return (reduce(DataFrame.unionByName, found).groupBy("owner", "print")
            .agg(F.sort_array(F.collect_set("line")).alias("dropped")))


def owner_of(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        **options) -> DataFrame:
    """``docs`` without the lines that a document of smaller id also has.

    Lines are compared after :func:`line_key`; those with fewer than
    ``min_chars`` characters always stay, as do repeats inside the first document
    that has a line.  Adds ``n_lines`` and ``n_dropped``; the other columns stay
    as they are, except that a text which loses lines is replaced.  A null text is
    one empty line and stays null; rows without an id count as one document that
    comes first; repeated rows are each treated alike.
    """
    dropped = find_repeated_lines(docs, text, doc_id, **options)
    body = F.coalesce(F.col(f"d.{text}"), F.lit(""))
    lines = F.split(body, "\n", -1)
    joined = docs.alias("d").join(dropped.alias("x"), (owner_of(f"d.{doc_id}") == F.col("x.owner"))
                                  & (F.xxhash64(body) == F.col("x.print")), "left")
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    # The kept lines are the stretches between dropped ones.
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda i: i + 1))
    ends = F.concat(F.col("dropped"), F.array(F.col("n_lines").cast("int")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("all_lines", a + 1, b - a)))
    wide = joined.select(*others, F.col(f"d.{text}").alias("old_text"), "dropped", lines.alias("all_lines"),
                         F.size(lines).cast("long").alias("n_lines"))
    new_text = F.when(F.col("dropped").isNull(), F.col("old_text")).otherwise(F.array_join(kept, "\n"))
    shown = [new_text.alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns
             if c not in ("n_lines", "n_dropped")]
    return wide.select(*shown, "n_lines",
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines an earlier document already has, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))

"""Exact duplicates, found with counting quotient filters.

Every partition turns the 64-bit fingerprints of its texts into a counting
quotient filter: the top bits of a fingerprint, the quotient, name a run, which
holds the sorted remainders of its fingerprints and a counter for each.  Filters
of different partitions merge run by run without loss.  Fingerprints counted more
than once send their texts to a comparison of the texts themselves, so a
fingerprint collision never joins different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import arrow_rows, read_table

QUOTIENT_BITS = 14
#: Fingerprints that a task holds before it emits a filter and starts another.
FILTER_SIZE = 1 << 21
_RUNS = pa.schema([("quotient", pa.int32()), ("remainders", pa.binary()), ("counts", pa.binary())])
_REPEATED = pa.schema([("fingerprint", pa.int64()), ("copies", pa.int64())])


def quotient_filter(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """The occupied runs of the counting quotient filter of ``fingerprints``."""
    order = np.argsort(fingerprints, kind="stable")
    ordered = fingerprints[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
    weights = np.ones(len(ordered), np.int64) if counts is None else counts[order]
    totals = np.add.reduceat(weights, starts) if len(starts) else weights
    distinct = ordered[starts]
    shift = np.uint64(64 - QUOTIENT_BITS)
    quotients = (distinct >> shift).astype(np.int32)
    remainders = distinct & ((np.uint64(1) << shift) - np.uint64(1))
    cuts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(distinct) else np.zeros(0, int)
    ends = np.r_[cuts[1:], len(distinct)]
    return arrow_rows(_RUNS, [quotients[cuts],
                              [remainders[a:b].tobytes() for a, b in zip(cuts, ends)],
                              [totals[a:b].tobytes() for a, b in zip(cuts, ends)]])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        size += len(held[-1])
        if size >= FILTER_SIZE:
            yield quotient_filter(np.concatenate(held))
            held, size = [], 0
    if size:
        yield quotient_filter(np.concatenate(held))


def _repeated(quotient: int, remainders: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
    """Merge the runs of one quotient and keep the fingerprints counted more than once."""
    rest = np.frombuffer(b"".join(remainders), np.uint64)
    order = np.argsort(rest, kind="stable")
    rest, number = rest[order], np.frombuffer(b"".join(counts), np.int64)[order]
    starts = np.flatnonzero(np.r_[True, rest[1:] != rest[:-1]])
    totals = np.add.reduceat(number, starts)
    many = totals > 1
    whole = rest[starts][many] | (np.uint64(quotient) << np.uint64(64 - QUOTIENT_BITS))
    return arrow_rows(_REPEATED, [whole.view(np.int64), totals[many]])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs that arrive sorted by quotient, holding those of one quotient at a time."""
    current, remainders, counts = None, [], []
    for batch in batches:
        found = []
        for quotient, rest, number in zip(*(c.to_pylist() for c in batch.columns)):
            if quotient != current and remainders:
                found.append(_repeated(current, remainders, counts))
                remainders, counts = [], []
            current = quotient
            remainders.append(rest)
            counts.append(number)
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()
    if remainders:
        yield _repeated(current, remainders, counts)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The fingerprints that occur more than once, with their number of occurrences."""
    runs = fingerprints.mapInArrow(_build, "quotient int, remainders binary, counts binary")
    return (runs.repartition("quotient").sortWithinPartitions("quotient")
            .mapInArrow(_merge, "fingerprint long, copies long"))


def find_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                normalised: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The largest id
    of a group stays.  ``normalised`` may replace the text that is compared; a
    null text counts as empty, so all null and empty texts are one group.  Rows
    that repeat the id which stays are all marked as kept, since an id is all
    that tells rows apart.  A null id never stays unless the whole group has
    none.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text) if normalised is None else normalised, F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
    with_print = texts.withColumn("fingerprint", F.xxhash64("body"))
    suspected = repeated_fingerprints(with_print.select("fingerprint")).select("fingerprint")
    # Grouping by the text itself compares bytes; each task first reduces its own copies.
    groups = (with_print.join(suspected, "fingerprint", "left_semi")
              .groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size",
                      F.lit(True).alias("grouped")))
    return (texts.select("doc_id", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several identical documents stays, for every stored document."""
    return find_copies(read_table(spark, folder, "documents"))

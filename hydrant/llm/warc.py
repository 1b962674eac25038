"""Write web pages as WARC archives and read archives back in parallel.

A page may hold the text that starts a WARC record, so finding that text isn't
enough to find records.  Tasks split the archives at every such place and emit, for
each candidate, where it starts and where its stated length says that the next
record starts.  From the start of each file, pointer jumping over these links finds
the records that are really reachable; candidates inside a payload are not.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import ensure_checkpoint_dir, materialize

from .texts import arrow_rows, read_table

MAGIC = "WARC/1.1\r\n"
LENGTH = re.compile(rb"(?:^|\r\n)content-length:[ \t]*([0-9]+)[ \t]*(?=\r\n|$)", re.IGNORECASE)
RECORD_ID = re.compile(rb"(?:^|\r\n)warc-record-id:[ \t]*<urn:page:([^>\r\n]*)>", re.IGNORECASE)
#: Records in one file, so that no file grows without bound.
RECORDS_PER_FILE = 20_000

_CANDIDATES = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("size", pa.int64()),
    ("span", pa.int64()), ("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_CANDIDATE_DDL = ("file string, block long, place long, size long, span long, page_id string, "
                  "payload_bytes long, payload_digest string")


def record_of(page_id: Column, url: Column, payload: Column) -> Column:
    """A WARC record without its last line break, which ends the line that it is written as."""
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "")
    return F.concat(F.lit(MAGIC + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(page_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), clean, F.lit("\r\nWARC-Date: "),
                    F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"), payload, F.lit("\r\n\r"))


def write_warc(pages: DataFrame, path: str, payload: str = "html", page_id: str = "page_id", url: str = "url",
               compression: str = "gzip") -> None:
    """Write one record for each row of ``pages`` into archives below ``path``; a null payload is empty."""
    record = record_of(F.col(page_id), F.col(url), F.coalesce(payload, F.lit("")))
    (pages.select(record.alias("value")).write.option("lineSep", "\n").option("compression", compression)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of all pieces between two record starts, read as if each piece were one record.

    ``span`` is how far after its own start a candidate says that the next record
    starts, -1 if its header isn't one.
    """
    at, place = None, 0
    for batch in batches:
        found = []
        for file, block, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != at:
                at, place = (file, block), 0
            head, gap, body = value.partition(b"\r\n\r\n")
            length = LENGTH.search(head) if gap else None
            number = int(length[1]) if length else -1
            name = RECORD_ID.search(head)
            payload = body[:max(number, 0)]
            found.append((file, block, place, len(value),
                          len(MAGIC) + len(head) + 4 + number + 4 if length else -1,
                          name[1].decode("utf-8", "replace") if name else None, number, digest(payload)))
            place += 1
        yield arrow_rows(_CANDIDATES, zip(*found) if found else [[]] * len(_CANDIDATES))


def reachable(starts: np.ndarray, nexts: np.ndarray, first: int) -> np.ndarray:
    """Which of the sorted ``starts`` the links lead to from ``first``, by pointer jumping.

    Every round doubles how many links each pointer jumps over.
    """
    n = len(starts)
    at = np.searchsorted(starts, nexts)
    jump = np.where((at < n) & (starts[np.minimum(at, n - 1)] == nexts), at, n) if n else at
    jump = np.r_[jump, n]
    found = np.zeros(n + 1, bool)
    found[:n] = starts == first
    while True:
        ahead = found.copy()
        ahead[jump[found]] = True
        further = jump[jump]
        if (ahead == found).all() and (further == jump).all():
            return found[:n]
        found, jump = ahead, further


def _chain(frame: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file that belong to records, with the start of their record."""
    frame = frame.sort_values(["block", "place"], ignore_index=True)
    # Each piece is followed by the start of the next one; what precedes the first start is no record.
    starts = np.r_[0, np.cumsum(frame["size"].to_numpy()[:-1] + len(MAGIC))] - len(MAGIC)
    spans = frame["span"].to_numpy()
    candidate = starts >= 0
    nexts = np.where(spans >= 0, starts + spans, -1)
    real = np.zeros(len(frame), bool)
    real[candidate] = reachable(starts[candidate], nexts[candidate], 0)
    owner = np.maximum.accumulate(np.where(real, np.arange(len(frame)), -1))
    whole = np.r_[starts[1:], starts[-1] + len(MAGIC) + frame["size"].iloc[-1]] == nexts
    out = frame.assign(record=np.where(owner >= 0, starts[np.maximum(owner, 0)], -1), real=real,
                       whole=whole[np.maximum(owner, 0)])
    return out[owner >= 0][["file", "block", "place", "record", "real", "whole", "page_id", "payload_bytes",
                            "payload_digest"]]


def _join_pieces(frame: pd.DataFrame) -> pd.DataFrame:
    """Digest of one record whose payload holds the text that starts a record."""
    frame = frame.sort_values(["block", "place"])
    whole = MAGIC.encode().join(bytes(v) for v in frame["value"])
    head, _, body = whole.partition(b"\r\n\r\n")
    payload = body[:int(LENGTH.search(head)[1])]
    return pd.DataFrame({"page_id": [frame.page_id.dropna().iloc[0] if frame.real.any() else None],
                         "payload_bytes": [len(payload)], "payload_digest": [digest(payload)]})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row ``page_id, payload_bytes, payload_digest`` for each record of the archives in ``path``.

    Large plain archives are read by several tasks each, compressed ones by one.
    Only offsets are gathered for each file, some dozens of bytes a record.
    """
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary")))
    chained = (pieces.mapInArrow(_candidates, _CANDIDATE_DDL).groupBy("file").applyInPandas(
        _chain, "file string, block long, place long, record long, real boolean, whole boolean, "
                "page_id string, payload_bytes long, payload_digest string"))
    chained = materialize(chained, "warc-pieces")
    result = chained.where("real and whole").select("page_id", "payload_bytes", "payload_digest")
    broken = chained.where("not whole").select("file", "block", "place", "record", "real", "page_id")
    if broken.isEmpty():
        return result
    numbered = pieces.mapInArrow(_numbered, "file string, block long, place long, value binary")
    return result.union(numbered.join(broken, ["file", "block", "place"]).groupBy("file", "record").applyInPandas(
        _join_pieces, "page_id string, payload_bytes long, payload_digest string"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces with their place in their block, as ``_candidates`` numbers them."""
    at, place = None, 0
    for batch in batches:
        places = []
        for here in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            at, place = (here, 0) if here != at else (at, place + 1)
            places.append(place)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(places, pa.int64()), batch.column(2)],
                                         names=["file", "block", "place", "value"])


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``record_type`` and ``refers_to``: of equal payloads the smallest id is the response.

    Records with payloads under ``min_bytes`` are all responses, as is a record
    without an id if no equal one has an id.
    """
    first = records.groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    revisit = (F.col("payload_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (records.join(first, "payload_digest")
            .select("page_id", "payload_bytes", "payload_digest",
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("first")).alias("refers_to")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored pages as WARC archives, read them back and mark repeated payloads as revisits."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_warc(read_table(spark, folder, "pages"), path)
    records = read_warc(spark, path)
    return mark_revisits(records.withColumn("page_id", F.expr("try_cast(page_id as bigint)")))

import base64
import hashlib
import random

import numpy as np
import pytest

from hydrant.llm.warc import MAGIC, mark_revisits, reachable, read_warc, write_warc

from .conftest import ODD_TEXTS


@pytest.mark.parametrize("compression, split", [("gzip", None), ("none", "700")])
def test_archives_read_back_as_written(spark, tmp_path, compression, split):
    # Payloads that pretend to hold records, made up for the test.
    fake = f"<p>{MAGIC}Content-Length: 3\r\n\r\nabc\r\n\r\n{MAGIC}WARC-Type: x"
    payloads = ODD_TEXTS + [fake, MAGIC, MAGIC * 3, "x" + MAGIC, fake + "\r\n\r\n", "same", "same"]
    random.Random(1).shuffle(payloads)
    rows = [(i, f"http://a/{i}\r\nInjected: 1", p) for i, p in enumerate(payloads)]
    path = str(tmp_path / "archives")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path,
               compression=compression)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split or old)
        found = sorted((int(r.page_id), r.payload_bytes, r.payload_digest) for r in read_warc(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    raw = [(p or "").encode() for p in payloads]
    assert found == [(i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for i, b in enumerate(raw)]


def test_revisits_refer_to_the_smallest_id(spark):
    rows = [(5, 4, "A"), (3, 4, "A"), (9, 4, "A"), (1, 4, "B"), (None, 4, "B"), (None, 4, "C")]
    records = spark.createDataFrame(rows, "page_id long, payload_bytes long, payload_digest string")
    found = {(r.page_id, r.payload_digest): (r.record_type, r.refers_to) for r in mark_revisits(records).collect()}
    assert found == {(3, "A"): ("response", None), (5, "A"): ("revisit", 3), (9, "A"): ("revisit", 3),
                     (1, "B"): ("response", None), (None, "B"): ("revisit", 1), (None, "C"): ("response", None)}
    assert {r.record_type for r in mark_revisits(records, min_bytes=5).collect()} == {"response"}


def test_pointer_jumping_follows_links_from_the_start():
    starts = np.array([0, 10, 15, 30, 42])
    assert reachable(starts, np.array([10, 30, 42, 50, 50]), 0).tolist() == [True, True, False, True, False]
    assert reachable(np.zeros(0, int), np.zeros(0, int), 0).tolist() == []
    assert reachable(np.arange(1000), np.arange(1, 1001), 0).all()

import random
import re

import pytest
from pyspark.sql import functions as F

from hydrant.llm.line_dedup import drop_repeated_lines

from .conftest import ODD_TEXTS


def key(line):
    stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in stripped)


def expected(rows):
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            k = key(line)
            first[k] = min(first.get(k, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("batches, fanout", [(1, 2), (5, 2)])
def test_lines_stay_in_their_first_document_only(docs_of, batches, fanout):
    rng = random.Random(4)
    pool = [f"a shared line number {i}" for i in range(30)] + ["short", "", "É" * 10, "  A Shared Line Number 3\t"]
    texts = ODD_TEXTS + ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    found = drop_repeated_lines(docs_of(rows), batches=batches, fanout=fanout)
    got = sorted((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in found.collect())
    assert got == expected(rows)


def test_columns_nulls_and_repeated_rows(docs_of):
    line = "a line of more than ten"
    docs = docs_of([(2, line), (2, line), (1, line + "\nb"), (None, "unrelated text"), (3, None)])
    clashing = docs.withColumn("first", F.lit(1)).withColumn("n_lines", F.lit("x")).withColumn("owner", F.lit(0))
    rows = drop_repeated_lines(clashing, batches=2).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in rows if r.text is not None) == [
        (0, "unrelated text", 0), (1, line + "\nb", 0), (2, "", 1), (2, "", 1)]
    assert [r.text for r in rows if r.doc_id == 3] == [None]
    assert drop_repeated_lines(docs_of([])).count() == 0

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrant.llm.periodic_runs import find_runs, find_text_runs, summarise_runs
from hydrant.llm.texts import mix

from .conftest import ODD_TEXTS


def runs_one_by_one(words):
    """Every maximal stretch, tried with every period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start >= q:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end, q) for (start, end), q in found.items())


def periodic_words(rng, n):
    """Made-up words from a small vocabulary with planted repeats, nested ones included."""
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(n)]
    for _ in range(rng.randint(0, 4)):
        period, start = rng.randint(1, max(1, n // 3)), rng.randrange(n)
        for i in range(start + period, min(n, start + period * rng.randint(2, 9))):
            words[i] = words[i - period]
    if rng.random() < 0.3:
        short = [rng.randrange(2) for _ in range(rng.randint(1, 4))]
        unit = short * rng.randint(3, 12) + short[:rng.randrange(len(short))]
        words = (unit * rng.randint(2, 4) + words)[:n]
    return words[::rng.choice([1, -1])]


def test_runs_equal_those_found_one_by_one():
    rng = random.Random(3)
    for _ in range(600):
        ids = np.array(periodic_words(rng, rng.randint(1, 140)), np.uint64)
        assert sorted(map(tuple, find_runs(mix(ids + np.uint64(1), ids)).tolist())) == runs_one_by_one(ids.tolist())


@pytest.mark.parametrize("words, runs", [([0] * 100_000, 1), ([0, 1] * 30_000 + [0] + [0, 1] * 30_000, 30_002)])
def test_long_periodic_texts_take_little_time(words, runs):
    ids = np.array(words, np.uint64)
    assert len(find_runs(mix(ids + np.uint64(1), ids))) == runs


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [(s, e - s, q) for s, e, q in runs_one_by_one(words) if e - s >= 12]
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_lose_repeats_and_keep_the_first_period(docs_of):
    rng = random.Random(5)
    names = ["the", "Éa", "日本", "a,b", "x"] + [f"word{i}" for i in range(50)]
    texts = ODD_TEXTS + [rng.choice(["", " "]) + rng.choice([" ", "\n", " \t"]).join(
        names[i] for i in periodic_words(rng, rng.randint(1, 200))) for _ in range(150)]
    docs = docs_of(list(enumerate(texts)))
    rows = find_text_runs(docs).orderBy("doc_id").collect()
    assert [([tuple(r) for r in row.runs], row.collapsed) for row in rows] == [expected(t) for t in texts]
    for row in summarise_runs(docs).collect():
        runs, collapsed = expected(texts[row.doc_id])
        first = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *first)
        assert row.exponent_milli == (1000 * first[1] // first[2] if runs else None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_columns_nulls_and_repeated_rows(docs_of):
    docs = docs_of([(None, "a " * 20), (1, "a " * 20), (1, "a " * 20), (2, None)]).withColumn("runs", F.lit(1))
    rows = find_text_runs(docs).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in rows) == [
        (0, 1, "a"), (1, 1, "a"), (1, 1, "a"), (2, 0, "")]
    assert find_text_runs(docs_of([])).count() == 0

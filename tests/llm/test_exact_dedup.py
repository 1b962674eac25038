import hashlib
from collections import defaultdict

import numpy as np

from hydrant.llm import exact_dedup
from hydrant.llm.exact_dedup import find_copies, quotient_filter

from .conftest import ODD_TEXTS


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_largest_id_of_equal_texts_stays(docs_of):
    texts = ODD_TEXTS * 2 + ["copy"] * 40 + ["Copy", "copy "] + [f"text {i % 70}" for i in range(200)]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    assert sorted(map(tuple, find_copies(docs_of(rows, 7)).collect())) == expected(rows)


def test_colliding_fingerprints_do_not_join_texts(docs_of, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda c: exact_dedup.F.length(c).cast("long"))
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "x")]
    assert sorted(map(tuple, find_copies(docs_of(rows)).collect())) == expected(rows)


def test_empty_table_and_missing_ids(docs_of):
    assert find_copies(docs_of([])).count() == 0
    found = {r.group_size for r in find_copies(docs_of([(None, "a"), (None, "a"), (3, "a")])).collect()}
    assert found == {3}


def test_filters_hold_every_fingerprint_with_its_count():
    prints = np.random.default_rng(1).integers(0, 2**64, 300, dtype=np.uint64)
    runs = quotient_filter(np.concatenate([prints, prints[:50], prints[:10]])).to_pylist()
    found = {(r["quotient"] << 50) | int(rest): int(n) for r in runs
             for rest, n in zip(np.frombuffer(r["remainders"], np.uint64), np.frombuffer(r["counts"], np.int64))}
    assert found == {int(p): 3 if i < 10 else 2 if i < 50 else 1 for i, p in enumerate(prints)}
    assert [r["quotient"] for r in runs] == sorted({r["quotient"] for r in runs})

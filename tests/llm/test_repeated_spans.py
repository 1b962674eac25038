import random

import numpy as np
import pytest

from hydrant.llm import repeated_spans
from hydrant.llm.repeated_spans import SPAN, multikey_groups, remove_repeats

from .conftest import ODD_TEXTS


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - SPAN + 1):
            if data[i:i + SPAN] in seen:
                gone[i:i + SPAN] = True
            seen.add(data[i:i + SPAN])
        out.append((doc_id, len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()),
                    bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["the", "of", "water", "é", "été", "a", "running", "\n", "日本"]
    passages = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(6)]
    texts = ODD_TEXTS + ["ab" * 300, "ab" * 200 + "c" + "ab" * 200, "z" * 99, "z" * 100, "z" * 101]
    for _ in range(70):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage))
            parts.insert(rng.randint(0, 3), passage[at:] if rng.random() < 0.5 else passage[:at + 60])
        texts.append("".join(parts))
    texts += texts[30:45]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_every_repeated_byte_goes_and_no_other(docs_of, seed):
    rows = corpus(seed)
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest))
                   for r in remove_repeats(docs_of(rows, 5)).collect())
    assert found == expected(rows)


def test_long_texts_in_parts_give_the_same_segments(monkeypatch):
    import pyarrow as pa

    text = " ".join(random.Random(3).choices(["one", "two", "three", "four"], k=900))
    batch = pa.RecordBatch.from_arrays([pa.array([4]), pa.array([text])], names=["owner", "text"])
    spans = []
    for part in (1 << 23, 700):
        monkeypatch.setattr(repeated_spans, "PART", part)
        rows = [r for b in repeated_spans._find_segments(iter([batch])) for r in b.to_pylist()]
        spans.append({r["start"] + i: (r["gram"], r["start"] + r["anchor"]) for r in rows for i in range(r["number"])})
    assert spans[0] == spans[1] and len(spans[0]) == len(text) - SPAN + 1


def test_copies_of_a_row_and_empty_tables(docs_of):
    text = "".join(random.Random(4).choices("abcdefgh ", k=300))
    found = remove_repeats(docs_of([(3, text), (3, text), (8, "x" + text), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (3, 0), (3, 0), (8, 300)]
    assert remove_repeats(docs_of([])).count() == 0


def test_multikey_groups_name_the_first_equal_string():
    text = np.frombuffer(b"".join(random.Random(5).choices([b"a", b"b"], k=4000)), np.uint8)
    places = np.arange(3900)
    found = multikey_groups(text, places, 12)
    first = {}
    assert found.tolist() == [first.setdefault(text[p:p + 12].tobytes(), i) for i, p in enumerate(places)]

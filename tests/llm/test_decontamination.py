import random
import re

from hydrant.llm.decontamination import drop_contaminated, find_passages

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(10, len(v))
            windows = {tuple(v[i:i + size]) for i in range(len(v) - size + 1)} if v else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(out)


def run(spark, docs_of, docs, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, find_passages(docs_of(docs), table).collect()))


def test_every_shared_window_is_found(spark, docs_of):
    rng = random.Random(3)
    vocabulary = ["the", "of", "a1", "É", "Word", "x"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 40)))) for i in range(12)]
    docs = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        source = rng.choice(items)[1].split()
        at = rng.randint(0, len(source) - 1)
        text[len(text) // 2:len(text) // 2] = source[at:at + rng.randint(5, 20)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper() if i % 3 else " ".join(text)))
    docs += [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    assert run(spark, docs_of, docs, items) == expected(docs, items)


def test_short_items_repeats_and_empty_tables(spark, docs_of):
    docs = [(1, "one two three"), (2, "two, THREE four two three"), (3, None), (3, "")]
    items = [(5, "two three"), (5, "two three"), (12, "four"), (6, None), (7, "...")]
    assert run(spark, docs_of, docs, items) == expected(docs, items)
    assert [r[5] for r in run(spark, docs_of, docs, [])] == [False] * 4
    assert run(spark, docs_of, [], items) == []


def test_rows_without_an_id_go_only_for_their_own_text(spark, docs_of):
    docs = docs_of([(None, "one two three"), (None, "clean"), (7, "clean too"), (7, "two three four"), (8, None)])
    items = spark.createDataFrame([(5, "two three")], "item_id long, text string")
    kept = drop_contaminated(docs.withColumnRenamed("lang", "digest"), items)
    assert kept.columns == ["doc_id", "text", "digest", "source", "n_chars"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (7, "clean too"), (8, "")]

import random
import re

import numpy as np

from hydrant.llm.components import connected_components
from hydrant.llm.near_dedup import drop_near_copies, find_near_copies, shingles, signatures, weighted_jaccard

from .conftest import ODD_TEXTS


def random_text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = "".join(rng.choices("xyz", k=5))
    return ", ".join(words).upper()


def test_groups_hold_near_copies_and_nothing_else(docs_of):
    rng = random.Random(2)
    rows, group_of = [], {}
    for group in range(40):
        base = random_text(rng, rng.randint(150, 300))
        for copy in range(rng.choice([1, 1, 2, 5, 12])):
            group_of[len(rows)] = group
            rows.append((len(rows), base if copy % 3 == 1 else edited(rng, base, 1)))
    passage = random_text(rng, 40)
    for _ in range(60):  # a shared passage makes no near copies
        group_of[len(rows)] = 1000 + len(rows)
        rows.append((len(rows), random_text(rng, 150) + " " + passage))
    found = {r.doc_id: r for r in find_near_copies(docs_of(rows)).collect()}
    expected = {g: min(i for i in group_of if group_of[i] == g) for g in group_of.values()}
    assert {i: r.class_id for i, r in found.items()} == {i: expected[g] for i, g in group_of.items()}
    assert {i for i, r in found.items() if r.kept} == set(expected.values())


def test_odd_texts_and_columns(docs_of):
    docs = docs_of(list(enumerate(ODD_TEXTS * 2)) + [(None, "unlike the others"), (99, "unlike the others")])
    kept = drop_near_copies(docs.withColumnRenamed("source", "root").withColumnRenamed("lang", "node"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(2, len(ODD_TEXTS)), 99]
    assert kept.columns == ["doc_id", "text", "node", "root", "n_chars"]
    assert find_near_copies(docs_of([])).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(5)
    base = random_text(rng, 400)
    texts = [base, edited(rng, base, 8), edited(rng, base, 30)] * 1
    data = [t.encode() for t in texts]
    offsets = np.r_[0, np.cumsum([len(d) for d in data])]
    rows, hashes, counts = shingles(np.frombuffer(b"".join(data), np.uint8), offsets)
    weights = (counts * (1 + (hashes % np.uint64(7)).astype(float) / 7)).astype(np.float32)
    samples = signatures(rows, hashes, weights, 3)
    sets = [(hashes[rows == i], weights[rows == i]) for i in range(3)]
    for other in (1, 2):
        true = weighted_jaccard(sets[0], sets[other])
        assert abs((samples[0] == samples[other]).mean() - true) < 0.2
        plain = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)}
                 for w in (re.findall(r"\w+", t.lower()) for t in (texts[0], texts[other]))]
        assert abs(len(plain[0] & plain[1]) / len(plain[0] | plain[1]) - true) < 0.06


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(100, 100), (7, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 if i <= 30 else 31 for i in range(61)}, 100: 100}


def test_copies_in_a_crowd_on_one_template_are_found(docs_of):
    rng = random.Random(8)
    template, rows = random_text(rng, 170), []
    for pair in range(300):  # about 0.74 alike, but for the two of a pair
        base = f"{template} {random_text(rng, 30)}"
        rows += [(2 * pair, base), (2 * pair + 1, edited(rng, base, 3))]
    found = find_near_copies(docs_of(rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(600)}


def test_rows_without_an_id_go_only_with_their_own_group(docs_of):
    docs = docs_of([(1, "a text with a copy"), (None, "a text with a copy"), (None, "unlike the others"),
                    (None, "also unlike the others")])
    assert sorted((r.doc_id or 0, r.text) for r in drop_near_copies(docs).collect()) == [
        (0, "also unlike the others"), (0, "unlike the others"), (1, "a text with a copy")]

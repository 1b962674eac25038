import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hydrant.llm.spelling_variants import choose_pivots, group_variants

from .conftest import ODD_TEXTS


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def expected(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_groups_equal_those_of_comparing_all_words(docs_of):
    rng = random.Random(11)
    # Made-up words over few letters, so that many differ by one.
    base = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 9))) for _ in range(120)] + ["aaaaa", "aaaaaa"]
    words = []
    for word in base:
        words += [word] * rng.randint(1, 40)
        for _ in range(3):
            i = rng.randrange(len(word))
            words += [word[:i] + rng.choice(["", "a", "É", word[i] * 2]) + word[i + 1:]] * rng.randint(1, 9)
    words += ["reservoir"] * 40 + ["reservooir"] * 12 + ["reservoooir"] * 4
    rng.shuffle(words)
    texts = ODD_TEXTS + [rng.choice([" ", ", ", "1"]).join(
        w.upper() if w.isascii() and rng.random() < 0.1 else w for w in words[i::40]) for i in range(40)]
    got = group_variants(docs_of(list(enumerate(texts)))).collect()
    assert sorted(map(tuple, got)) == expected(texts)
    assert {r.root for r in got if r.word.startswith("reserv")} == {"reservoir"}


def test_pivots_are_the_rarest_pairs_that_do_not_overlap():
    assert choose_pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert choose_pivots([(0, 9), (3, 2), (7, 4)]) == [3, 7]
    assert choose_pivots([(0, 1), (1, 1), (2, 8), (3, 2)]) in ([0, 3], [1, 3])


def test_columns_nulls_and_repeated_rows(docs_of):
    docs = docs_of([(None, "water watr"), (1, "water"), (1, "Water"), (2, None)]).withColumn("word", F.lit("x"))
    assert [tuple(r) for r in group_variants(docs).collect()] == [("water", None, "water", 3, 0, None)]
    assert group_variants(docs_of([])).count() == 0

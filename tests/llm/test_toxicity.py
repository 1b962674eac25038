import random

import numpy as np
import pytest

from hydrant.llm.toxicity import compare_classes, count_words, fit_toxicity, score_toxicity

from .conftest import ODD_TEXTS

# Invented words: "grobz..." stands for insults in many forms.
ENDINGS = ["", "en", "isch", "ung", "ler", "atu"]


def text(rng, toxic):
    words = ["".join(rng.choices(["ta", "le", "mi", "son", "er", "ka"], k=rng.randint(1, 4))) for _ in range(80)]
    if toxic:
        words[rng.randrange(80)] = "grobz" + rng.choice(ENDINGS)
    return " ".join(words)


def test_held_out_accuracy_and_odd_texts(spark, docs_of):
    rng = random.Random(9)
    labels = [(i, int(rng.random() < 0.3)) for i in range(900)]
    docs = [(i, text(rng, toxic)) for i, toxic in labels]
    table = spark.createDataFrame(labels[:600] + [(601, None), (5000, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs_of(docs[:600]), table)
    found = {r.doc_id: r for r in score_toxicity(docs_of(docs[600:]), model).collect()}
    assert np.mean([found[i].predicted == toxic for i, toxic in labels[600:]]) > 0.95
    odd = score_toxicity(docs_of(list(enumerate(ODD_TEXTS))), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_no_labels_and_no_documents(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs_of([(1, "a b")]), none)
    assert [r.predicted for r in score_toxicity(docs_of([(1, "a b"), (2, None)]), model).collect()] == [0, 0]
    assert score_toxicity(docs_of([]), model).count() == 0


def test_ratios_equal_a_model_counted_by_hand(spark):
    rng = random.Random(4)
    # Words of several scripts that share beginnings.
    words = ["stonewall", "stoneware", "stonework", "привет", "приветы", "приветик", "日本語の文章", "日本語の文", "ab", "é"]
    rows = [(rng.randrange(2), int(rng.random() < 0.4), " ".join(rng.choices(words, k=4))) for _ in range(30)]
    model = compare_classes(count_words(spark.createDataFrame(rows, "half int, toxic int, text string")))
    found = {r.word: r.known for r in model.words.collect()}
    seen = {w for *_, text in rows for w in text.split()}
    assert set(found) == seen

    def probability(word, toxic, halves):
        count = {w: sum(w in t.split() for h, k, t in rows if k == toxic and h in halves) for w in seen}
        begun = {}
        for w in seen:
            begun.setdefault(w[:5], []).append(w)
        total = {b: sum(count[w] for w in ws) for b, ws in begun.items()}

        def smooth(n, kinds, whole, shared):
            return (max(n - 0.75, 0) + 0.75 * kinds * shared) / whole if whole else shared
        mates = begun[word[:5]]
        return (smooth(total[word[:5]], sum(n > 0 for n in total.values()), sum(total.values()), len(mates) / len(seen))
                * smooth(count[word], sum(count[w] > 0 for w in mates), total[word[:5]], 1 / len(mates)))

    for word in seen:
        for value, halves in zip(found[word], [(0,), (1,), (0, 1)]):
            assert value == pytest.approx(np.log(probability(word, 1, halves) / probability(word, 0, halves)), abs=1e-4)


def test_clashing_columns_and_rows_without_an_id(spark):
    names = "doc_id long, text string, toxic string, word string, half string, values string, beginning string"
    rows = [(None if i % 5 == 0 else i, "grobzen tale" if i % 2 else "mile tale", *"abcde") for i in range(40)]
    docs = spark.createDataFrame(rows, names)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1)], "doc_id long, toxic int")
    keep = ("doc_id", "toxic", "word", "half", "values", "beginning")
    found = score_toxicity(docs, fit_toxicity(docs, labels), keep=keep)
    assert found.columns == [*keep, "score", "predicted"]
    assert sorted(r.predicted for r in found.collect()) == [0] * 20 + [1] * 20

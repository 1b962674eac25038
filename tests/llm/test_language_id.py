import random

import numpy as np
import pandas as pd

from hydrant.llm import language_id
from hydrant.llm.language_id import fit_languages, keep_known_languages, predict_languages

from .conftest import ODD_TEXTS

# Made-up prose from common words of each language.
WORDS = {
    "en": "the of and that with from have this which would their about there house water river morning",
    "de": "der die und nicht mit auch eine wird haben werden über nach zwischen wasser fluss morgen schön",
    "fr": "les des une dans pour qui avec sur être plus cette leurs après maison rivière matin français",
    "es": "los las una para con por que como más este pero sus entre casa agua río mañana español",
}


def prose(language, rng, n):
    return " ".join(rng.choices(WORDS[language].split(), k=n)).capitalize() + "."


def test_held_out_accuracy_and_odd_texts(docs_of):
    rng = random.Random(6)
    rows = [(i, prose(x, rng, rng.randint(8, 60)), x) for i, x in enumerate(sorted(WORDS) * 60)]
    model = fit_languages(docs_of(rows[:160]), per_language=30)
    found = {r.doc_id: r for r in predict_languages(docs_of([r[:2] for r in rows[160:]]), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[160:]]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = {r.doc_id: r for r in predict_languages(docs_of(list(enumerate(ODD_TEXTS))), model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        letters = any(c.isalpha() for c in text or "")
        assert (odd[i].lang_pred != "und") == letters and (letters or odd[i].score == 0)


def test_few_or_no_languages(docs_of):
    docs = docs_of([(1, "abc", None), (2, "", None)])
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs)).collect()} == {"und"}
    one = docs_of([(1, "abc", "en"), (2, "", None), (3, "xyz", None)])
    assert sorted((r.doc_id, r.lang) for r in keep_known_languages(one).collect()) == [(1, "en"), (3, "en")]
    assert keep_known_languages(docs_of([])).count() == 0


def test_copies_take_one_place_in_training(docs_of, monkeypatch):
    def count_texts(frame):
        number = np.array([0, frame.text.nunique()], np.float32)
        return pd.DataFrame({"machine": [frame.machine.iloc[0]], "weights": [number.tobytes()]})

    monkeypatch.setattr(language_id, "_train", count_texts)
    rows = [(i, f"{lang} text {i % 20}", lang) for lang in ("en", "fr") for i in range(1000)]
    assert fit_languages(docs_of(rows), per_language=15).bias.tolist() == [30, 30]


def test_wrong_languages_are_corrected(docs_of):
    rng = random.Random(4)
    rows = [(i, prose(lang, rng, 60), lang) for i, lang in enumerate(["en", "fr"] * 100)]
    wrong = [(1000 + i, prose("fr", rng, 60), "en") for i in range(3)]
    found = {r.doc_id: r.lang for r in keep_known_languages(docs_of(rows + wrong)).collect()}
    assert found == {i: lang for i, _, lang in rows} | {i: "fr" for i, _, _ in wrong}


def test_columns_named_like_the_prediction_stay(docs_of):
    docs = docs_of([(1, "abc", "en"), (2, "xyz", "en")]).withColumnRenamed("n_chars", "score").withColumnRenamed(
        "source", "lang_pred")
    assert sorted(map(tuple, keep_known_languages(docs).collect())) == sorted(map(tuple, docs.collect()))

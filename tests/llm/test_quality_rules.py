import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrant.llm.quality_rules import RULES, Rule, judge_texts, keep_good_texts

from .conftest import ODD_TEXTS


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    spans = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(spans)
    repeated = {i + k for i, span in enumerate(spans) if counts[span] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_equal_those_counted_one_by_one(docs_of):
    rng = random.Random(7)
    words = ["the", "of", "water", "Éa", "***", "a|b", "日本", "x"]
    texts = ODD_TEXTS + ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", " \n"])
                                 for _ in range(rng.randint(1, 160))) for _ in range(80)]
    texts += [" ".join(f"word{rng.randint(0, 400)}" for _ in range(500)) for _ in range(10)]
    rows = judge_texts(docs_of(list(enumerate(texts)))).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert got == [expected(text) for text in texts]


#: The made-up texts below repeat themselves.
RULES_WITHOUT_REPEATS = [rule for rule in RULES if rule.name != "few_repeated_passages"]
GOOD = " ".join(f"number{i} of the list is here" for i in range(20))


@pytest.mark.parametrize("text, broken", [
    (GOOD, []),
    ("too short", ["enough_words", "stop_words"]),
    (" ".join(f"{w}###" for w in GOOD.split()), ["few_symbols", "stop_words"]),
    (" ".join(f"unbrokenword{i}" * 2 for i in range(60)), ["word_length", "stop_words"]),
    (GOOD + "".join(f" {i}{i}" for i in range(100, 200)), ["mostly_words"]),
])
def test_each_rule_names_the_texts_that_break_it(docs_of, text, broken):
    row = judge_texts(docs_of([(1, text)]), rules=RULES_WITHOUT_REPEATS).first()
    assert row.failed_rules == broken and row.kept == (not broken)


def test_columns_nulls_and_own_rules(docs_of):
    docs = docs_of([(1, "a b"), (1, "a b"), (None, "a"), (2, None)]).withColumn("words", F.lit(1)).withColumn(
        "kept", F.lit("x"))
    kept = keep_good_texts(docs, rules=[Rule("two_words", "n_words", least=2)])
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.kept) for r in kept.collect()] == [(1, "x"), (1, "x")]
    assert judge_texts(docs_of([])).count() == 0

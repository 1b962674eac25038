"""Language identification in two steps: the family first, then the language.

A linear support vector machine for each family tells it from the others.  Within
the chosen family, one machine for each pair of languages votes.  All machines see
relative frequencies of hashed character n-grams of the whole text.  They are
trained in parallel, one machine in each task, on a bounded number of documents of
each language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import arrow_rows, byte_hashes, fold, mix, read_table, row_blocks, text_bytes

#: Families of languages by their codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 1 << 14
GRAMS = (1, 2, 3, 4)
#: Documents of each language that the machines learn from, the training bound.
PER_LANGUAGE = 600
EPOCHS = 12
#: From this score on, the language found in a text counts more than the stored one.
CLEAR = 0.95
UNKNOWN = "und"


def family(language: str) -> str:
    return FAMILY_OF.get(language.split("-")[0].split("_")[0].lower(), language)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of every n-gram and the row it belongs to.

    Upper case ASCII counts as lower case; an n-gram never spans two rows.
    """
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data)
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    single = byte_hashes(lowered)
    hashes = single
    for n in range(1, max(GRAMS) + 1):
        if n > 1:
            hashes = mix(hashes[:-1], single[n - 1:]) if len(hashes) > 1 else hashes[:0]
        if n in GRAMS:
            whole = rows[:len(hashes)] == rows[n - 1:]
            buckets = (hashes >> np.uint64(64 - 14)).astype(np.int32)
            yield (buckets, rows[:len(hashes)]) if whole.all() else (buckets[whole], rows[:len(hashes)][whole])


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of relative n-gram frequencies for each text, of Euclidean length one."""
    n = len(offsets) - 1
    found = np.zeros((n, BUCKETS), np.float32)
    for buckets, rows in gram_buckets(data, offsets):
        found += np.bincount(rows.astype(np.int64) * BUCKETS + buckets, minlength=n * BUCKETS
                             ).reshape(n, BUCKETS).astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def train_machine(x: np.ndarray, sign: np.ndarray, seed: int = 0, strength: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine, the last one the bias, by averaged subgradients."""
    rng = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, average, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    balance = np.where(sign > 0, 0.5 / max((sign > 0).mean(), 1e-9), 0.5 / max((sign < 0).mean(), 1e-9))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(x))
        for part in np.array_split(order, max(1, len(x) // 32)):
            step += 1
            rate = 1 / (strength * (step + 1000))
            inside = part[sign[part] * (x[part] @ weights) < 1]
            weights *= 1 - rate * strength
            if len(inside):
                weights += rate / len(part) * ((sign * balance)[inside] @ x[inside])
        if epoch >= EPOCHS // 2:
            average += weights
    return average.astype(np.float32)


def _train(frame: pd.DataFrame) -> pd.DataFrame:
    """One machine from the rows ``machine, side, text``."""
    frame = frame.sort_values(["side", "text"])
    data, offsets = text_bytes(pa.array(frame.text, pa.string()))
    parts = [features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in row_blocks(offsets, 1 << 20)]
    weights = train_machine(np.concatenate(parts), frame.side.to_numpy())
    return pd.DataFrame({"machine": [frame.machine.iloc[0]], "weights": [weights.tobytes()]})


def squash(margins: np.ndarray) -> np.ndarray:
    """Margins as values from 0 to 1."""
    return 1 / (1 + np.exp(-4 * margins))


class LanguageModel:
    """Trained machines: one for each family, and one for each pair of languages in a family."""

    def __init__(self, languages: list[str], machines: dict[str, np.ndarray]):
        self.languages = languages
        self.families = sorted({family(x) for x in languages})
        self.members = {f: [x for x in languages if family(x) == f] for f in self.families}
        self.names = list(machines)
        self.weights = (np.stack([w[:-1] for w in machines.values()], axis=1) if machines
                        else np.zeros((BUCKETS, 0), np.float32))
        self.bias = np.array([w[-1] for w in machines.values()], np.float32)

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The output of every machine for every text."""
        n = len(offsets) - 1
        margins = np.zeros((n, len(self.names)), np.float32)
        for start in range(0, n, 64):
            end = min(start + 64, n)
            found = features(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
            margins[start:end] = found @ self.weights
        return margins + self.bias

    def decide(self, margins: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clear the decision was, from 0 to 1."""
        at = {name: i for i, name in enumerate(self.names)}
        families = np.stack([squash(margins[:, at[f"family {f}"]]) if f"family {f}" in at
                             else np.ones(len(margins)) for f in self.families], axis=1)
        chosen, languages, scores = families.argmax(axis=1), np.empty(len(margins), object), families.max(axis=1)
        for i, name in enumerate(self.families):
            rows, members = np.flatnonzero(chosen == i), self.members[name]
            votes = np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                sure = squash(margins[rows, at[f"pair {members[a]} {members[b]}"]])
                votes[:, a] += sure
                votes[:, b] += 1 - sure
            best = votes.argmax(axis=1) if len(members) > 1 else np.zeros(len(rows), int)
            languages[rows] = np.array(members, object)[best]
            if len(members) > 1:
                scores[rows] *= votes.max(axis=1) / (len(members) - 1)
        return list(languages), np.clip(scores, 0, 1)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` different texts of each language in ``docs``.

    The texts are chosen by a hash of their text, so the choice depends on
    neither order nor partitions; each is read as a whole.
    """
    labelled = (docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
                .select(F.col(lang).alias("language"), F.xxhash64(text).alias("print"), F.col(text).alias("text")))
    counts = {r.language: r["count"]
              for r in labelled.select("language", "print").distinct().groupBy("language").count().collect()}
    languages = sorted(counts)
    # Twice the share that is needed, then the exact number: only few rows are sorted.
    share = F.coalesce(*[F.when(F.col("language") == x, F.lit(min(1.0, 2 * per_language / n + 100 / n)))
                         for x, n in counts.items()], F.lit(0.0))
    ranked = (labelled.where(F.pmod("print", F.lit(1_000_000)) < share * 1_000_000).distinct()
              .withColumn("rank", F.expr("row_number() over (partition by language order by print, text)"))
              .where(F.col("rank") <= per_language))
    families = sorted({family(x) for x in languages})
    sides = []
    if len(families) > 1:
        sides += [(f"family {f}", x, 1 if family(x) == f else -1) for f in families for x in languages]
    for a, b in combinations(languages, 2):
        if family(a) == family(b):
            sides += [(f"pair {a} {b}", a, 1), (f"pair {a} {b}", b, -1)]
    if not sides:
        return LanguageModel(languages, {})
    roles = F.create_map(*[c for x in languages for c in (F.lit(x), F.array(*[
        F.struct(F.lit(m).alias("machine"), F.lit(s).alias("side")) for m, y, s in sides if y == x]))])
    trained = (ranked.select(F.explode(roles[F.col("language")]).alias("role"), "text").select("role.*", "text")
               .groupBy("machine").applyInPandas(_train, "machine string, weights binary").collect())
    return LanguageModel(languages, {r.machine: np.frombuffer(r.weights, np.float32)
                                     for r in sorted(trained, key=lambda r: r.machine)})


def _predictor(model) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            languages, scores = [], []
            for a, b in row_blocks(offsets, 1 << 20):
                found, sure = known.decide(known.margins(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                languages += found
                scores.append(sure)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])
    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for each row of ``docs``.

    A text without any letter, null and empty ones included, is ``und`` with score
    0, as is every text if the model knows no language.
    """
    wide = docs.select(*keep, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"),
                       docs[text].alias("__text"))
    if not model.languages:
        return wide.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in wide.schema.fields[:-1])
    found = wide.mapInArrow(_predictor(docs.sparkSession.sparkContext.broadcast(model)),
                            schema + "lang_pred string, score double")
    return found.select(*keep, F.when(F.col("__letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("__letters"), F.col("score")).otherwise(0.0).alias("score"))


def keep_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the language that each text is in, without texts that have no letter.

    ``lang`` is set where it was null, and corrected where the text is clearly in
    another language.  Only texts without any letter, null and empty ones included, go.
    """
    # Own names for all columns, as those of the prediction may be among them.
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    found = predict_languages(docs.toDF(*names.values()), fit_languages(docs, text, lang), names[text],
                              keep=tuple(names.values()))
    stored = F.when(F.col("score") < CLEAR, F.col(names[lang]))
    return (found.where(F.col("lang_pred") != UNKNOWN)
            .withColumn(names[lang], F.coalesce(stored, "lang_pred")).select(*names.values()).toDF(*docs.columns))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))

"""Toxicity scores from class-conditional Kneser-Ney word models.

One model is fitted on toxic documents and one on ordinary ones, over all labelled
documents.  Each gives a word's probability as that of its beginning, times that of the
word after this beginning.  What a class has rarely seen is smoothed by counts that both
share: in how many different words a beginning occurs.  All counts are rows of Spark
tables, one for each word and beginning, which grow with the labelled texts.

A document is scored by comparing the two log-likelihoods, as the mean over its
different words and over the most suspicious of them, as a few toxic words make a long
text toxic.  The values of its most frequent words are looked up where the text is read;
only the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import materialize

from .texts import fold, read_table

#: Letters, marks and digits in a row; a longer run is taken as several words.
WORD = r"[\p{L}\p{M}\p{N}]{1,32}"
BEGINNING = 5
DISCOUNT = 0.75
#: Labelled documents that the decision weights are fitted on, the training bound.
CALIBRATED = 20_000
TOP_WORDS = 3
#: Words that every task holds the values of, about 10 MB; all others are joined.
FREQUENT = 1 << 18
#: Up to so many labels are sent to the tasks; more are joined by sorting.
FEW_LABELS = 2_000_000
#: The models of either half of the labelled documents, and that of both.
MODELS = (0, 1, 2)


def words_of(text: Column) -> Column:
    """The different words of a text in lower case; none for a null."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))


def smoothed(n: Column, kinds: Column, total: Column, shared: Column) -> Column:
    """The discounted share of ``n`` in ``total``; what the ``kinds`` seen were discounted goes by ``shared``."""
    direct = F.greatest(n - DISCOUNT, F.lit(0.0))
    return F.when(total > 0, (direct + DISCOUNT * kinds * shared) / total).otherwise(shared)


def _log_ratio(of_class: Callable[[str], Column]) -> Column:
    return F.log(of_class("toxic") / of_class("ordinary"))


@dataclass
class ToxicityModel:
    """Log ratios of the labelled ``words``, of other words by their ``beginnings`` and of all ``others``.

    Each holds one value for each of ``MODELS``.  ``weights`` turn evidence into a score.
    """

    words: DataFrame
    beginnings: DataFrame
    others: list[float]
    weights: np.ndarray


def count_words(labelled: DataFrame) -> DataFrame:
    """In how many of the rows ``half, toxic, text`` each word occurs, for each class and model."""
    found = labelled.select("half", "toxic", F.explode(words_of(F.col("text"))).alias("word"))
    kinds = {f"{name}{half}": (F.col("toxic") == toxic) & (F.col("half") == half)
             for toxic, name in enumerate(("ordinary", "toxic")) for half in (0, 1)}
    counted = found.groupBy("word").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
    return counted.select("*", (F.col("ordinary0") + F.col("ordinary1")).alias("ordinary2"),
                          (F.col("toxic0") + F.col("toxic1")).alias("toxic2"),
                          F.left("word", F.lit(BEGINNING)).alias("beginning"))


def compare_classes(counted: DataFrame) -> ToxicityModel:
    """The log ratios of the toxic to the ordinary model, from the counts of ``count_words``."""
    names = [f"{name}{m}" for name in ("ordinary", "toxic") for m in MODELS]
    groups = materialize(counted.groupBy("beginning").agg(
        F.count("*").alias("types"), *[F.sum(n).alias(f"{n}_total") for n in names],
        *[F.count_if(F.col(n) > 0).alias(f"{n}_kinds") for n in names]), "toxicity-beginnings")
    whole = groups.agg(F.coalesce(F.sum("types"), F.lit(0)).alias("types"),
                       *[F.coalesce(F.sum(f"{n}_total"), F.lit(0)).alias(f"{n}_total") for n in names],
                       *[F.count_if(F.col(f"{n}_total") > 0).alias(f"{n}_kinds") for n in names]).first()

    def begins(m: int) -> Column:
        return _log_ratio(lambda c: smoothed(
            F.col(f"{c}{m}_total"), F.lit(whole[f"{c}{m}_kinds"]), F.lit(whole[f"{c}{m}_total"]),
            F.col("types") / F.lit(max(whole["types"], 1))))

    def unseen(m: int) -> Column:
        # What both classes share cancels out for a word that neither has seen.
        return _log_ratio(lambda c: smoothed(F.lit(0), F.col(f"{c}{m}_kinds"), F.col(f"{c}{m}_total"), F.lit(1.0)))

    def follows(m: int) -> Column:
        return _log_ratio(lambda c: smoothed(F.col(f"{c}{m}"), F.col(f"{c}{m}_kinds"), F.col(f"{c}{m}_total"),
                                             1 / F.col("types")))

    def other(m: int) -> float:
        toxic, ordinary = (DISCOUNT * whole[f"{c}{m}_kinds"] / whole[f"{c}{m}_total"] if whole[f"{c}{m}_total"] else 1
                           for c in ("toxic", "ordinary"))
        return float(np.log(toxic / ordinary))

    words = counted.join(groups, "beginning").select(
        "word", F.array(*[(begins(m) + follows(m)).cast("float") for m in MODELS]).alias("known"))
    beginnings = groups.select("beginning", F.array(
        *[(begins(m) + unseen(m)).cast("float") for m in MODELS]).alias("begun"))
    return ToxicityModel(materialize(words, "toxicity-words"), beginnings, [other(m) for m in MODELS], np.zeros(0))


def _look_up(frequent) -> Callable:
    """Evidence of the frequent words of each row, and its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = frequent.value
        for batch in batches:
            *kept, model, lists = batch.columns
            n = len(lists)
            flat, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
            at = pc.fill_null(pc.index_in(flat, value_set=words), -1).to_numpy(zero_copy_only=False)
            known = at >= 0
            row = rows[known]
            value = values[at[known], np.asarray(model)[row]].astype(float)
            order = np.lexsort((-value, row))
            number = np.bincount(row, minlength=n)
            first = np.cumsum(number) - number
            place = np.arange(len(row)) - np.repeat(first, number)
            top = order[place < TOP_WORDS]
            rest = np.bincount(rows[~known], minlength=n)
            tops = np.minimum(number, TOP_WORDS)
            yield pa.RecordBatch.from_arrays(
                [*kept, model, pa.array(np.bincount(rows, minlength=n)), pa.array(np.bincount(row, value, n), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(tops)], pa.int32()), pa.array(value[top])),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rest)], pa.int32()),
                                          flat.filter(pa.array(~known)))],
                names=[*batch.schema.names[:-1], "__number", "__sum", "__top", "__rest"])
    return run


def gather_evidence(docs: DataFrame, model: ToxicityModel, text: Column, which: Column,
                    keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and ``__x``: the mean log ratio of a text's words and its highest ones.

    ``which`` of the models judges a row.  Texts without words get zeros.
    """
    spark = docs.sparkSession
    vocabulary = docs.select(F.explode(words_of(text)).alias("word")).groupBy("word").agg(F.count("*").alias("number"))
    others = F.array(*[F.lit(v).cast("float") for v in model.others])
    values = materialize(
        vocabulary.join(model.words, "word", "left")
        .join(model.beginnings, F.left("word", F.lit(BEGINNING)) == F.col("beginning"), "left")
        .select("word", "number", F.coalesce("known", "begun", others).alias("values")), "toxicity-vocabulary")
    top = values.orderBy(F.desc("number"), "word").limit(FREQUENT).select("word", "values").toArrow().combine_chunks()
    frequent = spark.sparkContext.broadcast((
        pa.array(top["word"].to_pylist(), pa.string()),
        top["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MODELS))))

    wide = docs.select(*keep, F.monotonically_increasing_id().alias("__row"), which.cast("int").alias("__model"),
                       words_of(text).alias("__words"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in wide.schema.fields[:-1])
    # Written before it is used twice, so that the row numbers stay as they are if a task is run again.
    found = materialize(wide.mapInArrow(_look_up(frequent), schema + "__number long, __sum double, "
                                        "__top array<double>, __rest array<string>"), "toxicity-evidence")
    value = F.col("values")[F.col("__model")].cast("double")
    rest = (found.select("__row", "__model", F.explode("__rest").alias("word"))
            .join(values.select("word", "values"), "word")
            .groupBy(F.col("__row").alias("__of")).agg(F.sum(value).alias("__more"),
                                                       F.collect_list(value).alias("__values")))
    highest = F.sort_array(F.concat("__top", F.coalesce("__values", F.array().cast("array<double>"))), asc=False)
    mean = (F.col("__sum") + F.coalesce("__more", F.lit(0.0))) / F.greatest("__number", F.lit(1))
    return (found.join(rest, F.col("__row") == F.col("__of"), "left")
            .select(*keep, mean.alias("__mean"), highest.alias("__high"))
            .select(*keep, F.array("__mean", *[F.coalesce(F.get("__high", F.lit(k)), F.lit(0.0))
                                               for k in range(TOP_WORDS)]).alias("__x")))


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, the last weight being the bias."""
    if len(set(y.tolist())) < 2:
        return np.r_[np.zeros(x.shape[1]), 8.0 if len(y) and y[0] else -8.0]
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ToxicityModel:
    """Fit both models on every labelled row of ``docs`` and the decision on about ``CALIBRATED`` of them.

    An id labelled several times is toxic if any label says so; labels without an id, a
    value or a document are not used.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy(F.col("doc_id").alias("__id")).agg(
        F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    known = F.broadcast(known) if known.count() <= FEW_LABELS else known
    labelled = materialize(docs.join(known, docs[doc_id] == known["__id"]).select(
        F.pmod(F.xxhash64(docs[text]), F.lit(2)).cast("int").alias("half"), known["toxic"],
        docs[text].alias("text")), "toxicity-labelled")
    model = compare_classes(materialize(count_words(labelled), "toxicity-counts"))
    share = int(1_000_000 * min(1, CALIBRATED / max(labelled.count(), 1)))
    sample = labelled.where(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) < share).limit(2 * CALIBRATED)
    # Copies are in the same half, so no document is judged here by a model that has seen it.
    frame = gather_evidence(materialize(sample, "toxicity-sample"), model, F.col("text"), 1 - F.col("half"),
                            ("toxic",)).toPandas()
    x = np.stack(frame["__x"]) if len(frame) else np.zeros((0, 1 + TOP_WORDS))
    model.weights = fit_weights(x, frame.toxic.to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``score`` from 0 to 1 and ``predicted`` for each row of ``docs``.

    Null and empty texts get the score of a text without any evidence.
    """
    found = gather_evidence(docs, model, docs[text], F.lit(2), keep)
    logit = sum((F.col("__x")[i] * float(w) for i, w in enumerate(model.weights[:-1])), F.lit(float(model.weights[-1])))
    return (found.select(*keep, (1 / (1 + F.exp(-logit))).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every stored document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_toxicity(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))

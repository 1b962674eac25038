"""Group the spelling variants of a corpus: words that differ by one letter.

Comparing all words with each other is out of the question, so candidates come from
pivotal grams (Deng, Li and Feng, SIGMOD 2014).  All letter pairs are ranked from rare to
common.  A word's *prefix* holds its three rarest pairs, and its *pivots* are the two
pairs among these that don't overlap and are rarest together.  One edit destroys at most
one of two pivots, and the other one is then in the other word's prefix, or the reverse.
The surviving pair also has an equal distance from the start of both words, with equal
letters up to it, or the same from the end, as the edit lies on one side of it.  One half of
the letters on the other side is equal as well.  Words that meet in this way are compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.session import materialize

#: Runs of Latin letters.  Lower-cased they use 90 characters, so there are at most 8,100 pairs.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter and rarer words are left out.
SHORTEST, RAREST = 5, 3
#: A variant's form occurs at least this many times as often as the variant.
DOMINANCE = 2
GRAM = 2
PIVOTS = 2
#: Letters that tell enough about a word without the rest of it.
LONG_PART = 7


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts with their number of occurrences ``n``; only A to Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.where(F.char_length("run") >= SHORTEST).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= RAREST))


def pair_frequencies(words: DataFrame) -> dict[str, int]:
    """In how many places of different words each letter pair stands; at most 8,100 pairs."""
    pairs = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - (GRAM - 1)),
        lambda i: F.substring(F.col("word"), i, F.lit(GRAM)))).alias("pair"))
    return {row["pair"]: row["count"] for row in pairs.groupBy("pair").count().collect()}


def choose_pivots(prefix: list[tuple[int, int]]) -> list[int]:
    """Places of the ``PIVOTS`` pairs that don't overlap and are rarest together.

    ``prefix`` lists place and frequency of pairs by place.  The best choice of k pairs up
    to a place either leaves out the last pair or adds it to the best k - 1 pairs that end
    before it.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * PIVOTS]
    for i, (place, frequency) in enumerate(prefix):
        clear = sum(other + GRAM <= place for other, _ in prefix[:i])
        row = list(best[i])
        for k in range(1, PIVOTS + 1):
            before = best[clear][k - 1]
            if before is not None and (row[k] is None or before[0] + frequency < row[k][0]):
                row[k] = (before[0] + frequency, before[1] + [place])
        best.append(row)
    return best[-1][PIVOTS][1]


def _keys(part: str, rest: str, side: str) -> Iterator[str]:
    """What two words have in common if both hold ``part`` at this side and their ``rest`` differs by one edit.

    A long part says enough by itself.  Otherwise one half of the rest is equal too; the
    halves follow from the length of the shorter rest, which may be one less than this one.
    """
    if len(part) >= LONG_PART:
        yield f"{side} {part}"
        return
    for shorter in {len(rest), max(len(rest) - 1, 0)}:
        half = shorter // 2
        yield f"{side} {part} {shorter} {rest[:half]}"
        yield f"{side} {part} {shorter} - {rest[len(rest) - (shorter - half):]}"


def _signatures(frequencies: dict[str, int]) -> Callable:
    order = {pair: rank for rank, pair in enumerate(sorted(frequencies, key=lambda p: (frequencies[p], p)))}

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                ranks = [order[word[i:i + GRAM]] for i in range(len(word) - GRAM + 1)]
                # With the last pair of a prefix come all its copies, so that places may shift.
                last = sorted(ranks)[GRAM * (PIVOTS - 1)]
                prefix = [i for i, rank in enumerate(ranks) if rank <= last]
                from_start = {i: list(_keys(word[:i + GRAM], word[i + GRAM:], "start")) for i in prefix}
                from_end = {i: list(_keys(word[i:], word[:i], "end")) for i in prefix}
                # An edit lies either after the first pivot or before the second one.
                one, two = choose_pivots([(i, frequencies[word[i:i + GRAM]]) for i in prefix])
                letters = sum(1 << bit for bit in {ord(letter) % 63 for letter in word})
                rows.append((word, letters, from_start[one] + from_end[two],
                             [key for keys in (*from_start.values(), *from_end.values()) for key in keys]))
            yield pd.DataFrame(rows, columns=["word", "letters", "pivots", "prefix"])
    return sign


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` that differ by one inserted, deleted or replaced letter, both ways round."""
    signed = words.select("word").mapInPandas(_signatures(pair_frequencies(words)),
                                              "word string, letters long, pivots array<string>, prefix array<string>")
    probes = signed.select("word", "letters", F.explode("pivots").alias("key")).select(
        "word", "letters", F.xxhash64("key").alias("key"))
    index = signed.select(F.col("word").alias("near"), F.col("letters").alias("near_letters"),
                          F.explode("prefix").alias("key")).select("near", "near_letters", F.xxhash64("key").alias("key"))
    # The rows are few but every match is work, so small partitions must not be put together.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (probes.repartition(tasks, "key").join(index.repartition(tasks, "key"), "key")
             # One edit takes away at most one letter of the alphabet and adds one.
             .where(F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
             .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
             .select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")).distinct())
    found = materialize(found, "near-words")
    return found.union(found.select("near", "word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """For each ``word, form`` the last form that following forms leads to, as ``word, root``.

    Every step at least doubles the number of occurrences, so chains are short and
    have no circles.  Each round doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = materialize(roots.join(above, "root", "left").select("word", "root", "above"), "forms")
        roots = further.select("word", F.coalesce("above", "root").alias("root"))
        if further.where(F.col("above").isNotNull()).isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of at least five letters and three occurrences, with its usual spelling.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent of the
    ``n_near`` words that differ by one letter (of equally frequent ones the first in code
    point order), if it occurs at least twice as often; else null.  ``root`` is the last
    form reached by following forms, the word itself if it has none.  Null texts have no
    words; repeated rows count each time.
    """
    words = materialize(count_words(docs, text), "words")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    usual = -F.col("best.n") >= DOMINANCE * F.col("n")
    graded = materialize(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    return graded.join(last_forms(graded.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

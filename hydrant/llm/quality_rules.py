"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Every rule bounds one measure of a text: its length, its share of symbols, its stop
words or its repeated lines.  The measures and the verdict are built-in expressions,
so a text is judged where it is read, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_table

#: Words are parted by spaces and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: Words counted together when looking for repeated passages.
REPEATED_SPAN = 3

#: Frequent short words of running text, by language.
STOP_WORDS = {
    "de": ("der", "die", "und", "das", "ist", "mit", "ein", "eine", "zu", "den", "von", "nicht"),
    "en": ("the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "was"),
    "es": ("el", "la", "de", "que", "y", "en", "los", "con", "del", "por", "una", "para"),
    "fr": ("le", "les", "et", "des", "est", "une", "dans", "un", "du", "pour", "que", "sur"),
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``least <= measure / per <= most``; a missing bound is open.

    ``measure`` and ``per`` name columns of :func:`measured`.  Without ``per`` the measure
    itself is bounded; a share of nothing breaks the rule.  Texts that break a ``base``
    rule are too short or too repetitive for the other rules to mean much.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    base: bool = False

    def passed(self) -> Column:
        value = F.try_divide(F.col(self.measure), F.col(self.per)) if self.per else F.col(self.measure)
        bounds = [value >= F.lit(self.least)] if self.least is not None else []
        bounds += [value <= F.lit(self.most)] if self.most is not None else []
        return F.coalesce(bounds[0] & bounds[-1], F.lit(False))


RULES = (
    Rule("enough_words", "n_words", least=50, base=True),
    Rule("few_repeated_passages", "n_repeat_words", "n_words", most=0.5, base=True),
    Rule("word_length", "word_chars", "n_words", least=3, most=10),
    Rule("few_symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", least=2),
    Rule("mostly_words", "n_letter_words", "n_words", least=0.8),
    # A short text may well repeat one of its three lines.
    Rule("few_repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def _ordered_spans(words: Column) -> Column:
    """Every run of three words with its place ``at``, copies side by side; null for fewer words."""
    number = F.size(words) - (REPEATED_SPAN - 1)
    columns = [F.slice(words, k + 1, number).alias(f"w{k}") for k in range(REPEATED_SPAN)]
    return F.when(number > 0, F.sort_array(F.arrays_zip(*columns, F.sequence(F.lit(0), number - 1).alias("at"))))


def _repeated_places(ordered: Column) -> Column:
    """The places, ascending, of spans that occur at least twice."""
    def places_of_equal(a: Column, b: Column) -> Column:
        equal = reduce(Column.__and__, [a[f"w{k}"] == b[f"w{k}"] for k in reversed(range(REPEATED_SPAN))])
        return F.when(equal, F.array(a["at"], b["at"]))
    neighbours = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), places_of_equal)
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(neighbours))))


def _covered(places: Column) -> Column:
    """How many words the spans at ``places`` cover: each adds the words up to the start of the next."""
    return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-REPEATED_SPAN).alias("last")),
                       lambda seen, at: F.struct(
                           (seen["words"] + F.least(at - seen["last"], F.lit(REPEATED_SPAN))).alias("words"),
                           at.alias("last")),
                       lambda seen: seen["words"])


def measured(docs: DataFrame, text: str = "text", stop_words: Sequence[str] | None = None) -> DataFrame:
    """``docs`` as a struct column ``doc`` next to the measures that rules may bound.

    ``n_words`` words of ``word_chars`` characters, ``n_letter_words`` of them with a
    letter, ``n_stop_words`` different stop words, ``n_symbols`` symbols, ``n_lines``
    lines that hold a word, ``n_dup_lines`` of them equal to an earlier line, and
    ``n_repeat_words`` words inside three-word spans that the text has twice or more.
    """
    stop = list(stop_words) if stop_words is not None else sorted({w for ws in STOP_WORDS.values() for w in ws})
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE_CHARACTERS))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), body.alias("body"),
                       F.when(trimmed == "", F.array().cast("array<string>"))
                       .otherwise(F.split(trimmed, SPACES, -1)).alias("words"),
                       F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
                       .alias("lines"))
    rows = rows.withColumn("ordered", _ordered_spans(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_letter_words": F.size(F.filter("words", lambda word: word.rlike(r"\p{L}"))),
        "n_stop_words": F.size(F.array_intersect(F.col("words"), F.array(*map(F.lit, stop)).cast("array<string>"))),
        # Symbols take one byte each.
        "n_symbols": F.octet_length("body") - F.octet_length(F.regexp_replace("body", SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(_covered(_repeated_places(F.col("ordered"))), F.lit(0)),
    }
    return rows.select("doc", *[value.cast("long").alias(name) for name, value in counts.items()])


def judged(measures: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Adds ``base_failed``, ``kept`` and ``failed_rules``, the names of the rules a text breaks."""
    base = [rule.passed() for rule in rules if rule.base]
    failed = F.array_compact(F.array(*[F.when(~rule.passed(), F.lit(rule.name)) for rule in rules]))
    return (measures.withColumn("failed_rules", failed.cast("array<string>"))
            .withColumn("base_failed", ~F.forall(F.array(F.lit(True), *base), lambda passed: passed))
            .withColumn("kept", F.size("failed_rules") == 0))


def judge_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs`` with its measures and verdict.

    A null text has no words and breaks the base rules, as empty ones do; rows without
    an id and repeated rows are judged like any other.
    """
    rows = judged(measured(docs.select(doc_id, text), text), rules)
    return rows.select(F.col("doc")[doc_id].alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words", "n_letter_words",
                       "failed_rules")


def keep_good_texts(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule; columns stay as they are."""
    return judged(measured(docs, text), rules).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    return judge_texts(read_table(spark, folder, "documents"))

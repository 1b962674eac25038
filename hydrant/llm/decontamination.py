"""Find passages of benchmark items inside training documents by winnowing.

Of every ``WINDOW_GRAMS`` consecutive k-grams the one with the smallest hash is a
fingerprint.  Two texts that share ``SPAN`` words share the fingerprint of that
span, at the same place in it, so joining fingerprints misses no shared span.
Each hit is extended by comparing the words around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import materialize

from .texts import read_table

#: A shared span of this many words counts.
SPAN = 10
GRAM = 5
WINDOW_GRAMS = SPAN - GRAM + 1
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, GAP, -1), lambda word: word != "")


def grams_of(words: Column) -> Column:
    """The k-grams of a word array: hash in the upper 32 bits, position in the lower.

    Equal hashes are told apart by position, so the leftmost of them is smallest.
    """
    return F.transform(F.sequence(F.lit(0), F.size(words) - GRAM),
                       lambda i: F.shiftleft(F.hash(F.slice(words, i + 1, GRAM)).cast("long"), 32)
                       .bitwiseOR(i.cast("long")))


def winnow(grams: Column) -> Column:
    """The smallest k-gram of every window, each once."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(grams) - WINDOW_GRAMS),
                                        lambda i: F.array_min(F.slice(grams, i + 1, WINDOW_GRAMS))))


def place_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _with_prints(table: DataFrame) -> DataFrame:
    """Adds ``selected``, the fingerprints of ``words``; null where there are too few words."""
    return (table.withColumn("grams", F.when(F.size("words") >= SPAN, grams_of(F.col("words"))))
            .withColumn("selected", F.when(F.col("grams").isNotNull(), winnow(F.col("grams")))))


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of 10-word windows: ``owner, print, item_id, start, length``."""
    item_prints = materialize(
        _with_prints(items).select("item_id", F.explode_outer("selected").alias("packed"))
        .select("item_id", F.shiftright("packed", 32).cast("int").alias("gram"),
                place_of(F.col("packed")).alias("item_at"))
        .where(F.col("gram").isNotNull()).distinct(), "benchmark-prints")
    # Each fingerprint takes along the words around it, enough for any window that holds it.
    # explode_outer, as explode adds a filter that evaluates the array a second time.
    around = F.transform("selected", lambda p: F.struct(
        F.shiftright(p, 32).cast("int").alias("gram"), place_of(p).alias("at"),
        F.slice("words", F.greatest(place_of(p) - (SPAN - GRAM), F.lit(0)) + 1,
                2 * SPAN - GRAM).alias("near")))
    found = (_with_prints(docs).select("owner", "print", F.explode_outer(around).alias("f"))
             .select("owner", "print", "f.*").join(item_prints, "gram"))
    near_from = F.greatest(F.col("at") - (SPAN - GRAM), F.lit(0))
    shift = F.col("at") - F.col("item_at")
    starts = F.filter(
        F.sequence(F.greatest(F.col("item_at") - (SPAN - GRAM), F.lit(0)), F.col("item_at")),
        lambda s: (s + SPAN <= F.size("item_words")) & (s + shift >= 0)
        & (F.slice("near", F.greatest(s + shift - near_from, F.lit(0)) + 1, SPAN)
           == F.slice("item_words", s + 1, SPAN)))
    return (found.join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
            .select("owner", "print", "item_id", F.explode(starts).alias("s"), shift.alias("shift"))
            .select("owner", "print", "item_id", (F.col("s") + F.col("shift")).alias("start"),
                    F.lit(SPAN).alias("length")))


def _short_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of whole items shorter than a span, found from their first word."""
    places = F.transform(F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)), lambda i: F.struct(
        i.alias("start"), F.element_at("words", i + 1).alias("first"),
        F.slice("words", i + 1, SPAN - 1).alias("near")))
    short = items.select("item_id", F.col("words").alias("item_words"), F.col("words")[0].alias("first"))
    return (docs.select("owner", "print", F.explode_outer(places).alias("f"))
            .select("owner", "print", "f.*").join(short, "first")
            .where(F.slice("near", 1, F.size("item_words")) == F.col("item_words"))
            .select("owner", "print", "item_id", "start", F.size("item_words").alias("length")))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Per document, how many of its words lie in passages of ``benchmark``.

    A passage is any 10 consecutive words of an item; an item with fewer words is
    one passage as a whole.  Returns ``doc_id, n_words, n_hit, n_items,
    contaminated`` and the sorted ``item_ids`` as text.  Null and empty texts have
    no words and no hits, and an empty benchmark hits nothing; items without an id
    count as hits but are not listed.  Repeated rows are each reported.
    """
    owner = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    wide = docs.select(F.col(doc_id).alias("doc_id"), owner.alias("owner"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("print"),
                       words_of(F.col(text)).alias("words"))
    items = materialize(benchmark.select(F.col(item_id).cast("string").alias("item_id"),
                                         words_of(F.col(item_text)).alias("words"))
                        .where(F.size("words") > 0).select(F.coalesce("item_id", F.lit("")).alias("item_id"),
                                                           "words").distinct(), "benchmark-items")
    hits = _hits(wide, items)
    short = items.where(F.size("words") < SPAN)
    if not short.isEmpty():
        hits = hits.unionByName(_short_hits(wide, short))
    hits = materialize(hits.distinct(), "passages")
    key = ["owner", "print"]
    n_hit = (hits.select(*key, F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
             .distinct().groupBy(*key).agg(F.count("*").alias("n_hit")))
    listed = hits.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = n_hit.join(listed, key)
    return (wide.select("doc_id", *key, F.size("words").cast("long").alias("n_words")).join(found, key, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``; columns stay as they are.

    Whether a row goes depends on its text alone, so ids may be missing or repeated.
    """
    digest = F.md5(F.coalesce(docs[text], F.lit("")).cast("binary"))
    found = (find_passages(docs.select(digest.alias("digest"), docs[text].alias("text")), benchmark, doc_id="digest")
             .where("contaminated").select(F.col("doc_id").alias("__found")).distinct())
    return docs.join(found, digest == found["__found"], "left_anti")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents hold passages of the stored benchmark, and how much of each."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")

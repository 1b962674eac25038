"""Near copies by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles.  Document frequencies are
counted over all documents in a hashed table of fixed size.  Each of ``SAMPLES``
consistent samples of two texts is equal with a probability that is their weighted
Jaccard similarity.  Samples are banded: texts that agree in a whole band share a
bucket, and longer runs of samples cut crowded buckets into closer ones.  Every
member of a bucket is first compared with the bucket's first and last members, by their
full weighted similarity.  Where that leaves members of a bucket apart, each is compared
with all texts of other groups that can still be similar enough, which their rarest
shingles tell exactly.  The links that hold are joined to groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import materialize

from .components import connected_components
from .texts import arrow_rows, byte_hashes, mix, read_table, row_blocks, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
SAMPLES = BANDS * ROWS
#: Lengths of the runs of samples that name a bucket; texts in a longer run are closer.
DEPTHS = (ROWS, 2 * ROWS, 4 * ROWS)
#: Counters of document frequencies; a shingle's share of the documents is off by at
#: most the mean number of shingles in a document divided by this.
COUNTERS = 1 << 20
#: How much more a shingle of one text weighs than one of all texts.  A large share
#: would part copies in large groups, whose shared shingles are common for that reason.
RARITY = 0.05
#: How much a shingle gains with the logarithm of its occurrences in a text.
REPEATS = 0.05
SLOTS = 64
#: By how much bounds on a similarity are loosened, for rounding.
SLACK = 1e-4
#: With how many others a text is compared before groups are joined anew; then ever more.
PARTNERS = 4
BLOCK = 1 << 20
_LEVELS = 4096
_RANDOM = np.random.default_rng(20250302)
_GAMMA = np.maximum(_RANDOM.gamma(2, 1, _LEVELS), 1e-3).astype(np.float32)
_LOG_GAMMA = np.log(_RANDOM.gamma(2, 1, _LEVELS)).astype(np.float32)
_UNIFORM = _RANDOM.random(_LEVELS).astype(np.float32)
_SEEDS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)
_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and the row it is in; case of A to Z doesn't matter."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = 1 << int(len(data)).bit_length()
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64))
    up, down = _POWERS[size]
    inside = _IS_WORD[data]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[offsets] = True
    before = np.r_[False, inside[:-1]] & ~starts_row[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.r_[inside[1:], False] & ~starts_row[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.r_[np.uint64(0), np.cumsum(byte_hashes(_LOWER[data]) * up[:len(data)], dtype=np.uint64)]
    hashes = mix((sums[ends] - sums[starts]) * down[starts], (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row: row, 48-bit hash and number of occurrences, sorted.

    A text of fewer than five words is one shingle as a whole.
    """
    words, rows = word_hashes(data, offsets)
    number = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(number) - number
    hashes = words
    for step in range(1, SHINGLE):
        hashes = mix(hashes[:-1], words[step:]) if len(hashes) > 1 else hashes[:0]
    whole = rows[:len(hashes)] == rows[SHINGLE - 1:]
    hashes, of = hashes[whole], rows[:len(whole)][whole]
    short = np.flatnonzero((number > 0) & (number < SHINGLE))
    brief = np.zeros(len(short), np.uint64)
    for step in range(SHINGLE - 1):
        has = number[short] > step
        brief[has] = mix(brief[has], words[first[short[has]] + step])
    key = np.r_[hashes, brief] >> np.uint64(16)
    key |= np.r_[of, short].astype(np.uint64) << np.uint64(48)
    key, counts = np.unique(key, return_counts=True)
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), counts


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for a, b in row_blocks(offsets, BLOCK):
        for start in range(a, b, 1 << 16):
            end = min(start + (1 << 16), b)
            yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]


_COUNTS = pa.schema([("slot", pa.int32()), ("counts", pa.binary())])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have each shingle, as slots of a table of counters."""
    counts, texts = np.zeros(COUNTERS, np.int64), 0
    for batch in batches:
        for _, _, data, offsets in _blocks(batch.column(0)):
            _, hashes, _ = shingles(data, offsets)
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        texts += batch.num_rows
    if texts:
        yield arrow_rows(_COUNTS, [range(-1, SLOTS), [np.array([texts]).tobytes()]
                                   + [part.astype(np.int64).tobytes() for part in np.split(counts, SLOTS)]])


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_py(), np.int64)
            totals[slot] = totals[slot] + part if slot in totals else part
    yield arrow_rows(_COUNTS, [list(totals), [part.tobytes() for part in totals.values()]])


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The smoothed inverse document frequency of every counter, from 1 (in all texts) up to 1 + RARITY."""
    rows = (texts.mapInArrow(_count_shingles, "slot int, counts binary").repartition("slot")
            .mapInArrow(_add_slots, "slot int, counts binary").collect())
    found = {row.slot: np.frombuffer(row.counts, np.int64) for row in rows}
    if not found:
        return np.ones(COUNTERS, np.float32)
    number = found[-1][0]
    frequency = np.concatenate([found[slot] for slot in range(SLOTS)])
    return (1 + RARITY * np.log1p(number / np.maximum(frequency, 1)) / np.log1p(number)).astype(np.float32)


def tf_idf(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of shingles that occur ``counts`` times; repeats add ever less."""
    return ((1 + REPEATS * np.log(counts)) * idf[(hashes % np.uint64(COUNTERS)).astype(np.int64)]).astype(np.float32)


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples for each of ``n`` rows, 0 for rows without shingles.

    A sample is the shingle of smallest value together with the step of its weight.
    """
    found = np.zeros((n, SAMPLES), np.uint64)
    if not len(rows):
        return found
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lengths = np.diff(np.r_[starts, len(rows)])
    logs = np.log(weights)
    for k, seed in enumerate(_SEEDS):
        x = hashes + seed
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(31)
        x *= np.uint64(0x94D049BB133111EB)
        x >>= np.uint64(28)
        bits = x.astype(np.int64)
        r, beta = _GAMMA[bits & 4095], _UNIFORM[(bits >> 12) & 4095]
        step = np.floor(logs / r + beta)
        value = _LOG_GAMMA[bits >> 24] - r * (step - beta + 1)
        lowest = np.minimum.reduceat(value, starts)
        at = np.flatnonzero(value == np.repeat(lowest, lengths))
        at = at[np.r_[True, rows[at[1:]] != rows[at[:-1]]]]
        found[rows[at], k] = mix(hashes[at], step[at].astype(np.int64).view(np.uint64))
    return found


def _buckets(idf) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in _blocks(batch.column(1)):
                rows, hashes, counts = shingles(data, offsets)
                samples = signatures(rows, hashes, tf_idf(hashes, counts, idf.value), end - start)
                filled = np.flatnonzero(samples.any(axis=1))
                samples = samples[filled]
                keys = []
                for depth in DEPTHS:
                    for band in range(BANDS):
                        key = np.full(len(filled), band * 64 + depth, np.uint64)
                        for i in range(depth):
                            key = mix(key, samples[:, (band * ROWS + i) % SAMPLES])
                        keys.append(key.view(np.int64))
                offsets = np.arange(0, len(filled) * len(keys) + 1, len(keys), dtype=np.int32)
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                    np.stack(keys, axis=1).reshape(-1) if len(filled) else np.zeros(0, np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(filled)), listed], names=["node", "keys"])
    return build


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The similarity of two weighted sets, given as sorted hashes and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(float(a[1].sum() + b[1].sum()) - shared, 1e-9)


def _verifier(idf, similarity: float) -> Callable:
    def weighted(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end, data, offsets in _blocks(column):
            rows, hashes, counts = shingles(data, offsets)
            weights = tf_idf(hashes, counts, idf.value)
            cuts = np.searchsorted(rows, np.arange(end - start + 1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield hashes[a:b], weights[a:b]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                close = [weighted_jaccard(a, b) >= similarity
                         for a, b in zip(weighted(batch.column(2)), weighted(batch.column(3)))]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(close)) for c in batch.columns[:2]],
                                                 names=["a", "b"])
    return verify


def node_of(text: Column) -> Column:
    """What stands for a text: equal texts are one node."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _marks(idf, order, similarity: float) -> Callable:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in _blocks(batch.column(3)):
                rows, hashes, counts = shingles(data, offsets)
                weights = tf_idf(hashes, counts, idf.value).astype(float)
                rarity = order.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                by = np.lexsort((hashes, -rarity, rows))
                rows, hashes, weights = rows[by], hashes[by], weights[by]
                totals = np.bincount(rows, weights, end - start)
                ahead = np.cumsum(weights) - weights
                left = totals[rows] - ahead + ahead[np.searchsorted(rows, rows)]
                shown = np.flatnonzero(left >= (similarity - SLACK) * totals[rows])
                at = pa.array(rows[shown] + start)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(at) for c in batch.columns[:3]), pa.array(hashes[shown].astype(np.int64)),
                     pa.array(totals[rows[shown]]), pa.array(left[shown])],
                    names=["node", "root", "size", "shingle", "total", "left"])
    return mark


def unsettled(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts that share a bucket with others they were not compared with, where not all are one group.

    ``pairs`` are the comparisons made, ``node, first``: all others of a bucket are with its first member.
    """
    above = roots.select(F.col("node").alias("first"), F.col("root").alias("above"))
    known = (pairs.join(roots, "node", "left").join(above, "first", "left")
             .withColumn("apart", ~F.coalesce(F.col("root") == F.col("above"), F.lit(False))))
    crowded = (known.groupBy("first").agg(F.count("*").alias("others"), F.max("apart").alias("apart"))
               .where("others > 2 and apart").select("first"))
    return pairs.join(crowded, "first", "left_semi").select("node").distinct()


def possible_pairs(texts: DataFrame, roots: DataFrame, idf, similarity: float) -> DataFrame:
    """All pairs ``node, first`` of ``texts`` in different groups that can reach ``similarity``.

    ``shared`` counts their common rare shingles.

    With the shingles of every text in one order, two texts share nothing before their
    first common shingle.  So the weight from there on bounds what they share, and only
    shingles at the beginning of a text leave enough of it.  The rarest come first.
    """
    context = texts.sparkSession.sparkContext
    order = context.broadcast(shingle_weights(texts.select("text")))
    sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
    placed = texts.join(roots.join(sizes, "root"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("size", F.lit(1)).alias("size"), "text")
    marks = materialize(placed.mapInArrow(
        _marks(idf, order, similarity),
        "node binary, root binary, size long, shingle long, total double, left double"), "marks")
    # The largest group at a shingle is never held against itself.
    mixed = (marks.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.max(F.struct("size", "root")).alias("main"))
             .where("low < high").select("shingle", F.col("main.root").alias("main")))
    shared = materialize(marks.join(mixed, "shingle").drop("size"), "shared-marks")
    one, two = shared.where("root <> main").alias("one"), shared.alias("two")
    enough = (similarity - SLACK) / (1 + similarity) * (F.col("one.total") + F.col("two.total"))
    return (one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.root") != F.col("two.root"))
                     & ((F.col("two.root") == F.col("two.main")) | (F.col("one.node") < F.col("two.node")))
                     & (F.least("one.left", "two.left") >= enough))
            .groupBy(F.col("one.node").alias("node"), F.col("two.node").alias("first"))
            .agg(F.count("*").alias("shared")))


def between_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose texts are not in one group."""
    above = roots.select(F.col("node").alias("first"), F.col("root").alias("above"))
    return (pairs.join(roots, "node", "left").join(above, "first", "left")
            .where(F.coalesce("root", "node") != F.coalesce("above", "first")).select(pairs.columns))


def compare(pairs: DataFrame, bodies: DataFrame, idf, similarity: float) -> DataFrame:
    """The pairs ``node, first`` whose texts are similar enough, as links ``a, b``."""
    sides = (pairs.join(bodies, "node").withColumnRenamed("text", "text_a")
             .join(bodies.select(F.col("node").alias("first"), F.col("text").alias("text_b")), "first")
             .select("node", "first", "text_a", "text_b"))
    return sides.mapInArrow(_verifier(idf, similarity), "a binary, b binary")


def find_links(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a, b`` between different texts whose weighted similarity reaches ``similarity``."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(node_of(F.col(text)).alias("node"), F.coalesce(text, F.lit("")).alias("text"))
    idf = context.broadcast(shingle_weights(texts.select("text")))
    rows = materialize(texts.mapInArrow(_buckets(idf), "node binary, keys array<long>"), "samples")
    members = rows.select("node", F.explode("keys").alias("key"))
    first = (members.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
             .where("first < last"))
    pairs = materialize(members.join(first, "key").select("node", F.explode(F.array("first", "last")).alias("other"))
                        .where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                       F.least("node", "other").alias("first")).distinct(), "pairs")
    involved = pairs.select("node").union(pairs.select("first")).distinct()
    # How many texts are involved grows with the corpus, so they are never broadcast.
    bodies = materialize(texts.join(involved.hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "texts")
    links = materialize(compare(pairs, bodies, idf, similarity), "near-links")
    roots = connected_components(links)
    rest = materialize(unsettled(pairs, roots), "unsettled")
    crowded = bodies.join(rest, "node", "left_semi")
    open_pairs = materialize(possible_pairs(crowded, roots, idf, similarity), "open-pairs")
    # The most promising pairs come first, as a link makes all others between its groups needless.
    most = PARTNERS
    while not open_pairs.isEmpty():
        ranked = open_pairs.withColumn("rank", F.expr(
            "row_number() over (partition by node order by shared desc, xxhash64(node, first))"))
        ranked = materialize(ranked, "ranked-pairs")
        found = materialize(compare(ranked.where(F.col("rank") <= most), bodies, idf, similarity), "near-links")
        links = links.union(found)
        open_pairs = ranked.where(F.col("rank") > most).drop("rank")
        if not found.isEmpty():
            roots = connected_components(links)
            open_pairs = between_groups(open_pairs, roots)
        open_pairs = materialize(open_pairs, "open-pairs")
        most *= 8
    return links


def _placed(docs: DataFrame, text: str, doc_id: str, similarity: float) -> DataFrame:
    """The rows of :func:`find_near_copies` with the ``node`` of their text."""
    links = materialize(find_links(docs, text, similarity), "near-links")
    roots = connected_components(links)
    degree = (links.select("a").union(links.select("b")).groupBy(F.col("a").alias("node"))
              .agg(F.count("*").alias("n_links")))
    own = docs.select(F.col(doc_id).alias("doc_id"), node_of(F.col(text)).alias("node"))
    placed = own.join(roots.join(degree, "node"), "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    placed = materialize(placed, "placed")
    groups = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(groups, "root").select("doc_id", "node", "class_id", "class_size", "n_links",
                                              F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def find_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its group of near copies.

    Returns ``doc_id, class_id, class_size, n_links, kept``.  The class is the
    smallest id of the group, and that document stays; ``n_links`` counts verified
    links to other texts.  Equal texts are always one group, null and empty ones
    included; other texts without words are never near copies.  A null id stays
    only if its whole group has none.
    """
    return _placed(docs, text, doc_id, similarity).drop("node")


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies; columns stay as they are.

    Rows are told apart by id and text, so those without an id go only with their own group.
    """
    dropped = (_placed(docs, text, doc_id, similarity).where(~F.col("kept"))
               .select(F.col("doc_id").alias("__dropped"), F.col("node").alias("__node")).distinct())
    same = docs[doc_id].eqNullSafe(dropped["__dropped"]) & (node_of(docs[text]) == dropped["__node"])
    return docs.join(dropped, same, "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the stored documents."""
    return find_near_copies(read_table(spark, folder, "documents"))

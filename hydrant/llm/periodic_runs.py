"""Find stretches of a text that repeat with a period, such as looping or stuttering output.

A run is a stretch of words with smallest period ``q`` that lasts at least ``2 q`` words
and can't be extended.  All runs of a text are found with string synchronising sets
(Kempa and Kociumaka, STOC 2019), in time close to linear:

* For every scale ``t`` (2, 4, 8, ...) hashes select few positions, by the words around
  them alone, so a repeated stretch is selected at the same places in all its copies.
* Two selected positions with the same next ``2 t`` words propose their distance as a
  period.  Scale ``t`` finds the periods from ``3 t - 1`` to ``6 t - 2``; shorter ones than
  the first scale's are read off by comparing neighbours.
* Stretches with a period of at most ``t / 3`` select nothing.  Runs made of such
  stretches lie where two of them with the same period meet, and their periods follow
  from how the two are shifted against each other.

Equal stretches are told by hashes of 1, 2, 4, ... words.  A word is removed only if it
equals the word one period before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import mix, row_blocks, text_bytes

#: Shorter runs occur by chance and are not reported.
SHORTEST = 12
#: Texts are handled in blocks of about this many bytes.
BLOCK = 1 << 20
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
_NOTHING = np.uint64(2**64 - 1)


class _Stretches:
    """Compares stretches of a word sequence by hashes of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.hashes = [words]
        while 2 << (len(self.hashes) - 1) <= max(longest, 1):
            last, half = self.hashes[-1], 1 << (len(self.hashes) - 1)
            self.hashes.append(mix(last[:-half], last[half:]))

    def _common(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.hashes))):
            hashes = self.hashes[k]
            x, y = (a - length - (1 << k), b - length - (1 << k)) if back else (a + length, b + length)
            inside = (x >= 0) & (y < len(hashes))
            same = hashes[np.where(inside, x, 0)] == hashes[np.where(inside, y, 0)]
            length += (inside & same).astype(np.int64) << k
        return length

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a < b``."""
        return self._common(a, b, back=False)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` equal those before ``b``; ``a < b``."""
        return self._common(a, b, back=True)

    def runs_at(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The runs around ``at`` and ``at + period`` as rows ``start, end, period``; others are left out."""
        back, ahead = self.before(at, at + period), self.after(at, at + period)
        rows = np.stack([at - back, at + period + ahead, period], axis=1)
        return rows[back + ahead >= period]


def _merged(*runs: np.ndarray) -> np.ndarray:
    """Runs by start and end, each once with its smallest period."""
    rows = np.concatenate(runs)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]] if len(rows) else rows


def _short_periods(words: np.ndarray, most: int) -> Iterator[np.ndarray]:
    for q in range(1, most + 1):
        same = np.r_[False, words[q:] == words[:-q], False] if len(words) > q else np.zeros(2, bool)
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= q]
        yield np.stack([edges[:, 0], edges[:, 1] + q, np.full(len(edges), q)], axis=1)


def synchronising_set(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions selected by the ``2 * scale`` words from each on.

    ``hashes`` are those of ``scale`` words, ``periodic`` marks the highly periodic ones.
    A position is selected if the smallest hash among the next ``scale + 1`` is the first or
    the last of them.
    """
    ranked = np.where(periodic, _NOTHING, hashes)
    lowest, width = ranked, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], lowest[1:])
    n = len(lowest)
    return np.flatnonzero((lowest != _NOTHING) & ((lowest == ranked[:n]) | (lowest == ranked[scale:scale + n])))


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _equal_contexts(selected: np.ndarray, contexts: np.ndarray, low: int, high: int) -> Iterator[np.ndarray]:
    """Pairs ``position, distance`` of selected positions with equal contexts at a distance from low to high."""
    order = np.argsort(contexts, kind="stable")
    selected, contexts = selected[order], contexts[order]
    left = np.arange(len(selected))
    for step in range(1, len(selected)):
        left = left[left + step < len(selected)]
        distance = selected[left + step] - selected[left]
        near = (contexts[left] == contexts[left + step]) & (distance <= high)
        left, distance = left[near], distance[near]
        if not len(left):
            break
        far = distance >= low
        yield np.stack([selected[left[far]], distance[far]], axis=1)


def _meeting_runs(runs: np.ndarray, stretches: _Stretches) -> Iterator[np.ndarray]:
    """Runs made of two highly periodic stretches with one period that touch or overlap."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 8 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    for (start, end, period), (_, far, _) in zip(runs[meet], runs[meet + 1]):
        shifts = np.arange(period + 1, 2 * period)
        fits = shifts[stretches.after(end - shifts, np.full(len(shifts), end)) >= period]
        for shift in fits:
            periods = np.arange(shift, min(end - start, far - end + period) + 1, period)
            yield stretches.runs_at(end - periods, periods)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word hashes as rows ``start, end, period``.

    ``longest`` bounds the length of a run, where the sequence holds several texts with
    a word of its own between them.
    """
    longest = len(words) if longest is None else longest
    stretches = _Stretches(words, longest)
    runs = _merged(*_short_periods(words, 4))
    runs = _merged(runs, *_meeting_runs(runs, stretches))
    level = 1
    while 2 * (3 * (1 << level) - 1) <= longest:
        scale = 1 << level
        low, high = 3 * scale - 1, 6 * scale - 2
        hashes = stretches.hashes[level]
        dull = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        periodic = _covered(dull[:, 0], dull[:, 1] - scale + 1, len(hashes))
        selected = synchronising_set(hashes, scale, periodic)
        pairs = [stretches.runs_at(p[:, 0], p[:, 1]) for p in
                 _equal_contexts(selected, stretches.hashes[level + 1][selected], low, high)]
        runs = _merged(runs, *pairs)
        runs = _merged(runs, *_meeting_runs(runs[(runs[:, 2] >= low) & (runs[:, 2] <= high)], stretches))
        level += 1
    return runs


def _runs_of_texts(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of several texts as rows ``start, end, period`` in ``ids``; texts of like length go together."""
    lengths = np.diff(offsets)
    sizes = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    found = [np.zeros((0, 3), np.int64)]
    for size in np.unique(sizes[lengths >= SHORTEST]):
        texts = np.flatnonzero(sizes == size)
        ends = np.cumsum(lengths[texts] + 1)
        shift = np.repeat(offsets[texts] - (ends - lengths[texts] - 1), lengths[texts] + 1)
        place = np.arange(ends[-1]) + shift
        # Every text ends with a word that occurs nowhere else.
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        words = np.zeros(ends[-1], np.uint64)
        words[inside] = ids[place[inside]]
        words[ends - 1] = np.arange(len(texts)) + len(ids) + 1
        runs = find_runs(mix(words, words), int(lengths[texts].max()))
        runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
        moved = shift[runs[:, 0]]
        found.append(np.stack([runs[:, 0] + moved, runs[:, 1] + moved, runs[:, 2]], axis=1))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period; each equals the word one period earlier."""
    reach = np.full(len(ids) + 1, -1, np.int64)
    np.maximum.at(reach, runs[:, 0] + runs[:, 2], runs[:, 1] * len(runs) + np.arange(len(runs)))
    reach = np.maximum.accumulate(reach[:-1])
    at = np.flatnonzero(reach // max(len(runs), 1) > np.arange(len(ids)))
    at = at[ids[at] == ids[at - runs[reach[at] % max(len(runs), 1), 2]]]
    repeated = np.zeros(len(ids), bool)
    repeated[at] = True
    return repeated


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts and where those of each text begin."""
    split = pc.split_pattern_regex(pc.utf8_trim(texts, SPACE_CHARACTERS), SPACES)
    words, rows = split.flatten(), np.asarray(pc.list_parent_indices(split))
    filled = np.asarray(pc.greater(pc.binary_length(words), 0))
    return words.filter(pa.array(filled)), np.r_[0, np.cumsum(np.bincount(rows[filled], minlength=len(texts)))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, sizes = text_bytes(batch.column(1))
        for first, last in row_blocks(sizes, BLOCK):
            texts = batch.column(1).slice(first, last - first).fill_null("")
            words, offsets = _words(texts)
            ids = np.asarray(words.dictionary_encode().indices).astype(np.uint64)
            runs = _runs_of_texts(ids, offsets)
            of = np.searchsorted(offsets, runs[:, 0], side="right") - 1
            rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - offsets[of]), pa.array(runs[:, 1] - runs[:, 0]),
                                               pa.array(runs[:, 2])], fields=list(_RUN))
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), rows)
            kept = ~_repeats(ids, runs)
            left = np.r_[0, np.cumsum(kept)][offsets]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(np.diff(offsets)), listed, text],
                names=["doc", "n_words", "runs", "collapsed"])


def find_text_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with the periodic runs of its text.

    Returns ``doc_id, n_words, runs, collapsed``: the runs of at least twelve words by start
    and period, as ``start, length, period`` in words, and the text without the repeats,
    its words joined by single spaces.  Null texts have no words and collapse to an empty
    text.  Every text is judged by itself, so repeated rows and null ids don't matter.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_collapse, f"doc {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                           "collapsed string").select(
        F.col("doc").alias("doc_id"), "n_words", "runs", "collapsed")


def summarise_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` tells how often the longest run repeats, in thousandths.  Of equally
    long runs the first counts, then the one of smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return find_text_runs(docs, text, doc_id).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")

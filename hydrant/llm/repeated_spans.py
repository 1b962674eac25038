"""Remove long byte strings that an earlier place of the corpus already has.

This is deduplication with a suffix array, kept sparse so that it fits a shuffle.

1. Every string of ``SPAN`` bytes has an anchor, the place of its smallest
   ``GRAM``-byte hash.  Strings in a row with one anchor form a segment.  Equal
   strings have equal anchors, so only segments with equal anchor grams can share
   one.  Segments with a gram of their own are done, and of wholly equal segments
   all but the first are repeats.
2. The suffixes that start in the remaining segments are range-partitioned by the
   text that neighbouring suffixes share, with splitters sampled from it.  Every bucket sorts its
   suffixes with multikey quicksort, eight bytes at a time, and equal neighbours are
   repeats of the first.
3. A text may be so common that it spans buckets.  What a bucket holds of the texts
   at its two edges is compared with the other buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import materialize

from .texts import arrow_rows, byte_hashes, mix, read_table, row_blocks, text_bytes

SPAN = 100
GRAM = 32
#: Places that the anchor of a span can take.
PLACES = SPAN - GRAM + 1
BLOCK = 1 << 19
#: A single text longer than this is hashed in overlapping parts.
PART = 1 << 23
_PLACE_BITS = np.uint64(24)
#: Neighbouring spans that are compared together, by the text that all of them share.
TOGETHER = 8
#: Rows of such spans that a bucket sorts at once, unless more share one text.
SORTED = 1 << 14

_SEGMENTS = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("owner", pa.int64()),
                       ("start", pa.int64()), ("number", pa.int32()), ("anchor", pa.int32())])
_SEGMENT_DDL = "gram long, content long, owner long, start long, number int, anchor int"
_DECIDED = pa.schema([("owner", pa.int64()), ("start", pa.int64()), ("number", pa.int32()), ("anchor", pa.int32())])


def segments(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The segments of some texts: gram, content, row, start, number of spans and anchor.

    ``start`` counts from the beginning of the text and ``anchor`` from ``start``.
    ``content`` is a hash of all bytes that the spans cover, and of where the anchor is.
    """
    if len(data) < SPAN:
        return [np.zeros(0, np.int64)] * 6
    hashes, size = {1: byte_hashes(data)}, 1
    while size < 64:
        hashes[2 * size] = mix(hashes[size][:-size], hashes[size][size:])
        size *= 2
    count = len(data) - SPAN + 1
    whole = mix(hashes[64][:count], hashes[64][SPAN - 64:SPAN - 64 + count])
    grams = hashes[GRAM]
    lowest = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[PLACES - width:PLACES - width + count])
    anchors = (lowest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    inside = rows[:count] == rows[SPAN - 1:]
    change = np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:count] != rows[:count - 1])
                   | (inside[1:] != inside[:-1])]
    starts = np.flatnonzero(change)
    numbers = np.diff(np.r_[starts, count])
    starts, numbers = starts[inside[starts]], numbers[inside[starts]]
    at = anchors[starts]
    content = mix(mix(whole[starts], whole[starts + numbers - 1]),
                  (numbers * 256 + at - starts).astype(np.uint64))
    return [grams[at].view(np.int64), content.view(np.int64), rows[starts], starts - offsets[rows[starts]],
            numbers, at - starts]


def _mark_copies(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Decide on segments whose content comes earlier in the same task.

    They get the anchor -1 and a gram of their own, so that a very common text
    doesn't gather in one task.  Those that follow each other become one row.
    """
    gram, content, owner, start, number, anchor = columns
    order = np.argsort(content, kind="stable")
    same = content[order][1:] == content[order][:-1]
    some = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    some = some[np.lexsort((start[some], owner[some], content[some]))]
    new = np.r_[True, content[some][1:] != content[some][:-1]] if len(some) else np.zeros(0, bool)
    lead = some[np.flatnonzero(new)][np.cumsum(new) - 1] if len(some) else some
    later = (owner[some] != owner[lead]) | (start[some] != start[lead])
    copies = some[later]
    anchor[copies] = -1
    gram[copies] = mix(content[copies].view(np.uint64),
                       mix(owner[copies].view(np.uint64), start[copies].view(np.uint64))).view(np.int64)
    if not len(copies):
        return columns
    follows = np.r_[False, (anchor[1:] < 0) & (anchor[:-1] < 0) & (owner[1:] == owner[:-1])
                    & (start[1:] == start[:-1] + number[:-1])]
    first = np.flatnonzero(~follows)
    return [gram[first], content[first], owner[first], start[first], np.add.reduceat(number, first), anchor[first]]


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, found = np.asarray(batch.column(0)), []
        data, offsets = text_bytes(batch.column(1))
        for a, b in row_blocks(offsets, BLOCK):
            low, high = int(offsets[a]), int(offsets[b])
            if high - low <= PART:
                parts = [(low, high, offsets[a:b + 1] - low)]
            else:
                ends = [(at, min(at + PART + SPAN - 1, high)) for at in range(low, high - SPAN + 1, PART)]
                parts = [(at, end, np.array([0, end - at])) for at, end in ends]
            for at, end, rows_at in parts:
                gram, content, rows, start, number, anchor = segments(data[at:end], rows_at)
                found.append([gram, content, owners[a:b][rows], start + (at - low), number, anchor])
        if found:
            yield arrow_rows(_SEGMENTS, _mark_copies([np.concatenate(c) for c in zip(*found)]))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide on segments that arrive sorted by gram, content, owner and start.

    An anchor of -1 marks a segment whose spans are all repeats; the others are
    those that share their gram with different content.  Only the last segment is
    held from batch to batch, so a gram may have any number of segments.
    """
    held, last = None, (None, None)  # the last first-of-its-content, and whether its gram has others
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, content, owner, start, number, anchor = (np.asarray(c) for c in batch.columns)
        new_gram = np.r_[gram[0] != last[0], gram[1:] != gram[:-1]]
        new = new_gram | np.r_[content[0] != last[1], content[1:] != content[:-1]]
        last = gram[-1], content[-1]
        leads = np.flatnonzero(new)
        # The place of the first segment with the same content, which may lie in an earlier batch.
        run = np.cumsum(new) - 1
        first_owner = np.where(run >= 0, owner[leads[run]], first[0] if first else 0) if len(leads) else \
            np.full(len(gram), first[0])
        first_start = np.where(run >= 0, start[leads[run]], first[1] if first else 0) if len(leads) else \
            np.full(len(gram), first[1])
        repeat = (~new & ((owner != first_owner) | (start != first_start))) | (anchor < 0)
        shared = ~new_gram[leads]
        shared[:-1] |= ~new_gram[leads[1:]]
        out = [[c[repeat] for c in (owner, start, number)] + [np.full(repeat.sum(), -1)]]
        if len(leads):
            if held is not None and (held[1] or not new_gram[leads[0]]):
                out.append([[value] for value in held[0]])
            done = leads[:-1][shared[:-1]]
            out.append([c[done] for c in (owner, start, number, anchor)])
            i = leads[-1]
            held = (owner[i], start[i], number[i], anchor[i]), bool(shared[-1])
            first = owner[i], start[i]
        yield arrow_rows(_DECIDED, [np.concatenate(c) for c in zip(*out)])
    if held is not None and held[1]:
        yield arrow_rows(_DECIDED, [[value] for value in held[0]])


_BODIES = pa.schema([("lead", pa.binary()), ("owner", pa.int64()), ("start", pa.int64()), ("body", pa.binary())])


def _cut_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of up to ``TOGETHER`` spans in a row of each listed segment.

    Spans are put together by their distance to the anchor, so equal spans fall into
    equal places.  The text that all spans of such a place share comes first, short:
    its beginning and a checksum of the rest.
    """
    shared = SPAN - TOGETHER + 1
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
            data, _ = text_bytes(row.column(1))
            whole, owner = data.tobytes(), row.column(0)[0].as_py()
            leads, starts, bodies = [], [], []
            for segment in row.column(2)[0].as_py():
                start, end = segment["start"], segment["start"] + segment["number"]
                anchor = start + segment["anchor"]
                for place in range((anchor - end + 1) // TOGETHER, (anchor - start) // TOGETHER + 1):
                    last = anchor - place * TOGETHER
                    common = whole[last:last + shared]
                    first = max(start, last - TOGETHER + 1)
                    leads.append(common[:12] + crc32(common).to_bytes(4, "big"))
                    starts.append(first)
                    bodies.append(whole[first:min(end - 1, last) + SPAN])
            yield arrow_rows(_BODIES, [leads, [owner] * len(starts), starts, bodies])


def multikey_groups(text: np.ndarray, places: np.ndarray, length: int = SPAN) -> np.ndarray:
    """For the strings of ``length`` bytes at ``places`` of ``text``: the index of the first equal one.

    Multikey quicksort with eight bytes as one key: strings are sorted by the
    first key, and only those that are still equal by the next.
    """
    first = np.arange(len(places))
    padded = np.r_[text, np.zeros(8, np.uint8)]
    active = np.arange(len(places))
    group = np.zeros(len(places), np.int64)
    for depth in range(0, length, 8):
        at = min(depth, length - 8)  # the last key overlaps the one before
        keys = np.zeros(len(active), np.uint64)
        for i in range(8):
            keys = (keys << np.uint64(8)) | padded[places[active] + at + i]
        order = np.lexsort((keys, group))
        active, group, keys = active[order], group[order], keys[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])] if len(order) else np.zeros(0, bool)
        group = np.cumsum(new)
        sizes = np.bincount(group)[group] if len(group) else group
        active, group = active[sizes > 1], group[sizes > 1]
        if not len(active):
            return first
    order = np.lexsort((active, group))
    active, group = active[order], group[order]
    new = np.r_[True, group[1:] != group[:-1]]
    first[active] = active[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


_SPANS = pa.schema([("owner", pa.int64()), ("start", pa.int64()), ("number", pa.int32()), ("edge", pa.binary())])


def _compare(leads: list, owners: list, starts: list, bodies: list, edges: set) -> pa.RecordBatch:
    """Repeated spans of segments sorted by lead, owner and start; ``edges`` are the leads at the bucket's ends."""
    text = np.frombuffer(b"".join(bodies), np.uint8)
    numbers = np.array([len(b) for b in bodies]) - SPAN + 1
    body_at = np.cumsum(numbers + SPAN - 1) - (numbers + SPAN - 1)
    row = np.repeat(np.arange(len(bodies)), numbers)
    within = np.arange(len(row)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    places = body_at[row] + within
    owner, start = np.array(owners)[row], np.array(starts)[row] + within
    # Order spans by where they are in the corpus, so that the first equal one is the earliest.
    order = np.lexsort((start, owner))
    first = multikey_groups(text, places[order])
    own, at = owner[order], start[order]
    repeat = np.zeros(len(row), bool)
    repeat[order] = (own != own[first]) | (at != at[first])
    at_edge = np.array([lead in edges for lead in leads])[row] & ~repeat
    runs = np.flatnonzero(repeat & ~np.r_[False, repeat[:-1] & (row[1:] == row[:-1])])
    ends = np.flatnonzero(repeat & ~np.r_[repeat[1:] & (row[1:] == row[:-1]), False])
    single = np.flatnonzero(at_edge)
    return arrow_rows(_SPANS, [
        np.r_[owner[runs], owner[single]], np.r_[start[runs], start[single]],
        np.r_[ends - runs + 1, np.ones(len(single), np.int64)],
        [None] * len(runs) + [text[p:p + SPAN].tobytes() for p in places[single]]])


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of one bucket, which arrive sorted, some whole leads at a time."""
    rows: list[tuple] = []
    edges: set = set()
    for batch in batches:
        new = list(zip(*(c.to_pylist() for c in batch.columns)))
        if new and not edges:
            edges.add(new[0][0])
        rows += new
        if len(rows) >= SORTED:
            # The last lead may go on in the next batch.
            cut = len(rows)
            while cut and rows[cut - 1][0] == rows[-1][0]:
                cut -= 1
            if cut:
                yield _compare(*map(list, zip(*rows[:cut])), edges)
                rows = rows[cut:]
    if rows:
        yield _compare(*map(list, zip(*rows)), edges | {rows[-1][0]})


def owner_of(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def find_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Starts of all repeated spans: ``owner, start, number`` for ``number`` spans in a row."""
    texts = docs.select(owner_of(doc_id).alias("owner"), F.coalesce(text, F.lit("")).alias("text"))
    decided = materialize(
        texts.mapInArrow(_find_segments, _SEGMENT_DDL).repartition("gram")
        .sortWithinPartitions("gram", "content", "owner", "start")
        .mapInArrow(_settle, "owner long, start long, number int, anchor int"), "segments")
    open_ones = (decided.where("anchor >= 0").groupBy("owner")
                 .agg(F.collect_set(F.struct("start", "number", "anchor")).alias("segments")))
    bodies = materialize(texts.join(open_ones, "owner").mapInArrow(
        _cut_bodies, "lead binary, owner long, start long, body binary"), "suffixes")
    compared = materialize(bodies.repartitionByRange("lead", "owner", "start")
                           .sortWithinPartitions("lead", "owner", "start")
                           .mapInArrow(_sort_bucket, "owner long, start long, number int, edge binary"), "repeats")
    edges = compared.where("edge is not null")
    place = F.struct("owner", "start")
    first = edges.groupBy("edge").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    across = edges.join(first, "edge").where(place != F.col("first")).select("owner", "start", "number")
    return (decided.where("anchor < 0").select("owner", "start", "number")
            .unionByName(compared.where("edge is null").drop("edge")).unionByName(across))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated spans: the columns kept, number of bytes removed, of runs, and the rest."""
    for batch in batches:
        removed, spans, rests = [], [], []
        texts, found = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
        for i in range(batch.num_rows):
            data, _ = text_bytes(texts.slice(i, 1))
            if found[i].as_py() is None:
                removed.append(0)
                spans.append(0)
                rests.append(data.tobytes())
                continue
            starts, numbers = (np.asarray(c) for c in found[i].values.flatten())
            depth = (np.bincount(starts, minlength=len(data) + 1)
                     - np.bincount(starts + numbers + SPAN - 1, minlength=len(data) + 1))
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
            rests.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(rests, pa.binary())],
            names=[*batch.schema.names[:-2], "n_removed", "n_spans", "rest"])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` without the bytes of repeated spans.

    A span is ``SPAN`` bytes of one text; it repeats if the same bytes start
    earlier, in a document of smaller id or before it in the same one.  Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and ``rest``, the bytes
    that stay, which may cut a character in two.  Null and shorter texts stay
    whole.  Rows with the same id must be copies of each other and are treated
    alike; rows without an id count as one document that comes first.
    """
    found = (find_repeats(docs, text, doc_id).groupBy("owner")
             .agg(F.collect_list(F.struct("start", "number")).alias("__spans")))
    body = F.coalesce(text, F.lit(""))
    wide = docs.select(F.col(doc_id).alias("doc_id"), owner_of(doc_id).alias("owner"),
                       F.octet_length(body).cast("long").alias("n_bytes"), body.alias("__text"))
    return (wide.join(found, "owner", "left").select("doc_id", "n_bytes", "__text", "__spans")
            .mapInArrow(_remove, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, "
                                 "n_removed long, n_spans long, rest binary"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document repeats earlier text, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))

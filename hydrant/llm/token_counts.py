"""Token counts of whole texts without shuffling their words.

Text is cut before every space that a visible character follows; the tokenizer
never joins characters across such a place, so the pieces can be counted apart.
A first pass finds the frequent pieces of every task; their lengths in tokens form
a table of at most ``TABLE_SIZE`` entries that goes to every task.  The counting
pass looks pieces up there, then in a cache of its own worker, and gives only what
neither has to the tokenizer.  What the tables hold never changes a count.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import arrow_rows, read_table

#: Entries of the table that is sent to every task; with pieces of up to
#: ``TABLE_PIECE`` characters it stays under 10 MB.
TABLE_SIZE = 1 << 15
TABLE_PIECE = 64
#: Pieces a task counts at once before it drops those seen only once.
COUNTED = 1 << 18
#: Entries of a worker's cache before it starts anew.
CACHE_SIZE = 1 << 19
BOUNDARY = re.compile(r" (?=\S)")


class PieceCounter:
    """Counts tokens through a table of frequent pieces and a cache, in one worker."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self.cache: dict[str, int] = {}

    def lengths(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Have the cache hold all of ``pieces``; others may go, to keep it small."""
        missing = [piece for piece in pieces if piece not in self.cache]
        if len(self.cache) + len(missing) > CACHE_SIZE:
            self.cache = {piece: self.cache[piece] for piece in pieces if piece in self.cache}
        self.cache.update(zip(missing, self.lengths([" " + piece for piece in missing])))

    def count(self, texts: list[str], table: dict[str, int]) -> list[int]:
        """The number of tokens of each text; special strings inside a text are one token each."""
        heads, rests, owners, totals = [], [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[i] += len(parts) - 1
            for part in parts:
                head, *rest = BOUNDARY.split(part)
                heads.append(head)
                rests.append(rest)
                owners.append(i)
        self.learn({piece for rest in rests for piece in rest if piece not in table})
        cache = self.cache
        for i, first, rest in zip(owners, self.lengths(heads), rests):
            totals[i] += first + sum([table[p] if p in table else cache[p] for p in rest])
        return totals


_COUNTERS: dict[int, PieceCounter] = {}


def _counter(tokenizer_json: str) -> PieceCounter:
    """The counter of this worker, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _COUNTERS:
        _COUNTERS[key] = PieceCounter(tokenizer_json)
    return _COUNTERS[key]


def _text_blocks(column: pa.Array, size: int = 1 << 22) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``size`` characters; nulls are empty."""
    held, length = [], 0
    for value in column:
        text = value.as_py() or ""
        held.append(text)
        length += len(text)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for texts in _text_blocks(batch.column(0)):
            for text in texts:
                counts.update(BOUNDARY.split(text)[1:])
            if len(counts) > COUNTED:
                counts = Counter({piece: n for piece, n in counts.items() if n > 1}) \
                    if len(counts) < 2 * COUNTED else Counter(dict(counts.most_common(COUNTED // 2)))
    top = [(piece, n) for piece, n in counts.most_common(TABLE_SIZE // 8) if len(piece) <= TABLE_PIECE]
    yield arrow_rows(pa.schema([("piece", pa.string()), ("n", pa.int64())]),
                     [[piece for piece, _ in top], [n for _, n in top]])


def frequent_pieces(texts: DataFrame) -> list[str]:
    """At most ``TABLE_SIZE`` pieces that are frequent over all texts."""
    found = (texts.mapInArrow(_frequent, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "piece").limit(TABLE_SIZE))
    return [row.piece for row in found.collect()]


def _count_with(tokenizer_json, table) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, lengths = _counter(tokenizer_json.value), table.value
        for batch in batches:
            numbers = [n for texts in _text_blocks(batch.column("__text"))
                       for n in counter.count(texts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(numbers, pa.int64())],
                names=[*batch.schema.names[:-1], "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 limit: int = 512) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file, read where this is
    called.  No begin or end tokens are added and nothing is cut.  Null and empty
    texts have no bytes and no tokens; repeated rows are each counted.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    body = F.coalesce(text, F.lit(""))
    pieces = frequent_pieces(docs.select(body.alias("text")))
    counter = PieceCounter(definition)
    lengths = dict(zip(pieces, counter.lengths([" " + piece for piece in pieces]))) if pieces else {}
    context = spark.sparkContext
    wide = docs.select(*keep, F.octet_length(body).cast("long").alias("n_bytes"), body.alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema.fields[:-1]),
                        "n_tokens long"])
    counted = wide.mapInArrow(_count_with(context.broadcast(definition), context.broadcast(lengths)), schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each stored document has, and whether it exceeds a context of 512."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)

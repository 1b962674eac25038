"""SentencePiece encoding and decoding by streaming Viterbi search.

For every end position in a text the search keeps the best last piece and where it
starts.  In a byte-pair model a piece may follow another only if merging the two
together would leave them apart; exactly one sequence of pieces meets that at
every position, so the search gives the ids of the model's own merge order.  Only
positions within the longest piece can still be extended.  Whenever the paths from
all of these lead back through one boundary, the ids before it are final and are
given out, so memory doesn't grow with the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .texts import read_table

SPACE = "▁"
#: No piece holds a space mark after another character, so paths always converge before
#: the spaces that follow a word, and the stretches between such places can be cached.
BOUNDARY = re.compile("(?<=[^ ]) ")
#: Entries of a worker's caches before they start anew.
CACHE_SIZE = 1 << 18
#: Characters between two attempts to commit ids.
STEP = 64


class PieceModel:
    """The pieces of a SentencePiece byte-pair model, with encoding and decoding."""

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i)
                                                 or source.is_unused(i) or source.is_byte(i))]
        self.ids = {names[i]: i for i in normal}
        self.scores = {names[i]: source.get_score(i) for i in normal}
        self.byte_ids = {int(names[i][1:-1], 16): i for i in range(size) if source.is_byte(i)}
        self.unknown = source.unk_id()
        self.longest = max(map(len, self.ids))
        self.outputs = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(size):
            if source.is_control(i):
                self.outputs[i] = b""
        self.outputs[self.unknown] = " ⁇ ".encode()
        for value, i in self.byte_ids.items():
            self.outputs[i] = bytes([value])
        self.matcher = Automaton()
        for name in self.ids:
            self.matcher.add_word(name, name)
        self.matcher.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list, list]] = {}
        self.units: dict[str, bytes] = {}

    def merged(self, text: str, until: int = 1) -> list[str]:
        """The parts of a short text after merging the best pair until ``until`` are left."""
        parts = list(text)
        while len(parts) > until:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge_parts(self, piece: str) -> tuple[list, list]:
        """The parts that stand at the left and at the right edge while ``piece`` is merged.

        Each comes with the score of its own merge and of the merge that takes it
        up; a piece that merging never makes has none.
        """
        found = self.edges.get(piece)
        if found is None:
            first, last = [], []
            if self.merged(piece) == [piece]:
                for edge, side in ((first, 0), (last, -1)):
                    part, taken = piece, -np.inf
                    while part:
                        made = self.scores.get(part, np.inf) if len(part) > 1 else np.inf
                        edge.append((part, made, taken))
                        part, taken = (self.merged(part, 2)[side], made) if len(part) > 1 else ("", made)
            if piece not in self.ids:
                return first, last
            found = self.edges[piece] = first, last
        return found

    def may_follow(self, left: str, right: str) -> bool:
        """Whether ``right`` stays a piece of its own after ``left`` ('' at the start).

        It doesn't if two parts that meet at the border at the same time merge
        before either is taken up on its own side; of equal merges the left one
        comes first.
        """
        starts = self.edge_parts(right)[0]
        if not starts or not left:
            return bool(starts)
        scores = self.scores
        for a, made_a, taken_a in self.edge_parts(left)[1]:
            for b, made_b, taken_b in starts:
                score = scores.get(a + b)
                if score is not None:
                    when = min(score, made_a, made_b)
                    if when > taken_a and when >= taken_b:
                        return False
        return True

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each as soon as no later character can change it."""
        base, last, back = 0, [""], [0]  # per position from base on: its last piece and where that starts
        settled, neighbours = 0, self.neighbours
        for at, piece in self.matcher.iter(text):
            if at < settled:
                continue
            while settled < at:  # a character outside the vocabulary stands alone
                last.append(text[settled])
                back.append(settled)
                settled += 1
            start = at + 1 - len(piece)
            key = last[start - base], piece
            fits = neighbours.get(key)
            if fits is None:
                if len(neighbours) > 2 * CACHE_SIZE:
                    neighbours.clear()
                fits = neighbours[key] = self.may_follow(*key)
            if fits:
                last.append(piece)
                back.append(start)
                settled += 1
                if settled % STEP == 0:
                    meeting = self._meeting(back, base, settled)
                    if meeting > base:
                        yield from self._path(last, back, base, meeting)
                        last, back = last[meeting - base:], back[meeting - base:]
                        base = meeting
        while settled < len(text):
            last.append(text[settled])
            back.append(settled)
            settled += 1
        yield from self._path(last, back, base, settled)

    def _meeting(self, back: list[int], base: int, end: int) -> int:
        """The latest boundary on the paths of all positions that can still be extended."""
        live = set(range(max(base, end - self.longest + 1), end + 1))
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(back[latest - base] if latest > base else base)
        return max(live.pop(), base)

    @staticmethod
    def _path(last: list[str], back: list[int], base: int, end: int) -> list[str]:
        pieces = []
        while end > base:
            pieces.append(last[end - base])
            end = back[end - base]
        return pieces[::-1]

    def unit_ids(self, unit: str) -> bytes:
        ids: list[int] = []
        for piece in self.search(SPACE + unit.replace(" ", SPACE)):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids.extend(self.byte_ids.get(value, self.unknown) for value in piece.encode())
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without begin and end marks."""
        if not text:
            return np.zeros(0, np.int32)
        units = BOUNDARY.split(text.replace(SPACE, " "))
        known = self.units
        for unit in set(units).difference(known):
            if len(known) > CACHE_SIZE:
                known = self.units = {u: known[u] for u in set(units) if u in known}
            known[unit] = self.unit_ids(unit)
        return np.frombuffer(b"".join([known[u] for u in units]), np.int32)

    def encode_checked(self, text: str) -> tuple[np.ndarray, bool]:
        """The ids of a whole text, and whether decoding them gives it back."""
        ids = self.encode(text)
        return ids, self.decode(ids.tolist()) == text

    def decode(self, ids) -> str:
        """The text of ``ids``; the space that encoding puts in front is taken off again."""
        whole = b"".join([self.outputs[i] for i in ids]).decode("utf-8", errors="replace")
        return whole[1:] if whole.startswith(" ") else whole


_MODELS: dict[int, PieceModel] = {}


def _model(definition: bytes) -> PieceModel:
    """The model of this worker, kept from task to task."""
    key = hash(definition)
    if key not in _MODELS:
        _MODELS[key] = PieceModel(definition)
    return _MODELS[key]


def _encoder(definition) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids, exact = [], []
                for value in part.column(part.num_columns - 1):
                    text = value.as_py() or ""
                    for found, one in zip((ids, exact), model.encode_checked(text)):
                        found.append(one)
                offsets = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], column, pa.array(np.diff(offsets), pa.int64()), pa.array(exact)],
                    names=[*part.schema.names[:-1], "ids", "n_tokens", "exact"])
    return encode


def _decoder(definition) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(definition.value)
        for batch in batches:
            texts = [None if ids.as_py() is None else model.decode(ids.as_py()) for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())],
                                             names=[*batch.schema.names[1:], "text"])
    return decode


def _read(model: str | None) -> bytes:
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _schema(fields) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``ids``, ``n_tokens`` and ``exact`` for each row of ``docs``.

    ``exact`` tells whether decoding gives back the text; it doesn't where a text
    holds the model's own space mark.  Null and empty texts have no ids.  ``model``
    is the path of a byte-pair model file, read where this is called.
    """
    wide = docs.select(*keep, docs[text].alias("__text"))
    definition = docs.sparkSession.sparkContext.broadcast(_read(model))
    return wide.mapInArrow(_encoder(definition), _schema(wide.schema.fields[:-1])
                           + "ids array<int>, n_tokens long, exact boolean")


def decode_texts(encoded: DataFrame, model: str | None = None, ids: str = "ids",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with the ``text`` of each row's ids; null ids give null."""
    wide = encoded.select(encoded[ids].alias("__ids"), *keep)
    definition = encoded.sparkSession.sparkContext.broadcast(_read(model))
    return wide.mapInArrow(_decoder(definition), _schema(wide.schema.fields[1:]) + "text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every stored document, and whether they decode to the same text."""
    return encode_texts(read_table(spark, folder, "documents"))

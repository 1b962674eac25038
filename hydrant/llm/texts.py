"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISHER = np.uint64(0xBF58476D1CE4E5B9)
#: One random 64-bit value per byte; hashes of longer pieces are built from these.
_BYTE_VALUES = np.random.default_rng(20250301).integers(0, 2**63, 256, dtype=np.uint64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(column: str, modulus: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``modulus``; a null id is fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(0))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes, order mattering."""
    x = a * _MULTIPLIER
    x += b
    x ^= x >> np.uint64(29)
    x *= _FINISHER
    x ^= x >> np.uint64(32)
    return x


def byte_hashes(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n + 1 offsets of its rows.

    Nulls are empty.  The bytes are a view of the Arrow buffer, not a copy.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]] if len(at) else whole[:0], at - at[0] if len(at) else np.zeros(1, np.int64)


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each, so that temporaries stay small.

    A single row longer than that is a range of its own.
    """
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def arrow_rows(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c
                                       for c, t in zip(columns, schema.types)], schema=schema)

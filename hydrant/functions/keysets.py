"""Bit tables of keys: they tell without a shuffle which rows surely have no partner.

Each key sets a few bits of one block, found by its hash.  A row with a bit that is not set has
no partner; a row whose bits are all set may have one and still needs an exact join.  The table
has a fixed largest size, so it can be broadcast however many keys there are: more keys only
leave more rows to the exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.session import materialize

WORDS = 512  # of 64 bits in a block, which is a row of the table
BITS_PER_KEY = 16  # in the table; three of them are set
SHIFTS = (19, 34, 49)  # where the bits of a key stand in its hash, 15 binary digits each
MAX_BLOCKS = 8192  # 32 MB


def block_count(keys: int) -> int:
    """How many blocks a table for so many keys has."""
    return min(MAX_BLOCKS, keys * BITS_PER_KEY // (WORDS * 64) + 1)


def _block(columns: list[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(blocks))


def _bits(columns: list[str]) -> list[Column]:
    """The places of a key's bits in its block."""
    return [F.shiftrightunsigned(F.xxhash64(*columns), n).bitwiseAND(F.lit(WORDS * 64 - 1)).cast("int") for n in SHIFTS]


def key_bits(keys: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """The bits of ``keys``: one row per block with its words in order."""
    found = keys.select(_block(columns, blocks).alias("block"), F.explode(F.array(*_bits(columns))).alias("bit"))
    found = found.selectExpr(f"block * {WORDS} + bit div 64 AS word", "shiftleft(1L, bit % 64) AS bits")
    every = keys.sparkSession.range(blocks * WORDS).selectExpr("id AS word", "0L AS bits")
    words = found.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(F.expr(f"word div {WORDS}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def possible_partners(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` that may have a partner in ``keys``, a stored table with the same ``columns``."""
    blocks = block_count(keys.count())
    return split_by_bits(rows, columns, key_bits(keys, columns, blocks), blocks)[1]


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that surely have no partner in ``keys``, and those that may have one; both have these ``columns``."""
    keys = materialize(keys, "keys")
    blocks = block_count(keys.count())
    # Written once, as both parts read the bits.
    return split_by_bits(rows, columns, materialize(key_bits(keys, columns, blocks), "key-bits"), blocks)


def split_by_bits(rows: DataFrame, columns: list[str], bits: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` that surely have no partner, and those that may have one; ``columns`` need the types of the keys."""
    places = [f"_bit{i}" for i in range(len(SHIFTS))]
    hashed = rows.withColumns({"_block": _block(columns, blocks), **dict(zip(places, _bits(columns)))})
    is_set = reduce(Column.__and__, [F.getbit(F.get("words", F.expr(f"int({p} div 64)")), F.expr(f"{p} % 64")) == 1
                                     for p in places], F.col("_block") == F.col("block"))
    return tuple(hashed.join(F.broadcast(bits), is_set, how).drop("_block", *places)
                 for how in ("left_anti", "left_semi"))

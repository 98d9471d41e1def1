"""Bitmaps that tell, with few false positives, whether a value is in a set.

A value sets one bit: its hash modulo the size.  The bitmap is cut into pieces of
32,768 bits, one row each, so it is built by an ordinary aggregation and probed by
a broadcast join on the piece.  It takes at most ``MAX_BITS / 8`` bytes however many
values it holds; a fuller bitmap only lets more rows through.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32
MAX_BITS = 2**29


def bitmap_size(rows: int) -> int:
    """Bits for a number of values: a power of two of about ``BITS_PER_ROW`` each, within the bound."""
    return min(MAX_BITS, 2 ** math.ceil(math.log2(max(rows, 1) * BITS_PER_ROW)))


def cell(bits: int, *values: Column | str) -> Column:
    """The bit of a value of one or several columns, counted from 1."""
    return F.pmod(F.xxhash64(*values), F.lit(bits)) + 1


def bitmap(cells: DataFrame) -> DataFrame:
    """Pieces (``_piece``, ``_bitmap``) of the bitmap with the bits of the column ``cell`` set."""
    return cells.groupBy(F.bitmap_bucket_number("cell").alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bitmap")
    )


def probe(rows: DataFrame, pieces: DataFrame, at: Column, flag: str) -> DataFrame:
    """``rows`` with a boolean column that says whether the bit ``at`` is set."""
    position = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    joined = rows.withColumn("_piece", F.bitmap_bucket_number(at)).join(F.broadcast(pieces), "_piece", "left")
    return joined.withColumn(flag, is_set).drop("_piece", "_bitmap")


def split(rows: DataFrame, keys: DataFrame, of_row: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be a row of ``keys``, and rows whose key is none for sure; nothing is shuffled."""
    bits = bitmap_size(keys.count())
    pieces = bitmap(keys.select(cell(bits, *keys.columns).alias("cell")))
    marked = probe(rows, pieces, cell(bits, *of_row), "_may_match")
    return marked.where("_may_match").drop("_may_match"), marked.where("!_may_match").drop("_may_match")


def without(rows: DataFrame, gone: DataFrame, of_row: list[Column]) -> DataFrame:
    """Rows whose key, nulls included, is no row of ``gone``; only rows that may match are shuffled."""
    suspects, rest = split(rows, gone, of_row)
    matches = reduce(and_, (key.eqNullSafe(gone[name]) for key, name in zip(of_row, gone.columns)))
    return rest.unionByName(suspects.join(gone, matches, "left_anti"))

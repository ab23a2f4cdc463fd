"""Rows stored more than once, found without moving the rows that are stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 25  # places in the table of marks: at most half a million rows of 64 marks each


def _place(value: Column) -> list[Column]:
    """Row and bit of a hash in the table of marks."""
    place = value.bitwiseAND(F.lit(MARKS - 1))
    return [F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int").alias("_bit")]


def without_copies(rows: DataFrame, key: str, comparable: Column, by: list[str]) -> DataFrame:
    """``rows`` without copies: of those equal in every column but ``key``, the one with the lowest ``key`` stays.

    Null equals null. Rows for which ``comparable`` isn't true are copies only if their ``key`` is equal too.

    First only a hash of the columns ``by`` is shuffled; these should tell most rows apart. The hashes that occur more
    than once leave marks in a table that never outgrows its size, so it is broadcast. Only rows with a mark may have
    copies, and are grouped by all columns. Other rows that share a mark are grouped for nothing, but kept.
    """
    own = F.when(~F.coalesce(comparable, F.lit(False)), F.col(key))
    name = F.xxhash64(*by, own)
    repeated = rows.groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    marks = repeated.select(*_place(F.col("_name"))).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))).alias("_marks"))
    looked = rows.select("*", *_place(name)).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))
    grouped = looked.where(marked).groupBy(*[c for c in rows.columns if c != key], own.alias("_own")).agg(F.min(key).alias(key))
    return looked.where(~marked).select(*rows.columns).union(grouped.select(*rows.columns))

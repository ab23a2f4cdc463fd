"""Operators over two inputs that share no state: bag union and per-side maps merged together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import java_split


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name; a union with itself repeats every row."""
    return left.unionByName(right)


def repeat_rows(df: DataFrame, times: int = 2) -> DataFrame:
    """The bag union of ``df`` with itself ``times`` times, from a single scan.

    ``df.unionByName(df)`` reads the input once per branch; emitting every row ``times`` times
    gives the same bag with one read.
    """
    copies = F.explode(F.array_repeat(F.lit(0), times))
    return df.select("*", copies.alias("_copy")).drop("_copy")


def co_map(texts: DataFrame, numbers: DataFrame, text: str = "line", number: str = "n",
           out: str = "value") -> DataFrame:
    """Upper-case one side's text and render the other side's numbers times ten, in one output."""
    left = texts.select(F.upper(text).alias(out))
    right = numbers.select((F.col(number).cast("bigint") * F.lit(10)).cast("string").alias(out))
    return left.unionByName(right)


def co_flat_map(left: DataFrame, right: DataFrame, left_sep: str = " ", right_sep: str = ",",
                column: str = "line", out: str = "token") -> DataFrame:
    """Tokens of one side split on ``left_sep`` and of the other on ``right_sep``, merged."""
    a = left.select(F.explode(java_split(F.col(column), left_sep)).alias(out))
    b = right.select(F.explode(java_split(F.col(column), right_sep)).alias(out))
    return a.unionByName(b)

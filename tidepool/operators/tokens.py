"""Tokenising lines into one row per token, and the token filters of the word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import java_split, java_trim


def split_explode(df: DataFrame, line: str = "line", sep: str = ",", token: str = "token",
                  keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token with its 0-based position ``pos``; inner empty tokens stay."""
    return df.select(*keep, F.posexplode(java_split(F.col(line), sep)).alias("pos", token))


def filter_non_empty(df: DataFrame, column: str = "token") -> DataFrame:
    """Drop NULL and empty strings; a token of blanks is kept."""
    return df.where(F.length(column) > 0)


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose value is not exactly ``value``; a NULL value is kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose value is exactly ``value`` (case-sensitive); NULL is dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_greater(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose value exceeds ``value``."""
    return df.where(F.col(column) > F.lit(value))


def normalise_words(df: DataFrame, column: str = "token", out: str = "word") -> DataFrame:
    """Lower-case then trim every character up to U+0020, as the streaming word count does."""
    return df.withColumn(out, java_trim(F.lower(F.col(column))))

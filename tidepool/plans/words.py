"""Jobs over the word stream: ``word_lines(seq, line)`` of comma-separated words.

The three word counts differ on purpose: the batch count keeps case and blanks and drops empty
tokens; the streaming count lower-cases and trims first; the reducing count counts every token,
empty ones included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import running, tokens, twoinput
from tidepool.operators.parse import tick_records
from tidepool.plans.buckets import table_buckets
from tidepool.session import new_work_dir
from tidepool.sinks import files
from tidepool.sources.tables import read_table, stream_table
from tidepool.sources.text import text_scan
from tidepool.streaming import jobs as streams


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw word lines: ``seq, line``."""
    return read_table(spark, folder, "word_lines")


def split_explode(spark, folder):
    """One row per comma-separated token with its position."""
    return tokens.split_explode(word_lines(spark, folder))


def filter_non_empty(spark, folder):
    """Tokens of length above zero; blank tokens stay."""
    return tokens.filter_non_empty(split_explode(spark, folder))


def filter_not_equal(spark, folder, value: str = "no"):
    """Lines that are not exactly ``value`` (NULL lines would be kept)."""
    return tokens.filter_not_equal(word_lines(spark, folder), "line", value).select("seq", "line")


def count_words(toks: DataFrame, column: str = "token") -> DataFrame:
    """Final count per distinct token."""
    return toks.groupBy(F.col(column).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(lines: DataFrame) -> DataFrame:
    """Batch word count of any ``line`` column: case kept, no trimming, empty tokens dropped."""
    return count_words(tokens.filter_non_empty(tokens.split_explode(lines, keep=())))


def word_count_batch(spark, folder):
    """Batch word count of the line table: case kept, no trimming, empty tokens dropped."""
    return word_count_lines(word_lines(spark, folder))


def word_count_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Word count of the text files under ``path``, written as a Parquet table and read back."""
    table = os.path.join(out_dir, "word_counts")
    word_count_lines(text_scan(spark, path)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def normalised_tokens(lines: DataFrame) -> DataFrame:
    """Tokens lower-cased and trimmed, empty results dropped, with ``seq`` and ``pos``."""
    toks = tokens.normalise_words(tokens.split_explode(lines), "token", "word")
    return tokens.filter_non_empty(toks, "word").select("seq", "pos", "word")


def seq_buckets(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Bucket width for running counts, from the ``seq`` column of the raw line table alone.

    Lines hold many tokens, so buckets are made smaller than for one-row-per-seq tables."""
    return table_buckets(spark, folder, "word_lines", target_rows=1 << 16)


def word_history(toks: DataFrame, **kw) -> DataFrame:
    """Running count of every word at each of its occurrences, in ``(seq, pos)`` order."""
    return running.running_count(toks, ["word"], ["seq", "pos"], out="count", **kw).select("seq", "pos", "word", "count")


def word_count_stream_history(spark, folder):
    """Lower-cased, trimmed running word count: one row per kept token."""
    return word_history(normalised_tokens(word_lines(spark, folder)), width=seq_buckets(spark, folder))


def word_count_reduce(spark, folder):
    """Running count of every token as written, empty tokens included."""
    toks = tokens.split_explode(word_lines(spark, folder)).withColumnRenamed("token", "word")
    return word_history(toks, width=seq_buckets(spark, folder))


def word_totals(spark, folder):
    """Final count per normalised word."""
    return normalised_tokens(word_lines(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_counts(lines: DataFrame, reject: str = "no") -> DataFrame:
    """Counts of whole upper-cased lines; the line exactly equal to ``reject`` is not counted."""
    kept = lines.where(~F.col("line").eqNullSafe(F.lit(reject)))
    return kept.groupBy(F.upper("line").alias("line")).agg(F.count(F.lit(1)).alias("count"))


def resumable_line_count_batch(spark, folder):
    """Upper-cased line counts over the whole table at once, the line ``no`` left out."""
    return line_counts(word_lines(spark, folder))


def co_map(spark, folder):
    """Upper-cased lines merged with ten times each timed count, as text."""
    ticks = tick_records(read_table(spark, folder, "word_ticks"))
    return twoinput.co_map(word_lines(spark, folder), ticks)


def co_flat_map(spark, folder):
    """Space-split word lines merged with comma-split access-log lines."""
    access = read_table(spark, folder, "access_log")
    return twoinput.co_flat_map(word_lines(spark, folder), access)


def word_count_stream(spark, folder, out_dir: str | None = None):
    """The normalised running word count, run as a stream over the line table."""
    root = out_dir or new_work_dir(spark, "word_count_stream")
    paths = streams.word_history_stream(stream_table(spark, folder, "word_lines"), root, normalise=True,
                                        width=seq_buckets(spark, folder))
    return files.read_batches(spark, paths.history, streams.HISTORY_SCHEMA)


def word_count_reduce_stream(spark, folder, out_dir: str | None = None):
    """The running count of tokens as written, run as a stream over the line table."""
    root = out_dir or new_work_dir(spark, "word_count_reduce")
    paths = streams.word_history_stream(stream_table(spark, folder, "word_lines"), root, normalise=False,
                                        width=seq_buckets(spark, folder))
    return files.read_batches(spark, paths.history, streams.HISTORY_SCHEMA)


def word_count_stream_totals(spark, folder, out_dir: str | None = None):
    """Final counts per normalised word, kept current in a table while the stream runs."""
    root = out_dir or new_work_dir(spark, "word_count_stream_totals")
    table = streams.word_totals_stream(stream_table(spark, folder, "word_lines"), root)
    return table.latest(spark) or spark.createDataFrame([], "word string, count bigint")


def resumable_line_count(spark, folder, out_dir: str | None = None):
    """Upper-cased line counts from a checkpointed stream, the line ``no`` set aside."""
    root = out_dir or new_work_dir(spark, "resumable_line_count")
    table = streams.line_count_stream(stream_table(spark, folder, "word_lines"), root)
    return table.latest(spark) or spark.createDataFrame([], "line string, count bigint")

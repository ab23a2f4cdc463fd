"""Text sources: one record per line, as a batch or as a stream over a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, line: str = "line") -> DataFrame:
    """Every line of the text files under ``path``, terminators removed, nothing trimmed."""
    return spark.read.text(path).withColumnRenamed("value", line)


def line_stream(spark: SparkSession, folder: str, line: str = "line",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of lines from text files arriving in ``folder``.

    The file source records every file it has read in the query's checkpoint, so after a stop and
    resume each line is delivered exactly once.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", line)

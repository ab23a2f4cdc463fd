"""File sinks: headerless CSV reports and one folder per micro-batch.

Writing a batch into its own folder (``batch_id=N``) with overwrite makes a replayed batch replace
its earlier attempt instead of appending a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV files; NULL is written as an empty field, so it reads back as NULL.

    Blanks at the ends of a text belong to it and are written as they are.
    """
    df.write.mode(mode).csv(path, header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV files read with a fixed schema; empty fields read as NULL."""
    return spark.read.csv(path, schema=schema, header=False)


def read_part(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    """Rows of one ``part`` of a table partitioned by that column; empty if no row went there."""
    return spark.read.schema(f"{schema}, part string").parquet(path).where(F.col("part") == part)


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of one micro-batch under ``root``."""
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Everything written by ``write_batch`` under ``root`` (empty when nothing was written)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "false")
    try:
        return reader.option("basePath", root).load(os.path.join(root, "batch_id=*")).drop("batch_id")
    except Exception as err:  # an empty sink has no batch folders yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise

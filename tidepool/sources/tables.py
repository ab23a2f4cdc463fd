"""Tables stored as Parquet files named ``<name>.parquet`` inside one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file holding ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and reader options with which a file stream sees exactly the files of one table.

    A table stored as a folder of part files is watched itself. A table that is a single file is
    picked out of its folder by name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return table_path(folder, name), {}
    return folder, {"pathGlobFilter": f"{name}.parquet", "recursiveFileLookup": "false"}


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: new files of the table are picked up as they arrive."""
    schema = schema or read_table(spark, folder, name).schema
    path, options = stream_source(spark, folder, name)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schema).options(**options).parquet(path)

"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts its lineage: what follows survives lost executors
without repeating the work before it, and a table used twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.session import new_work_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Bucket widths for the running aggregates, computed once per table and session.

The width only decides how rows are spread over tasks; results are the same for any width. So a
width computed from a table's order column can be reused by every job over that table, and a
stale one after the table changes costs balance, never correctness.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tidepool.operators.running import DEFAULT_TARGET_ROWS, bucket_width
from tidepool.sources.tables import read_table, table_path

_WIDTHS: dict[tuple, tuple[int, int]] = {}


def _version(path: str) -> tuple:
    try:
        st = os.stat(path)
        return st.st_mtime_ns, st.st_size
    except OSError:
        return ()


def table_buckets(spark: SparkSession, folder: str, table: str, column: str = "seq",
                  target_rows: int = DEFAULT_TARGET_ROWS) -> tuple[int, int]:
    """``(low, width)`` for ``column`` of ``table``, from one summary row of that column alone."""
    path = table_path(folder, table)
    key = (spark.sparkContext.applicationId, os.path.abspath(path), _version(path), column, target_rows)
    if key not in _WIDTHS:
        _WIDTHS[key] = bucket_width(read_table(spark, folder, table).select(column), column, target_rows)
    return _WIDTHS[key]

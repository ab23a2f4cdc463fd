"""Selecting rows by a condition over expensive derived columns.

A ``where`` on a column computed by a projection is pushed below that projection, with the
column's expression copied into the condition; for a JSON parse that means parsing again for
every reference. Selecting through a generator keeps the condition above the projection, so the
derived columns are computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns`` (all by default)."""
    columns = tuple(columns or df.columns)
    picked = F.filter(F.array(F.struct(condition.alias("_keep"), *[F.col(c) for c in columns])),
                      lambda r: r["_keep"])
    return df.select(F.inline(picked)).select(*columns)

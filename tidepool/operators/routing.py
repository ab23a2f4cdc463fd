"""Routing rows to numbered partitions by a fixed rule.

``repartitionById`` places each row in the partition its integer column names, so the rule, not a
hash, decides where a row lands; ``repartition(n, col)`` would hash the values and merge routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_values(column: str, routes: list[str]) -> Column:
    """Partition number: the index of the first route the value equals, else ``len(routes)``."""
    rule = F.lit(len(routes))
    for i in reversed(range(len(routes))):
        rule = F.when(F.col(column) == F.lit(routes[i]), F.lit(i)).otherwise(rule)
    return rule.cast("int")


def route_partitions(df: DataFrame, partition: str, num_partitions: int) -> DataFrame:
    """Move every row into the output partition numbered by ``partition``."""
    return df.repartitionById(num_partitions, F.col(partition))

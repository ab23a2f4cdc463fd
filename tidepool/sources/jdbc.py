"""Relational tables read over JDBC in parallel.

Reads are partitioned so every task fetches a disjoint range (or predicate) and each row is read
once, instead of every task running the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, properties: dict,
                     column: str | None = None, lower: int | None = None, upper: int | None = None,
                     num_partitions: int = 8, predicates: list[str] | None = None) -> DataFrame:
    """A table read by ``num_partitions`` tasks, split on a numeric column or by predicates."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def hash_predicates(column: str, num_partitions: int, hash_sql: str = "MOD(ABS({h}), {n})",
                    hash_expr: str = "CRC32({c})") -> list[str]:
    """Disjoint predicates that split a table on a text key; the hash function is the database's."""
    h = hash_expr.format(c=column)
    return [f"{hash_sql.format(h=h, n=num_partitions)} = {i}" for i in range(num_partitions)]

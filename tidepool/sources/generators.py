"""Distributed sources of numbers and synthetic access records.

``number_range`` is a parallel integer range with both ends included. ``access_generator`` makes
access records on every task at once: each field is a pure function of the row id and a seed
(``xxhash64``), so the table is the same for any number of partitions and any re-run of a lost
task. As a stream, the built-in ``rate`` source supplies the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The generator's domains, as the traffic simulator uses them.
GENERATOR_DOMAINS = ["a.com", "b.com", "c.com"]
TIME_RANGE = (100000, 999999)  # time drawn from [low, high)
TRAFFIC_RANGE = (100, 10000)  # traffic drawn from [low, high)


def number_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Integers ``first`` to ``last``, both included, in column ``n``."""
    return spark.range(first, last + 1, 1, partitions).withColumnRenamed("id", "n")


def _draw(row_id: Column, seed: int, field: str, low: int, high: int) -> Column:
    return F.lit(low) + F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(field)), F.lit(high - low))


def access_records(ids: DataFrame, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Access records ``(time, domain, traffic)`` drawn from each row id."""
    row_id = F.col(id_col)
    domain = F.element_at(F.array(*[F.lit(d) for d in GENERATOR_DOMAINS]),
                          (_draw(row_id, seed, "domain", 0, len(GENERATOR_DOMAINS)) + 1).cast("int"))
    return ids.select(row_id.alias("seq"), _draw(row_id, seed, "time", *TIME_RANGE).alias("time"),
                      domain.alias("domain"), _draw(row_id, seed, "traffic", *TRAFFIC_RANGE).alias("traffic"))


def access_generator(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic access records generated in parallel."""
    return access_records(spark.range(0, rows, 1, partitions), seed)


def access_generator_stream(spark: SparkSession, rows_per_second: int, seed: int = 0,
                            partitions: int | None = None) -> DataFrame:
    """An unbounded stream of synthetic access records."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return access_records(reader.load().withColumnRenamed("value", "id"), seed)

"""Values far from what is typical for their group, by median and median distance.

A group may hold a large share of all rows, so equal values are counted first and the middle ones are found by
running counts in two levels. No group is gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.running import Agg, running_aggregate


def middle_sums(counts: DataFrame, keys: list[str], value: str, out: str, count: str = "_rows", **kw) -> DataFrame:
    """Sum of the two middle values per group (twice the middle one if the number of rows is odd): keys, ``out``.

    ``counts`` holds each group's integer values with the number of rows that have them. Halving ``out`` gives the median.
    """
    upto = running_aggregate(counts.select(*keys, value, count), keys, [value], [Agg("_upto", "sum", count)], **kw)
    totals = counts.groupBy(*keys).agg(F.sum(count).alias("_all"))
    placed = upto.join(totals, keys)
    return placed.groupBy(*keys).agg((
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value)))
        + F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col(value)))).alias(out))


def far_values(rows: DataFrame, keys: list[str], value: str, times: int = 5) -> DataFrame:
    """Values over ``times`` times their group's spread away from its median: keys, value, median, spread.

    The spread is the median distance from the median. ``value`` is a 32-bit integer and keys are not null. Each
    value is returned once per group. All comparisons are made on whole numbers: twice the median, four times the spread.
    """
    counts = rows.groupBy(*keys, F.col(value).cast("bigint").alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    apart = F.abs(F.col("_value") * 2 - F.col("_median2")).alias("_apart2")
    distances = counts.join(middle_sums(counts, keys, "_value", "_median2"), keys).select(*keys, "_value", "_rows", "_median2", apart)
    per_distance = distances.groupBy(*keys, "_apart2").agg(F.sum("_rows").alias("_rows"))
    spreads = middle_sums(per_distance, keys, "_apart2", "_spread4")
    far = distances.join(spreads, keys).where(F.col("_apart2") * 2 > F.col("_spread4") * times)
    return far.select(*keys, F.col("_value").cast("int").alias(value), (F.col("_median2") / 2).alias("median"),
                      (F.col("_spread4") / 4).alias("spread"))

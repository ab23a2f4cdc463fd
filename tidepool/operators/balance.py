"""Closing balances of a captured table: how many rows exist at the end of each day and what they add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.cdc import ORDER

DAY_MS = 86_400_000
MONEY = "decimal(38,10)"


def closing_balances(changes: DataFrame) -> DataFrame:
    """``day``, ``rows`` and ``amount`` for every UTC day with a change, from rows ``op, id, amount, ts_ms`` in log order.

    A row's state at the end of a day is what its last event up to then left, in log order, even if an event's time lies
    behind that of the one before. Repeated deliveries change nothing. Events fold to one per row and day before they
    meet, and each day's balance is the sum of all changes up to it. Amounts are added as decimals with ten places.
    """
    state = F.struct(F.struct(*ORDER).alias("at"), (F.col("op") != "d").cast("int").alias("rows"), F.when(
        F.col("op") == "d", 0).otherwise(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("amount"))
    day = F.floor(F.coalesce("ts_ms", F.lit(0)) / DAY_MS).cast("int").alias("_day")
    last = changes.groupBy("id", day).agg(F.max(state).alias("_last"), F.max((F.col("op") != "r").cast("int")).alias("_changed"))
    days = Window.partitionBy("id").orderBy("_day")
    kept = last.withColumn("_state", F.max("_last").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.lag("_state").over(days)
    steps = kept.select("_day", "_changed", *[
        (F.col(f"_state.{part}") - F.coalesce(before[part], F.lit(0))).alias(part) for part in ("rows", "amount")])
    per_day = steps.groupBy("_day").agg(F.max("_changed").alias("_changed"), F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    upto = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    sums = per_day.select("_day", "_changed", F.sum("rows").over(upto).alias("rows"), F.sum("amount").over(upto).alias("amount"))
    return sums.where("_changed = 1").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("day"), "rows", F.col("amount").cast("double").alias("amount"))

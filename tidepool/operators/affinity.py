"""Which items are popular in a stretch of time, and which are taken by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_window(rows: DataFrame, item: str, time: str, size: int, step_ms: int, top: int, count: str = "rows") -> DataFrame:
    """The ``top`` items with most rows per sliding window: window_start, rank, item, count.

    A window starts at every multiple of ``step_ms`` and is ``size`` steps long. Rows are counted per step first, and
    only these counts are copied into the windows that cover them. Ties go by item.
    """
    steps = rows.groupBy(F.floor(F.col(time) / step_ms).alias("_step"), item).agg(F.count(F.lit(1)).alias("_rows"))
    starts = F.explode(F.sequence(F.col("_step") - (size - 1), F.col("_step"))).alias("_start")
    counts = steps.select(starts, item, "_rows").groupBy("_start", item).agg(F.sum("_rows").alias(count))
    order = Window.partitionBy("_start").orderBy(F.desc(count), item)
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_millis(F.col("_start") * step_ms).alias("window_start"), "rank", item, count)


def most_shared(baskets: DataFrame, top: int = 5, largest: int = 200, user: str = "uid", item: str = "name") -> DataFrame:
    """For each item, the ``top`` others with most users in common: item, rank, other, users. Ties go by the other item.

    ``baskets`` holds each user and item once; it is read several times. Users with up to ``largest`` items give
    their pairs of items. Larger baskets would give far too many, so there items taken by the same large users form a
    class, and classes are paired. Of equally good items only the first ones can reach the top, so each class needs to
    offer only ``top`` + 1 items. The result is exact for any ``largest``. Sets of large users are told apart by their
    number and two 64-bit hashes.
    """
    rows = baskets.select(F.col(user).alias("user"), F.col(item).alias("item"))
    large_users = rows.groupBy("user").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > largest).select("user")
    small, large = rows.join(large_users, "user", "left_anti"), rows.join(large_users, "user", "left_semi")

    pairs = small.join(small.withColumnRenamed("item", "other"), "user").where("item <> other")
    pairs = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("users"))

    classes = large.groupBy("item").agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("user")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), "user")).alias("b")).alias("class"))
    in_class = F.row_number().over(Window.partitionBy("class").orderBy("item"))
    offered = classes.withColumn("_no", in_class).where(F.col("_no") <= top + 1)
    members = large.join(offered.where("_no = 1").select("item", "class"), "item").select("user", "class")
    shared = members.join(members.withColumnRenamed("class", "other_class"), "user")
    shared = shared.groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("_large"))

    best = Window.partitionBy("class").orderBy(F.desc("_large"), "other")
    offers = shared.join(offered.select(F.col("class").alias("other_class"), F.col("item").alias("other")), "other_class")
    offers = offers.withColumn("_no", F.row_number().over(best)).where(F.col("_no") <= top + 1)
    from_classes = classes.join(offers, "class").where("item <> other").select("item", "other", F.col("_large").alias("users"))

    others = classes.select(F.col("item").alias("other"), F.col("class").alias("other_class"))
    both = pairs.join(classes, "item", "left").join(others, "other", "left").join(shared, ["class", "other_class"], "left")
    from_pairs = both.select("item", "other", (F.col("users") + F.coalesce("_large", F.lit(0))).alias("users"))

    found = from_pairs.union(from_classes).groupBy("item", "other").agg(F.max("users").alias("users"))
    order = Window.partitionBy("item").orderBy(F.desc("users"), "other")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item), "rank", "other", "users")

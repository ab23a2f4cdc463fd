"""The app-event to product join and the jobs built on it.

``products`` has no key and may repeat; ``app_events.id`` is unique. Both sides are large, so the
join is left to Catalyst (sort-merge, or broadcast when adaptive execution finds a side small).
Where only counts are needed the product side is first reduced to one row per ``access_id``,
which shrinks what is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def access_product_join(events: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join ``events.id = products.access_id``: one row per matching pair."""
    return events.join(products, events["id"] == products["access_id"], "inner")


def unmatched_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events that have no product (an anti join)."""
    keys = products.select("access_id").where(F.col("access_id").isNotNull())
    return events.join(keys, events["id"] == keys["access_id"], "left_anti")


def nest_product(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each (event, product) pair with the product nested as ``struct<category, name>``."""
    pairs = access_product_join(events, products)
    return pairs.select("id", "os", "event", "uid", F.coalesce("nu", F.lit(0)).alias("nu"),
                        F.coalesce("time", F.lit(0).cast("bigint")).alias("time"),
                        F.struct("category", "name").alias("product"))


def product_counts(products: DataFrame) -> DataFrame:
    """Number of product rows per ``access_id`` (NULL ids can match nothing and are dropped)."""
    return (products.where(F.col("access_id").isNotNull())
            .groupBy("access_id").agg(F.count(F.lit(1)).alias("products")))


def startup_rows(events: DataFrame, event_value: str = "startup") -> DataFrame:
    """Events whose ``event`` is exactly ``event_value``, with a NULL new-user flag read as 0."""
    return (events.where(F.col("event") == F.lit(event_value))
            .select("id", "os", F.coalesce("nu", F.lit(0)).alias("nu"), "uid"))


def joined_startup_counts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Joined startup rows per ``(os, nu)``: an event with k products counts k times."""
    starts = startup_rows(events)
    counts = product_counts(products)
    joined = starts.join(counts, starts["id"] == counts["access_id"], "inner")
    return joined.groupBy("os", "nu").agg(F.sum("products").alias("count"))


def startup_users(events: DataFrame, products: DataFrame) -> DataFrame:
    """Startup events that have at least one product (a semi join), one row per event."""
    starts = startup_rows(events)
    keys = products.select("access_id").where(F.col("access_id").isNotNull())
    return starts.join(keys, starts["id"] == keys["access_id"], "left_semi")

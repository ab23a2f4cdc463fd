"""Jobs over app events and the products attached to them.

``app_events`` and ``products`` are database tables in production; ``sources.jdbc.read_partitioned``
reads them in parallel. The jobs take any DataFrame with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import java_trim, null_text
from tidepool.operators import activity, affinity, copies, joins, running, tokens
from tidepool.plans.buckets import table_buckets
from tidepool.session import new_work_dir
from tidepool.sinks import kv
from tidepool.sinks.buckets import BucketTable
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import run_available

HASH_NAME = "os:un:cunt"  # the hash the counts are kept in, named as the deployed store expects
EVENT_COLUMNS = ["id", "device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "ip", "time", "version"]


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The app-event table."""
    return read_table(spark, folder, "app_events")


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The product table (no key; rows may repeat)."""
    return read_table(spark, folder, "products")


def field_of(os_col: str = "os", nu_col: str = "nu", sep: str = ""):
    """Hash field: the OS (``null`` when missing) followed by the new-user flag."""
    return F.concat(null_text(os_col), F.lit(sep), null_text(nu_col))


def os_user_count(spark, folder, store_dir: str | None = None):
    """Joined startup rows per (os, nu), written into one hash, field -> count.

    This counts joined rows, not distinct users: an event with k products counts k times. The
    small result is written once and both the hash and the returned table come from it, so the
    join runs once.
    """
    counts = joins.joined_startup_counts(events(spark, folder), products(spark, folder))
    table = counts.select("os", "nu", "count", field_of().alias("field"), F.col("count").cast("string").alias("value"))
    store_dir = store_dir or new_work_dir(spark, "os_user_count")
    result_path = os.path.join(store_dir, "result")
    table.write.mode("overwrite").parquet(result_path)
    table = spark.read.parquet(result_path)
    kv.upsert(table.withColumn("version", F.format_string("%020d", "count")), store_dir, HASH_NAME, "field", ["value"], "version")
    return table


def os_user_count_stream(spark, folder, out_dir: str | None = None):
    """The same counts from events and products read as streams, the hash kept current after every batch.

    A product may come long before or after its event, so the join keeps both sides: for a startup event its id,
    OS and flag, for a product the id it belongs to. Each batch adds its new pairs to the counts.
    """
    root = out_dir or new_work_dir(spark, "os_user_count_stream")
    starts = joins.startup_rows(stream_table(spark, folder, "app_events")).select("id", "os", "nu")
    owners = stream_table(spark, folder, "products").select("access_id").where("access_id IS NOT NULL")
    return count_pairs(spark, starts.join(owners, starts["id"] == owners["access_id"]), root)


def count_pairs(spark, pairs: DataFrame, root: str) -> DataFrame:
    """Count a stream of rows per (os, nu) into the hash under ``root``; returns its content with both columns."""
    counts = BucketTable(os.path.join(root, "counts"), "os string, nu int, count bigint", ["os", "nu"], buckets=1)

    def step(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("os", "nu").agg(F.count(F.lit(1)).alias("count"))
        counts.merge(added, lambda rows: rows.groupBy("os", "nu").agg(F.sum("count").alias("count")), batch_id)

    run_available(pairs, os.path.join(root, "checkpoint"), process=step)
    return counts.latest(spark).select("os", "nu", "count", field_of().alias("field"), F.col("count").cast("string").alias("value"))


def running_count_composite(spark, folder):
    """History of the per-(os, nu) count: one row per joined startup row."""
    starts = joins.startup_rows(events(spark, folder))
    pairs = starts.join(products(spark, folder).select("access_id"), starts["id"] == F.col("access_id"), "inner")
    width = table_buckets(spark, folder, "app_events", "id")
    hist = running.running_count(pairs.select("id", "os", "nu"), ["os", "nu"], ["id"], out="count", width=width)
    return hist.select("os", "nu", "count")


def hash_upsert_sink(spark, folder, store_dir: str | None = None):
    """The count history written into one hash; the last (largest) count per field wins."""
    hist = running_count_composite(spark, folder)
    writes = hist.select(field_of().alias("field"), F.col("count").cast("string").alias("value"),
                         F.format_string("%020d", "count").alias("version"))
    store_dir = store_dir or new_work_dir(spark, "hash_upsert_sink")
    kv.upsert(writes, store_dir, HASH_NAME, "field", ["value"], "version")
    stored = kv.read_store(spark, store_dir, HASH_NAME, ["value"])
    return stored.select(F.lit(HASH_NAME).alias("hash"), F.col("key").alias("field"), "value")


def limit_rows(spark, folder, n: int = 50):
    """The ``n`` events with the smallest id (planned as a top-k, not a sort)."""
    return events(spark, folder).select("id", "os", "event", "uid").orderBy("id").limit(n)


def project_columns(spark, folder):
    """``(id, os, nu, 1)`` per event, ready for counting."""
    return events(spark, folder).select("id", "os", "nu", F.lit(1).alias("one"))


def nest_product(spark, folder):
    """Events joined to products with each product nested as ``struct<category, name>``."""
    return joins.nest_product(events(spark, folder), products(spark, folder))


def filter_equal(spark, folder):
    """Events whose event is exactly ``startup``."""
    return tokens.filter_equal(events(spark, folder), "event", "startup").select("id", "os", "nu", "event")


def access_product_join(spark, folder):
    """Every matching (event, product) pair with the event's id, event, os, nu and the product's fields."""
    pairs = joins.access_product_join(events(spark, folder), products(spark, folder))
    return pairs.select("id", "event", "os", "nu", "category", "name")


def unmatched_events(spark, folder):
    """Events that no product belongs to."""
    return joins.unmatched_events(events(spark, folder), products(spark, folder)).select("id", "event", "os")


def os_distinct_users(spark, folder):
    """Distinct users per (os, nu) among startup events that have a product."""
    users = joins.startup_users(events(spark, folder), products(spark, folder))
    return users.groupBy("os", "nu").agg(F.count_distinct("uid").alias("users"))


def os_distinct_users_approx(spark, folder, rsd: float = 0.01):
    """The same with HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    users = joins.startup_users(events(spark, folder), products(spark, folder))
    return users.groupBy("os", "nu").agg(F.approx_count_distinct("uid", rsd).cast("double").alias("users"))


def load_app_events(table: DataFrame) -> DataFrame:
    """The reader's null handling: a NULL new-user flag or time reads as 0; nothing else changes."""
    return table.select(*[F.coalesce(F.col(c), F.lit(0).cast(table.schema[c].dataType)).alias(c)
                          if c in ("nu", "time") else F.col(c) for c in EVENT_COLUMNS])


def app_events_load(spark, folder):
    """All app events with the reader's null handling (NULL ``nu`` and ``time`` read as 0)."""
    return load_app_events(events(spark, folder))


def load_students(table: DataFrame) -> DataFrame:
    """Students with every field as text, exactly as stored."""
    return table.select(*[F.col(c).cast("string").alias(c) for c in ("id", "name", "age")])


def students_load(spark, folder):
    """All student rows, every field as text."""
    return load_students(read_table(spark, folder, "students"))


def normalised_startups(spark, folder):
    """Startup events per OS with spelling variants folded together (``startup``, `` Startup``,
    ``STARTUP`` and ``Android `` count as one), and the distinct users behind them.

    OS and event are trimmed of characters up to U+0020 and lower-cased; a NULL OS stays its own
    group and a NULL new-user flag reads as 0. Counts are events, not joined products.
    """
    ev = events(spark, folder)
    clean_event = java_trim(F.lower("event"))
    starts = ev.where(clean_event == F.lit("startup")).select(
        java_trim(F.lower("os")).alias("os"), F.coalesce("nu", F.lit(0)).alias("nu"), "uid")
    return starts.groupBy("os", "nu").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("uid").alias("users"))


FUNNEL = ["startup", "browse", "click", "pay"]


def app_sessions(spark, folder):
    """Each user's events cut into sessions where more than 30 minutes pass without one."""
    used = events(spark, folder).select("uid", "time").where(F.col("uid").isNotNull() & activity.has_time())
    return activity.gap_sessions(used)


def user_retention(spark, folder):
    """Of the users who first started the app on one day, how many started it again on each later day."""
    starts = events(spark, folder).where("event = 'startup' AND uid IS NOT NULL").where(activity.has_time())
    return activity.retention(starts)


def channel_funnel(spark, folder):
    """Users per install channel who started the app, then browsed, then clicked, then paid.

    A user belongs to the channel of their earliest startup that names one. Every channel has a row per step.
    """
    used = events(spark, folder).select("id", "uid", "time", "event", "channel").where("uid IS NOT NULL AND time >= 1")
    channel = F.when((F.col("event") == FUNNEL[0]) & F.col("channel").isNotNull(), F.struct("time", "id", "channel"))
    users = activity.steps_reached(used, FUNNEL, keep=channel).where("reached > 0")
    counts = users.groupBy(F.col("kept.channel").alias("channel")).agg(
        *[F.count_if(F.col("reached") >= step).alias(f"_{step}") for step in range(1, len(FUNNEL) + 1)])
    return counts.select("channel", F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("event"), F.col(f"_{i}").alias("users"))
        for i, name in enumerate(FUNNEL, 1)])))


def active_users(spark, folder):
    """Active users per day, with those of the last 7 and the last 30 days beside them."""
    used = events(spark, folder).select("uid", "time").where(F.col("uid").isNotNull() & activity.has_time())
    return activity.active_users(used, {"daily": 1, "weekly": 7, "monthly": 30})


def app_events_without_retries(spark, folder):
    """Each event once: of rows that differ in nothing but their id, the one with the lowest.

    A row without a usable time is never taken for a copy, as nothing shows that it is one.
    """
    table = events(spark, folder).select(*EVENT_COLUMNS)
    return copies.without_copies(table, "id", F.col("time") >= 1, by=["device", "event", "uid", "time"])


def push_attribution(spark, folder):
    """Each payment with the last push message that its user opened before it, and the time between them."""
    used = events(spark, folder).select("id", "uid", "time", "event").where(
        "event IN ('pay', 'push_open') AND uid IS NOT NULL AND time >= 1")
    return activity.last_before(used, F.col("event") == "push_open").withColumnRenamed("cause_key", "push_id")


def hot_products(spark, folder, top: int = 3):
    """The most clicked products of every hour, for hours that start each 5 minutes."""
    clicks = events(spark, folder).select("id", "event", "time").where("event = 'click'").where(activity.has_time())
    names = products(spark, folder).select("access_id", "name").where("access_id IS NOT NULL AND name IS NOT NULL")
    clicked = clicks.join(names, clicks["id"] == names["access_id"]).dropDuplicates(["id", "name"])
    return affinity.top_per_window(clicked, "name", "time", size=12, step_ms=300_000, top=top, count="clicks")


def bought_together(spark, folder, out_dir: str | None = None):
    """For each product, the five others that most of its buyers also bought."""
    payments = events(spark, folder).select("id", "event", "uid").where("event = 'pay' AND uid IS NOT NULL")
    names = products(spark, folder).select("access_id", "name").where("access_id IS NOT NULL AND name IS NOT NULL")
    path = os.path.join(out_dir or new_work_dir(spark, "bought_together"), "baskets")
    payments.join(names, payments["id"] == names["access_id"]).select("uid", "name").distinct().write.parquet(path)
    return affinity.most_shared(spark.read.schema("uid string, name string").parquet(path))

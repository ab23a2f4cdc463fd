"""Every version of a captured row, with the time from which and until which it was current.

A version starts where an event leaves the row different from how the event before left it. One row may own a
large share of all changes, so its events are cut into blocks of the log. Windows run within a block, and one line
per row and block tells what came before it and what comes after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.cdc import with_row_id

BLOCK_BYTES = 1 << 26  # of log; an event takes some bytes, so a block holds a limited number


def row_versions(changes: DataFrame, keys: tuple[str, ...] = ("id",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``keys``, version, name, valid_from and valid_to of every version, from decoded changes with ``ts_ms``.

    Events of a row are ordered by (file, pos, partition, offset). Versions are numbered from 1 per row, and
    ``valid_to`` is null while one is current. Events that leave a row as it was, such as repeated deliveries, start none.
    """
    alive = F.col("op") != "d"
    events = with_row_id(changes).select(
        *keys, F.coalesce("file", F.lit("")).alias("_file"), F.coalesce(F.floor(F.col("pos") / block_bytes), F.lit(-1)).alias("_block"),
        F.struct("pos", "partition", "offset").alias("_at"), "ts_ms",
        F.struct(alive.alias("alive"), F.when(alive, F.col("after_name")).alias("name")).alias("_state"))
    group = [*keys, "_file", "_block"]
    inside = Window.partitionBy(*group).orderBy("_at")
    blocks = Window.partitionBy(*keys).orderBy("_file", "_block")

    last = events.groupBy(*group).agg(F.max_by("_state", "_at").alias("_last"))
    carried = last.select(*group, F.lag("_last").over(blocks).alias("_carried"))
    absent = F.struct(F.lit(False).alias("alive"), F.lit(None).cast("string").alias("name"))
    before = F.coalesce(F.lag("_state").over(inside), F.col("_carried"), absent)
    starts = (_beside(events, carried, group).withColumn("_before", before)
              .where(~F.col("_before").eqNullSafe(F.col("_state"))).drop("_before", "_carried"))

    edges = starts.groupBy(*group).agg(F.count_if("_state.alive").alias("_count"),
                                       F.min_by(F.struct("ts_ms"), "_at").alias("_first"))
    around = edges.select(*group, (F.sum("_count").over(blocks) - F.col("_count")).alias("_earlier"),
                          F.lead("_first").over(blocks).alias("_later"))
    numbered = _beside(starts, around, group).select(
        *keys, (F.col("_earlier") + F.count_if("_state.alive").over(inside)).alias("version"), "_state.name",
        F.col("ts_ms").alias("valid_from"), F.coalesce(F.lead(F.struct("ts_ms")).over(inside), F.col("_later"))["ts_ms"].alias("valid_to"),
        "_state.alive")
    return numbered.where("alive").drop("alive")


def _beside(rows: DataFrame, edges: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the line of ``edges`` for their group; keys may be null."""
    renamed = edges.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(group)], *[c for c in edges.columns if c not in group])
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(group)]
    return rows.join(renamed, same).drop(*[f"_{i}" for i in range(len(group))])

"""Current state of captured tables, rebuilt from a snapshot and its change log.

A key's state is decided by its last event in log order ``(file, pos, partition, offset)``: a
delete removes it, anything else leaves the ``after`` row. Picking the last event is ``max_by``,
a partial aggregate, so duplicate deliveries and unchanged updates fold away before the shuffle.

``merge_changes`` keeps the winning event's position and a delete marker with every key. That
makes a merge commutative and idempotent: applying batches in any grouping, or applying one twice,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("file", "pos", "partition", "offset")


def with_row_id(changes: DataFrame) -> DataFrame:
    """Changes with ``id``, the key of the row that they are about."""
    return changes.withColumn("id", F.coalesce(F.when(F.col("op") == "d", F.col("before_id")), F.col("after_id"),
                                               F.col("before_id")))


def latest_events(changes: DataFrame, keys: tuple[str, ...] = ("db", "table", "id")) -> DataFrame:
    """The last event of every key: its name, log position and whether it deleted the row."""
    keyed = with_row_id(changes)
    last = keyed.groupBy(*keys).agg(F.max_by(
        F.struct(F.struct(*ORDER).alias("at"), (F.col("op") == "d").alias("deleted"),
                 F.col("after_name").alias("name")),
        F.struct(*ORDER)).alias("_e"))
    return last.select(*keys, F.col("_e.name").alias("name"), F.col("_e.at").alias("at"),
                       F.col("_e.deleted").alias("deleted"))


def merge_changes(target: DataFrame | None, batch: DataFrame,
                  keys: tuple[str, ...] = ("db", "table", "id")) -> DataFrame:
    """Merge one batch of changes into a target kept as ``latest_events`` rows (deletes kept as markers)."""
    incoming = latest_events(batch, keys)
    if target is None:
        return incoming
    return latest_states(target.select(*incoming.columns).unionByName(incoming), keys)


def latest_states(states: DataFrame, keys: tuple[str, ...] = ("db", "table", "id")) -> DataFrame:
    """The latest of several ``latest_events`` rows per key."""
    merged = states.groupBy(*keys).agg(F.max_by(F.struct("name", "at", "deleted"), "at").alias("_e"))
    return merged.select(*keys, "_e.name", "_e.at", "_e.deleted")


def live_rows(state: DataFrame, keys: tuple[str, ...] = ("db", "table", "id")) -> DataFrame:
    """The rows that exist: keys whose last event was not a delete."""
    return state.where(~F.col("deleted")).select(*keys, "name")


def current_state(changes: DataFrame, keys: tuple[str, ...] = ("db", "table", "id")) -> DataFrame:
    """Live rows after applying every change in log order."""
    return live_rows(latest_events(changes, keys), keys)

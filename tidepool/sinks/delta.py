"""Merging keyed state into a Delta Lake table, where Delta Lake is installed.

The state rows are last-writer-wins registers: every key carries the log position of its latest
event and a delete marker (see ``operators.cdc.latest_events``). A ``MERGE`` that updates a row
only when the incoming position is later is then idempotent and independent of batch order,
and it rewrites only the files holding touched keys instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def delta_available() -> bool:
    """Whether the Delta Lake Python package is installed."""
    import importlib.util
    return importlib.util.find_spec("delta") is not None


def merge_latest(state: DataFrame, path: str, keys: tuple[str, ...], position: str = "at") -> None:
    """Merge ``state`` rows into the Delta table at ``path`` by ``keys``, later positions winning."""
    from delta.tables import DeltaTable

    spark = state.sparkSession
    if not DeltaTable.isDeltaTable(spark, path):
        state.write.format("delta").save(path)
        return
    condition = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in keys)
    (DeltaTable.forPath(spark, path).alias("t")
     .merge(state.alias("s"), condition)
     .whenMatchedUpdateAll(condition=f"s.`{position}` > t.`{position}`")
     .whenNotMatchedInsertAll()
     .execute())

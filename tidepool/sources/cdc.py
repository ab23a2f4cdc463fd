"""Database change envelopes (snapshot reads, then creates, updates and deletes).

Each record's value is a JSON envelope with ``before``, ``after``, ``source`` and ``op``; a NULL
value is a tombstone after a delete and carries no change. Decoding is one ``from_json`` with a
fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.select import keep_rows

ENVELOPE_SCHEMA = (
    "before struct<id:bigint,name:string>, after struct<id:bigint,name:string>, "
    "source struct<db:string,`table`:string,file:string,pos:bigint,`row`:int,snapshot:string,ts_ms:bigint>, "
    "op string, ts_ms bigint"
)


def decode_changes(records: DataFrame, timed: bool = False) -> DataFrame:
    """One row per non-tombstone record: partition, offset, op, before/after fields and source.

    With ``timed`` also ``ts_ms``, when the database made the change.
    """
    env = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.from_json("value", ENVELOPE_SCHEMA).alias("e"))
    return env.select(
        "partition", "offset", F.col("e.op").alias("op"),
        F.col("e.before.id").alias("before_id"), F.col("e.before.name").alias("before_name"),
        F.col("e.after.id").alias("after_id"), F.col("e.after.name").alias("after_name"),
        F.col("e.source.db").alias("db"), F.col("e.source.table").alias("table"),
        F.col("e.source.file").alias("file"), F.col("e.source.pos").alias("pos"),
        *([F.col("e.source.ts_ms").alias("ts_ms")] if timed else []))


AMOUNT_SCHEMA = ("before struct<id:bigint>, after struct<id:bigint,amount:double>, "
                 "source struct<db:string,`table`:string,file:string,pos:bigint,ts_ms:bigint>, op string")


def decode_amounts(records: DataFrame) -> DataFrame:
    """One row per non-tombstone record of tables with an ``amount``: the row's id, its new amount, and source and time."""
    env = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.from_json("value", AMOUNT_SCHEMA).alias("e"))
    row_id = F.when(F.col("e.op") == "d", F.col("e.before.id")).otherwise(F.col("e.after.id"))
    return env.select("partition", "offset", "e.op", row_id.alias("id"), "e.after.amount", "e.source.*")


def select_tables(changes: DataFrame, db_pattern: str, table_pattern: str) -> DataFrame:
    """Keep changes whose database matches ``db_pattern`` and whose ``db.table`` matches
    ``table_pattern``, both as full-match regular expressions."""
    def full(p):
        return f"^(?:{p})\\z"
    qualified = F.concat_ws(".", "db", "table")
    return keep_rows(changes, F.col("db").rlike(full(db_pattern)) & qualified.rlike(full(table_pattern)))

"""Jobs over message topics: person messages (JSON ``{id, name}``) and database change envelopes.

Records carry Kafka's columns. Here the topics are read as a file stream of exported records
(the folder is watched for the table's file); with a broker, ``sources.messages.topic_stream``
gives the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidepool.operators import balance, cdc, row_history
from tidepool.operators.select import keep_rows
from tidepool.session import new_work_dir
from tidepool.sinks import files, kv
from tidepool.sinks.buckets import BucketTable
from tidepool.sources import cdc as cdc_source
from tidepool.sources import messages
from tidepool.sources.tables import read_table, stream_source, stream_table
from tidepool.streaming.runner import run_available

PERSONS = "persons"
CHANGES = "change_events"


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    """The person-message topic as exported records."""
    return read_table(spark, folder, "person_messages")


def message_text_source(spark, folder, out_dir: str | None = None):
    """Values as text from the earliest offset, read as a stream into a file sink."""
    out_dir = out_dir or new_work_dir(spark, "message_text_source")
    stream = messages.message_text(stream_table(spark, folder, "person_messages"))
    run_available(stream, os.path.join(out_dir, "checkpoint"), sink_path=os.path.join(out_dir, "out"))
    return spark.read.schema("partition int, offset bigint, value string").parquet(os.path.join(out_dir, "out"))


def message_json_source(spark, folder, out_dir: str | None = None):
    """Accepted person records as typed ``(partition, offset, id, name)`` rows; rejects set aside.

    Each payload is decoded once: accepted and rejected records go to two parts of one write.
    """
    out_dir = out_dir or new_work_dir(spark, "message_json_source")
    decoded = messages.decode_persons(person_records(spark, folder))
    ok = F.col("accepted")
    staged = decoded.select("partition", "offset", F.when(ok, F.col("id")).alias("id"),
                            F.when(ok, F.col("name")).alias("name"), F.when(~ok, F.col("value")).alias("value"),
                            F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("part"))
    path = os.path.join(out_dir, "decoded")
    staged.write.mode("overwrite").partitionBy("part").parquet(path)
    schema = "partition int, offset bigint, id bigint, name string, value string"
    return files.read_part(spark, path, "accepted", schema).select("partition", "offset", "id", "name")


def _person_sink_step(out_dir: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_persons(batch).persist()
        try:
            files.write_batch(decoded.where("accepted").select("partition", "offset", "id", "name"),
                              os.path.join(out_dir, "table"), batch_id)
            files.write_batch(decoded.where(~F.col("accepted")).select("partition", "offset", "value"),
                              os.path.join(out_dir, "rejected"), batch_id)
        finally:
            decoded.unpersist()
    return step


def json_to_jdbc(spark, folder, out_dir: str | None = None):
    """Stream person messages into a persons table (one folder per batch, replay-safe), rejects aside."""
    out_dir = out_dir or new_work_dir(spark, "json_to_jdbc")
    stream = stream_table(spark, folder, "person_messages")
    run_available(stream, os.path.join(out_dir, "checkpoint"), process=_person_sink_step(out_dir))
    return files.read_batches(spark, os.path.join(out_dir, "table"), "partition int, offset bigint, id bigint, name string")


def write_order(df: DataFrame) -> DataFrame:
    """Version of a write: ``(timestamp, partition, offset)`` as sortable text."""
    return df.withColumn("version", F.format_string("%020d|%010d|%020d", F.unix_micros("timestamp"),
                                                    "partition", "offset"))


def _rowkey_step(out_dir: str, with_name: bool):
    """Upsert accepted records by row key, in write order; rejected records go to their own folder.

    With ``with_name`` records are decoded fully and rows without an id are skipped; without it only
    the id is decoded and a record without a usable id is rejected.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        keep = ("partition", "offset", "timestamp")
        if with_name:
            decoded = messages.decode_persons(batch, keep=keep)
            usable = F.col("accepted") & F.col("id").isNotNull()
            rejected = ~F.col("accepted")
        else:
            decoded = messages.decode_person_ids(batch, keep=keep)
            usable = F.col("accepted")
            rejected = ~F.col("accepted")
        decoded = decoded.persist()
        try:
            rows = write_order(decoded.where(usable)).withColumn("ID", F.col("id").cast("string"))
            store = os.path.join(out_dir, "store")
            kv.upsert(rows, store, PERSONS, "ID", ["name"] if with_name else ["ID"], "version", batch_id)
            files.write_batch(decoded.where(rejected).select("partition", "offset", "value"),
                              os.path.join(out_dir, "rejected"), batch_id)
        finally:
            decoded.unpersist()
    return step


def json_to_rowkey(spark, folder, out_dir: str | None = None):
    """Stream person ids into a row-key store: one row per distinct accepted id."""
    out_dir = out_dir or new_work_dir(spark, "json_to_rowkey")
    stream = stream_table(spark, folder, "person_messages")
    run_available(stream, os.path.join(out_dir, "checkpoint"), process=_rowkey_step(out_dir, with_name=False))
    stored = kv.read_store(spark, os.path.join(out_dir, "store"), PERSONS, ["ID"])
    return stored.select(F.col("key").alias("ID"))


def rowkey_upsert_sink(spark, folder, out_dir: str | None = None):
    """Decoded persons upserted by row key in write order; the last write per key wins."""
    out_dir = out_dir or new_work_dir(spark, "rowkey_upsert_sink")
    _rowkey_step(out_dir, with_name=True)(person_records(spark, folder), 0)
    stored = kv.read_store(spark, os.path.join(out_dir, "store"), PERSONS, ["name"])
    return stored.select(F.col("key").alias("ID"), "name")


def insert_select(spark, folder, out_dir: str | None = None,
                  statement: str = "INSERT INTO persons SELECT id, name FROM messages"):
    """Run ``INSERT INTO <sink> SELECT ...`` continuously: source and sink declared by options."""
    from tidepool.streaming.sql import SinkSpec, SourceSpec, run_insert
    out_dir = out_dir or new_work_dir(spark, "insert_select")
    path, options = stream_source(spark, folder, "person_messages")
    source = SourceSpec(name="messages", format="parquet", path=path,
                        schema=person_records(spark, folder).schema,
                        options=options,
                        decode=messages.accepted_persons)
    sink = SinkSpec(name="persons", format="parquet", path=os.path.join(out_dir, "persons"),
                    schema=StructType().add("id", LongType()).add("name", StringType()), options={"compression": "zstd"})
    run_insert(spark, statement, [source], [sink], os.path.join(out_dir, "checkpoint"))
    return spark.read.schema(sink.schema).parquet(sink.path)


def change_records(spark, folder) -> DataFrame:
    """The change-log topic as exported records."""
    return read_table(spark, folder, CHANGES)


def cdc_decode(spark, folder, out_dir: str | None = None, db_pattern: str = "app",
               table_pattern: str = r"app\.user"):
    """Change envelopes of the selected tables, decoded from a stream into a file sink."""
    out_dir = out_dir or new_work_dir(spark, "cdc_decode")
    decoded = cdc_source.select_tables(cdc_source.decode_changes(stream_table(spark, folder, CHANGES)),
                                       db_pattern, table_pattern)
    run_available(decoded, os.path.join(out_dir, "checkpoint"), sink_path=os.path.join(out_dir, "out"))
    return spark.read.schema(decoded.schema).parquet(os.path.join(out_dir, "out"))


STATE_SCHEMA = ("db string, `table` string, id bigint, name string, "
                "at struct<file:string,pos:bigint,partition:int,offset:bigint>, deleted boolean")


def merge_stream(spark, stream: DataFrame, out_dir: str, db_pattern: str | None = None,
                 table_pattern: str | None = None) -> BucketTable:
    """Merge every micro-batch of changes into a target table; a batch rewrites only the buckets of its keys.

    Where Delta Lake is installed, ``sinks.delta.merge_latest`` merges the same rows.
    """
    target = BucketTable(os.path.join(out_dir, "target"), STATE_SCHEMA, ["db", "table", "id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        changes = cdc_source.decode_changes(batch)
        if db_pattern is not None:
            changes = cdc_source.select_tables(changes, db_pattern, table_pattern)
        target.merge(cdc.latest_events(changes), cdc.latest_states, batch_id)

    run_available(stream, os.path.join(out_dir, "checkpoint"), process=step)
    return target


def cdc_current_state(spark, folder, out_dir: str | None = None):
    """Current rows of ``app.user``, maintained from the change stream."""
    out_dir = out_dir or new_work_dir(spark, "cdc_current_state")
    target = merge_stream(spark, stream_table(spark, folder, CHANGES), out_dir, "app", r"app\.user")
    return cdc.live_rows(target.latest(spark)).select("id", "name")


def cdc_merge_upsert(spark, folder, out_dir: str | None = None):
    """All captured tables merged into one target keyed by ``(db, table, id)``."""
    out_dir = out_dir or new_work_dir(spark, "cdc_merge_upsert")
    return cdc.live_rows(merge_stream(spark, stream_table(spark, folder, CHANGES), out_dir).latest(spark))


def cdc_row_history(spark, folder):
    """Every version of each row of ``app.user``, with the times between which it was current."""
    changes = cdc_source.decode_changes(change_records(spark, folder), timed=True)
    return row_history.row_versions(keep_rows(changes, (F.col("db") == "app") & (F.col("table") == "user")))


def invoice_balance(spark, folder):
    """How many invoices exist at the end of each day, and what they add up to."""
    changes = cdc_source.decode_amounts(change_records(spark, folder))
    invoices = keep_rows(changes, (F.col("db") == "billing") & (F.col("table") == "invoice") & F.col("id").isNotNull()
                         & F.col("op").isin("r", "c", "u", "d"))
    return balance.closing_balances(invoices).withColumnRenamed("rows", "invoices")

"""Flagship, message, change-log and sink cases on small made-up tables."""

import json
import os

from pyspark.sql import functions as F

from tidepool.operators import cdc, joins
from tidepool.operators.richmap import RichMapFunction, rich_map
from tidepool.plans import app
from tidepool.sinks import files, kv
from tidepool.sources import cdc as cdc_source
from tidepool.sources import messages
from tidepool.sources.csv import ACCESS_CSV_SCHEMA, strict_csv_fields

EVENT_SCHEMA = ("id bigint, device string, deviceType string, os string, event string, net string, channel string, "
                "uid string, nu int, ip string, time bigint, version string")


def event(i, os_name, ev, nu, uid="u1"):
    return (i, "d", "t", os_name, ev, "wifi", "c", uid, nu, "1.1.1.1", None, "1")


def test_flagship_counts_joined_rows_into_one_hash(spark, work):
    events = spark.createDataFrame([event(1, "Android", "startup", 1), event(2, "Android", "startup", 0),
                                    event(3, "iOS", "startup", 1), event(4, "iOS", "browse", 1),
                                    event(5, "iOS", "startup", None)], EVENT_SCHEMA)
    products = spark.createDataFrame([(1, "c", "p1"), (1, "c", "p2"), (2, "c", "p3"), (4, "c", "p4"), (5, "c", "p5"),
                                      (None, "c", "orphan")], "access_id bigint, category string, name string")
    counts = joins.joined_startup_counts(events, products)
    table = counts.select(app.field_of().alias("field"), F.col("count").cast("string").alias("value"),
                          F.format_string("%020d", "count").alias("version"))
    kv.upsert(table, work, app.HASH_NAME, "field", ["value"], "version")
    stored = kv.read_store(spark, work, app.HASH_NAME, ["value"])
    assert sorted((r.key, r.value) for r in stored.collect()) == [("Android0", "1"), ("Android1", "2"), ("iOS0", "1")]
    assert sorted(r.id for r in joins.unmatched_events(events, products).collect()) == [3]


def test_store_upsert_is_replay_safe_and_last_write_wins(spark, work):
    writes = spark.createDataFrame([("f", "1", "01"), ("f", "3", "03"), ("f", "2", "02"), ("g", "9", "01")],
                                   "field string, value string, version string")
    for batch_id in (0, 0, 1):
        kv.upsert(writes, f"file:{work}", "h", "field", ["value"], "version", batch_id)
    kv.upsert(writes.where("version = '01'"), work, "h", "field", ["value"], "version", 2)
    stored = kv.read_store(spark, work, "h", ["value"])
    assert sorted((r.key, r.value) for r in stored.collect()) == [("f", "3"), ("g", "9")]


def records(spark, values):
    return spark.createDataFrame([("persons", 0, i, None, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def test_person_messages_decode(spark):
    # made-up payloads: good, repeated, missing name, quoted id, and each kind of bad record
    values = ['{"id":1,"name":"x"}', '{"id":1,"name":"x"}', '{"id":2}', '{"id":"3","name":null}', None,
              '{"id":1.5,"name":"d"}', '{"id":123456789012345678901}', '{"id":4,"name":5}', '{"id":5,"name":"t"',
              '{"name":"no id"}', '[1]']
    recs = records(spark, values)
    good = messages.accepted_persons(recs)
    assert sorted((r.offset, r.id, r.name) for r in good.collect()) == [
        (0, 1, "x"), (1, 1, "x"), (2, 2, None), (3, 3, None), (9, None, "no id")]
    bad = messages.rejected_persons(recs)
    assert sorted(r.offset for r in bad.collect()) == [5, 6, 7, 8, 10]
    ids = messages.decode_person_ids(recs).where("accepted")
    assert sorted({r.id for r in ids.collect()}) == [1, 2, 3, 4]


def envelope(op, before, after, db="app", table="user", pos=0):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 0,
                       "source": {"db": db, "table": table, "file": "binlog.000001", "pos": pos, "row": 0}})


def test_change_log_current_state(spark):
    values = [envelope("r", None, {"id": 1, "name": "x"}), envelope("r", None, {"id": 2, "name": "y"}),
              envelope("u", {"id": 1, "name": "x"}, {"id": 1, "name": "z"}, pos=10),
              envelope("d", {"id": 2, "name": "y"}, None, pos=20), None,
              envelope("c", None, {"id": 3, "name": "w"}, pos=30),
              envelope("c", None, {"id": 9, "name": "other"}, db="billing", table="invoice", pos=40)]
    changes = cdc_source.decode_changes(records(spark, values))
    users = cdc_source.select_tables(changes, "app", r"app\.user")
    assert users.count() == 5
    live = cdc.current_state(users)
    assert sorted((r.id, r.name) for r in live.collect()) == [(1, "z"), (3, "w")]
    # merging in any grouping, or merging a batch twice, gives the same table
    first, second = users.where("offset < 3"), users.where("offset >= 3")
    state = cdc.merge_changes(cdc.merge_changes(None, second), first)
    state = cdc.merge_changes(state, second)
    assert sorted((r.id, r.name) for r in cdc.live_rows(state).collect()) == [(1, "z"), (3, "w")]


def test_strict_csv(spark):
    # made-up lines, one per acceptance rule
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(
        ["1,a.com,2.5", "1,,3", "", "1,a.com,2,x", "1,a.com, 2", "1,a.com,1e3", "1,a.com,-4"])], "seq bigint, line string")
    parsed = strict_csv_fields(lines, ACCESS_CSV_SCHEMA)
    got = sorted((r.seq, r.csv_status, r.domain, r.traffic) for r in parsed.collect())
    assert [g[1] for g in got] == ["ok", "ok", "empty", "rejected", "rejected", "rejected", "ok"]
    assert got[1][2] is None and got[6][3] == -4.0


def test_csv_round_trip_keeps_null_and_values(spark, work):
    table = spark.createDataFrame([("a.com", 1.25), (None, 3.0), ("b.com", 123456789.123)], "domain string, traffics double")
    path = os.path.join(work, "report")
    files.write_csv(table, path)
    files.write_csv(table, path)
    back = files.read_csv(spark, path, "domain string, traffics double")
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)


class CountingParser(RichMapFunction):
    """Records its setup and teardown in a folder so the test can count them per task."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, context):
        self.part = context.partitionId()
        open(os.path.join(self.folder, f"open-{self.part}"), "a").close()

    def map(self, batch):
        return batch

    def close(self):
        open(os.path.join(self.folder, f"close-{self.part}"), "a").close()


def test_rich_map_sets_up_once_per_task(spark, work):
    df = spark.range(0, 10000, 1, 4).withColumnRenamed("id", "seq")
    out = rich_map(df, lambda: CountingParser(work), "seq bigint")
    assert out.count() == 10000
    names = sorted(os.listdir(work))
    assert names == [f"close-{i}" for i in range(4)] + [f"open-{i}" for i in range(4)]


def test_ingest_splits_typed_rows_from_the_quarantine(spark, work):
    from tests.conftest import data_dir
    from tidepool.plans import access
    folder = data_dir("sf0.001")
    typed = access.access_log_ingest(spark, folder, out_dir=work)
    held = access.quarantine(spark, work)
    total = spark.read.parquet(f"{folder}/access_log.parquet").count()
    assert typed.count() + held.count() == total
    assert typed.join(held, "seq").count() == 0


def test_csv_batches_replace_on_replay(spark, work):
    schema = "domain string, traffics double"
    first = spark.createDataFrame([("a.com", 1.0), (None, 2.0)], schema)
    second = spark.createDataFrame([("b.com", 3.5)], schema)
    files.write_batch(first, work, 0, "csv")
    files.write_batch(second, work, 1, "csv")
    files.write_batch(second, work, 1, "csv")  # batch 1 delivered again
    back = files.read_batches(spark, work, schema, "csv")
    assert sorted(back.collect(), key=str) == sorted(first.union(second).collect(), key=str)
    assert files.read_batches(spark, f"{work}/none", schema).count() == 0


def test_insert_statement_needs_a_declared_sink(spark, work):
    import pytest
    from tidepool.streaming.sql import SinkSpec, run_insert
    sinks = [SinkSpec(name="persons", format="parquet", path=os.path.join(work, "out"))]
    with pytest.raises(ValueError):
        run_insert(spark, "SELECT id FROM messages", [], sinks, os.path.join(work, "ck"))
    with pytest.raises(ValueError):
        run_insert(spark, "INSERT INTO people SELECT id FROM messages", [], sinks, os.path.join(work, "ck"))

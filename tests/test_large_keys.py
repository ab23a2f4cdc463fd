"""Operators that cut one key's rows into parts, on keys that own most rows, and with values of any size.

All rows are made up for the tests.
"""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.operators import activity, changelog, copies, fold, row_history
from tidepool.plans import access
from tidepool.sinks.buckets import BucketTable

from tests.test_losses import write_log


def test_fold_with_a_function_of_the_callers(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot", "hot", "hot", "rare", None]), rng.choice("abc")) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, word string, letter string")

    def merge(earlier, later):
        """Text without neighbouring repeats: associative, and no built-in aggregate."""
        return (earlier[0] + later[0][earlier[0][-1] == later[0][0]:],)

    states = df.withColumn("state", F.struct(F.col("letter").alias("text")))
    found = fold.running_fold(states, ["word"], "seq", "state", merge, width=(0, 7)).orderBy("seq").collect()
    expected = {}
    assert len(found) == len(rows)
    for row, (_, word, letter) in zip(found, rows):
        text = expected.get(word)
        assert (row["before"]["text"] if row["before"] else None) == text
        expected[word] = letter if text is None else text + (letter if text[-1] != letter else "")
        assert row["after"]["text"] == expected[word]
    alone = fold.running_fold(states, [], "seq", "state", merge, width=(0, 50))
    assert alone.where("before IS NULL").count() == 1
    assert fold.running_fold(states.limit(0), ["word"], "seq", "state", merge).count() == 0


def test_large_traffic_is_summed_and_retracted(spark, work):
    write_log(spark, work, [f"1,a.com,{9 * 10**18}", f"2,a.com,{9 * 10**18}", "3,b.com,1" + "0" * 20, "4,b.com,5.5", "5,b.com,0.0"])
    assert dict(map(tuple, access.table_group_sum(spark, work).collect())) == {"a.com": 1.8e19}
    changes = [(0, 0, True, 9e18), (1, 0, False, 9e18), (1, 1, True, 1.8e19)]
    for job in (access.retract_changelog, access.retract_changelog_stream):
        assert sorted((r[0], r[1], r[2], r[4]) for r in job(spark, work).collect()) == changes
    report = access.traffic_report(spark, work, os.path.join(work, "out"))
    written = spark.read.parquet(os.path.join(work, "out", "changelog"))
    assert sorted((r[0], r[1], r[2], r[4]) for r in written.collect()) == [
        *changes, (2, 0, True, 1e20), (3, 0, False, 1e20), (3, 1, True, 1e20 + 5.5)]
    assert sorted(map(tuple, changelog.materialize_changelog(written).collect())) == sorted(map(tuple, report.collect()))


def test_sessions_split_after_more_than_the_gap(spark):
    half = 1_800_000
    rows = [("a", 1), ("a", 1 + half), ("a", 2 + 2 * half), ("a", 2 + 2 * half), ("b", half), ("", 5)]
    found = activity.gap_sessions(spark.createDataFrame(rows, "uid string, time bigint"))
    assert sorted((r["uid"], r["events"], (r["session_end"] - r["session_start"]).total_seconds()) for r in found.collect()) == [
        ("", 1, 0), ("a", 2, 0), ("a", 2, 1800), ("b", 1, 0)]


@pytest.mark.parametrize("large", [10_000, 3, 0])
def test_steps_need_later_times_even_across_minutes(spark, monkeypatch, large):
    monkeypatch.setattr(activity, "LARGE", large)
    rows = [("a", 10, "x"), ("a", 10, "y"), ("a", 90_000, "y"), ("a", 90_000, "z"), ("b", 5, "y"), ("b", 7, "x"), ("b", 70_000, "y"),
            ("b", 200_000, "z"), ("c", 1, "z"), ("d", 3, "x"), ("d", 3, "x"), ("d", 4, "y"), ("d", 5, "z"), ("e", 1, "other"), ("f", 2, None),
            ("", 1, "x"), ("", None, "y"), (None, 0, "x"), (None, 1, "y"), ("g", -5, "x"), ("g", 9, "y")]
    df = spark.createDataFrame(rows, "uid string, time bigint, event string")
    found = activity.steps_reached(df, ["x", "y", "z"], keep=F.when(F.col("event") != "x", F.struct("time", "event"))).collect()
    assert {r["uid"]: r["reached"] for r in found} == {"a": 2, "b": 3, "c": 0, "d": 3, "": 1, None: 2, "g": 0}
    assert len(found) == 7 and {r["uid"]: r["kept"] and r["kept"]["time"] for r in found} == {
        "a": 10, "b": 5, "c": 1, "d": 4, "": None, None: 1, "g": 9}
    assert activity.steps_reached(df.limit(0), ["x"]).count() == 0


@pytest.mark.parametrize("large", [10_000, 0])
def test_steps_equal_a_walk_in_time_order(spark, monkeypatch, large):
    monkeypatch.setattr(activity, "LARGE", large)
    rng = random.Random(5)
    rows = [(rng.choice("abcdefgh"), rng.randrange(1, 12) * 20_000, rng.choice("xyz")) for _ in range(60)]
    expected = {}
    for uid in {r[0] for r in rows}:
        taken, last = 0, 0
        for _, at, event in sorted(r for r in rows if r[0] == uid):
            if taken < 3 and event == "xyz"[taken] and at > last:
                taken, last = taken + 1, at
        expected[uid] = taken
    found = activity.steps_reached(spark.createDataFrame(rows, "uid string, time bigint, event string"), ["x", "y", "z"])
    assert {r["uid"]: r["reached"] for r in found.collect()} == expected


@pytest.mark.parametrize("marks", [1 << 25, 64, 1])
def test_copies_go_whatever_else_shares_their_mark(spark, monkeypatch, marks):
    monkeypatch.setattr(copies, "MARKS", marks)
    rows = [(5, "a", 7, "x"), (3, "a", 7, "x"), (4, "a", 7, "y"), (9, None, 7, "x"), (8, None, 7, "x"), (1, "a", 0, "x"), (2, "a", 0, "x"),
            (6, "a", None, None), (7, "a", None, None), (7, "a", None, None), (10, "b", 7, None), (11, "b", 7, ""), (12, "", 7, "b")]
    rows += [(100 + i, "hot", 7, "x") for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, uid string, time bigint, net string")
    found = copies.without_copies(df, "id", F.col("time") >= 1, by=["uid", "time"])
    assert found.columns == df.columns
    assert sorted(r["id"] for r in found.collect()) == [1, 2, 3, 4, 6, 7, 8, 10, 11, 12, 100]
    assert copies.without_copies(df.limit(0), "id", F.col("time") >= 1, by=["uid", "time"]).count() == 0


def test_row_versions_do_not_depend_on_log_blocks(spark):
    rng = random.Random(3)
    events, names = [], {}
    for i in range(300):
        key, op, name = rng.choice([1, 1, 1, 2, None]), rng.choice("uuuudc"), rng.choice(["x", "y", None])
        events.append((0, i, op, key, None, key, name, f"log.{i // 120}", i % 120, i))
    columns = ("partition int, offset bigint, op string, before_id bigint, before_name string, after_id bigint, after_name string, "
               "file string, pos bigint, ts_ms bigint")
    expected = []
    for _, i, op, key, _, _, name, *_ in events:
        known = names.get(key)
        state = None if op == "d" else (name,)
        if (known[0] if known else None) != state:
            if known and known[0]:
                expected[known[1]][4] = i
            number = sum(e[0] == key for e in expected) + 1
            if state:
                expected.append([key, number, name, i, None])
            names[key] = (state, len(expected) - 1)
    changes = spark.createDataFrame(events, columns)
    for size in (1 << 26, 7):
        found = row_history.row_versions(changes, block_bytes=size).select("id", "version", "name", "valid_from", "valid_to")
        assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, expected))


def test_a_merge_rewrites_only_touched_buckets(spark, work):
    def total(rows):
        return rows.groupBy("word").agg(F.sum("n").alias("n"))

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(work, "current")) for f in names if f.endswith(".parquet")}

    table = BucketTable(work, "word string, n bigint", ["word"], buckets=8)
    words = [(w, 1) for w in ["a", "b", "c", "d", "e", None]]
    assert table.latest(spark).count() == 0
    table.merge(spark.createDataFrame(words, table.schema), total, 0)
    before = files()
    one = spark.createDataFrame([("a", 5)], table.schema)
    for _ in range(2):  # the second time repeats the batch
        assert len(table.merge(one, total, 1)) == 1
    assert len(before - files()) == 1
    assert dict(map(tuple, table.latest(spark).collect())) == {"a": 6, "b": 1, "c": 1, "d": 1, "e": 1, None: 1}

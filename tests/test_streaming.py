"""Streams give the batch result for any batching, and survive stop and resume."""

import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import words
from tidepool.sinks import files
from tidepool.streaming import jobs
from tidepool.streaming.runner import run_available

from tests.test_golden import ACCESS_SAMPLE, EVENT_ROWS


def write_parts(spark, rows, schema, folder, per_file):
    """Write rows as several Parquet files, in order, so a stream reads them in several batches."""
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i:i + per_file], schema).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, schema, per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


LINES = ["Kim,kim, lee", "", ",,", "LEE,x,,", "kim", "ß,ss,SS", "no", "NO"]


def test_word_history_stream_matches_batch_and_resumes(spark, work):
    schema = "seq bigint, line string"
    rows = [(i, x) for i, x in enumerate(LINES)]
    data = os.path.join(work, "in")
    write_parts(spark, rows[:4], schema, data, 2)
    root = os.path.join(work, "job")
    jobs.word_history_stream(stream_of(spark, data, schema), root)
    write_parts(spark, rows[4:], schema, data, 1)
    paths = jobs.word_history_stream(stream_of(spark, data, schema), root)  # resumes from the checkpoint
    got = files.read_batches(spark, paths.history, jobs.HISTORY_SCHEMA)
    want = words.word_history(words.normalised_tokens(spark.createDataFrame(rows, schema)))
    assert as_set(got, "seq", "pos", "word", "count") == as_set(want, "seq", "pos", "word", "count")


def test_totals_and_line_counts_streams(spark, work):
    schema = "seq bigint, line string"
    rows = [(i, x) for i, x in enumerate(LINES)]
    data = os.path.join(work, "in")
    write_parts(spark, rows, schema, data, 3)
    totals = jobs.word_totals_stream(stream_of(spark, data, schema), os.path.join(work, "totals")).latest(spark)
    batch = words.normalised_tokens(spark.createDataFrame(rows, schema)).groupBy("word").count()
    assert as_set(totals, "word", "count") == as_set(batch, "word", "count")
    counts = jobs.line_count_stream(stream_of(spark, data, schema), os.path.join(work, "lines")).latest(spark)
    assert dict(as_set(counts, "line", "count"))["NO"] == 1
    assert dict(as_set(counts, "line", "count"))["SS,SS,SS"] == 1
    rejected = spark.read.parquet(os.path.join(work, "lines", "rejected"))
    assert [r.line for r in rejected.collect()] == ["no"]


def test_resume_counts_each_line_once(spark, work):
    schema = "seq bigint, line string"
    data, root = os.path.join(work, "in"), os.path.join(work, "job")
    write_parts(spark, [(0, "a"), (1, "A"), (2, "no")], schema, data, 3)
    jobs.line_count_stream(stream_of(spark, data, schema), root)
    write_parts(spark, [(3, "NO"), (4, "a")], schema, data, 2)
    table = jobs.line_count_stream(stream_of(spark, data, schema), root)
    assert as_set(table.latest(spark), "line", "count") == [("A", 3), ("NO", 1)]


@pytest.mark.parametrize("per_file", [2, 100])
def test_windows_are_emitted_once_for_any_batching(spark, work, per_file):
    schema = "seq bigint, line string"
    rows = [(s, f"{ts},{w},{n}") for s, ts, w, n in EVENT_ROWS]
    data, root = os.path.join(work, "in"), os.path.join(work, "job")
    write_parts(spark, rows[:5], schema, data, per_file)
    jobs.window_emission_stream(stream_of(spark, data, schema), root)
    write_parts(spark, rows[5:], schema, data, per_file)
    paths = jobs.window_emission_stream(stream_of(spark, data, schema), root)  # resumes from the checkpoint
    late = files.read_batches(spark, paths.late, "seq bigint, word string, n int")
    assert as_set(late, "word", "n") == [("a", 8), ("a", 32)]
    expected = {0: ("a", 3), 5000: ("a", 68), 10000: ("b", 128)}
    closed_by = {end: min((s for s, ts, _, _ in EVENT_ROWS if ts >= end - 1), default=None) for end in (5000, 10000, 15000)}
    sums = jobs.window_emissions(spark, paths).withColumn("s", F.unix_millis("window_start"))
    assert sorted(as_set(sums, "s", "word", "total")) == sorted([(5000, "b", 16), *((s, *x) for s, x in expected.items())])
    assert {r["s"]: r["closed_by"] for r in sums.collect()} == {end - 5000: seq for end, seq in closed_by.items()}
    emitted = files.read_batches(spark, paths.emitted, jobs.EMITTED_SCHEMA)
    assert emitted.count() == sums.where("closed_by IS NOT NULL").count() == emitted.select("window_start", "word").distinct().count()


def test_count_window_stream_carries_unfinished_groups(spark, work):
    schema = "seq bigint, line string"
    lines = ACCESS_SAMPLE + ["20210901,ab.com,1", "20210901,a.com,5", "20210901,ab.com,7", "20210901,a.com,6"]
    rows = [(i, x) for i, x in enumerate(lines)]
    data = os.path.join(work, "in")
    write_parts(spark, rows, schema, data, 1)
    paths = jobs.count_window_stream(stream_of(spark, data, schema), os.path.join(work, "job"))
    groups = files.read_batches(spark, paths.groups, "domain string, group_no bigint, values array<bigint>, sum bigint")
    assert as_set(groups, "domain", "group_no", "values") == [("a.com", 0, [2000, 5, 6]), ("ab.com", 0, [2000, 400, 1])]


def test_file_stream_picks_up_new_text_files_once(spark, work):
    from tidepool.sources.text import line_stream
    watched, sink, checkpoint = (os.path.join(work, p) for p in ("watched", "out", "ck"))
    os.makedirs(watched)
    spark.createDataFrame([("a",), ("",)], "line string").write.mode("append").text(watched)
    run_available(line_stream(spark, watched), checkpoint, sink_path=sink)
    spark.createDataFrame([("b",)], "line string").write.mode("append").text(watched)
    run_available(line_stream(spark, watched), checkpoint, sink_path=sink)
    assert sorted(r.line for r in spark.read.parquet(sink).collect()) == ["", "a", "b"]


def test_native_watermark_judges_lateness_per_batch(spark, work):
    schema = "seq bigint, line string"
    rows = [(s, f"{ts},{w},{n}") for s, ts, w, n in EVENT_ROWS]
    data = os.path.join(work, "in")
    write_parts(spark, rows, schema, data, 1)
    path = jobs.native_event_windows(stream_of(spark, data, schema), os.path.join(work, "job"))
    got = spark.read.parquet(path).select(F.unix_millis("window_start").alias("s"), "word", "total")
    # the first window takes row 3 (its batch still saw the old watermark); the last window stays open
    assert as_set(got, "s", "word", "total") == [(0, "a", 11), (5000, "a", 68), (5000, "b", 16)]


def test_strict_line_count_fails_on_the_bad_line(spark, work):
    schema = "seq bigint, line string"
    data = os.path.join(work, "in")
    write_parts(spark, [(0, "a"), (1, "no")], schema, data, 2)
    with pytest.raises(Exception):
        jobs.line_count_stream(stream_of(spark, data, schema), os.path.join(work, "job"), strict=True)


RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def test_change_merge_stream_resumes_to_the_batch_state(spark, work):
    from tests.test_jobs import envelope
    from tidepool.operators import cdc
    from tidepool.plans.messages import merge_stream
    from tidepool.sources import cdc as cdc_source
    values = [envelope("r", None, {"id": 1, "name": "x"}), envelope("r", None, {"id": 2, "name": "y"}),
              envelope("u", {"id": 1, "name": "x"}, {"id": 1, "name": "z"}, pos=10),
              envelope("u", {"id": 1, "name": "x"}, {"id": 1, "name": "z"}, pos=10),
              envelope("d", {"id": 2, "name": "y"}, None, pos=20), None,
              envelope("c", None, {"id": 3, "name": "w"}, pos=30)]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    data, root = os.path.join(work, "in"), os.path.join(work, "job")
    write_parts(spark, rows[:3], RECORD_SCHEMA, data, 1)
    merge_stream(spark, stream_of(spark, data, RECORD_SCHEMA), root, "app", r"app\.user")
    write_parts(spark, rows[3:], RECORD_SCHEMA, data, 2)
    carry = merge_stream(spark, stream_of(spark, data, RECORD_SCHEMA), root, "app", r"app\.user")
    got = cdc.live_rows(carry.latest(spark))
    want = cdc.current_state(cdc_source.decode_changes(spark.createDataFrame(rows, RECORD_SCHEMA)))
    assert as_set(got, "id", "name") == as_set(want, "id", "name") == [(1, "z"), (3, "w")]


def test_person_stream_sink_keeps_duplicates_and_sets_rejects_aside(spark, work):
    from tidepool.plans.messages import _person_sink_step
    # made-up payloads: two copies of one person, one without a name, one truncated
    values = ['{"id":1,"name":"x"}', '{"id":1,"name":"x"}', '{"id":2}', '{"id":3,"name":"t"']
    rows = [("persons", 0, i, None, None, v) for i, v in enumerate(values)]
    data, root = os.path.join(work, "in"), os.path.join(work, "job")
    write_parts(spark, rows, RECORD_SCHEMA, data, 1)
    run_available(stream_of(spark, data, RECORD_SCHEMA), os.path.join(root, "checkpoint"),
                  process=_person_sink_step(root))
    table = files.read_batches(spark, os.path.join(root, "table"), "partition int, offset bigint, id bigint, name string")
    assert as_set(table, "offset", "id", "name") == [(0, 1, "x"), (1, 1, "x"), (2, 2, None)]
    rejected = files.read_batches(spark, os.path.join(root, "rejected"), "partition int, offset bigint, value string")
    assert [r.offset for r in rejected.collect()] == [3]


def test_traffic_history_stream_matches_batch_across_batches(spark, work):
    from tidepool.operators import parse, running
    schema = "seq bigint, line string"
    # made-up log lines, two of them unparsable
    lines = ACCESS_SAMPLE + ["bad line", "20210902,a.com,7", "20210902,ab.com,-400", "1,x"]
    rows = [(i * 10, x) for i, x in enumerate(lines)]
    data = os.path.join(work, "in")
    write_parts(spark, rows, schema, data, 2)
    paths = jobs.traffic_history_stream(stream_of(spark, data, schema), os.path.join(work, "job"))
    got = files.read_batches(spark, paths.history, "seq bigint, name string, age bigint")
    recs = parse.access_records(spark.createDataFrame(rows, schema))
    want = running.running_sum(recs, ["domain"], ["seq"], "traffic", out="age")
    assert as_set(got, "seq", "name", "age") == as_set(want, "seq", "domain", "age")
    rejected = files.read_batches(spark, paths.rejected, "seq bigint, line string")
    assert sorted(r.seq for r in rejected.collect()) == [40, 70]


def test_changelog_stream_matches_batch_across_batches(spark, work):
    from tidepool.operators import changelog, parse
    schema = "seq bigint, line string"
    lines = ACCESS_SAMPLE + ["20210902,ab.com,0", "20210902,a.com,-2000", "bad", "20210902,b.com,5"]
    rows = [(i, x) for i, x in enumerate(lines)]
    data = os.path.join(work, "in")
    write_parts(spark, rows, schema, data, 3)
    paths = jobs.changelog_stream(stream_of(spark, data, schema), os.path.join(work, "job"))
    got = files.read_batches(spark, paths.changelog, jobs.CHANGELOG_SCHEMA)
    want = changelog.retract_changelog(parse.access_records(spark.createDataFrame(rows, schema)))
    cols = ("seq", "pos", "is_add", "domain", "traffics")
    assert as_set(got, *cols) == as_set(want, *cols)


def test_joined_streams_count_every_pair_once(spark, work):
    from tidepool.operators import joins
    from tidepool.plans import app
    from tests.test_jobs import EVENT_SCHEMA, event
    product_schema = "access_id bigint, category string, name string"
    events = [event(1, "iOS", "startup", 1), event(2, None, "startup", None), event(3, "iOS", "browse", 1), event(4, "iOS", "startup", 1)]
    products = [(2, "c", "p"), (4, "c", "p"), (4, "c", "p"), (None, "c", "p"), (1, "c", "p"), (3, "c", "p"), (9, "c", "p")]
    left, right, root = (os.path.join(work, x) for x in ("events", "products", "job"))

    def counted():
        starts = joins.startup_rows(stream_of(spark, left, EVENT_SCHEMA)).select("id", "os", "nu")
        pairs = starts.join(stream_of(spark, right, product_schema), F.col("id") == F.col("access_id"))
        return app.count_pairs(spark, pairs, root)

    write_parts(spark, events[:1], EVENT_SCHEMA, left, 1)
    write_parts(spark, products[:4], product_schema, right, 3)
    assert counted().count() == 0
    write_parts(spark, events[1:], EVENT_SCHEMA, left, 2)
    write_parts(spark, products[4:], product_schema, right, 4)
    assert sorted(tuple(r)[2:] for r in counted().collect()) == [(1, "null0", "1"), (3, "iOS1", "3")]


def test_insert_follows_the_schema_and_options_of_its_sink(spark, work):
    from pyspark.sql.types import LongType, StringType, StructType
    from tidepool.streaming.sql import SinkSpec, SourceSpec, run_insert
    data = os.path.join(work, "in")
    write_parts(spark, [(1, "a"), (2, None)], "n int, word string", data, 2)
    source = SourceSpec("words", "parquet", data, spark.read.parquet(data).schema)
    table = StructType().add("id", LongType()).add("name", StringType())
    sink = SinkSpec("people", "csv", os.path.join(work, "out"), {"sep": ";"}, table)
    run_insert(spark, "INSERT INTO people SELECT n, word FROM words", [source], [sink], os.path.join(work, "checkpoint"))
    assert sorted(r[0] for r in spark.read.text(sink.path).collect()) == ["1;a", "2;"]
    for query in ("SELECT n FROM words", "SELECT word, n FROM words"):
        with pytest.raises(Exception):
            run_insert(spark, f"INSERT INTO people {query}", [source], [sink], os.path.join(work, "other"))

"""Rows that are easily lost: extreme values, empty parts, second appends and missing success markers.

All lines are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from tidepool.plans import access, words


def write_log(spark, folder, lines, name="access_log", extra=()):
    rows = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string")
    for column, kind in extra:
        rows = rows.withColumn(column, F.lit(None).cast(kind))
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_traffic_of_any_size_is_summed(spark, work):
    large, small = "1" + "0" * 29, "0.000000000001"
    write_log(spark, work, [f"1,a.com,{large}", "2,a.com,5", f"3,b.com,{large}", "4,c.com,0.1", "5,c.com,0.2", f"6,d.com,{small}"])
    expected = {"a.com": 1e29, "b.com": 1e29, "c.com": 0.3, "d.com": 1e-12}
    assert dict(map(tuple, access.csv_sink(spark, work).collect())) == expected
    assert dict(map(tuple, access.traffic_report_stream(spark, work).collect())) == expected


def test_parts_without_rows_are_empty_under_any_path(spark, work):
    write_log(spark, work, ["no", "fields"])
    for out in (f"{work}/plain", f"file:{work}/uri"):
        assert access.access_log_ingest(spark, work, out).count() == 0
        assert access.quarantine(spark, out).count() == 2
        assert access.csv_scan(spark, work, out).count() == 0


def test_appends_with_their_own_batch_add_up(spark, work):
    write_log(spark, work, ["1,a.com,5"])
    schema_ok = access.records(spark, work).count()
    access.jdbc_append_sink(spark, work, f"{work}/out", 0)
    access.jdbc_append_sink(spark, work, f"{work}/out", 1)
    assert access.jdbc_append_sink(spark, work, f"{work}/out", 1).count() == 2 * schema_ok


def test_state_is_found_without_success_files(spark, work):
    write_log(spark, work, ["a b", "a"], "word_lines")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert words.word_count_stream_totals(spark, work).count() > 0
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")

"""Small cases worked out by hand from the behaviour the jobs reproduce."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import changelog, parse, running, tokens, twoinput
from tidepool.operators.routing import route_by_values, route_partitions
from tidepool.plans import words
from tidepool.sources.generators import access_generator, number_range

ACCESS_SAMPLE = ["20210901,ab.com,2000", "20210901,a.com,2000", "20210901,b.com,200", "20210901,ab.com,400"]


def lines_df(spark, lines, name="line"):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], f"seq bigint, {name} string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count_of_the_sample_line(spark):
    line = ",".join(["Kim"] * 7 + ["Lee"] * 5) + ","
    lines = lines_df(spark, [line])
    assert rows(words.word_count_lines(lines), "word", "count") == [("Kim", 7), ("Lee", 5)]
    hist = words.word_history(words.normalised_tokens(lines))
    assert rows(hist, "pos", "word", "count") == [(i, "kim", i + 1) for i in range(7)] + [
        (7 + i, "lee", i + 1) for i in range(5)]


def test_the_three_word_counts_differ(spark):
    lines = lines_df(spark, ["A, a,,A,,"])
    assert rows(words.word_count_lines(lines), "word", "count") == [(" a", 1), ("A", 2)]
    finals = words.word_history(words.normalised_tokens(lines)).groupBy("word").agg(F.max("count").alias("c"))
    assert rows(finals, "word", "c") == [("a", 3)]
    raw = tokens.split_explode(lines).withColumnRenamed("token", "word")
    reduced = words.word_history(raw).groupBy("word").agg(F.max("count").alias("c"))
    assert rows(reduced, "word", "c") == [("", 1), (" a", 1), ("A", 2)]


def test_split_edges(spark):
    lines = lines_df(spark, ["", ",,,", "a,,b,,", " , "])
    got = rows(tokens.split_explode(lines), "seq", "pos", "token")
    assert got == [(0, 0, ""), (2, 0, "a"), (2, 1, ""), (2, 2, "b"), (3, 0, " "), (3, 1, " ")]


def test_access_sample_running_changelog_and_routes(spark):
    recs = parse.access_records(lines_df(spark, ACCESS_SAMPLE))
    totals = running.running_aggregate(recs, ["domain"], ["seq"], [running.Agg("t", "sum", "traffic"),
                                                                    running.Agg("first_time", "first", "time")])
    assert rows(totals, "seq", "t") == [(0, 2000), (1, 2000), (2, 200), (3, 2400)]
    log = changelog.retract_changelog(recs)
    assert rows(log, "seq", "pos", "is_add", "traffics") == [
        (0, 0, True, 2000.0), (1, 0, True, 2000.0), (2, 0, True, 200.0), (3, 0, False, 2000.0), (3, 1, True, 2400.0)]
    assert rows(changelog.materialize_changelog(log), "domain", "traffics") == [
        ("a.com", 2000.0), ("ab.com", 2400.0), ("b.com", 200.0)]
    routed = route_partitions(recs.withColumn("p", route_by_values("domain", ["a.com", "b.com"])), "p", 3)
    placed = routed.select("seq", "p", F.spark_partition_id().alias("pid")).collect()
    assert sorted((r.seq, r.p) for r in placed) == [(0, 2), (1, 0), (2, 1), (3, 2)]
    assert all(r.p == r.pid for r in placed)


def test_zero_traffic_freezes_time_and_emits_no_change(spark):
    recs = parse.access_records(lines_df(spark, ACCESS_SAMPLE + ["20210902,ab.com,0"]))
    out = running.running_aggregate(recs, ["domain"], ["seq"], [running.Agg("t", "sum", "traffic"),
                                                                 running.Agg("first_time", "first", "time")])
    assert rows(out.where("seq = 4"), "first_time", "domain", "t") == [(20210901, "ab.com", 2400)]
    assert changelog.retract_changelog(recs).where("seq = 4").count() == 0


def test_range_then_greater(spark):
    nums = number_range(spark, 1, 10)
    assert rows(tokens.filter_greater(nums, "n", 5), "n") == [(6,), (7,), (8,), (9,), (10,)]


def test_co_operators(spark):
    texts = lines_df(spark, ["ab", "a b c", "e f g"])
    numbers = spark.createDataFrame([(7,)], "n int")
    assert sorted(r.value for r in twoinput.co_map(texts.limit(1), numbers).collect()) == ["70", "AB"]
    left = lines_df(spark, ["a b c", "e f g"])
    right = lines_df(spark, ["1,2,3", "4,5,6"])
    assert sorted(r.token for r in twoinput.co_flat_map(left, right).collect()) == sorted("abcefg123456")


def test_filters_keep_null_and_case(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,)], "line string")
    assert sorted(r.line or "" for r in tokens.filter_not_equal(df, "line", "a").collect()) == ["", "A"]


def test_parse_accepts_extra_fields_and_rejects_short_or_bad(spark):
    # made-up lines covering each acceptance rule
    lines = lines_df(spark, ["1,a.com,5,extra", "1,a.com", "x,a.com,5", "1,,5,,", " 1,a.com,5", "+1,a.com,-5",
                             "1,a.com,99999999999999999999", "1,a.com,5\n"])
    parsed = parse.parse_fields(lines, parse.ACCESS_SCHEMA)
    assert rows(parsed.where("_valid"), "seq", "time", "domain", "traffic") == [
        (0, 1, "a.com", 5), (3, 1, "", 5), (5, 1, "a.com", -5)]
    with pytest.raises(Exception):
        parse.parse_fields(lines, parse.ACCESS_SCHEMA, strict=True).where("_valid").collect()


EVENT_ROWS = [(0, 1000, "a", 1), (1, 4999, "a", 2), (2, 5000, "a", 4), (3, 3000, "a", 8),
              (4, 9000, "b", 16), (5, 2000, "a", 32), (6, 6000, "a", 64), (7, 10000, "b", 128)]


def test_generator_is_seeded_and_in_range(spark):
    a = access_generator(spark, 1000, seed=7, partitions=3)
    b = access_generator(spark, 1000, seed=7, partitions=5)
    assert rows(a, "seq", "time", "domain", "traffic") == rows(b, "seq", "time", "domain", "traffic")
    stats = a.agg(F.min("time"), F.max("time"), F.min("traffic"), F.max("traffic")).first()
    assert 100000 <= stats[0] and stats[1] < 999999 and 100 <= stats[2] and stats[3] < 10000
    assert {r.domain for r in a.select("domain").distinct().collect()} == {"a.com", "b.com", "c.com"}


def test_self_union_repeats_every_row_from_one_scan(spark):
    df = lines_df(spark, ["a", "a", ""])
    doubled = twoinput.repeat_rows(df, 2)
    assert rows(doubled, "seq", "line") == sorted([(0, "a"), (1, "a"), (2, "")] * 2)
    assert rows(twoinput.union_all(df, df), "seq", "line") == rows(doubled, "seq", "line")

"""Laws that hold for any input: checked on small generated access logs and timed readings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import changelog, running

DOMAINS = st.sampled_from(["a.com", "b.com", "", "portal.example", "A.com"])
ACCESS = st.lists(st.tuples(DOMAINS, st.integers(-50, 10_000)), min_size=1, max_size=60)
READINGS = st.lists(st.tuples(st.integers(0, 60_000), st.sampled_from(["hot", "x", "y"]), st.integers(-5, 50)),
                    min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def access_df(spark, rows):
    # sparse, unordered sequence numbers, as a log position may be
    data = [(i * 7 + 3, d, t) for i, (d, t) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, domain string, traffic bigint").repartition(3)


@SETTINGS
@given(ACCESS, st.integers(1, 9))
def test_running_totals_do_not_depend_on_buckets(spark, rows, width):
    df = access_df(spark, rows)
    aggs = [running.Agg("s", "sum", "traffic"), running.Agg("c", "count"), running.Agg("m", "max", "traffic"),
            running.Agg("f", "first", "traffic")]
    one = running.running_aggregate(df, ["domain"], ["seq"], aggs, width=(0, 1 << 40))
    many = running.running_aggregate(df, ["domain"], ["seq"], aggs, width=(0, width))
    assert sorted(one.collect()) == sorted(many.collect())
    last = many.groupBy("domain").agg(F.max_by("s", "seq").alias("s"), F.max("c").alias("c"))
    total = df.groupBy("domain").agg(F.sum("traffic").alias("s"), F.count(F.lit(1)).alias("c"))
    assert sorted(last.collect()) == sorted(total.collect())


@SETTINGS
@given(ACCESS, st.integers(1, 9))
def test_folded_changelog_is_the_table(spark, rows, width):
    df = access_df(spark, rows)
    log = changelog.retract_changelog(df, width=(0, width))
    table = df.groupBy("domain").agg(F.sum("traffic").cast("double").alias("traffics"))
    assert sorted(changelog.materialize_changelog(log).collect()) == sorted(table.collect())
    # every retraction is followed by an addition at the same position in the log
    assert log.where("NOT is_add").count() == log.where("pos = 1").count()


def test_a_hot_key_is_spread_over_many_buckets(spark):
    # one domain holds a third of the rows
    data = [(i, "hot" if i % 3 == 0 else f"d{i % 50}", 1) for i in range(30_000)]
    df = spark.createDataFrame(data, "seq bigint, domain string, traffic bigint")
    low, width = running.bucket_width(df, "seq", target_rows=1000)
    sizes = (running.with_bucket(df, "seq", low, width).where("domain = 'hot'")
             .groupBy(running.BUCKET).count().collect())
    assert len(sizes) >= 25 and max(r["count"] for r in sizes) <= 400
    out = running.running_sum(df, ["domain"], ["seq"], "traffic", width=(low, width))
    assert out.where("domain = 'hot'").agg(F.max("total")).first()[0] == 10_000


def test_a_far_off_value_leaves_the_buckets_small(spark):
    df = spark.range(20_000).selectExpr("if(id = 7, 1000000000000, id) AS seq")
    low, width = running.bucket_width(df, "seq", target_rows=1000)
    sizes = running.with_bucket(df, "seq", low, width).groupBy(running.BUCKET).count()
    assert max(r["count"] for r in sizes.collect()) <= 1500

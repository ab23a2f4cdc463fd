"""Jobs over the access log: ``access_log(seq, arrived_at, line)`` with ``time,domain,traffic`` lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidepool.operators import changelog, fold, parse, running, windows
from tidepool.operators.richmap import AccessLineParser, rich_map
from tidepool.operators.routing import route_by_values, route_partitions
from tidepool.operators.twoinput import repeat_rows
from tidepool.plans.buckets import table_buckets
from tidepool.session import new_work_dir
from tidepool.sinks import files
from tidepool.sources.csv import ACCESS_CSV_SCHEMA, strict_csv_fields
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming import jobs as streams
from tidepool.streaming.runner import run_available
from tidepool.streaming.sql import register_stream

HOT_DOMAIN = "portal.example"
EXACT = "decimal(28,10)"
INGESTED = "seq bigint, time bigint, domain string, traffic bigint, line string"
TYPED_ACCESS = StructType().add("seq", LongType()).add("time", LongType()).add("domain", StringType()).add(
    "traffic", LongType())


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw access log: ``seq, arrived_at, line``."""
    return read_table(spark, folder, "access_log")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as ``seq, time, domain, traffic, arrived_at``."""
    return parse.access_records(access_log(spark, folder))


def seq_buckets(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Bucket width for running aggregates, from the ``seq`` column of the raw table alone."""
    return table_buckets(spark, folder, "access_log")


def parse_access(spark, folder):
    """Typed records of the lines that parse; the others give no row."""
    return records(spark, folder).select("seq", "time", "domain", "traffic")


def access_log_ingest(spark, folder, out_dir: str | None = None):
    """Typed table plus quarantine of unparsable lines, written by one scan and one write.

    Rows go to ``part=typed`` (seq, time, domain, traffic) or ``part=quarantine`` (seq, line) of
    one partitioned output, so the log is neither read twice nor cached. Returns the typed table.
    """
    out_dir = out_dir or new_work_dir(spark, "access_log_ingest")
    parsed = parse.parse_fields(access_log(spark, folder), parse.ACCESS_SCHEMA)
    ok = F.col(parse.VALID)
    staged = parsed.select("seq", *[F.when(ok, F.col(c)).alias(c) for c in ("time", "domain", "traffic")],
                           F.when(~ok, F.col("line")).alias("line"),
                           F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("part"))
    path = os.path.join(out_dir, "ingest")
    staged.write.mode("overwrite").partitionBy("part").parquet(path)
    return files.read_part(spark, path, "typed", INGESTED).select("seq", "time", "domain", "traffic")


def quarantine(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """The lines ``access_log_ingest`` set aside, as ``(seq, line)``."""
    return files.read_part(spark, os.path.join(ingest_dir, "ingest"), "quarantine", INGESTED).select("seq", "line")


def group_sum(spark, folder):
    """Total traffic per domain (partial aggregate before the shuffle)."""
    return records(spark, folder).groupBy("domain").agg(F.sum("traffic").alias("total"))


def daily_domain_traffic(spark, folder):
    """Lines and traffic per day number and domain."""
    return records(spark, folder).groupBy("time", "domain").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("traffic").alias("traffic"))


def table_group_sum(spark, folder):
    """Sum of traffic per domain as double: the table a changelog describes."""
    return records(spark, folder).groupBy("domain").agg(
        F.sum(F.col("traffic").cast(changelog.WHOLE)).cast("double").alias("traffics"))


def running_sum_record(spark, folder):
    """Running traffic per domain inside the record; ``time`` frozen at the domain's first line."""
    recs = records(spark, folder).select("seq", "time", "domain", "traffic")
    out = running.running_aggregate(recs, ["domain"], ["seq"], [running.Agg("_first_time", "first", "time"),
                                                               running.Agg("_total", "sum", "traffic")],
                                    width=seq_buckets(spark, folder))
    return out.select("seq", F.col("_first_time").alias("time"), "domain", F.col("_total").alias("traffic"))


def running_reduce(spark, folder):
    """Running fold per domain seeded by the first record (here: adding traffic)."""
    recs = records(spark, folder).select("seq", "domain", "traffic")
    folded = running.running_sum(recs, ["domain"], ["seq"], "traffic", out="_state", width=seq_buckets(spark, folder))
    return folded.select("seq", "domain", F.col("_state").alias("traffic"))


def traffic_history(spark, folder):
    """Every running total per domain as ``(seq, name, age)``."""
    recs = records(spark, folder).select("seq", "domain", "traffic")
    hist = running.running_sum(recs, ["domain"], ["seq"], "traffic", out="age", width=seq_buckets(spark, folder))
    return hist.select("seq", F.col("domain").alias("name"), "age")


def traffic_history_to_jdbc(spark, folder, out_dir: str | None = None):
    """Append every running traffic total to a relational table of ``(name, age)``, from a stream.

    Each micro-batch is appended once (one folder per batch id, a stand-in for the database table:
    ``sinks.jdbc.append_idempotent`` writes the same rows over JDBC with the same batch guard), and
    unparsable lines are set aside.
    """
    out_dir = out_dir or new_work_dir(spark, "traffic_history_to_jdbc")
    paths = streams.traffic_history_stream(stream_table(spark, folder, "access_log"), out_dir,
                                           width=seq_buckets(spark, folder))
    return files.read_batches(spark, paths.history, "seq bigint, name string, age bigint")


def jdbc_append_sink(spark, folder, out_dir: str | None = None, batch_id: int = 0):
    """Append ``(seq, name, age)`` rows as batch ``batch_id``; delivering a batch twice appends it once.

    Different rows for the same ``out_dir`` need a batch id of their own.
    """
    out_dir = out_dir or new_work_dir(spark, "jdbc_append_sink")
    rows = records(spark, folder).select("seq", F.col("domain").alias("name"), F.col("traffic").alias("age"))
    table = os.path.join(out_dir, "table")
    files.write_batch(rows, table, batch_id)  # a replay of the same batch id replaces, never duplicates
    return files.read_batches(spark, table, "seq bigint, name string, age bigint")


def retract_changelog(spark, folder):
    """Additions and retractions of the per-domain traffic total."""
    recs = records(spark, folder).select("seq", "domain", "traffic")
    return changelog.retract_changelog(recs, width=seq_buckets(spark, folder))


def retract_changelog_stream(spark, folder, out_dir: str | None = None):
    """The same changelog from the log read as a stream, with totals carried from batch to batch."""
    root = out_dir or new_work_dir(spark, "retract_changelog_stream")
    paths = streams.changelog_stream(stream_table(spark, folder, "access_log"), root, width=seq_buckets(spark, folder))
    return files.read_batches(spark, paths.changelog, streams.CHANGELOG_SCHEMA)


def changelog_materialize(spark, folder):
    """The retract changelog folded back into the per-domain table."""
    return changelog.materialize_changelog(retract_changelog(spark, folder))


def count_window_avg(spark, folder):
    """Mean traffic of every full group of three consecutive lines per domain."""
    recs = records(spark, folder).select("seq", "domain", "traffic")
    return windows.count_window_avg(recs, ["domain"], "traffic", 3, width=seq_buckets(spark, folder))


def count_window_buffered(spark, folder):
    """Every full group of three per domain with its buffered values and their mean."""
    recs = records(spark, folder).select("seq", "domain", "traffic")
    groups = windows.count_window_groups(recs, ["domain"], "traffic", 3, width=seq_buckets(spark, folder))
    return groups.select("domain", "group_no", F.col("values").alias("traffic_values"),
                         (F.aggregate("values", F.lit(0).cast("bigint"), lambda a, x: a + x) / F.lit(3.0)).alias("avg"))


def global_window_sum(spark, folder):
    """Traffic per 5-second window of arrival time, over all domains."""
    return windows.processing_window(records(spark, folder), "traffic", "sum", "total")


def keyed_window_sum(spark, folder):
    """Traffic per domain and 5-second window of arrival time."""
    return windows.processing_window(records(spark, folder), "traffic", "sum", "total", keys=("domain",))


def window_max(spark, folder):
    """Largest traffic value per 5-second window of arrival time."""
    return windows.processing_window(records(spark, folder), "traffic", "max", "max_traffic")


def route(spark, folder, num_partitions: int = 3):
    """Rows placed by rule: the hot domain in 0, the first other domain in 1, the rest in 2."""
    recs = records(spark, folder).select("seq", "domain")
    second = (recs.where(F.col("domain") != F.lit(HOT_DOMAIN))
              .agg(F.min_by("domain", "seq").alias("d")).first()["d"])
    routes = [HOT_DOMAIN] + ([second] if second is not None else [])
    ruled = recs.withColumn("partition", route_by_values("domain", routes))
    return route_partitions(ruled, "partition", num_partitions)


def route_partitions_job(spark, folder):
    """Valid access rows ``(seq, domain, partition)`` placed in three partitions by the domain rule."""
    return route(spark, folder)


def union_all(spark, folder):
    """The log unioned with itself: every row twice, from one scan of the log."""
    return repeat_rows(access_log(spark, folder).select("seq", "line"), 2)


def with_exact_traffic(rows: DataFrame) -> DataFrame:
    """Add the traffic field as a decimal, read from its text, for exact sums."""
    return rows.withColumn("traffic_exact", F.get(F.split("line", ",", 4), 2).try_cast(EXACT))


def csv_records(spark, folder):
    """Lines read as headerless CSV rows ``(timestamp, domain, traffic)`` with a status column."""
    return with_exact_traffic(strict_csv_fields(access_log(spark, folder), ACCESS_CSV_SCHEMA))


def csv_scan(spark, folder, out_dir: str | None = None):
    """Accepted CSV rows, with rejected lines set aside, from one scan and one partitioned write."""
    out_dir = out_dir or new_work_dir(spark, "csv_scan")
    rows = csv_records(spark, folder).where("csv_status <> 'empty'")
    ok = F.col("csv_status") == F.lit("ok")
    staged = rows.select("seq", *[F.when(ok, F.col(c)).alias(c) for c in ("timestamp", "domain", "traffic")],
                         F.when(~ok, F.col("line")).alias("line"), F.col("csv_status").alias("part"))
    path = os.path.join(out_dir, "scan")
    staged.write.mode("overwrite").partitionBy("part").parquet(path)
    schema = "seq bigint, timestamp bigint, domain string, traffic double, line string"
    return files.read_part(spark, path, "ok", schema).select("seq", "timestamp", "domain", "traffic")


def traffic_totals(csv_rows: DataFrame) -> DataFrame:
    """Traffic per domain. Values that a decimal holds are summed exactly and rounded to double once,
    so their sum does not depend on how rows are split into partitions or batches. Values too large or
    too fine for it are summed as doubles and added."""
    exact = F.coalesce(F.col("traffic_exact").cast("double") == F.col("traffic"), F.lit(False))
    held, rest = F.sum(F.when(exact, F.col("traffic_exact"))).cast("double"), F.sum(F.when(~exact, F.col("traffic")))
    return csv_rows.groupBy("domain").agg(F.coalesce(held + rest, held, rest).alias("traffics"))


def traffic_report(spark, folder, out_dir: str | None = None):
    """Traffic per domain from the CSV view: CSV report, retract changelog and rejects written.

    The three outputs are separate jobs over the same pruned scan rather than one cached table.
    """
    out_dir = out_dir or new_work_dir(spark, "traffic_report")
    rows = csv_records(spark, folder)
    ok = rows.where("csv_status = 'ok'")
    files.write_csv(traffic_totals(ok), os.path.join(out_dir, "report"))
    traffic_report_changelog(spark, folder).write.mode("overwrite").parquet(os.path.join(out_dir, "changelog"))
    rows.where("csv_status = 'rejected'").select("seq", "line").write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected"))
    return files.read_csv(spark, os.path.join(out_dir, "report"), "domain string, traffics double")


def traffic_report_changelog(spark, folder):
    """Additions and retractions of each domain's total in the traffic report; a missing domain is a key too."""
    ok = csv_records(spark, folder).where("csv_status = 'ok'").select("seq", "domain", "traffic", "traffic_exact")
    return changelog.retract_changelog(ok, exact="traffic_exact", width=seq_buckets(spark, folder))


def csv_sink(spark, folder, out_dir: str | None = None):
    """The traffic report written as headerless CSV (a rewrite replaces it) and read back."""
    out_dir = out_dir or new_work_dir(spark, "csv_sink")
    table = traffic_totals(csv_records(spark, folder).where("csv_status = 'ok'"))
    path = os.path.join(out_dir, "report")
    files.write_csv(table, path)  # overwrite: a rewrite replaces the previous report
    return files.read_csv(spark, path, "domain string, traffics double")


def rich_map_job(spark, folder):
    """Access lines parsed by a map function with per-task setup and teardown."""
    log = access_log(spark, folder).select("seq", "line")
    return rich_map(log, AccessLineParser, AccessLineParser.schema)


def typed_append(spark, folder):
    """Insert-only result as typed access records: lines with traffic above 1000."""
    recs = records(spark, folder).where(F.col("traffic") > F.lit(1000))
    return recs.to(TYPED_ACCESS)


def count_window_avg_stream(spark, folder, out_dir: str | None = None):
    """Every-third-line traffic means from a stream; unfinished groups wait in state."""
    root = out_dir or new_work_dir(spark, "count_window_avg_stream")
    paths = streams.count_window_stream(stream_table(spark, folder, "access_log"), root,
                                        width=seq_buckets(spark, folder))
    groups = files.read_batches(spark, paths.groups, "domain string, group_no bigint, values array<bigint>, sum bigint")
    return groups.select("domain", "group_no", (F.col("sum") / F.lit(3.0)).alias("avg"))


def traffic_report_stream(spark, folder, out_dir: str | None = None):
    """Traffic per domain from CSV lines read as a stream, the current table rewritten per batch."""
    root = out_dir or new_work_dir(spark, "traffic_report_stream")
    rows = with_exact_traffic(strict_csv_fields(stream_table(spark, folder, "access_log"), ACCESS_CSV_SCHEMA))
    rejected = rows.where("csv_status = 'rejected'").select("seq", "line")
    run_available(rejected, os.path.join(root, "rejected_checkpoint"), sink_path=os.path.join(root, "rejected"))
    totals = traffic_totals(rows.where("csv_status = 'ok'"))
    table = streams.keyed_totals_stream(totals, root, ["domain"], "domain string, traffics double", mode="complete")
    return table.latest(spark) or spark.createDataFrame([], "domain string, traffics double")


SQL_FILTER = "SELECT * FROM access WHERE domain = 'portal.example'"


def parsed_stream(spark, folder):
    """Access lines read as a stream, with the parse flag kept so bad lines can be set aside."""
    return parse.parse_fields(stream_table(spark, folder, "access_log"), parse.ACCESS_SCHEMA)


def sql_over_stream(spark, folder, out_dir: str | None = None, query: str = SQL_FILTER):
    """A SQL query over the parsed access stream registered as the view ``access``."""
    root = out_dir or new_work_dir(spark, "sql_over_stream")
    valid = parse.valid_rows(parsed_stream(spark, folder), "seq", "time", "domain", "traffic")
    register_stream(valid, "access")
    result = spark.sql(query)
    run_available(result, os.path.join(root, "checkpoint"), sink_path=os.path.join(root, "out"))
    return spark.read.schema(TYPED_ACCESS).parquet(os.path.join(root, "out"))


def access_sql_job(spark, folder, out_dir: str | None = None, domain: str = HOT_DOMAIN):
    """SQL filter over the access stream, delivered from one computation to three sinks.

    Each micro-batch is computed once (persisted) and written as typed records, as generic JSON
    rows and as a changelog of additions; bad lines go to a reject folder.
    """
    root = out_dir or new_work_dir(spark, "access_sql_job")
    parsed = parsed_stream(spark, folder)
    register_stream(parsed, "access_parsed")
    selected = spark.sql("SELECT seq, time, domain, traffic, _valid, line FROM access_parsed "
                         "WHERE NOT _valid OR domain = :domain", args={"domain": domain})

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.where("_valid").select("seq", "time", "domain", "traffic").to(TYPED_ACCESS)
            files.write_batch(rows, os.path.join(root, "typed"), batch_id)
            files.write_batch(rows.select(F.to_json(F.struct("*")).alias("value")), os.path.join(root, "rows"),
                              batch_id, "text")
            files.write_batch(rows.select(F.lit(True).alias("is_add"), "*"), os.path.join(root, "changelog"), batch_id)
            files.write_batch(batch.where(~F.col("_valid")).select("seq", "line"), os.path.join(root, "rejected"),
                              batch_id)
        finally:
            batch.unpersist()

    run_available(selected, os.path.join(root, "checkpoint"), process=step)
    return files.read_batches(spark, os.path.join(root, "typed"), TYPED_ACCESS)


def top_domains_per_day(spark, folder, k: int = 10):
    """The ``k`` domains with the most traffic on each day number, ranked (ties by domain name).

    The ranking window runs over the per-(day, domain) totals, one partition per day, so its size
    is bounded by the number of domains, not by the number of lines.
    """
    per_day = records(spark, folder).groupBy("time", "domain").agg(F.sum("traffic").alias("traffic"))
    rank = F.row_number().over(Window.partitionBy("time").orderBy(F.col("traffic").desc(), F.col("domain").asc()))
    return per_day.withColumn("rank", rank).where(F.col("rank") <= F.lit(k)).select(
        "time", F.col("rank").cast("int").alias("rank"), "domain", "traffic")


def typed_append_stream(spark, folder, out_dir: str | None = None, threshold: int = 1000):
    """Access lines with traffic above ``threshold`` as typed records, from an append-only stream.

    The query is insert-only, so it runs in append mode and every row it emits is final.
    """
    root = out_dir or new_work_dir(spark, "typed_append_stream")
    valid = parse.valid_rows(parsed_stream(spark, folder), "seq", "time", "domain", "traffic")
    typed = valid.where(F.col("traffic") > F.lit(threshold)).to(TYPED_ACCESS)
    run_available(typed, os.path.join(root, "checkpoint"), sink_path=os.path.join(root, "out"), output_mode="append")
    return spark.read.schema(TYPED_ACCESS).parquet(os.path.join(root, "out"))


def domain_billing(spark, folder, interval_s: int = 300, free_percent: int = 5):
    """Traffic per UTC month and domain, its busiest interval, and the busiest one left without the top ones.

    All intervals of a month count, with 0 where a domain has no line. Those are never made into rows: values
    are ranked as they are, and the missing zeros are placed between the values from 0 up and the negative ones.
    A domain has at most as many values as a month has intervals.
    """
    exact = F.col("traffic").cast(changelog.WHOLE)
    interval = F.floor(F.unix_seconds("arrived_at") / F.lit(interval_s)).cast("bigint")
    per_interval = records(spark, folder).groupBy("domain", interval.alias("interval")).agg(F.sum(exact).alias("value"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("interval") * interval_s / 86_400).cast("int"))
    values = per_interval.groupBy(F.trunc(day, "month").alias("month"), "domain").agg(
        F.sum("value").alias("total"), F.sort_array(F.collect_list("value"), asc=False).alias("values"))
    known = values.select("*", F.size("values").alias("found"), F.size(F.filter("values", lambda v: v >= 0)).alias("whole"),
                          (F.day(F.last_day("month")) * F.lit(86_400 // interval_s)).alias("slots"))

    def largest(rank: Column) -> Column:
        missing = F.col("slots") - F.col("found")
        return (F.when(rank <= F.col("whole"), F.get("values", rank - 1)).when(rank <= F.col("whole") + missing, 0)
                .otherwise(F.get("values", rank - 1 - missing))).cast("bigint")

    removed = F.floor(F.col("slots") * free_percent / 100).cast("int")
    return known.select("month", "domain", F.col("total").cast("bigint").alias("total"), largest(F.lit(1)).alias("peak"),
                        largest(removed + 1).alias("billed"))


def blend(earlier: tuple, later: tuple) -> tuple:
    """Usual traffic over two neighbouring stretches of lines.

    A stretch is (share, usual, first): its first traffic, the usual traffic after it if that was also the usual
    traffic before it, and the share of any other earlier value that is left.
    """
    share, usual, first = later
    return earlier[0] * share, usual + share * (earlier[1] - first), earlier[2]


def traffic_spikes(spark, folder, factor: int = 10, weight: int = 8):
    """Lines with more than ``factor`` times their domain's usual traffic, a running average moved by every line."""
    traffic = F.col("traffic").cast("double")
    alone = F.struct(F.lit(1 - 1 / weight).alias("share"), traffic.alias("usual"), traffic.alias("first"))
    lines = records(spark, folder).select("seq", "domain", "traffic", alone.alias("state"))
    known = fold.running_fold(lines, ["domain"], "seq", "state", blend, width=seq_buckets(spark, folder))
    usual = F.col("before.usual")
    return known.where((usual > 0) & (F.col("traffic") > factor * usual)).select("seq", "domain", "traffic", usual.alias("usual"))


def access_reject_reasons(spark, folder):
    """Access lines that do not parse, counted by the first rule they break."""
    reasons = access_log(spark, folder).select(parse.reject_reason(parse.ACCESS_SCHEMA).alias("reason"))
    return reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))

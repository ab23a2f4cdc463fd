"""Streaming forms of the order-dependent jobs.

Each job reads a stream, runs every micro-batch with the batch operators, and hands what the
next batch needs to know (running totals, the highest event time, unfinished count windows) to
it through a ``BatchCarry``. Outputs go to one folder per batch id, so a replayed batch replaces
its earlier attempt. Batches must arrive in ``seq`` order, as a log or topic delivers them.

Jobs whose state Spark keeps by itself (running totals per key in update or complete mode) use
the built-in state store instead, checkpointed with the query.

Per-key state operators (``applyInPandasWithState``, ``transformWithStateInPandas``) would serve
the history and count-window forms too. They are not used because they hand all of one key's rows
in a batch to one Python task, which a key holding a third of the rows turns into the bottleneck.
Carried state lets each batch run the two-level batch operators instead. For event time, the
state operators' own timeouts also drop old rows before the function sees them, even rows whose
window is still open.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changelog, event_time, parse, running, tokens
from tidepool.sinks import files
from tidepool.streaming.runner import BatchCarry, run_available


@dataclass
class StreamPaths:
    """Folders of one streaming job: checkpoint, state and outputs, all under ``root``."""
    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def _lines_tokens(lines: DataFrame, normalise: bool) -> DataFrame:
    toks = tokens.split_explode(lines)
    if normalise:
        toks = tokens.filter_non_empty(tokens.normalise_words(toks, "token", "word"), "word")
        return toks.select("seq", "pos", "word")
    return toks.select("seq", "pos", F.col("token").alias("word"))


HISTORY_SCHEMA = "seq bigint, pos int, word string, count bigint"


def keyed_history_stream(stream: DataFrame, root: str, prepare, key: str, order: list[str],
                         value: str | None, out: str, columns: list[str], also=None,
                         width: tuple[int, int] | None = None) -> StreamPaths:
    """Running total per key, one output row per input row, across micro-batches.

    ``prepare`` turns a micro-batch into the rows to total (with ``key``, ``order`` and ``value``;
    ``value=None`` counts rows). The totals of earlier batches are carried per key and added to
    each batch's own running totals. Output rows (``columns`` plus ``out``) land in ``history``.
    ``also(batch, batch_id)``, when given, runs in the same micro-batch (to set rows aside).
    ``width`` fixes the bucket width (it affects balance only); by default each batch measures it.
    """
    paths = StreamPaths(root)
    totals = BatchCarry(paths.totals, f"{key} string, _total bigint")
    how = "count" if value is None else "sum"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch).persist()
        try:
            prior = totals.before(spark, batch_id)
            local = running.running_aggregate(rows, [key], order, [running.Agg("_local", how, value)], width=width)
            batch_totals = rows.groupBy(key).agg((F.count(F.lit(1)) if value is None else F.sum(value)).alias("_total"))
            if prior is None:
                hist = local.withColumn(out, F.col("_local"))
                new_totals = batch_totals
            else:
                hist = (local.join(prior.withColumnRenamed("_total", "_before"), key, "left")
                        .withColumn(out, F.col("_local") + F.coalesce("_before", F.lit(0))))
                new_totals = prior.unionByName(batch_totals).groupBy(key).agg(F.sum("_total").alias("_total"))
            files.write_batch(hist.select(*columns, out), paths.history, batch_id)
            totals.write(new_totals, batch_id)
            if also is not None:
                also(batch, batch_id)
        finally:
            rows.unpersist()

    run_available(stream, paths.checkpoint, process=step)
    return paths


def word_history_stream(lines: DataFrame, root: str, normalise: bool = True,
                        width: tuple[int, int] | None = None) -> StreamPaths:
    """Running word count per occurrence over a stream of ``(seq, line)``; history in ``history``.

    With ``normalise`` words are lower-cased and trimmed and empty ones dropped; without it every
    token counts as written.
    """
    return keyed_history_stream(lines, root, lambda b: _lines_tokens(b, normalise), "word", ["seq", "pos"],
                                None, "count", ["seq", "pos", "word"], width=width)


def traffic_history_stream(log: DataFrame, root: str, width: tuple[int, int] | None = None) -> StreamPaths:
    """Every running traffic total per domain, one row ``(seq, name, age)`` per valid line, with
    unparsable lines in ``rejected``."""
    paths = StreamPaths(root)

    def prepare(batch: DataFrame) -> DataFrame:
        parsed = parse.parse_fields(batch, parse.ACCESS_SCHEMA)
        return parse.valid_rows(parsed, "seq", F.col("domain").alias("name"), "traffic")

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(parse.invalid_rows(parse.parse_fields(batch, parse.ACCESS_SCHEMA), "seq", "line"),
                          paths.rejected, batch_id)

    return keyed_history_stream(log, root, prepare, "name", ["seq"], "traffic", "age", ["seq", "name"],
                                also=set_aside, width=width)


CHANGELOG_SCHEMA = "seq bigint, pos int, is_add boolean, domain string, traffics double"


def changelog_stream(log: DataFrame, root: str, width: tuple[int, int] | None = None) -> StreamPaths:
    """The retract changelog of the per-domain traffic total, across micro-batches.

    The state is each domain's total and row count after the previous batch; a batch's running
    totals start from it, so an addition for a new total and the retraction of the old one come
    out the same for any batching. Rows land in ``changelog``.
    """
    paths = StreamPaths(root)
    state = BatchCarry(paths.totals, "domain string, _prior_total decimal(38,0), _prior_rows bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = parse.access_records(batch).select("seq", "domain", F.col("traffic").cast(changelog.WHOLE).alias("traffic")).persist()
        try:
            prior = state.before(spark, batch_id)
            if prior is None:
                prior = spark.createDataFrame([], state.schema)
            before = running.running_aggregate(recs, ["domain"], ["seq"], [running.Agg("_total", "sum", "traffic"),
                                                                          running.Agg("_rows", "count")], exclusive=True, width=width)
            old = F.coalesce("_total", F.lit(0)) + F.coalesce("_prior_total", F.lit(0))
            files.write_batch(changelog.changelog_entries(
                before.join(prior, "domain", "left"), "domain", "seq", "traffics", F.col("_rows") + F.coalesce("_prior_rows", F.lit(0)),
                old, old + F.col("traffic"), F.col("traffic") != F.lit(0)), paths.changelog, batch_id)
            added = recs.groupBy("domain").agg(F.sum("traffic").alias("_prior_total"), F.count(F.lit(1)).alias("_prior_rows"))
            state.write(prior.unionByName(added).groupBy("domain").agg(
                F.sum("_prior_total").cast("decimal(38,0)").alias("_prior_total"), F.sum("_prior_rows").alias("_prior_rows")), batch_id)
        finally:
            recs.unpersist()

    run_available(log, paths.checkpoint, process=step)
    return paths


def keyed_totals_stream(updates: DataFrame, root: str, keys: list[str], value_schema: str,
                        mode: str = "update") -> BatchCarry:
    """Keep the current result of a streaming aggregate in a table, rewritten after each batch.

    In update mode each batch brings the changed keys with their new values, merged into the
    previous version; in complete mode each batch is the whole table.
    """
    table = BatchCarry(os.path.join(root, "table"), value_schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        prior = table.before(batch.sparkSession, batch_id) if mode == "update" else None
        if prior is None:
            table.write(batch, batch_id)
        else:
            kept = prior.join(batch.select(*keys), [prior[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
            table.write(kept.unionByName(batch), batch_id)

    run_available(updates, os.path.join(root, "checkpoint"), process=step, output_mode=mode)
    return table


def word_totals_stream(lines: DataFrame, root: str) -> BatchCarry:
    """Final count per normalised word, kept current in a table by the built-in state store."""
    counts = _lines_tokens(lines, True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return keyed_totals_stream(counts, root, ["word"], "word string, count bigint")


def line_count_stream(lines: DataFrame, root: str, reject: str = "no", strict: bool = False) -> BatchCarry:
    """Counts of whole upper-cased lines; the line ``reject`` goes to a reject table instead.

    Counting and setting aside are two queries on the same source, each with its own checkpoint,
    so either can stop and resume without losing or repeating lines. With ``strict`` the line
    fails the query instead; a replayable source then fails again on every restart, which is
    why setting it aside is the default.
    """
    is_reject = F.col("line").eqNullSafe(F.lit(reject))
    if strict:
        lines = lines.withColumn("line", F.when(is_reject, F.raise_error(F.lit(f"rejected line: {reject}")))
                                 .otherwise(F.col("line")))
    else:
        rejected = lines.where(is_reject).select("seq", "line")
        run_available(rejected, os.path.join(root, "rejected_checkpoint"), sink_path=os.path.join(root, "rejected"))
    counts = lines.where(~is_reject).groupBy(F.upper("line").alias("line")).agg(F.count(F.lit(1)).alias("count"))
    return keyed_totals_stream(counts, root, ["line"], "line string, count bigint")


EMITTED_SCHEMA = "window_start timestamp, window_end timestamp, word string, total bigint, closed_by bigint"
OPEN_SCHEMA = "window_start_ms bigint, window_end_ms bigint, word string, total bigint"


def closing_readings(readings: DataFrame, ends: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """``ends`` (window_end_ms) with ``closed_by``, the first of ``readings`` that moves the watermark past each.

    A reading closes every window up to a last one. Readings fold to the first one for each last window; going
    down from the latest, the smallest ``seq`` so far is the one that closed a window. The running minimum runs in
    two levels, so many windows spread over tasks.
    """
    seen = F.greatest(F.least("ts_ms", F.lit(event_time.MAX_MS)), F.lit(-event_time.MAX_MS)) - F.lit(delay_ms - 1)
    first = readings.groupBy((seen - F.pmod(seen, F.lit(size_ms))).alias("window_end_ms")).agg(F.min("seq").alias("seq"))
    both = first.withColumn("asked", F.lit(0)).unionByName(
        ends.select("window_end_ms", F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("asked")))
    swept = running.running_aggregate(both.withColumn("_down", -F.col("window_end_ms")), [], ["_down", "asked"],
                                      [running.Agg("closed_by", "min", "seq")], width=(0, size_ms << 20))
    return swept.where("asked = 1").select("window_end_ms", "closed_by")


def window_emission_stream(ticks: DataFrame, root: str, size_ms: int = 5000, delay_ms: int = 0,
                           width: tuple[int, int] | None = None) -> StreamPaths:
    """Sums per word and event-time window, each emitted once, when a reading closes the window.

    Between batches the job keeps the highest event time and the sums of open windows, so what it keeps follows the
    number of open windows, not the length of the stream. Closed windows go to ``emitted`` with the ``seq`` of the
    reading that closed them, readings that came too late to ``late``, and lines that don't parse or whose time is
    too far off for a window to ``rejected``. The result is the same for any batching.
    """
    paths = StreamPaths(root)
    high, waiting = BatchCarry(paths.high, "high bigint"), BatchCarry(paths.open, OPEN_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse.parse_fields(batch, parse.TICK_SCHEMA).persist()
        try:
            readings = parse.valid_rows(parsed, "seq", "ts_ms", "word", "n")
            prior = high.before(spark, batch_id)
            seed = prior.first()["high"] if prior is not None else None
            marked = running.running_aggregate(readings, [], ["seq"], [running.Agg("_high", "max", "ts_ms")],
                                               exclusive=True, width=width)
            if seed is not None:
                marked = marked.withColumn("_high", F.greatest("_high", F.lit(seed)))
            marked = marked.withColumn("watermark", F.try_subtract(F.col("_high"), F.lit(delay_ms))).drop("_high")
            tagged = event_time.tag_late(marked, size_ms=size_ms).persist()
            files.write_batch(tagged.where("is_late").select("seq", "word", "n"), paths.late, batch_id)
            start, end = event_time.window_bounds("ts_ms", size_ms)
            placed = parsed.withColumn("window_start_ms", start).withColumn("window_end_ms", end)
            files.write_batch(placed.where(~F.col(parse.VALID) | ~event_time.has_window()).select("seq", "line"),
                              paths.rejected, batch_id)

            group = ["window_start_ms", "window_end_ms", "word"]
            sums = tagged.where(~F.col("is_late") & event_time.has_window()).groupBy(*group).agg(
                F.sum(F.col("n").cast("bigint")).alias("total"))
            kept = waiting.before(spark, batch_id)
            if kept is not None:
                sums = kept.unionByName(sums).groupBy(*group).agg(F.sum("total").alias("total"))
            sums = sums.persist()
            closing = closing_readings(readings, sums.select("window_end_ms").distinct(), size_ms, delay_ms)
            ended = sums.join(closing, "window_end_ms").persist()
            files.write_batch(ended.where("closed_by IS NOT NULL").select(
                F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
                "word", "total", "closed_by"), paths.emitted, batch_id)
            waiting.write(ended.where("closed_by IS NULL").select(*group, "total"), batch_id)
            top = tagged.agg(F.max("ts_ms").alias("m")).first()["m"]
            newest = max([v for v in (seed, top) if v is not None], default=None)
            high.write(spark.createDataFrame([(newest,)], "high bigint"), batch_id)
            for used in (tagged, sums, ended):
                used.unpersist()
        finally:
            parsed.unpersist()

    run_available(ticks, paths.checkpoint, process=step)
    return paths


def window_emissions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All windows a ``window_emission_stream`` has emitted, and those still open, whose ``closed_by`` is null."""
    emitted = files.read_batches(spark, paths.emitted, EMITTED_SCHEMA)
    still = BatchCarry(paths.open, OPEN_SCHEMA).latest(spark)
    if still is None:
        return emitted
    return emitted.unionByName(still.select(
        F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
        "word", "total", F.lit(None).cast("bigint").alias("closed_by")))


def native_event_windows(ticks: DataFrame, root: str, size: str = "5 seconds", delay: str = "0 seconds") -> str:
    """Per-word event-time window sums by Spark's own watermark (append mode).

    Spark judges lateness by the watermark of the previous micro-batch and drops late rows, and a
    window is emitted only once a later batch moves the watermark past it; so results depend on
    batching and the last windows stay open at the end of input.
    """
    readings = parse.valid_rows(parse.parse_fields(ticks, parse.TICK_SCHEMA), "ts_ms", "word", "n")
    timed = readings.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay)
    sums = timed.groupBy(F.window("ts", size).alias("w"), "word").agg(F.sum(F.col("n").cast("bigint")).alias("total"))
    out = sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "total")
    path = os.path.join(root, "out")
    run_available(out, os.path.join(root, "checkpoint"), sink_path=path)
    return path


def count_window_stream(records: DataFrame, root: str, key: str = "domain", value: str = "traffic",
                        size: int = 3, width: tuple[int, int] | None = None) -> StreamPaths:
    """Every-``size``-records groups per key over a stream; unfinished groups wait in state.

    State is the number of rows seen per key and the rows of each key's unfinished group.
    Full groups (key, group_no, values, sum) land in ``groups``.
    """
    paths = StreamPaths(root)
    seen = BatchCarry(paths.seen, f"{key} string, seen bigint")
    pending = BatchCarry(paths.pending, f"{key} string, seq bigint, {value} bigint, rn bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = parse.access_records(batch).select("seq", key, value).persist()
        try:
            prior_seen = seen.before(spark, batch_id)
            prior_pending = pending.before(spark, batch_id)
            numbered = running.running_count(recs, [key], ["seq"], out="_local", width=width)
            if prior_seen is not None:
                numbered = (numbered.join(prior_seen, key, "left")
                            .withColumn("rn", F.col("_local") + F.coalesce("seen", F.lit(0))))
            else:
                numbered = numbered.withColumn("rn", F.col("_local"))
            rows = numbered.select(key, "seq", value, "rn")
            if prior_pending is not None:
                rows = rows.unionByName(prior_pending)
            rows = rows.withColumn("group_no", F.floor((F.col("rn") - 1) / F.lit(size)).cast("bigint")).persist()
            grouped = rows.groupBy(key, "group_no").agg(
                F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("sum"),
                F.array_sort(F.collect_list(F.struct(F.col("seq").alias("o"), F.col(value).alias("v")))).alias("_v"))
            full = grouped.where(F.col("_rows") == F.lit(size)).select(
                key, "group_no", F.transform("_v", lambda x: x["v"]).alias("values"), "sum")
            files.write_batch(full, paths.groups, batch_id)
            open_groups = grouped.where(F.col("_rows") < F.lit(size)).select(key, "group_no")
            pending.write(rows.join(open_groups, [key, "group_no"], "left_semi").select(key, "seq", value, "rn"), batch_id)
            batch_seen = recs.groupBy(key).agg(F.count(F.lit(1)).alias("seen"))
            total_seen = batch_seen if prior_seen is None else prior_seen.unionByName(batch_seen).groupBy(key).agg(
                F.sum("seen").alias("seen"))
            seen.write(total_seen, batch_id)
            rows.unpersist()
        finally:
            recs.unpersist()

    run_available(records, paths.checkpoint, process=step)
    return paths


def count_window_state_stream(records: DataFrame, root: str, key: str = "domain", value: str = "traffic",
                              size: int = 3) -> str:
    """Every-``size``-records groups per key with Spark's per-key state (``applyInPandasWithState``).

    The state of a key is how many of its rows have been seen and the values of its unfinished
    group. Each micro-batch hands a key's new rows to one Python call, which sorts them by
    ``seq``, emits the groups they complete and keeps the rest. This suits streams without heavy
    key skew: a key holding a third of a batch is handled by one task, which is why
    ``count_window_stream`` is the default. Full groups ``(key, group_no, values, sum)`` land in
    the returned folder.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    recs = parse.access_records(records).select(key, "seq", F.col(value).cast("bigint").alias("v"))
    out_schema = f"{key} string, group_no bigint, values array<bigint>, sum bigint"
    state_schema = "seen bigint, pending array<bigint>"

    def fold(key_value, batches, state):
        rows = pd.concat(list(batches)).sort_values("seq")
        seen, pending = (state.get if state.exists else (0, []))
        seen, pending = int(seen), list(pending)
        groups = []
        for v in rows["v"].tolist():
            pending.append(int(v))
            seen += 1
            if len(pending) == size:
                groups.append((key_value[0], seen // size - 1, pending, sum(pending)))
                pending = []
        state.update((seen, pending))
        yield pd.DataFrame(groups, columns=[key, "group_no", "values", "sum"])

    grouped = recs.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                       GroupStateTimeout.NoTimeout)
    path = os.path.join(root, "groups")
    run_available(grouped, os.path.join(root, "checkpoint"), sink_path=path)
    return path

"""User behaviour over time: sessions, retention, funnels, active users and what an action is credited to.

One user may own a large share of all rows. So rows are first combined per user and stretch of time, partly
before the shuffle, and only what is left of each stretch meets in one place per user. Where that would shuffle
most rows twice, it is done for the largest users only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.running import Agg, running_aggregate

LAST_MS = 253_402_300_799_999  # the end of the year 9999
SLOT_MS = 60_000
DAY_MS = 86_400_000
LARGE = 10_000  # rows of one user that hardly delay a task
LARGEST = 500  # users at most whose rows are spread over tasks; all others own a small share of the rows


def has_time(column: str = "time", last: int = LAST_MS) -> Column:
    """True for epoch milliseconds from 1 on; null and 0 mean that a time is missing."""
    return F.col(column).between(1, last)


def gap_sessions(rows: DataFrame, user: str = "uid", time: str = "time", gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's rows cut where more than ``gap_ms`` pass without one: user, session_start, session_end, events.

    Rows in one aligned stretch of ``gap_ms`` are never that far apart, so a stretch counts as one row. A user
    has at most as many stretches as their time span holds, however many rows they own.
    """
    stretches = rows.groupBy(user, F.floor(F.col(time) / gap_ms).alias("_stretch")).agg(
        F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_rows"))
    ordered = Window.partitionBy(user).orderBy("_stretch")
    starts = F.coalesce(F.col("_from") - F.lag("_to").over(ordered) > gap_ms, F.lit(True))
    numbered = stretches.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(ordered))
    return numbered.groupBy(user, "_session").agg(
        F.timestamp_millis(F.min("_from")).alias("session_start"), F.timestamp_millis(F.max("_to")).alias("session_end"),
        F.sum("_rows").alias("events")).drop("_session")


def retention(rows: DataFrame, user: str = "uid", time: str = "time") -> DataFrame:
    """Users by first active day and days since: cohort_day, day_no, users, share of the cohort.

    Rows fold to one per user and day before anything else, so a user has as many rows as active days.
    """
    days = rows.select(user, F.floor(F.col(time) / DAY_MS).cast("int").alias("_day")).distinct()
    first = F.min("_day").over(Window.partitionBy(user))
    counts = days.withColumn("_first", first).groupBy("_first", (F.col("_day") - F.col("_first")).alias("day_no")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("_first"))
    return counts.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_first")).alias("cohort_day"), "day_no", "users",
                         (F.col("users") / size).alias("share"))


def steps_reached(rows: DataFrame, steps: list[str], user: str = "uid", time: str = "time", event: str = "event",
                  keep: Column | None = None) -> DataFrame:
    """How many of ``steps`` each user took in order, each later than the one before: user, reached.

    ``keep``, of which each user's smallest value counts, is returned as ``kept``. Users without any step are left out.

    The rows of a user meet in one task, except for those users who own so many that this would hold up the others.
    """
    number = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(event)).cast("int")
    kept = F.lit(None).cast("int") if keep is None else keep
    named = rows.select(F.col(user), F.col(time).alias("_at"), number.alias("_step"), kept.alias("_kept")).where("_step > 0")
    top = named.agg(F.call_function("approx_top_k", F.col(user), F.lit(LARGEST), F.lit(8 * LARGEST)).alias("_top"))
    large = F.broadcast(top.select(F.inline("_top")).where(F.col("count") > LARGE).select(F.col("item").alias(user)))
    return _steps_by_user(named.join(large, user, "left_anti"), len(steps), user).union(
        _steps_by_minute(named.join(large, user, "left_semi"), len(steps), user))


def _steps_by_user(named: DataFrame, steps: int, user: str) -> DataFrame:
    """Steps reached, from rows (user, _at, _step, _kept): each step is taken at its first time after the step before."""
    taken, before = [], F.lit(-1)
    for step in range(1, steps + 1):
        first = F.min(F.when((F.col("_step") == step) & (F.col("_at") > before), F.col("_at"))).over(Window.partitionBy(user))
        named, before = named.withColumn(f"_taken_{step}", first), F.col(f"_taken_{step}")
        taken.append(before.isNotNull().cast("int"))
    return named.groupBy(user).agg(F.max(sum(taken, F.lit(0))).alias("reached"), F.min("_kept").alias("kept"))


def _steps_by_minute(named: DataFrame, steps: int, user: str) -> DataFrame:
    """The same for users with very many rows, which are spread over tasks by minute.

    Every minute of a user becomes a table of outcomes: from each number of steps taken before it, the number
    taken after it. These tables are chained in time order. A minute holds at most as many different rows as
    milliseconds times steps, and repeated rows fold away before the shuffle.
    """
    slots = named.groupBy(user, F.floor(F.col("_at") / SLOT_MS).alias("_slot")).agg(
        F.collect_set(F.struct(F.col("_at").alias("at"), F.col("_step").alias("step"))).alias("_rows"), F.min("_kept").alias("_kept"))

    def advance(state: Column, row: Column) -> Column:
        """One more step if it is the next one and later than the step before."""
        later = (row["step"] == state["taken"] + 1) & (row["at"] > state["at"])
        return F.when(later, F.struct(row["step"].alias("taken"), row["at"].alias("at"))).otherwise(state)

    outcomes = F.array(*[
        F.reduce(F.array_sort("_rows"), F.struct(F.lit(before).alias("taken"), F.lit(-1).cast("bigint").alias("at")),
                 advance, lambda state: state["taken"]) for before in range(steps + 1)])
    users = slots.select(user, "_slot", outcomes.alias("_after"), "_kept").groupBy(user).agg(
        F.collect_list(F.struct("_slot", "_after")).alias("_slots"), F.min("_kept").alias("kept"))
    reached = F.reduce(F.array_sort("_slots"), F.lit(0), lambda taken, slot: F.get(slot["_after"], taken))
    return users.select(user, reached.alias("reached"), "kept")


def active_users(rows: DataFrame, spans: dict[str, int], user: str = "uid", time: str = "time") -> DataFrame:
    """Distinct users per UTC day, and over the days up to it: day and one column per entry of ``spans`` (name: days).

    A user enters a count on an active day and leaves it after ``days`` days, or on the next active day, when they
    enter again. So each active day gives one entry and one exit per span, however long it is, and the counts are
    running sums over days. Days without an active user give no row.
    """
    days = rows.select(user, F.floor(F.col(time) / DAY_MS).cast("int").alias("_day")).distinct()
    following = F.lead("_day").over(Window.partitionBy(user).orderBy("_day"))
    moves = days.withColumn("_next", following).select(F.inline(F.array(
        F.struct(F.col("_day").alias("_on"), F.lit(1).alias("_starts"), *[F.lit(1).alias(name) for name in spans]),
        *[F.struct(F.least("_next", F.col("_day") + length).alias("_on"), F.lit(0).alias("_starts"),
                   *[F.lit(-1 if name == ends else 0).alias(name) for name in spans]) for ends, length in spans.items()])))
    per_day = moves.groupBy("_on").agg(*[F.sum(name).alias(name) for name in ("_starts", *spans)])
    upto = Window.orderBy("_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    counts = per_day.select("_on", "_starts", *[F.sum(name).over(upto).alias(name) for name in spans])
    return counts.where("_starts > 0").select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_on")).alias("day"), *spans)


def last_before(rows: DataFrame, cause: Column, user: str = "uid", time: str = "time", key: str = "id", **kw) -> DataFrame:
    """For every row that is no ``cause``, the latest earlier cause of the same user: key, cause_key, delay_ms.

    Causes at the row's own time don't count. Of causes at the same time, the one with the lowest key is taken.
    Without any, both columns are null. The search runs in two levels, so a user's rows are spread over many tasks.
    """
    marked = rows.select(user, time, key, F.coalesce(cause, F.lit(False)).alias("_cause"))
    # The complement of a key falls as the key rises, for every 64-bit value.
    latest = F.when(F.col("_cause"), F.struct(F.col(time).alias("at"), F.bitwise_not(key).alias("rest")))
    found = running_aggregate(marked, [user], [time, "_cause", key], [Agg("_latest", "max", latest)], **kw)
    return found.where(~F.col("_cause")).select(key, F.bitwise_not("_latest.rest").alias("cause_key"),
                                                (F.col(time) - F.col("_latest.at")).alias("delay_ms"))

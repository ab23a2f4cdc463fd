"""Retract changelogs of a running aggregate, and folding a changelog back into a table.

For a grouped sum over a stream, the first record of a key adds ``(true, total)``; each later
record that changes the total retracts the old total and adds the new one; a record that leaves
it unchanged emits nothing. Rows carry ``(seq, pos)`` so their order survives unordered storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.running import Agg, running_aggregate

WHOLE = "decimal(20,0)"  # holds every 64-bit integer; sums of it don't overflow


def changelog_entries(rows: DataFrame, key: str, order: str, out: str, earlier: Column, old: Column, new: Column,
                      changed: Column) -> DataFrame:
    """Turn rows into changelog rows, given how many ``earlier`` rows their key has and its total before and after.

    A key's first row gives an addition, a row that changed the total a retraction and an addition, others nothing.
    """
    def entry(pos, add, v):
        return F.struct(F.lit(pos).alias("pos"), F.lit(add).alias("is_add"), v.cast("double").alias(out))

    entries = (F.when(earlier == F.lit(0), F.array(entry(0, True, new)))
               .when(changed, F.array(entry(0, False, old), entry(1, True, new)))
               .otherwise(F.array().cast(f"array<struct<pos:int,is_add:boolean,{out}:double>>")))
    return rows.select(order, key, F.inline(entries)).select(order, "pos", "is_add", key, out)


def retract_changelog(records: DataFrame, key: str = "domain", value: str = "traffic", exact: str | None = None,
                      order: str = "seq", out: str = "traffics", **kw) -> DataFrame:
    """``seq, pos, is_add, key, out`` rows of the per-key running sum, totals as double.

    Whole numbers are summed exactly. For a double ``value``, ``exact`` names the same number as a decimal: values
    that it holds are summed exactly and rounded once, others as doubles.
    """
    if exact is None:
        held, rest = F.col(value).cast(WHOLE), F.lit(None).cast("double")
    else:
        fits = F.coalesce(F.col(exact).cast("double") == F.col(value), F.lit(False))
        held, rest = F.when(fits, F.col(exact)), F.when(~fits, F.col(value))
    before = running_aggregate(records.withColumn("_held", held).withColumn("_rest", rest), [key], [order],
                               [Agg("_held_before", "sum", "_held"), Agg("_rest_before", "sum", "_rest"), Agg("_earlier", "count")],
                               exclusive=True, **kw)

    def total(held: Column, rest: Column) -> Column:
        return F.coalesce(held.cast("double") + rest, held.cast("double"), rest)

    def plus(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))

    return changelog_entries(before, key, order, out, F.col("_earlier"), total(F.col("_held_before"), F.col("_rest_before")),
                             total(plus("_held_before", "_held"), plus("_rest_before", "_rest")), F.col(value) != F.lit(0))


def materialize_changelog(changelog: DataFrame, key: str = "domain", value: str = "traffics",
                          order: tuple[str, ...] = ("seq", "pos")) -> DataFrame:
    """Apply additions and retractions in order to an empty keyed table; return what remains.

    Only the last entry of a key decides: an addition leaves its value, a retraction leaves no row.
    ``max_by`` is a partial aggregate, so the changelog is combined before it is shuffled.
    """
    last = changelog.groupBy(key).agg(F.max_by(F.struct("is_add", value), F.struct(*order)).alias("_last"))
    return last.where(F.col("_last.is_add")).select(key, F.col(f"_last.{value}").alias(value))

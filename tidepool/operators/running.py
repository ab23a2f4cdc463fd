"""Running (history) aggregates: one output row per input row, in an explicit order.

A keyed stream aggregate emits its current value after every record. On a table this is a
window ``agg(v) OVER (PARTITION BY keys ORDER BY seq ROWS UNBOUNDED PRECEDING)``. Partitioning
such a window by the key alone puts every row of a key into one task, and the keys here are few
and skewed (one domain, one word, one user carry a tenth of all rows). So the order column is cut
into buckets and the work is done in two levels:

1. a window over each ``(key, bucket)``, whose size is bounded by the bucket width;
2. the total of each ``(key, bucket)``, read off the window's last row without another shuffle,
   turned into the total of all earlier buckets of the key by a window over that small table
   (one row per key and bucket);
3. a join of the two on ``(key, bucket)``. Both branches share the exchange of step 1, so the
   rows are scanned and shuffled once.

Sharing needs both branches to read the same columns. Where the rows carry others besides the key, the
order and the aggregated values, the totals are aggregated beside the scan instead: the rows are
still shuffled once, and the second scan sends only one line per key and bucket.

Sum, count, max, min and first combine this way. The bucket width comes from one summary row
(deciles and count of the order column) so that most buckets hold about ``target_rows`` rows, even
with some values far off.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

BUCKET = "_bucket"
DEFAULT_TARGET_ROWS = 1 << 20


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output name, kind (sum, count, max, min, first) and input column
    (a name or a Column; none counts rows)."""
    out: str
    how: str
    value: str | Column | None = None

    def column(self) -> Column:
        return F.lit(1) if self.value is None else F.col(self.value) if isinstance(self.value, str) else self.value


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "first": F.first}
# How bucket totals fold into "everything before": counts add up like sums; "first" keeps the earliest.
_PRIOR = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "first": F.first}


def bucket_width(df: DataFrame, order: str, target_rows: int = DEFAULT_TARGET_ROWS) -> tuple[int, int]:
    """``(low, width)`` so that buckets ``(order - low) div width`` hold about ``target_rows`` rows.

    Pass the unfiltered source table where possible: only its order column is read. The width follows the
    middle four fifths of the values, so a few far-off ones don't push all others into one bucket.
    """
    row = df.agg(F.min(order).alias("lo"), F.percentile_approx(order, [0.1, 0.9], 1000).alias("mid"),
                 F.count(order).alias("n")).first()
    if row is None or not row["n"] or row["lo"] is None:
        return 0, 1
    span = int(row["mid"][1]) - int(row["mid"][0]) + 1
    width = max(1, math.ceil(span * target_rows / (0.8 * int(row["n"]))))
    return int(row["lo"]), width


def with_bucket(df: DataFrame, order: str, low: int, width: int) -> DataFrame:
    """Bucket number of every row: ``floor((order - low) / width)`` in exact integer arithmetic."""
    offset = f"(`{order}` - {int(low)})"
    # Not nullable, so the join on it infers no extra filter that would tell otherwise equal
    # branches apart (which would stop them sharing one exchange).
    return df.withColumn(BUCKET, F.expr(f"coalesce(({offset} - pmod({offset}, {int(width)})) div {int(width)}, 0)"))


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by (value-or-default, is-null) pairs so plain equality joins them."""
    cols = []
    for i, key in enumerate(keys):
        dtype = df.schema[key].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0) if isinstance(dtype, NumericType) else None
        if default is None:
            raise TypeError(f"key {key} of type {dtype} is not supported")
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(key), default.cast(dtype))).withColumn(f"_n{i}", F.col(key).isNull())
        cols += [f"_k{i}", f"_n{i}"]
    return df, cols


def _combine(how: str, local: Column, before: Column, has_before: Column) -> Column:
    if how in ("sum", "count"):
        return F.coalesce(local + before, local, before)
    if how == "max":
        return F.greatest(local, before)
    if how == "min":
        return F.least(local, before)
    return F.when(has_before, before).otherwise(local)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
                      exclusive: bool = False, width: tuple[int, int] | None = None,
                      target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add each aggregate of ``aggs`` as a running value per key in ``order``.

    ``order[0]`` must be an integer column; later entries break ties. With ``exclusive`` the
    value covers strictly earlier rows only (NULL for a key's first row). Kinds: sum, count,
    max, min and first (the value of the key's first row).

    The rows are shuffled once, on ``(key, bucket)`` for the window, and the small table of
    earlier-bucket totals is joined back on the same keys.
    """
    keys = list(keys)
    low, step = width or bucket_width(df, order[0], target_rows)
    staged = with_bucket(df, order[0], low, step)
    staged, kcols = _null_safe_keys(staged, keys)
    # Only the surrogate keys cross the exchange, so the window branch and the totals branch
    # carry the same columns and Spark reuses one exchange for both.
    staged = staged.drop(*keys)
    part = kcols + [BUCKET]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged
    for i, a in enumerate(aggs):
        local = local.withColumn(f"_l{i}", _LOCAL[a.how](a.column()).over(upto))
        if exclusive:
            local = local.withColumn(f"_x{i}", _LOCAL[a.how](a.column()).over(before_row))
    place = F.struct(*order)
    if set(df.columns) <= {*keys, *order, *[a.value for a in aggs if isinstance(a.value, str)]}:
        totals = local.groupBy(*part).agg(*[F.max_by(f"_l{i}", place).alias(f"_t{i}") for i in range(len(aggs))])
    else:
        totals = staged.groupBy(*part).agg(*[
            (F.min_by(a.column(), place) if a.how == "first" else _LOCAL[a.how](a.column())).alias(f"_t{i}")
            for i, a in enumerate(aggs)])
    earlier = (Window.partitionBy(*kcols) if kcols else Window.partitionBy()).orderBy(BUCKET)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*part, F.count(F.lit(1)).over(earlier).alias("_e"),
                           *[_PRIOR[a.how](f"_t{i}").over(earlier).alias(f"_b{i}") for i, a in enumerate(aggs)])
    joined = local.join(totals, part, "inner")
    has_before = F.col("_e") > F.lit(0)
    out = []
    for i, a in enumerate(aggs):
        mine = F.col(f"_x{i}") if exclusive else F.col(f"_l{i}")
        out.append(_combine(a.how, mine, F.col(f"_b{i}"), has_before).alias(a.out))
    restored = {k: F.when(F.col(f"_n{i}"), F.lit(None)).otherwise(F.col(f"_k{i}")).cast(df.schema[k].dataType).alias(k)
                for i, k in enumerate(keys)}
    return joined.select(*[restored.get(c, F.col(c)) for c in df.columns], *out)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str = "total", **kw) -> DataFrame:
    """Running total of ``value`` per key, one row per input row."""
    return running_aggregate(df, keys, order, [Agg(out, "sum", value)], **kw)


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "count", **kw) -> DataFrame:
    """Running number of rows per key (1 for the first row of a key), one row per input row."""
    return running_aggregate(df, keys, order, [Agg(out, "count")], **kw)


def running_first(df: DataFrame, keys: list[str], order: str, value: str, out: str, **kw) -> DataFrame:
    """Attach the value of each key's first row in ``order`` to every row of the key."""
    return running_aggregate(df, keys, [order], [Agg(out, "first", value)], **kw)

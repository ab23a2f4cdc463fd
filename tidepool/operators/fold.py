"""Running folds with a merge function of the caller's, for what built-in running aggregates can't express.

The function must be associative: then a key's rows can be cut into buckets, as ``running`` does, so that a key
that owns a large share of the rows fills many tasks. Each bucket is first folded to one state. The states of a
key's earlier buckets give the state that a bucket starts from, and its rows are folded on from there in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidepool.operators.running import BUCKET, DEFAULT_TARGET_ROWS, bucket_width, with_bucket

Merge = Callable[[tuple, tuple], tuple]


def _steps(batches: Iterator[pa.RecordBatch], keys: int, merge: Merge) -> Iterator[tuple[pa.RecordBatch, list, list, list]]:
    """Per batch of rows sorted by key, the keys of its rows and the folded states before and after each.

    The first ``keys`` columns are the key and the last one holds a row's own state.
    """
    current, state = None, None
    for batch in batches:
        names = list(zip(*(batch.column(i).to_pylist() for i in range(keys)))) if keys else [()] * batch.num_rows
        before, after = [], []
        for name, own in zip(names, batch.column(batch.num_columns - 1).to_pylist()):
            own = tuple(own.values())
            if name != current:
                current, state = name, None
            before.append(state)
            state = own if state is None else merge(state, own)
            after.append(state)
        yield batch, names, before, after


def running_fold(df: DataFrame, keys: list[str], order: str, state: str, merge: Merge, before: str = "before",
                 after: str = "after", width: tuple[int, int] | None = None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``df`` with the folded state of each key before and after every row, in ``order``.

    The struct column ``state`` holds what a row alone amounts to. ``merge(earlier, later)`` takes and returns
    such states as tuples; it must be associative and need not be commutative. ``before`` is null for a key's first
    row. ``order`` is a unique integer column, ``width`` its buckets as ``bucket_width`` gives them.
    """
    low, step = width or bucket_width(df, order, target_rows)
    kind = df.schema[state].dataType
    arrow = to_arrow_type(kind)
    group = [*keys, BUCKET]
    bucketed = with_bucket(df, order, low, step)

    def last_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch, names, _, after_rows in _steps(batches, len(group), merge):
            ends = [i for i in range(len(names)) if i + 1 == len(names) or names[i] != names[i + 1]]
            done = [(names[i], after_rows[i]) for i in ends]
            if held is not None and (not done or done[0][0] != held[0]):
                done.insert(0, held)
            if done:
                held = done.pop()
            yield as_batch(done, batch.schema)
        if held is not None:
            yield as_batch([held], batch.schema)

    def as_batch(states: list, schema: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array([name[i] for name, _ in states], schema.field(i).type) for i in range(len(group))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([s for _, s in states], arrow)], [*group, state])

    def earlier_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, before_rows, _ in _steps(batches, len(keys), merge):
            columns = [*batch.columns[:-1], pa.array(before_rows, arrow)]
            known = pa.array([s is not None for s in before_rows])
            yield pa.RecordBatch.from_arrays(columns, [*group, state]).filter(known)

    rows = bucketed.select(*group, order, state)
    totals = (rows.repartition(*group).sortWithinPartitions(*group, order).select(*group, state)
              .mapInArrow(last_states, rows.select(*group, state).schema))
    spread = totals.repartition(*keys) if keys else totals.repartition(1)
    starts = spread.sortWithinPartitions(*group).mapInArrow(earlier_states, totals.schema)

    others = [c for c in df.columns if c not in (*keys, state)]
    empty = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others]
    whole = (bucketed.select(*group, F.lit(1).alias("_row"), *others, state)
             .unionByName(starts.select(*group, F.lit(0).alias("_row"), *empty, state)))
    schema = StructType([df.schema[c] for c in (*keys, *others, state)]).add(before, kind).add(after, kind)

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, before_rows, after_rows in _steps(batches, len(group), merge):
            kept = [batch.column(batch.schema.get_field_index(c)) for c in (*keys, *others, state)]
            table = pa.RecordBatch.from_arrays([*kept, pa.array(before_rows, arrow), pa.array(after_rows, arrow)], schema.names)
            yield table.filter(pa.compute.equal(batch.column(batch.schema.get_field_index("_row")), 1))

    return whole.repartition(*group).sortWithinPartitions(*group, "_row", order).mapInArrow(continued, schema)

"""SQL over streams: named sources as temporary views, and continuous ``INSERT INTO ... SELECT``.

Spark SQL parses and plans the statement; the only text handled here is the split of the
statement into its target name and its query, so the query can run as a stream into the sink
declared under that name.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.streaming.runner import run_available

_INSERT = re.compile(r"^\s*insert\s+into\s+([A-Za-z_][A-Za-z0-9_]*)\s+(select\b.*)$", re.IGNORECASE | re.DOTALL)


@dataclass
class SourceSpec:
    """A stream source declared by name, format, path, schema and options, plus optional decoding."""
    name: str
    format: str
    path: str
    schema: StructType
    options: dict = field(default_factory=dict)
    decode: Callable[[DataFrame], DataFrame] | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format).schema(self.schema)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        df = reader.load(self.path)
        return self.decode(df) if self.decode else df


@dataclass
class SinkSpec:
    """A table sink declared by name, format, path, schema and options.

    With a schema, the columns of a query go to those of the sink by position, as in SQL, and are widened to
    their types. A query with other types or another number of columns is refused before it starts.
    """
    name: str
    format: str
    path: str
    options: dict = field(default_factory=dict)
    schema: StructType | None = None

    def fit(self, rows: DataFrame) -> DataFrame:
        if self.schema is None:
            return rows
        if len(rows.columns) != len(self.schema):
            raise ValueError(f"{self.name} has {len(self.schema)} columns, the query gives {len(rows.columns)}")
        return rows.toDF(*self.schema.names).to(self.schema)


def register_stream(df: DataFrame, name: str) -> DataFrame:
    """Expose a (streaming) DataFrame to SQL under ``name``; queries over it stay streaming."""
    df.createOrReplaceTempView(name)
    return df


def run_insert(spark: SparkSession, statement: str, sources: list[SourceSpec], sinks: list[SinkSpec],
               checkpoint: str):
    """Run ``INSERT INTO <sink> SELECT ...`` over the declared sources until the input is consumed."""
    match = _INSERT.match(statement)
    if not match:
        raise ValueError("expected INSERT INTO <table> SELECT ...")
    target, query = match.group(1), match.group(2)
    by_name = {s.name.lower(): s for s in sinks}
    if target.lower() not in by_name:
        raise ValueError(f"no sink declared as {target}")
    sink = by_name[target.lower()]
    for src in sources:
        register_stream(src.open(spark), src.name)
    return run_available(sink.fit(spark.sql(query)), checkpoint, sink_path=sink.path, fmt=sink.format, options=sink.options)

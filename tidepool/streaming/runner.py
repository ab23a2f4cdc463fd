"""Running streaming queries, and state carried between micro-batches.

Several jobs need one output per input record, or an unfinished group kept across batches, which
streaming aggregations cannot give (they emit once per key per batch, and streams refuse ``OVER``
windows). Those jobs run inside ``foreachBatch``: each micro-batch is an ordinary DataFrame, so
the batch operators apply unchanged, seeded by the state the previous batch left.

``BatchCarry`` keeps that state as one table version per batch id (``batch_id=N`` holds the state
after batch N, complete once its marker file exists, which is written last). A replayed batch reads
the version before it and overwrites its own, so replays change nothing and a resumed query continues
from the last committed batch. Of the versions that a run writes, it keeps the last two.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folders were written completely."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)):
            ids.append(int(name[len("batch_id="):]))
    return sorted(ids)


class BatchCarry:
    """State handed from one micro-batch to the next, as versioned Parquet folders."""

    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = schema
        self.written: list[int] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """State left by the latest committed batch before ``batch_id`` (None at the start)."""
        ids = [i for i in committed_batches(spark, self.root) if i < batch_id]
        if not ids:
            return None
        return spark.read.schema(self.schema).parquet(os.path.join(self.root, f"batch_id={ids[-1]}"))

    def latest(self, spark: SparkSession) -> DataFrame | None:
        ids = committed_batches(spark, self.root)
        if not ids:
            return None
        return spark.read.schema(self.schema).parquet(os.path.join(self.root, f"batch_id={ids[-1]}"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder = os.path.join(self.root, f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(folder)
        marker, fs = _fs(df.sparkSession, os.path.join(folder, COMMITTED))
        fs.create(marker, True).close()
        self.written = [i for i in self.written if i != batch_id] + [batch_id]
        while len(self.written) > 2:
            old, fs = _fs(df.sparkSession, os.path.join(self.root, f"batch_id={self.written.pop(0)}"))
            fs.delete(old, True)


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, output_mode: str = "append", fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumable from ``checkpoint``.

    Either ``process`` runs per micro-batch (``foreachBatch``) or rows go to a file sink at
    ``sink_path`` (exactly-once through the sink's own log), written with ``options``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if process is not None:
        writer = writer.foreachBatch(process).outputMode(output_mode)
    else:
        writer = writer.format(fmt).options(**(options or {})).option("path", sink_path).outputMode(output_mode)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query

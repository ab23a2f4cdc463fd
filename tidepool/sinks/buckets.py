"""Tables that change by key, where a batch rewrites only the parts that it touches.

Rows are spread over a fixed number of buckets by a hash of their key, one folder each. A batch reads the buckets
of its own keys, merges, and replaces those. The merged buckets are written aside first: if a job stops while it
replaces them, the repeated batch puts the same ones in place. So a repeated batch changes nothing, whether its merge
adds up or takes the latest.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.runner import BatchCarry, committed_batches

BUCKET = "bucket"


class BucketTable:
    """A table under ``root`` whose rows are found by ``keys``, columns of ``schema`` that may be null.

    ``buckets`` must stay the same for the life of the table. A bucket should fit a few tasks: count one per
    few hundred megabytes expected.
    """

    def __init__(self, root: str, schema: str, keys: list[str], buckets: int = 16):
        self.path, self.schema, self.keys, self.buckets = os.path.join(root, "current"), schema, keys, buckets
        self.merged = BatchCarry(os.path.join(root, "merged"), f"{schema}, {BUCKET} int")

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> list[int]:
        """Put ``changes`` (columns as in ``schema``) into the table; returns the buckets it rewrote.

        ``combine`` takes the old and new rows of whole keys together and returns one row per key.
        """
        spark = changes.sparkSession
        if batch_id not in committed_batches(spark, self.merged.root):
            placed = changes.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
            touched = [r[0] for r in placed.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
            known = self._stored(spark)
            both = changes if known is None else known.where(F.col(BUCKET).isin(touched)).drop(BUCKET).unionByName(changes)
            rows = combine(both).withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
            self.merged.write(rows.repartition(BUCKET), batch_id)
        rows = spark.read.schema(self.merged.schema).parquet(os.path.join(self.merged.root, f"batch_id={batch_id}"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
        return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(self.path)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The table as it is; empty before the first batch."""
        known = self._stored(spark)
        return spark.createDataFrame([], self.schema) if known is None else known.drop(BUCKET)

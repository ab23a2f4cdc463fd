"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is quantised by the quantiles of all rows, a row's codes give its index on the
curve, and the rows in curve order are cut into runs of equal length. Neighbours on the curve are
close in every dimension, so a filter on any of them touches few shards and, within a shard, few
files. Ranks come from a range-partitioned copy: one count per partition, no global sort in a task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table

BITS = 5


def hilbert_index(codes: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of each row of ``codes`` (rows x dimensions, below 2**bits).

    Skilling's transform: undo the excess rotations from the highest bit down, Gray-encode, and
    interleave the bits of the axes.
    """
    axes = [codes[:, i].astype(np.int64) for i in range(codes.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(axes)):
            set_ = (axes[i] >> bit & 1).astype(bool)
            swap = np.where(set_, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(set_, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(codes), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(codes), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> bit & 1)
    return index


def text_edges(rows: DataFrame, column: str) -> list[bytes]:
    """The texts that part ``column`` into 2**BITS equal shares, compared as a whole; null counts as empty.

    Distinct texts are counted and sorted by Spark; only those at an edge reach the driver.
    """
    counts = rows.groupBy(F.coalesce(F.col(column), F.lit("")).alias("text")).agg(F.count("*").alias("n"))
    ranged = materialise(counts.repartitionByRange("text").withColumn("_part", F.spark_partition_id()), "texts")
    sizes = ranged.groupBy("_part").agg(F.sum("n").alias("size"))
    before = sizes.select("_part", (F.sum("size").over(Window.orderBy("_part")) - F.col("size")).alias("_before"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy("_part").orderBy("text"))
    passed = ranged.join(F.broadcast(before), "_part").withColumn("upto", upto).select("text", F.expr(
        f"(upto * {1 << BITS}L) div {total}L - ((upto - n) * {1 << BITS}L) div {total}L").alias("edges"))
    found = sorted((r["text"].encode(), r["edges"]) for r in passed.where("edges > 0").collect())
    return [text for text, edges in found for _ in range(edges)][:(1 << BITS) - 1]


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, order: Sequence[str]) -> DataFrame:
    """``rows`` plus shard and slot: runs of the curve whose lengths differ by one at most.

    ``dimensions`` are numeric or text columns (null counts as the smallest value); ``order`` breaks ties on
    the curve. ``rows`` is read several times and must be stable, as a written table is.
    """
    quantiles = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    texts = {d: text_edges(rows, d) for d in dimensions if rows.schema[d].dataType == StringType()}
    cuts = rows.agg(F.count("*"), *[F.percentile_approx(F.coalesce(F.col(d), F.lit(-1.0)), quantiles, 10_000).alias(d)
                                    for d in dimensions if d not in texts]).first()
    edges = {d: np.array(cuts[d] if cuts[d] is not None else [], float) for d in dimensions if d not in texts}
    columns = rows.columns

    def codes_of(d: str, values: pa.Array) -> np.ndarray:
        if d not in texts:
            return np.searchsorted(edges[d], values.cast(pa.float64()).fill_null(-1.0).to_numpy())
        coded = values.fill_null("").dictionary_encode()
        codes = np.array([bisect_left(texts[d], text.encode()) for text in coded.dictionary.to_pylist()], np.int64)
        return codes[coded.indices.to_numpy()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [codes_of(d, batch.column(columns.index(d))) for d in dimensions]
            curve = hilbert_index(np.stack(codes, axis=1), BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], [*columns, "_curve"])

    schema = rows.withColumn("_curve", F.lit(0).cast("bigint")).schema
    keys = ["_curve", *order]
    total = rows.count()
    parts = max(shards, -(-total // 1_000_000))
    ranged = materialise(rows.mapInArrow(place, schema).repartitionByRange(parts, *keys)
                         .withColumn("_part", F.spark_partition_id()), "curve")
    sizes = ranged.groupBy("_part").count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    rank = F.col("_before") - 1 + F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    return (ranged.join(F.broadcast(before), "_part").withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"cast((_rank * {shards}) div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
            .select(*columns, "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Documents in shards of equal row counts along language, source and size."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = materialise(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
        "lang", "source"), "sizes")
    placed = hilbert_shards(rows, ["lang", "source", "size"], shards, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

"""A text-quality classifier: boosted trees over statistics of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import boosting
from tidepool.sources.tables import read_table

SAMPLE = 20_000      # labelled documents used for training, at most
THRESHOLD = 0.3
MARKS = "#*$%&|<>!?.,;:-"


def statistics(text: bytes) -> list[float]:
    """Shares of character kinds, word and line repetition, and sizes. An empty text has all zeros."""
    if not text:
        return [0.0] * (14 + len(MARKS))
    size = len(text)
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    pairs = set(zip(words, words[1:]))
    capitals = bytes_[65:91].sum()
    return [np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)), size / n, len(set(words)) / n,
            stutter / n, len(pairs) / n, len(set(lines)) / max(len(lines), 1), max(map(len, words), default=0) / 10,
            capitals / size, bytes_[97:123].sum() / size, bytes_[48:58].sum() / size, bytes_[128:].sum() / size,
            capitals / max(bytes_[97:123].sum(), 1), *(bytes_[ord(c)] / n for c in MARKS)]


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t.as_py() or b"") for t in texts], np.float64).reshape(len(texts), 14 + len(MARKS))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosting.Forest:
    """Trees for ``labels`` (doc_id, quality), learnt from at most ``sample`` rows in order of a hash of the id.

    Only the statistics of those documents reach the driver.
    """
    chosen = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(_matrix(batch.column(2))), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    found = sorted(rows.select("doc_id", "quality", "body").mapInArrow(run, "doc_id bigint, quality int, x array<double>").collect())
    x = np.array([r["x"] for r in found]).reshape(len(found), 14 + len(MARKS))
    return boosting.fit(x, np.array([r["quality"] for r in found], float))


def score(df: DataFrame, forest: boosting.Forest, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the probability that each whole text is good; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.score(_matrix(batch.column(1))))], [key, "score"])

    rows = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of training."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    forest = train(documents, labels.where(~held_out))
    return score(documents, forest).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                           (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Token ids of a text column, and digests that prove an exact round trip."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import ByteBpe, byte_bpe, joined, vocabulary_path
from tidepool.sources.tables import read_table


def encode_column(df: DataFrame, bpe: ByteBpe, text: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with an array column of token ids; a null text has no ids. ``out`` replaces a column of that name."""
    kept = [c for c in df.columns if c != out]
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).withColumn(out, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = bpe.encode(batch.column(batch.schema.get_field_index(text)))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), lists], [*kept, out])

    return df.withColumn(text, F.make_valid_utf8(text)).mapInArrow(run, schema)


def round_trip(df: DataFrame, bpe: ByteBpe, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text encoded and its ids decoded again: ``key``, n_tokens, ids_sha256, decoded_sha256.

    The first digest is of the decimal ids joined by commas, the second of the decoded text in
    UTF-8. Null texts count as empty; rows with equal or null keys each give their own row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = bpe.encode(batch.column(1))
            listed = [hashlib.sha256(x[1:]).hexdigest() for x in joined(bpe.decimals, ids, ends)]
            decoded = [hashlib.sha256(x).hexdigest() for x in bpe.decode(ids, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = df.select(F.col(key), F.make_valid_utf8(text).alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again."""
    return round_trip(read_table(spark, folder, "documents"), byte_bpe(vocabulary_path()))

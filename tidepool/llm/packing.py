"""Best-fit packing of token sequences into training sequences of fixed length.

Documents longer than a sequence are cut into pieces; every piece then goes into the sequence
whose free space fits it best. Pieces of equal length are interchangeable, and so are sequences
with equal gaps, so the matching runs over at most ``size`` length classes, whatever the number of
documents: pieces are ranked within their length class by a distributed two-level count, and each
round matches one class of pieces with the successor of its length among the sorted gaps, hands
out places by rank and puts the smaller gaps back. Only the class counts reach the driver; the
places travel back as a small table of rank ranges.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.bpe import ByteBpe, byte_bpe, vocabulary_path
from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table

ROWS_PER_RANK_GROUP = 200_000


def token_pieces(df: DataFrame, bpe: ByteBpe, size: int, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Pieces of each document's ids plus ``end_id``: key, piece, start, length, ids_crc32.

    Only documents longer than ``size`` are cut; all their pieces but the first are full. A null
    text is empty and gives one piece holding ``end_id`` alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = bpe.encode(batch.column(1))
            ids, tail = ids.astype("<u4"), np.array([end_id], "<u4")
            doc, piece, start, length, crc = [], [], [], [], []
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                total = b - a + 1
                cut, number = (total - 1) % size + 1, 0
                first = 0
                while first < total:
                    data = ids[a + first:min(a + cut, b)].tobytes() + (tail.tobytes() if cut == total else b"")
                    doc.append(i), piece.append(number), start.append(first), length.append(cut - first)
                    crc.append(zlib.crc32(data))
                    first, cut, number = cut, cut + size, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                [key, "piece", "start", "length", "ids_crc32"])

    rows = df.select(F.col(key), F.make_valid_utf8(text).alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def match_classes(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as (length, first rank, last rank + 1, first sequence, offset).

    Pieces of one length go to consecutive sequences of one gap. Long classes come first; a class
    takes the smallest gap that holds it, as often as such a gap exists, and then opens sequences.
    """
    groups: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count)
    gaps: list[int] = []
    places, opened = [], 0
    for length in sorted((x for x in counts if counts[x]), reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = groups[gap].pop()
            else:
                gap, first, count = size, opened, -(-left // (size // length))
                opened += count
            used = min(count, left)
            places.append((length, rank, rank + used, first, size - gap))
            rank += used
            for new, start, number in ((gap - length, first, used), (gap, first + used, count - used)):
                if number and new:
                    if not groups.setdefault(new, []) and new not in gaps:
                        insort(gaps, new)
                    groups[new].append((start, number))
            if gap in groups and not groups[gap]:
                del groups[gap]
                gaps.remove(gap)
    return places


def pack(pieces: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """``pieces`` (with key, piece and length) plus sequence_id and offset, gapless from 0.

    ``pieces`` is read twice and must be stable, as a written table is.
    """
    groups = F.greatest(F.lit(1), F.lit(pieces.count()) / ROWS_PER_RANK_GROUP).cast("int")
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece", "start"), groups))
    sizes = keyed.groupBy("length", "_group").count()
    before = sizes.select("length", "_group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        match_classes(totals, size), "length bigint, _from bigint, _to bigint, _first bigint, offset bigint")
    ranked = (keyed.join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_before") - 1 + F.row_number().over(
                  Window.partitionBy("length", "_group").orderBy(key, "piece"))))
    return (ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, folder: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most ``size`` tokens."""
    return pack_texts(read_table(spark, folder, "documents"), size, end_id)


def pack_texts(docs: DataFrame, size: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of all texts with their places; the token ids are computed once."""
    pieces = token_pieces(docs, byte_bpe(vocabulary_path()), size, end_id)
    return pack(materialise(pieces, "pieces"), size)

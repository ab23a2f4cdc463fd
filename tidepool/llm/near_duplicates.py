"""Near-duplicate documents by weighted Jaccard similarity of TF-IDF shingles.

A shingle is five consecutive words. It weighs more the rarer it is among all documents and the
more often the document repeats it. Improved consistent weighted sampling draws from each document
samples that two documents share with a probability equal to their weighted Jaccard similarity;
bands of four samples name the candidates. Candidates are then compared by all their shingles. The
weighted or the plain similarity has to reach the threshold: where very many documents share a text,
its shingles weigh so little that the weighted one alone would refuse near copies.

Copies of a text are compared once, under the smallest id. The documents of a band name are compared
with up to about 256 of them, and similar ones join one group, which settles every smaller band name.
In larger ones, each document outside the largest group is then compared with all others, block by
block. So no candidate pair between groups goes unchecked, while a large group of copies costs a
bounded number of comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.repeats import BASES
from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table

WORDS = 5
BANDS, ROWS = 14, 4
CELLS = 1 << 19          # counters of document frequency
COMMON = 0.002           # share of documents below which a shingle has full weight
DRAWS = 1 << 16
LEVELS = 64              # weights are powers of 2 ** 0.25
SLICE_BYTES = 1 << 19
SEEKERS = 256            # documents that all others of a band name are compared with at first
BLOCK = 1024             # documents on each side of a block of comparisons
FOLDED = 8192            # columns that shingles are folded into to rule pairs out
WEIGHTS = np.exp2(np.arange(LEVELS) / 4)
_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: index of the text, 44-bit shingle id, occurrences.

    Words are runs of letters and digits. A text of fewer than five words has one shingle of them all.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.r_[False, _WORD[data], False]
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    power = np.full(len(data) + 1, BASES[0], np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])]
    inverse = np.full(len(data) + 1, pow(BASES[0], -1, 2**64), np.uint64)
    inverse[0] = 1
    word = _mix((total[end] - total[start]) * np.multiply.accumulate(inverse)[start])
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    owner = np.searchsorted(bounds, start, "right") - 1
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    padded = np.r_[word, np.zeros(WORDS, np.uint64)]
    place = np.arange(len(word)) - first[owner]
    value = np.zeros(len(word), np.uint64)
    for i in range(WORDS):
        value = value * np.uint64(BASES[1]) + np.where(place + i < count[owner], padded[i:len(word) + i], np.uint64(i))
    full = (place + WORDS <= count[owner]) | (place == 0)
    key = np.uint64(1 << 44) * owner[full].astype(np.uint64) + (_mix(value[full]) >> np.uint64(20))
    key, times = np.unique(key, return_counts=True)
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1), times


def slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of bounded size, each with the index of its first."""
    part, first, size = [], 0, 0
    for i, text in enumerate(column):
        text = text.as_py() or b""
        if part and (size + len(text) > SLICE_BYTES or len(part) >= 1 << 19):
            yield first, part
            part, first, size = [], i, 0
        part.append(text)
        size += len(text)
    if part:
        yield first, part


class ShingleWeights:
    """Weight level of a shingle, from how many documents hold one of its counter.

    The weight is (1 + log2 of the occurrences) times an IDF between 1 and 2: 2 for a shingle in fewer
    than ``common`` of the documents, 1 for one in all. Bounded so, the shingles that thousands of
    copies share still outweigh the few in which they differ.
    """

    def __init__(self, counts: np.ndarray, documents: int):
        common = min(0.5, max(COMMON, 4 * counts.sum() / CELLS / max(documents, 1)))
        share = np.clip(counts / max(documents, 1), common, 1)
        self.idf = (1 + np.log(1 / share) / np.log(1 / common)).astype(np.float32)

    def levels(self, shingle: np.ndarray, times: np.ndarray) -> np.ndarray:
        weight = (1 + np.log2(times)) * self.idf[(shingle % np.uint64(CELLS)).astype(np.int64)]
        return np.minimum(np.rint(4 * np.log2(weight)), LEVELS - 1).astype(np.uint8)


def sampling_tables(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """For each weight level and draw: the order of ln a, and the quantised step t.

    r and c are Gamma(2, 1) and b is uniform; t = floor(ln S / r + b), ln a = ln c - r (t - b + 1).
    """
    rng = np.random.default_rng(seed)
    r, c, b = rng.gamma(2, 1, DRAWS), rng.gamma(2, 1, DRAWS), rng.random(DRAWS)
    log_weight = np.arange(LEVELS)[:, None] * np.log(2) / 4
    t = np.floor(log_weight / r + b)
    log_a = np.log(c) - r * (t - b + 1)
    order = np.searchsorted(np.unique(log_a), log_a)
    return order.astype(np.uint32), t.astype(np.int64).astype(np.uint32)


def band_names(owner: np.ndarray, shingle: np.ndarray, level: np.ndarray, texts: int,
               tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Band names of each text (texts x BANDS); rows of texts without shingles stay 0."""
    order, step = (t.ravel() for t in tables)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
    base = level.astype(np.int64) * DRAWS
    out = np.zeros((texts, BANDS), np.uint64)
    for band in range(BANDS):
        name = np.full(len(first), band + 1, np.uint64)
        for row in range(ROWS):
            drawn = _mix(shingle + np.uint64((band * ROWS + row + 1) * 0x9E3779B97F4A7C15 % 2**64))
            entry = base + (drawn >> np.uint64(48)).astype(np.int64)
            ident = (drawn + step[entry] * np.uint64(0x85EBCA6B)) & np.uint64(0xFFFFFFFF)
            best = np.minimum.reduceat((order[entry].astype(np.uint64) << np.uint64(32)) | ident, first) if len(first) else ident
            name = _mix(name * np.uint64(BASES[1]) + (best & np.uint64(0xFFFFFFFF)))
        out[owner[first], band] = name
    return out


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Documents per counter, over all rows of ``texts`` (one binary column).

    Each task sums into one array of fixed size and sends the counters it used. They are summed in 16
    parts, so what is shuffled and collected does not depend on the vocabulary.
    """
    parts = 16

    def packed(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        used = [np.flatnonzero(t) for t in totals.values()]
        return pa.RecordBatch.from_arrays([
            pa.array(list(totals), pa.int32()), pa.array([u.astype("<u4").tobytes() for u in used], pa.binary()),
            pa.array([t[u].tobytes() for t, u in zip(totals.values(), used)], pa.binary())], ["part", "cells", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                total += np.bincount((shingles(part)[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield packed(dict(enumerate(total.reshape(parts, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, counts in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                total = totals.setdefault(part, np.zeros(CELLS // parts, np.int64))
                total[np.frombuffer(cells.as_buffer(), "<u4")] += np.frombuffer(counts.as_buffer(), np.int64)
        yield packed(totals)

    kind = "part int, cells binary, counts binary"
    rows = texts.mapInArrow(count, kind).repartition(parts, "part").mapInArrow(add, kind).collect()
    out = np.zeros((parts, CELLS // parts), np.int64)
    for row in rows:
        out[row["part"], np.frombuffer(row["cells"], "<u4")] += np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted or plain Jaccard similarity, the larger one, of two documents given as (sorted shingles, levels)."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    x, y = WEIGHTS[a[1]], WEIGHTS[b[1]]
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    same = b[0][at] == a[0]
    shared, count = (np.minimum(x, y[at]) * same).sum(), same.sum()
    return float(max(shared / (x.sum() + y.sum() - shared), count / (len(x) + len(y) - count)))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that follow each other with equal first two columns."""
    held, last = [], None
    for batch in batches:
        x, y = (batch.column(i).to_numpy() for i in (0, 1))
        cut = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]), True]) if len(x) else []
        for start, end in zip(cut, cut[1:]):
            if held and last != (x[start], y[start]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = x[start], y[start]
    if held:
        yield pa.Table.from_batches(held)


def similar_groups(rows: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Pairs of groups that hold similar documents, enough of them to connect all such groups.

    Rows that seek are compared with rows that are sought. With many rows, matrix products first rule
    pairs out, one for each similarity: the product of the roots of two weights is at least the smaller
    one, and folding the shingles into fewer columns can only add to it.
    """
    group, seeks, sought = (rows[c].to_numpy() for c in ("group", "seeks", "sought"))
    if (group == group[0]).all():
        return []
    sets = []
    for ids, levels in zip(rows["shingles"], rows["levels"]):
        ids = np.frombuffer(ids.as_buffer(), "<u4")
        fresh = np.r_[True, ids[1:] != ids[:-1]]
        sets.append((ids[fresh], np.frombuffer(levels.as_buffer(), np.uint8)[fresh]))
    left, right = np.flatnonzero(seeks), np.flatnonzero(sought)
    maybe = group[left][:, None] != group[right]
    if maybe.size > 64:
        close = np.zeros_like(maybe)
        for weights in (WEIGHTS, np.ones(LEVELS)):
            size, roots = np.array([weights[w].sum() for _, w in sets]), np.sqrt(weights)
            folded = np.zeros((len(sets), FOLDED), np.float32)
            for line, (ids, w) in zip(folded, sets):
                line += np.bincount(ids % FOLDED, roots[w], FOLDED)
            close |= folded[left] @ folded[right].T >= threshold / (1 + threshold) * (size[left][:, None] + size[right]) * 0.9999
        maybe &= close
    joined: dict[int, int] = {}

    def root(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    pairs = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(maybe))):
        i, j = int(left[i]), int(right[j])
        a, b = root(int(group[i])), root(int(group[j]))
        if a != b and similarity(sets[i], sets[j]) >= threshold:
            joined[max(a, b)] = min(a, b)
            pairs.append((int(group[i]), int(group[j])))
    return pairs


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Group of each row: key, component (smallest key of the group) and kept (the row is that one).

    Rows with a null key are left out. Null texts and texts without words are alike to nothing. ``key``
    must be an integer; of repeated keys one row is returned.
    """
    spark = df.sparkSession
    source = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary").alias("body"))
    counts = document_frequencies(source.select("body"))
    weights, tables = ShingleWeights(counts, source.count()), sampling_tables()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                owner, shingle, times = shingles(part)
                names = band_names(owner, shingle, weights.levels(shingle, times), len(part), tables).view(np.int64)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), batch.column(2).slice(first, len(part)),
                                                  pa.ListArray.from_arrays(ends, pa.array(names.ravel()))], ["id", "digest", "bands"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                owner, shingle, times = shingles(part)
                level = weights.levels(shingle, times)
                cut = np.searchsorted(owner, np.arange(len(part) + 1)).tolist()
                short = (shingle >> np.uint64(12)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array([short[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                     pa.array([level[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], ["id", "shingles", "levels"])

    rows = materialise(source.withColumn("digest", F.unhex(F.md5("body"))).mapInArrow(sketch, "id bigint, digest binary, bands array<bigint>"), "sketches")
    worded = rows.where("bands[0] <> 0")
    texts = worded.groupBy("digest").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    members = materialise(texts.select("first", F.explode("bands").alias("band")), "bands")
    several = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    label = materialise(members.join(several, "band").select("band", "first", F.col("first").alias("group")), "candidates")
    wanted = label.select(F.col("first").alias("id")).distinct()
    sets = materialise(source.join(wanted, "id").dropDuplicates(["id"]).mapInArrow(collect, "id bigint, shingles binary, levels binary"), "sets")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            pairs = similar_groups(run, threshold)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], ["a", "b"])

    def merged(rows: DataFrame) -> DataFrame:
        """``label`` after joining the groups of all similar pairs of a seeker and a document of its band.

        ``rows`` has the columns of ``label``, n (documents of the band), seekers (how many of them seek)
        and seeks. Seekers and documents are dealt into blocks, and each two blocks meet in one cell.
        """
        block = F.xxhash64("first")
        dealt = rows.join(sets, rows["first"] == sets["id"]).withColumns({
            "across": F.ceil(F.col("n") / BLOCK), "down": F.ceil(F.col("seekers") / BLOCK)}).withColumns({
                "column": F.pmod(block, "across"), "row": F.when(F.col("seeks"), F.pmod(block, "down"))})
        cells = F.expr("""array_union(transform(sequence(0, down - 1), r -> r * across + column),
            if(seeks, transform(sequence(0, across - 1), c -> row * across + c), array()))""")
        sent = dealt.withColumn("cell", F.explode(cells)).select(
            "band", "cell", "first", "group", F.expr("seeks and cell div across = row").alias("seeks"),
            F.expr("cell % across = column").alias("sought"), "shingles", "levels")
        links = sent.repartition("band", "cell").sortWithinPartitions("band", "cell").mapInArrow(meet, "a bigint, b bigint")
        groups = connected_components(links)
        return materialise(label.join(groups, label["group"] == groups["node"], "left").select(
            "band", "first", F.coalesce("component", "group").alias("group")), "groups")

    sizes = label.groupBy("band").agg(F.count("*").alias("n"))
    label = merged(label.join(sizes, "band").withColumns({
        "seekers": F.least("n", F.lit(SEEKERS)), "seeks": F.pmod(F.xxhash64("first", "band"), F.ceil(F.col("n") / SEEKERS)) == 0}))
    mains = label.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where(f"n > {SEEKERS} and n > main.n")
    if not mains.isEmpty():
        label = merged(label.join(mains, "band").select(
            "band", "first", "group", "n", F.expr("n - main.n").alias("seekers"), F.expr("group <> main.group").alias("seeks")))
    groups = label.groupBy("first").agg(F.min("group").alias("group"))
    named = worded.join(texts.select("digest", "first"), "digest").select("id", "first")
    grouped = named.join(groups, "first", "left").select("id", F.coalesce("group", "first").alias("component"))
    alone = rows.where("bands[0] = 0").select("id", F.col("id").alias("component"))
    return grouped.union(alone).groupBy("id").agg(F.min("component").alias("component")).select(
        F.col("id").alias(key), "component", (F.col("id") == F.col("component")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of each group stays, with all its columns.

    Rows without an id belong to no group and all stay.
    """
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")

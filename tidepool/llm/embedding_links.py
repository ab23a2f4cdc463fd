"""Exact cosine links between embeddings by a dual traversal of a cover tree.

On unit vectors a cosine threshold is a distance. The top of the tree comes from a farthest-first
walk through a bounded sample, whose centres form nested levels of halving radii; every vector then
belongs to its nearest leaf, and the radii are measured over all vectors. The traversal compares
nodes of equal level and drops a pair as soon as its centres are further apart than both radii and the
link distance together. Vectors of the surviving leaf pairs meet in blocks of bounded size, where
matrix products find the links. The bounds are exact, so no link is lost.

Each pair of blocks is sent to one task, so the larger the blocks, the fewer times a vector travels. A
task keeps only the first block of a pair and takes the second one piece by piece.

Equal vectors are compared once. A task returns, for each vector, the number of its links and one
neighbour that spans its group there, never the pairs themselves. High-dimensional vectors without
clusters prune badly: then most blocks meet, and the work grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table

BLOCK = 8192        # vectors of a leaf that are kept while others pass by
PIECE = 2048        # vectors that pass by at once
SAMPLE = 8192       # vectors the top of the tree is built from
LEAVES = 1024
SLACK = 1e-4        # rounding allowance of single precision, and of the bounds


class CoverTree:
    """Centres in farthest-first order. Level n holds those further than 2 ** (1 - n) from all before."""

    def __init__(self, sample: np.ndarray, leaves: int):
        order, gaps = [0], [2.0]
        far = np.linalg.norm(sample - sample[0], axis=1)
        while len(order) < min(leaves, len(sample)) and far.max() > SLACK:
            order.append(int(far.argmax()))
            gaps.append(float(far.max()))
            far = np.minimum(far, np.linalg.norm(sample - sample[order[-1]], axis=1))
        self.centres = sample[order]
        level = np.maximum(np.ceil(1 - np.log2(np.minimum(gaps, 2.0))), 1).astype(int)
        level[0] = 0  # the only root, even if another centre is exactly opposite
        self.sizes = [int((level <= n).sum()) for n in range(level.max() + 1)]  # centres of each level

    def near_leaves(self, radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Leaf pairs that may hold vectors within ``reach``, given each leaf's measured radius."""
        between = np.linalg.norm(self.centres[:, None] - self.centres[None], axis=2)
        parents, covers, bounds = [], [], radii
        for size in [*self.sizes[-2::-1]]:  # from the leaves up: every centre hangs on its nearest one above
            covers.append(bounds)
            parent = between[:len(bounds), :size].argmin(axis=1)
            parents.append(parent)
            above = np.zeros(size)
            np.maximum.at(above, parent, np.where(bounds >= 0, between[np.arange(len(bounds)), parent] + bounds, -1))
            bounds = above
        covers.append(bounds)
        pairs = np.array([(0, 0)])
        for depth in range(len(self.sizes)):
            radius = covers[-1 - depth]
            if depth:
                parent = parents[-depth]
                children = [np.flatnonzero((parent == p) & (radius >= 0)) for p in range(self.sizes[depth - 1])]
                pairs = np.concatenate([np.zeros((0, 2), int)] + [
                    np.stack([np.repeat(children[a], len(children[b])), np.tile(children[b], len(children[a]))], axis=1) for a, b in pairs])
                pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            a, b = pairs.T
            pairs = pairs[between[a, b] <= radius[a] + radius[b] + reach + SLACK]
        return [tuple(map(int, p)) for p in pairs]


def roots(count: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of every a[i] and b[i]; the smallest member is the root."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of unit length, shorter ones filled with zeros; unusable ones are rows of zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten()  # without those of null vectors
    given = np.arange(size) < lengths[:, None]
    out = np.zeros((len(vectors), size))
    out[given] = values.to_numpy(zero_copy_only=False)  # a null value becomes NaN
    top = np.abs(out).max(axis=1, initial=0, keepdims=True)
    usable = np.isfinite(top) & (top > 0)
    out = np.divide(out, top, out=np.zeros_like(out), where=usable)
    return np.divide(out, np.linalg.norm(out, axis=1, keepdims=True), out=out, where=usable)


class Vectors(NamedTuple):
    """Distinct vectors with their number of copies; ``single`` has them in single precision."""

    ids: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    single: np.ndarray


def _vectors(parts: list[pa.RecordBatch]) -> Vectors:
    """The rows of ``parts``, which have columns id, copies and unit."""
    ids, copies = (np.concatenate([p[name].to_numpy() for p in parts]) for name in ("id", "copies"))
    unit = _matrix([u for p in parts for u in p["unit"].to_pylist()])
    return Vectors(ids, copies, unit, unit.astype(np.float32))


def _matrix(rows: list[bytes]) -> np.ndarray:
    """Stored unit vectors as rows."""
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def linked_vectors(df: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links of each row by cosine: key, n_links, component_id (smallest linked key), kept.

    Vectors that are null or zero, or hold nulls or non-finite numbers, link with nothing. Shorter
    vectors count as filled with zeros. Rows with a null key are left out.
    """
    size = df.agg(F.max(F.size(vector))).first()[0] or 1
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column(1), max(size, 1))
            good = unit.any(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([u.tobytes() if g else None for u, g in zip(unit, good)], pa.binary())], ["id", "unit"])

    rows = materialise(df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), vector)
                       .mapInArrow(normalise, "id bigint, unit binary").withColumn("digest", F.unhex(F.md5("unit"))), "units")
    distinct = materialise(rows.where("unit is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "distinct")
    total = distinct.count()
    sample = [r["unit"] for r in distinct.orderBy("digest").select("unit").limit(SAMPLE).collect()]
    tree = CoverTree(_matrix(sample), max(1, min(LEAVES, -(-total // BLOCK)))) if total else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch.column(2).to_pylist())
            cosine = unit @ tree.centres.T
            leaf = cosine.argmax(axis=1)
            away = np.linalg.norm(unit - tree.centres[leaf], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32)), pa.array(away)], ["id", "copies", "unit", "leaf", "away"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, pair = None, None
        for (a, b, second), parts in groupby(_pieces(batches), lambda p: tuple(p[c][0].as_py() for c in ("a", "b", "second"))):
            if not second:
                kept, pair = _vectors([*parts]), (a, b)
                if a == b:
                    yield _links(kept, kept, threshold)
            elif pair == (a, b):
                yield from (_links(kept, _vectors([part]), threshold) for part in parts)

    if total:
        placed = materialise(distinct.select("id", "copies", "unit").mapInArrow(assign, "id bigint, copies bigint, unit binary, leaf int, away double"), "leaves")
        radii, blocks = np.full(len(tree.centres), -1.0), np.zeros(len(tree.centres), int)
        for r in placed.groupBy("leaf").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
            radii[r["leaf"]], blocks[r["leaf"]] = r["radius"], -(-r["n"] // BLOCK)
        leaf, other = np.array(tree.near_leaves(radii, reach), np.int32).T
        near = df.sparkSession.createDataFrame(pa.table({"leaf": leaf, "other": other}))
        leaves = F.broadcast(df.sparkSession.createDataFrame(pa.table({
            "leaf": np.arange(len(blocks), dtype=np.int32), "start": np.cumsum(blocks) - blocks, "blocks": blocks})).where("blocks > 0"))
        numbers = leaves.select("leaf", F.explode(F.expr("sequence(start, start + blocks - 1)")).alias("block"))
        pairs = (near.join(numbers.withColumnRenamed("block", "a"), "leaf")
                 .join(numbers.select(F.col("leaf").alias("other"), F.col("block").alias("b")), "other").where("leaf <> other or a <= b"))
        sides = pairs.select("a", "b", F.col("a").alias("block"), F.lit(False).alias("second")).union(
            pairs.where("a <> b").select("a", "b", "b", F.lit(True)))
        sent = (placed.join(leaves, "leaf").withColumn("block", F.col("start") + F.pmod(F.xxhash64("id"), F.col("blocks")))
                .join(sides, "block").select("a", "b", "second", "id", "copies", "unit"))
        found = materialise(sent.repartition("a", "b").sortWithinPartitions("a", "b", "second").mapInArrow(
            meet, "id bigint, links bigint, root bigint"), "links")
    else:
        found = df.sparkSession.createDataFrame([], "id bigint, links bigint, root bigint")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (distinct.select("digest", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == groups["node"], "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", "digest").join(named, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``PIECE`` rows that follow each other and belong to one side of one pair."""
    for batch in batches:
        a, b, second = (batch[c].to_numpy(zero_copy_only=False) for c in ("a", "b", "second"))
        cut = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (second[1:] != second[:-1]), True]) if len(a) else []
        for first, last in zip(cut, cut[1:]):
            for at in range(first, last, PIECE):
                yield batch.slice(at, min(PIECE, last - at))


def _links(kept: Vectors, passing: Vectors, threshold: float) -> pa.RecordBatch:
    """Links between two sets of vectors, or within one that is given twice."""
    alone = passing is kept
    shift = 0 if alone else len(kept.ids)
    ids, copies = (kept[:2] if alone else (np.concatenate([kept[i], passing[i]]) for i in range(2)))
    count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(kept.ids), 512):
        past = at if alone else 0
        close = kept.single[at:at + 512] @ passing.single[past:].T >= threshold - SLACK
        i, j = np.divmod(np.flatnonzero(close), close.shape[1])
        for some in range(0, len(i), 1 << 18):
            x, y = i[some:some + (1 << 18)] + at, j[some:some + (1 << 18)] + past
            good = np.einsum("ij,ij->i", kept.unit[x], passing.unit[y]) >= threshold
            if alone:
                good &= x < y
            x, y = x[good], y[good] + shift
            count += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
            root = roots(len(ids), x, y, root)
    some = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(count[some]), pa.array(ids[root[some]])], ["id", "links", "root"])


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.95."""
    return linked_vectors(read_table(spark, folder, "embeddings"))

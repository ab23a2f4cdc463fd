"""Periodic stretches of text: a phrase of any number of words that repeats back to back.

A run is a stretch of consecutive words in which words a period apart are equal, and which no
neighbouring word extends. Each run starts a Lyndon word, one smaller than all its own endings, of one
period; so the longest Lyndon word at every place, under the upward and the downward order of words, is a
candidate. A candidate is extended in both directions by common extensions, taken from the suffix trees
of the text and of its reversal.

Trees are built only for stretches that can hold a run. A run of ``shortest`` words and three periods holds
two equal windows of two thirds of ``shortest``, one period apart, and such windows cover it. So a word
outside all windows that occur twice in its text is in no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import suffix_tree

SHORTEST, TIMES = 24, 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeated_windows(ids: np.ndarray, width: int) -> np.ndarray:
    """First places of windows of ``width`` numbers whose hash occurs more than once."""
    hashes, span = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while span < width:
        step = min(span, width - span)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        span += step
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    return np.sort(order[np.r_[equal, False] | np.r_[False, equal]])


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """End of the longest Lyndon word at every place: the next suffix of lower rank."""
    ranks = rank.tolist()
    ends, waiting = [0] * (len(ranks) - 1), []
    for place, here in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > here:
            ends[waiting.pop()] = place
        waiting.append(place)
    return np.array(ends)


def runs_within(ids: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """Runs (start, length, period) of ``ids`` with at least ``shortest`` numbers and ``times`` periods."""
    total = len(ids)
    known = np.unique(ids, return_inverse=True)[1] + 1
    tree = suffix_tree.build([*known.tolist(), suffix_tree.END])
    upward, downward = suffix_tree.tour(tree), suffix_tree.tour(tree, descending=True)
    ahead = suffix_tree.CommonPrefix(*upward)
    behind = suffix_tree.CommonPrefix(*suffix_tree.tour(suffix_tree.build([*known[::-1].tolist(), suffix_tree.END])))
    rank = np.empty(total + 1, np.int64)
    rank[downward[0]] = np.arange(total + 1)
    start = np.tile(np.arange(total), 2)
    end = np.concatenate([lyndon_ends(ahead.rank), lyndon_ends(rank)])
    after = ahead(start, end)
    before = behind(total - start, total - end)  # what precedes a place is a suffix of the reversal
    found = np.stack([start - before, end + after - start + before, end - start], axis=1)
    found = found[found[:, 1] >= np.maximum(shortest, times * found[:, 2])]
    return np.unique(found, axis=0)


def word_runs(words: list[bytes], shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """Runs (start, length, period) of a list of words, by start and then period."""
    none = np.zeros((0, 3), np.int64)
    width = shortest - shortest // times
    if len(words) < shortest:
        return none
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    starts = repeated_windows(ids, width)
    if not len(starts):
        return none
    cuts = np.flatnonzero(np.diff(starts) > width) + 1
    found = [none]
    for part in np.split(starts, cuts):
        low, high = part[0], part[-1] + width
        if high - low >= shortest:
            found.append(runs_within(ids[low:high], shortest, times) + [low, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with each run reduced to its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def find_runs(df: DataFrame, text: str = "text", shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """``df`` with ``runs``, the runs of words of each text, and ``collapsed``, the text without their repeats.

    Words are separated by spaces, tabs and line breaks, and numbered from 0. A run has at least
    ``shortest`` words and ``times`` (2 or more) periods; runs are sorted by start and then period. In
    ``collapsed`` a word stays unless some run holds it after its first period, and single spaces join the
    words. A null or empty text has no runs and collapses to an empty one. Columns named ``runs`` and
    ``collapsed`` are replaced; repeated rows each give their own row.
    """
    kept = [c for c in df.columns if c not in ("runs", "collapsed")]
    schema = df.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column(batch.schema.get_field_index(text)).cast(pa.binary()):
                words = (value.as_py() or b"").split()
                runs = word_runs(words, shortest, times)
                found.append(runs)
                texts.append(b" ".join(collapse(words, runs) if len(runs) else words))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)], fields=list(fields)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                [*kept, "runs", "collapsed"])

    return df.withColumn(text, F.make_valid_utf8(text)).mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most repeats, and digests of all runs and the collapsed text.

    The strongest run has the greatest length over period (ties: smallest start, then period); its columns
    are null where there is none. ``runs_sha256`` digests a line ``start,length,period`` per run.
    """
    found = find_runs(docs.select("doc_id", "text"))
    best = F.reduce("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``size`` bytes that covers it also starts anywhere else, in the same
text or another. Suffixes are sorted by mergesort. Two of them are compared by the hashes of their
prefixes: a binary search finds how far they agree, so a comparison takes eight steps for 200 bytes.

1. Every window of ``size`` bytes names its smallest 64-byte hash. Equal windows name the same
   hash, so only runs of windows whose name occurs twice in the corpus can repeat. A run also has a
   hash of all its bytes, its kind.
2. Runs of one name and kind are copies, repeated as a whole. One run of each kind travels with its
   bytes to the task of its name, if the name has other kinds too or may repeat within the run.
   There, suffixes are sorted among those that have the name at the same distance, and neighbours that
   agree to the full depth, by hash and then by their bytes, are repeated.
3. Names whose kinds hold more than ``most`` bytes would fill a task. There, the windows are counted by
   two hashes, with partial sums before the shuffle.

Texts are handled by digest: copies of a whole text are compared once. Only texts that may hold a repeat are
shuffled, once, by their digest; both the step that takes bytes from them and the one that cuts them read that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import materialise
from tidepool.sources.tables import read_table

SIZE, NAME = 200, 64
RUN = ["windows", "name", "weight", "kind"]  # runs follow each other, so their numbers of windows place them
SLICE_BYTES, PART_BYTES = 1 << 19, 1 << 20
MARK_BITS, TEXT_BITS = 28, 24  # greatest sizes of the filters for names and texts, as powers of two: 32 and 2 MB of marks
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(length: int, base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, for at least ``length`` + 1 places."""
    if base not in _powers or len(_powers[base][0]) <= length:
        up, down = np.full(length + 1, base, np.uint64), np.full(length + 1, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[base]


def window_hashes(data: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of every ``width`` bytes of ``data``, from sums of byte times power."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data), base)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    out = (sums[width:] - sums[:-width]) * down[:len(data) + 1 - width]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def name_runs(data: np.ndarray, size: int = SIZE) -> list[np.ndarray]:
    """Runs of windows with one name, in order: number of windows, name, weight, kind.

    The weight is 2 where a run may repeat within itself, as periodic text does: some window then
    begins with the name and another ends with it, at different places. It is 1 elsewhere. The kind is a
    hash of the run's bytes.
    """
    if len(data) < size:
        return [np.zeros(0, t) for t in (np.int32, np.int64, np.int8, np.int64)]
    if len(data) > PART_BYTES + size:  # long texts are taken in parts, which only cuts a run in two
        parts = [name_runs(data[i:i + PART_BYTES + size - 1], size) for i in range(0, len(data) - size + 1, PART_BYTES)]
        return [np.concatenate(column) for column in zip(*parts)]
    grams = window_hashes(data, NAME)
    names = sliding_minimum(grams, size - NAME + 1)
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    count = np.diff(np.r_[first, len(names)])
    place, reach = np.arange(len(names)), size - NAME
    low = np.minimum.reduceat(np.where(grams[:len(names)] == names, place, len(data)), first)
    high = np.maximum.reduceat(np.where(grams[reach:] == names, place + reach, -1), first)
    loops = (low < len(data)) & (high >= 0) & (low != high)
    up, down = powers(len(data), BASES[1])
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    kinds = (sums[first + count + size - 1] - sums[first]) * down[first] + count.astype(np.uint64)
    return [count.astype(np.int32), names[first].view(np.int64), 1 + loops.astype(np.int8), kinds.view(np.int64)]


class Suffixes:
    """Suffixes of ``data``, compared to ``depth`` bytes by the hashes of their prefixes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = data, depth
        up, self.down = powers(len(data))
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
        self.whole = window_hashes(data, depth)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair of suffixes, by binary search."""
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            i, j = a + length, b + length
            end = np.minimum(i + step, len(self.data)), np.minimum(j + step, len(self.data))
            same = (self.sums[end[0]] - self.sums[i]) * self.down[i] == (self.sums[end[1]] - self.sums[j]) * self.down[j]
            length += step * (same & (length + step <= self.depth))
            step >>= 1
        return length

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Below 0 where a sorts first, 0 where both agree to the full depth."""
        order = np.zeros(len(a), np.int16)
        unlike = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[unlike], b[unlike]
        length = np.minimum(self.common(a, b), self.depth - 1)
        order[unlike] = self.data[a + length].astype(np.int16) - self.data[b + length]
        return order

    def sort(self, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mergesort of the suffixes ``at`` within groups; ``start`` and ``end`` bound the group of each place.

        All groups merge at once. Each suffix finds its rank in the neighbouring block by binary search.
        """
        width = 1
        while (live := np.flatnonzero(end - start > width)).size:
            mine, base = at[live], start[live]
            block, inner = np.divmod(live - base, width)
            origin = np.minimum(base + (block ^ 1) * width, end[live])
            low, high = origin.copy(), np.minimum(origin + width, end[live])
            todo = np.flatnonzero(low < high)
            while todo.size:
                middle = (low[todo] + high[todo]) // 2
                order = self.compare(at[middle], mine[todo])
                before = (order < 0) | ((order == 0) & (block[todo] % 2 == 1))
                low[todo] = np.where(before, middle + 1, low[todo])
                high[todo] = np.where(before, high[todo], middle)
                todo = todo[low[todo] < high[todo]]
            at = at.copy()
            at[base + block // 2 * 2 * width + inner + low - origin] = mine
            width *= 2
        return at


def repeated_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """True for each position of ``at`` whose ``depth`` bytes also start at another position of its group.

    Neighbours in suffix order that agree by hash are compared by their bytes. Should two differ, a
    collision has spoilt the order of that group, and its strings are compared directly.
    """
    order = np.argsort(group, kind="stable")
    at_sorted, group = at[order], group[order]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    count = np.diff(np.r_[first, len(group)])
    suffixes = Suffixes(data, depth)
    ranked = suffixes.sort(at_sorted, np.repeat(first, count), np.repeat(first + count, count))
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[suffixes.whole[ranked[pair]] == suffixes.whole[ranked[pair + 1]]]
    strings = np.ndarray(len(data) - depth + 1, f"V{depth}", np.ascontiguousarray(data), strides=(1,))
    equal = np.concatenate([strings[ranked[p]] == strings[ranked[p + 1]] for p in np.array_split(pair, len(pair) // 20_000 + 1)])
    found = [ranked[pair], ranked[pair + 1]]
    if not equal.all():
        spoilt = np.isin(group, group[pair[~equal]])
        found = [part[~np.isin(group[pair], group[spoilt])] for part in found]
        seen: dict[tuple[int, bytes], list[int]] = {}
        for g, place in zip(group[spoilt].tolist(), ranked[spoilt].tolist()):
            seen.setdefault((g, data[place:place + depth].tobytes()), []).append(place)
        found += [np.array(places) for places in seen.values() if len(places) > 1]
    flags = np.zeros(len(data), bool)
    flags[np.concatenate(found)] = True
    return flags[at]


def spans_of(flags: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the flagged windows."""
    at = np.flatnonzero(flags)
    if not at.size:
        return []
    cut = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.r_[0, cut + 1]].tolist(), (at[np.r_[cut, len(at) - 1]] + size).tolist()))


def _name_table(batches: Iterator[pa.RecordBatch], size: int, texts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs of each text whose mark is in ``texts``, from rows (digest, tag, body, mark)."""
    for batch in batches:
        chosen = np.flatnonzero(_marked(texts, batch.column(3).to_numpy()))
        if not chosen.size:
            continue
        found = [name_runs(np.frombuffer(batch.column(2)[i].as_buffer(), np.uint8), size) for i in chosen.tolist()]
        ends = pa.array(np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[i] for f in found]))) for i in range(4)]
        keys = [batch.column(i).take(pa.array(chosen)) for i in range(2)]
        yield pa.RecordBatch.from_arrays([*keys, *lists], ["digest", "tag", *RUN])


def _known_names(batches: Iterator[pa.RecordBatch], names: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per run whose name is marked in ``names``."""
    for batch in batches:
        lists = [batch.column(i) for i in range(2, 6)]
        windows, name, *others = [x.flatten() for x in lists]
        starts = lists[0].offsets.to_numpy() - lists[0].offsets[0].as_py()
        text = np.repeat(np.arange(len(batch)), np.diff(starts))
        before = np.r_[0, np.cumsum(windows.to_numpy(), dtype=np.int64)]
        kept = np.flatnonzero(_marked(names, name.to_numpy()))
        text = text[kept]
        first = pa.array((before[kept] - before[starts[text]]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), first,
             *(v.take(pa.array(kept)) for v in (windows, name, *others))], ["digest", "tag", "first", *RUN])


def _cut_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed run, from rows (row, body, digest, tag, wanted tag, runs)."""
    for batch in batches:
        digest, first, name, body = [], [], [], []
        for text, d, tag, wanted, runs in zip(*(batch.column(i) for i in range(1, 6))):
            if tag != wanted:
                continue
            text, d, held = text.as_buffer(), d.as_py(), 0
            for run in runs.as_py():
                digest.append(d), first.append(run["first"]), name.append(run["name"])
                body.append(text[run["first"]:run["first"] + run["windows"] + size - 1].to_pybytes())
                held += len(body[-1])
                if held > SLICE_BYTES or len(body) > 20_000:
                    yield _run_batch(name, digest, first, body)
                    digest, first, name, body, held = [], [], [], [], 0
        yield _run_batch(name, digest, first, body)


def _run_batch(name, digest, first, body) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(digest, pa.binary()), pa.array(first, pa.int32()),
                                       pa.array(body, pa.binary())], ["name", "digest", "first", "body"])


def _compare_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among runs that arrive sorted by name."""
    held: list[pa.RecordBatch] = []
    weight = 0
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            name = part.column(0).to_numpy()
            cut = int(np.searchsorted(name, name[-1]))  # the last name may go on
            if weight + part.nbytes > SLICE_BYTES and (cut or (held and held[-1].column(0)[-1].as_py() != name[0])):
                yield _repeated_ranges([*held, part.slice(0, cut)], size)
                held, weight = [], 0
                part = part.slice(cut)
            held.append(part)
            weight += part.nbytes
    if held:
        yield _repeated_ranges(held, size)


def _repeated_ranges(parts: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    """Repeated ranges of runs that hold every occurrence of their names, sorted by name."""
    table = pa.Table.from_batches(parts).combine_chunks()
    bodies = pa.concat_arrays([part.column(3) for part in parts])
    starts = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset:bodies.offset + len(bodies) + 1].astype(np.int64)
    data = np.frombuffer(bodies.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    windows = np.diff(starts) - size + 1
    body = bodies.dictionary_encode().indices.to_numpy()
    times = np.bincount(body)[body]
    names = table["name"].to_numpy()
    name = np.cumsum(np.r_[False, names[1:] != names[:-1]])
    # copies of a body repeat as a whole; one of each meets the other bodies of its name
    single = np.zeros(len(body), bool)
    single[np.unique(body, return_index=True)[1]] = True
    single &= np.bincount(name, times == 1)[name] > 0
    run = np.repeat(np.arange(len(body)), windows)
    at = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[run]
    flagged = times[run] > 1
    chosen = np.flatnonzero(single[run])
    if chosen.size:
        grams = window_hashes(data, NAME)
        named = np.where(grams.view(np.int64) == np.repeat(names, np.diff(starts))[:len(grams)], np.arange(len(grams)), len(data))
        ahead = np.minimum.accumulate(named[::-1])[::-1][at[chosen]] - at[chosen]
        flagged[chosen] |= repeated_suffixes(data, at[chosen], name[run[chosen]] * size + ahead, size)
    at, run = at[flagged], run[flagged]
    edge = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(run) > 0)]) if len(at) else np.zeros(0, int)
    last = np.r_[edge[1:], len(at)] - 1 if len(at) else edge
    origin = table["first"].to_numpy()[run[edge]] - starts[run[edge]]
    return pa.RecordBatch.from_arrays(
        [table["digest"].combine_chunks().take(pa.array(run[edge])), pa.array((at[edge] + origin).astype(np.int32)),
         pa.array((at[last] + origin + size).astype(np.int32))], ["digest", "from", "to"])


def _hash_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the given runs, with both hashes."""
    for batch in batches:
        for name, digest, first, body in zip(*batch.columns):
            data = np.frombuffer(body.as_buffer(), np.uint8)
            hashes = [window_hashes(data, size, base).view(np.int64) for base in BASES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest.as_py()] * len(hashes[0]), pa.binary()),
                 pa.array(np.arange(len(hashes[0]), dtype=np.int32) + first.as_py()), *map(pa.array, hashes)],
                ["digest", "from", "h1", "h2"])


def _words(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Marks for the hashes in ``column``, by their last ``bits`` bits: word and its 64 marks.

    However many hashes there are, this table has a fixed greatest size. Other hashes may share a mark, so what it
    rules out is never needed, and what it lets through is looked at again. The first bits would not do: a name is the
    smallest of many hashes, so most names begin with the same zeros and would share few marks.
    """
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    return df.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("marks"))


def _bitmap(df: DataFrame, column: str) -> np.ndarray:
    """Marks for the hashes in ``column``: at least 64 places for each, up to ``MARK_BITS``."""
    bits = min(MARK_BITS, max(16, (64 * df.count()).bit_length()))
    words = _words(df, column, bits).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["marks"].to_numpy().view(np.uint64)
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.view(np.uint64) & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _split(texts: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may have one of ``digests``, and those that have none."""
    words = materialise(_words(digests.select(F.xxhash64("digest").alias("hash")), "hash", TEXT_BITS), "marks")
    slot = F.xxhash64("digest").bitwiseAND(F.lit((1 << TEXT_BITS) - 1))
    looked = texts.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(words), "word", "left")
    mark = F.coalesce(F.call_function("shiftright", F.col("marks"), slot.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)), F.lit(0))
    return looked.where(mark == 1).select(*texts.columns), looked.where(mark == 0).select(*texts.columns)


def repeated_ranges(texts: DataFrame, size: int = SIZE, most: int = 2 * SLICE_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repeated byte ranges of each distinct text: a table of digest, copies and ranges.

    ``texts`` comes from ``as_bytes``; the first two tables returned are those that may be in the third, and those
    that aren't. ``ranges`` is an unsorted list of (from, to), overlapping where the windows do. A text that occurs twice
    repeats as a whole, which ``copies`` tells.
    """
    long = texts.where(F.length("body") >= size)
    distinct = materialise(long.groupBy("digest").agg(F.count("*").alias("copies"), F.min("tag").alias("tag")), "texts")
    # Of the copies of a text one is enough. Should more get through, their runs are copies too.
    mark = F.xxhash64("digest", "tag").alias("mark")
    chosen = _bitmap(distinct.select(mark), "mark")
    named = materialise(long.select("digest", "tag", "body", mark).mapInArrow(
        lambda b: _name_table(b, size, chosen), "digest binary, tag bigint, windows array<int>, name array<bigint>, "
                                                "weight array<tinyint>, kind array<bigint>"), "names")
    shared = materialise(named.select(F.explode(F.arrays_zip("name", "weight")).alias("run")).groupBy("run.name").agg(
        F.sum("run.weight").alias("total")).where("total > 1").select("name"), "shared")
    known = _bitmap(shared, "name")
    runs = materialise(named.select("digest", "tag", *RUN).mapInArrow(
        lambda b: _known_names(b, known),
        "digest binary, tag bigint, first int, windows int, name bigint, weight tinyint, kind bigint"), "runs")

    place = F.struct("digest", "tag", "first", "windows")
    kinds = materialise(runs.groupBy("name", "kind").agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.max("weight").alias("weight")), "kinds")
    copied = materialise(runs.join(kinds.where("n > 1").select("name", "kind"), ["name", "kind"]).select(
        "digest", F.col("first").alias("from"), (F.col("first") + F.col("windows") + size - 1).alias("to")), "copied")
    names = kinds.groupBy("name").agg(F.sum("weight").alias("total"), F.sum(F.col("one.windows") + size - 1).alias("bytes")).where("total > 1")
    compared = materialise(kinds.join(names, "name").groupBy("one.digest", F.col("one.tag").alias("wanted")).agg(*[
        F.collect_list(F.when(crowded == (F.col("bytes") > most), F.struct("one.first", "one.windows", "name"))).alias(column)
        for column, crowded in (("few", F.lit(False)), ("many", F.lit(True)))]), "compared")
    repeated = distinct.where("copies > 1").select("digest")
    texts, others = _split(texts, repeated.union(copied.select("digest")).union(compared.select("digest")))

    def cut(column: str) -> DataFrame:
        """One run of each kind, with its bytes."""
        wanted = compared.where(F.size(column) > 0).select("digest", "wanted", F.col(column).alias("runs"))
        return texts.join(wanted, "digest").select("row", "body", "digest", "tag", "wanted", "runs").mapInArrow(
            lambda b: _cut_runs(b, size), "name bigint, digest binary, first int, body binary")

    found = copied.unionByName(cut("few").repartition("name").sortWithinPartitions("name")
                               .mapInArrow(lambda b: _compare_runs(b, size), "digest binary, from int, to int"))
    if compared.where(F.size("many") > 0).limit(1).count():
        windows = materialise(cut("many").mapInArrow(
            lambda b: _hash_runs(b, size), "digest binary, from int, h1 bigint, h2 bigint"), "windows")
        twice = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").select("h1", "h2")
        found = found.unionByName(windows.join(twice, ["h1", "h2"]).select("digest", "from", (F.col("from") + size).alias("to")))
    ranges = found.groupBy("digest").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    return texts, others, distinct.select("digest", "copies").join(ranges, "digest", "left").where("copies > 1 or ranges is not null")


def merged(ranges: list[dict]) -> list[tuple[int, int]]:
    """Sorted maximal ranges; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["from"], r["to"]) for r in ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _repeats(text: bytes, copies: int | None, ranges: list[dict] | None, size: int) -> list[tuple[int, int]]:
    return [(0, len(text))] if copies and copies > 1 and len(text) >= size else merged(ranges or [])


def as_bytes(df: DataFrame, text: str = "text") -> DataFrame:
    """Texts as bytes: row (the other columns, and whether the text is null), body, digest and tag.

    The tag tells copies of a text apart by their other columns. Null texts count as empty.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != text]
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return df.select(F.struct(*others, F.col(text).isNull().alias("_missing")).alias("row"), body.alias("body"),
                     F.coalesce(F.unhex(F.md5(body)), F.lit(b"")).alias("digest"), F.xxhash64(*others).alias("tag"))


def with_ranges(df: DataFrame, text: str, size: int) -> DataFrame:
    """Rows of ``df`` as ``row`` and ``body``, see ``as_bytes``, with the repeated ranges of the text."""
    texts, others, ranges = repeated_ranges(as_bytes(df, text), size)
    columns = ["row", "body", "digest", "tag", "copies", "ranges"]
    # All columns go on, as they do when bytes are taken from the texts: so Spark shuffles the texts once for both.
    found = texts.join(ranges, "digest", "left").select(*columns)
    return found.unionByName(others.select("*", *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in columns[4:]]))


def removal_report(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """What removal leaves of each text: key, n_bytes, n_removed, n_spans, kept_sha256 (of the kept bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, copies, ranges in zip(*(batch.column(i) for i in (1, 4, 5))):
                body = body.as_py()
                spans = _repeats(body, copies.as_py(), ranges.as_py(), size)
                kept = hashlib.sha256()
                for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(body)]):
                    kept.update(body[a:b])
                out.append((len(body), sum(b - a for a, b in spans), len(spans), kept.hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).field(key), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = df.schema[key].dataType.simpleString()
    return with_ranges(df.select(key, text), text, size).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur anywhere else."""
    return removal_report(read_table(spark, folder, "documents"))


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; characters cut in half at an edge stay whole."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for body, copies, ranges in zip(*(batch.column(i) for i in (1, 4, 5))):
                body, out, last = body.as_py(), [], 0
                for a, b in _repeats(body, copies.as_py(), ranges.as_py(), size):
                    while a < b and body[a] & 0xC0 == 0x80:
                        a += 1
                    while b > a and b < len(body) and body[b] & 0xC0 == 0x80:
                        b -= 1
                    out.append(body[last:a])
                    last = b
                texts.append(b"".join([*out, body[last:]]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "body"])

    rows = with_ranges(docs, "text", size)
    cleaned = rows.mapInArrow(run, rows.select("row", F.lit("").alias("body")).schema)
    return cleaned.select(*[
        F.when(~F.col("row._missing"), F.col("body")).alias(c) if c == "text"
        else F.length("body").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in columns])

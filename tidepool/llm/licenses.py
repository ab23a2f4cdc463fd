"""Licences named or quoted in texts.

A template of a licence's wording is compiled into an automaton over words: mandatory words are its steps,
optional regions may be skipped, and replaceable ones accept a number of words of any kind. A stretch of
text carries the licence where the automaton accepts it, so its mandatory wording is there word for word.
Plain names of licences are found beside them.

An automaton only runs on texts that hold its longest mandatory phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.license_templates import NAMES, TEMPLATES
from tidepool.sources.tables import read_table

# Lower case for A to Z; every other ASCII character but digits and letters separates words.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
FOUND = "array<struct<label:string,start:bigint,end:bigint>>"


def words_of(text: bytes) -> list[bytes]:
    """Words of a text in UTF-8: letters A to Z in lower case, digits, and everything outside ASCII."""
    return text.translate(FOLD).split()


class Wording:
    """The automaton of one template. States are numbered in reading order; the last one accepts."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.free: list[int | None] = [None]  # next state after a word of any kind
        self.skips: list[set[int]] = [set()]
        phrases: list[list[bytes]] = [[]]  # mandatory words between regions
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\[\]{}]+", template):
            if part == "[[":
                opened.append(self._last())
            elif part == "]]":
                self.skips[opened.pop()].add(self._last())
            elif part.startswith("{{"):
                entry = self._last()
                for state in range(entry, entry + int(part[2:-2])):
                    self.free[state] = self._new()
                for state in range(entry, self._last()):
                    self.skips[state].add(self._last())
            else:
                for state, word in enumerate(words_of(part.encode()), self._last()):
                    self.steps[state][word] = self._new()
                    if not opened:
                        phrases[-1].append(word)
                continue
            phrases.append([])
        self.phrase = b" ".join([b"", *max(phrases, key=lambda p: len(b" ".join(p))), b""])
        self.first = next(iter(self.steps[0]))
        self.reach = [self._reached(state) for state in range(len(self.steps))]

    def _last(self) -> int:
        return len(self.steps) - 1

    def _new(self) -> int:
        self.steps.append({})
        self.free.append(None)
        self.skips.append(set())
        return self._last()

    def _reached(self, state: int) -> set[int]:
        return {state}.union(*(self._reached(s) for s in self.skips[state] if s != state))

    def places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Stretches (start, end) that the automaton accepts: leftmost, as long as possible, not overlapping."""
        ends: dict[int, int] = {}
        active: dict[int, int] = {}  # state -> earliest start
        place = 0
        while place < len(words):
            if not active:
                try:
                    place = words.index(self.first, place)
                except ValueError:
                    break
            word, moved = words[place], {}
            if word == self.first:
                active.setdefault(0, place)
            for state, start in active.items():
                for onward in (self.steps[state].get(word), self.free[state]):
                    for reached in self.reach[onward] if onward is not None else ():
                        moved[reached] = min(start, moved.get(reached, start))
            place += 1
            if self._last() in moved:
                ends[moved[self._last()]] = place
            active = moved
        out: list[tuple[int, int]] = []
        for start, end in sorted(ends.items()):
            if not out or start >= out[-1][1]:
                out.append((start, end))
        return out


def phrase_places(line: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words of ``line`` at which ``phrase`` begins; single spaces surround all words of both."""
    places, at, word, counted = [], line.find(phrase), 0, 0
    while at >= 0:
        word, counted = word + line.count(b" ", counted, at), at
        places.append(word)
        at = line.find(phrase, at + 1)
    return places


def scan(df: DataFrame, text: str = "text", names: dict[str, str] = NAMES,
         templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``df`` with ``n_words``, ``names`` and ``licenses``: where each text names and quotes licences.

    Both lists hold the label and the numbers of the first word and of the one after the last, from 0. A null
    or empty text has no words. Columns of these three names are replaced; repeated rows each give their own
    row. Texts are read whole, whatever their length.
    """
    added = ["n_words", "names", "licenses"]
    kept = [c for c in df.columns if c not in added]
    schema = df.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("bigint").alias("n_words"),
                       *[F.lit(None).cast(FOUND).alias(c) for c in added[1:]]).schema
    found_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    phrases = [(label, b" ".join([b"", *words_of(name.encode()), b""])) for name, label in names.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings = [(label, Wording(template)) for label, template in templates]
        wanted = {max(p.split(), key=len) for p in [p for _, p in phrases] + [w.phrase for _, w in wordings]}
        for batch in batches:
            counts, named, quoted = [], [], []
            for value in batch.column(batch.schema.get_field_index(text)).cast(pa.binary()):
                folded = (value.as_py() or b"").translate(FOLD)
                words = folded.split()
                counts.append(len(words))
                named.append([])
                quoted.append([])
                if not any(word in folded for word in wanted):
                    continue
                line = b" ".join([b"", *words, b""])
                for label, phrase in phrases:
                    size = phrase.count(b" ") - 1
                    named[-1] += [(label, at, at + size) for at in phrase_places(line, phrase)]
                for label, wording in wordings:
                    if wording.phrase in line:
                        quoted[-1] += [(label, *place) for place in wording.places(words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(np.array(counts, np.int64)),
                 *(pa.array([[dict(zip(("label", "start", "end"), x)) for x in row] for row in rows], found_type)
                   for rows in (named, quoted))], [*kept, *added])

    return df.withColumn(text, F.make_valid_utf8(text)).mapInArrow(run, schema)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: how often it names one and where, all labels, and a score.

    The score is 1 where a licence or notice stands word for word, 0.5 where one is only named, else 0.
    """
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.col("names.start")
    labels = F.array_distinct(F.concat("names.label", "licenses.label"))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("licenses") > 0, 1.0).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"))

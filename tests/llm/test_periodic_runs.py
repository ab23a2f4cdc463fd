"""Runs of repeated phrases against a brute-force version. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from tidepool.llm import periodic_runs, suffix_tree


def brute_runs(words, shortest, times):
    found = []
    for period in range(1, len(words) // times + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            run = words[start:place + period]
            if len(run) >= max(shortest, times * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            place += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def phrases(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        phrase = rng.choices(["a", "b", "é", "dog"], k=rng.randint(1, 9))
        words += (phrase * rng.randint(1, 12))[:rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("shortest, times", [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_brute_force(shortest, times):
    rng = random.Random(shortest)
    for _ in range(200):
        words = phrases(rng)
        found = periodic_runs.word_runs([w.encode() for w in words], shortest, times)
        assert [tuple(r) for r in found.tolist()] == brute_runs(words, shortest, times)


def test_common_prefixes_of_suffixes():
    rng = random.Random(1)
    symbols = [rng.randint(1, 2) for _ in range(400)] + [suffix_tree.END]
    common = suffix_tree.CommonPrefix(*suffix_tree.tour(suffix_tree.build(symbols)))
    one, other = np.array([(a, b) for a in range(0, 400, 7) for b in range(400) if a != b]).T
    expected = [next(i for i in range(400) if symbols[a + i:a + i + 1] != symbols[b + i:b + i + 1]) for a, b in zip(one, other)]
    assert common(one, other).tolist() == expected


def test_odd_rows_and_clashing_columns(spark):
    long = "one two three " * 20_000
    texts = [None, "", " \n", "a " * 23, "a " * 24, "a " * 24, long, "x y " * 30]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = periodic_runs.find_runs(df).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r["runs"]] for r in found] == [
        [], [], [], [], [(0, 24, 1)], [(0, 24, 1)], [(0, 60_000, 3)], [(0, 30, 1)]]
    assert [r["collapsed"] for r in found] == ["", "", "", " ".join("a" * 23), "a", "a", "one two three", "x y"]
    assert periodic_runs.find_runs(df.limit(0)).count() == 0


def test_summary_takes_the_strongest_run(spark):
    rng = random.Random(3)
    texts = [" ".join(phrases(rng)) for _ in range(60)]
    rows = periodic_runs.run_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 60
    for row in rows:
        runs = brute_runs(texts[row["doc_id"]].split(), 24, 3)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()

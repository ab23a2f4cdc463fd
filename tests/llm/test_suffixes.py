"""Suffix comparison and sorting against plain Python."""

import numpy as np
import pytest

from tidepool.llm import repeats

DEPTH = 6


@pytest.fixture
def letters():
    rng = np.random.default_rng(5)
    return rng.choice(np.frombuffer(b"ab", np.uint8), 400)


def groups_of(letters):
    at = np.arange(len(letters) - DEPTH + 1)
    group = np.sort(at % 7)
    return at, group


def test_mergesort_orders_suffixes_within_groups(letters):
    at, group = groups_of(letters)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    count = np.diff(np.r_[first, len(group)])
    ranked = repeats.Suffixes(letters, DEPTH).sort(at, np.repeat(first, count), np.repeat(first + count, count))
    for a, n in zip(first, count):
        strings = [letters[i:i + DEPTH].tobytes() for i in at[a:a + n]]
        assert ranked[a:a + n].tolist() == [at[a + i] for i in sorted(range(n), key=lambda i: strings[i])]


@pytest.mark.parametrize("collide", [False, True])
def test_repeated_suffixes_survive_hash_collisions(letters, monkeypatch, collide):
    if collide:  # a hash under which all suffixes look alike
        monkeypatch.setattr(repeats, "window_hashes", lambda data, width: np.zeros(len(data) - width + 1, np.uint64))
    at, group = groups_of(letters)
    found = repeats.repeated_suffixes(letters, at, group, DEPTH)
    keys = [(g, letters[i:i + DEPTH].tobytes()) for i, g in zip(at.tolist(), group.tolist())]
    assert found.tolist() == [keys.count(k) > 1 for k in keys]

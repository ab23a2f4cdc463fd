"""Cheapest edit scripts of symbol sequences, shared through a grammar.

Re-Pair replaces the commonest neighbouring pair of symbols by a new one, over and over; each new symbol is a
rule. Every rule has one transfer matrix: for each pair of automaton states the least cost of editing what the
rule stands for, and the script that costs it. The matrix of a rule is the min-plus product of those of its two
halves, so what many sequences have in common is solved once.

Scripts are ropes: a product joins two of them without copying. Of equally cheap scripts the least in character
order wins. This choice is safe in parts: no script is a proper prefix of another one of equal cost, as the
longer one would cost more.
"""

from __future__ import annotations

import numpy as np

PRIME = (1 << 61) - 1
LEAF = 64  # shorter scripts are kept as plain strings
Rope = tuple  # (size, fingerprint, left, right); a leaf holds its string and None
Matrix = list  # Matrix[before][after] is (cost, rope), or None where no script leads there


def leaf(text: str) -> Rope:
    """A rope of one string."""
    mark = 0
    for byte in text.encode():
        mark = (mark * 1_000_003 + byte + 1) % PRIME
    return len(text), mark, text, None


def join(left: Rope, right: Rope) -> Rope:
    """The rope of ``left`` followed by ``right``."""
    if not left[0] or not right[0]:
        return left if left[0] else right
    size, mark = left[0] + right[0], (left[1] * pow(1_000_003, right[0], PRIME) + right[1]) % PRIME
    if size <= LEAF:
        return size, mark, left[2] + right[2], None
    return size, mark, left, right


def text_of(rope: Rope) -> str:
    """The whole string of a rope."""
    parts, stack = [], [rope]
    while stack:
        _, _, left, right = stack.pop()
        if right is None:
            parts.append(left)
        else:
            stack += (right, left)
    return "".join(parts)


def less(one: Rope, other: Rope) -> bool:
    """Whether ``one`` comes first in character order; equal parts are passed over by their fingerprints."""
    a, b = [one], [other]
    while a and b:
        x, y = a.pop(), b.pop()
        if x[:2] == y[:2]:
            continue
        if x[3] is None and y[3] is None:
            size = min(x[0], y[0])
            if x[2][:size] != y[2][:size]:
                return x[2] < y[2]
            for stack, rest in ((a, x[2][size:]), (b, y[2][size:])):
                if rest:
                    stack.append(leaf(rest))
        elif y[3] is None or (x[3] is not None and x[0] >= y[0]):
            a += (x[3], x[2])
            b.append(y)
        else:
            a.append(x)
            b += (y[3], y[2])
    return bool(b)


def product(first: Matrix, then: Matrix) -> Matrix:
    """Cheapest scripts of one sequence followed by another."""
    out = []
    for row in first:
        best: list = [None] * len(then)
        for middle, head in enumerate(row):
            if head is None:
                continue
            for after, tail in enumerate(then[middle]):
                if tail is None:
                    continue
                cost, known = head[0] + tail[0], best[after]
                if known is None or cost < known[0]:
                    best[after] = cost, join(head[1], tail[1])
                elif cost == known[0]:
                    script = join(head[1], tail[1])
                    if less(script, known[1]):
                        best[after] = cost, script
        out.append(best)
    return out


def total(matrices: list[Matrix]) -> Matrix:
    """Product of one or more matrices in order, by halves."""
    while len(matrices) > 1:
        pairs = [product(a, b) for a, b in zip(matrices[::2], matrices[1::2])]
        matrices = pairs + matrices[len(pairs) * 2:]
    return matrices[0]


def compress(sequences: list[bytes], least: int = 4) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules of a Re-Pair grammar and the sequences written with them.

    Symbols below 256 are bytes, rule number i is symbol 256 + i. Pairs found fewer than ``least`` times stay.
    """
    data = np.frombuffer(b"\0".join(sequences) + b"\0", np.uint8).astype(np.int64)  # zeros part the sequences
    rules: list[tuple[int, int]] = []
    while len(data) > 1:
        codes = np.where((data[:-1] > 0) & (data[1:] > 0), data[:-1] << 32 | data[1:], -1)
        found, counts = np.unique(codes[codes >= 0], return_counts=True)
        if not len(found) or counts.max() < least:
            break
        code = int(found[counts.argmax()])
        places = np.flatnonzero(codes == code)
        if code >> 32 == code & 0xFFFFFFFF:  # in a row of equal symbols, every second pair
            opens = np.r_[True, np.diff(places) > 1]
            places = places[(places - places[opens][np.cumsum(opens) - 1]) % 2 == 0]
        data[places] = 256 + len(rules)
        data = np.delete(data, places + 1)
        rules.append((code >> 32, code & 0xFFFFFFFF))
    return rules, [part[:-1] for part in np.split(data, np.flatnonzero(data == 0) + 1)[:-1]]


def transfers(sequences: list[bytes], symbols: dict[int, Matrix]) -> dict[bytes, Matrix]:
    """The matrix of every distinct sequence, none of them empty; ``symbols`` holds those of single bytes."""
    distinct = sorted(set(sequences))
    rules, written = compress(distinct)
    known = dict(symbols)
    for number, (left, right) in enumerate(rules):
        known[256 + number] = product(known[left], known[right])
    return {sequence: total([known[s] for s in short.tolist()]) for sequence, short in zip(distinct, written)}

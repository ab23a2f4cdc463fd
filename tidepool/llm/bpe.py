"""Byte-level BPE: encoding with a segment tree over the ranks of adjacent pairs, and decoding.

A text is cut into words by the tokenizer's own split rule, equal words of a batch are encoded
once, and every word owns a segment tree whose leaves hold the merge rank of each adjacent pair.
The root names the leftmost pair of lowest rank. Merging it changes three leaves, so an update
costs the logarithm of the word's length, and the word is finished when the root is empty. All
words of similar length advance together as rows of one array.

The tables of a vocabulary are built once where the operator is called and travel with the tasks
(about 6 MB, whatever the size of the corpus).
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(5)
NONE = np.int32(2**31 - 1)
SLICE_BYTES = 8 << 20
LONG_WORD = 2048
KNOWN_WORDS = 1_000_000


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def printable_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in shown else next(spare)): b for b in range(256)}


def _char_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer's regular expressions see it."""
    points = np.r_[0:0xD800, 0xE000:0x40000].astype(np.uint32)  # no letters are assigned beyond
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        inside = np.ones(len(points), bool)
        for _, (a, b) in Split(Regex(pattern), "removed").pre_tokenize_str(text):
            inside[a:b] = False
        table[points[inside]] = kind
    return table


class PairRanks:
    """Rank of a symbol pair by open addressing in flat arrays; pairs without a merge get none."""

    def __init__(self, left: np.ndarray, right: np.ndarray, bits: int = 19):
        self.shift = np.uint64(64 - bits)
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self.keys = np.full((1 << bits) + 64, np.uint64(2**64 - 1))
        self.ranks = np.full((1 << bits) + 64, -1, np.int32)
        self.probes = 1
        for rank, (key, slot) in enumerate(zip(keys, self._slot(keys).tolist())):
            step = 0
            while self.ranks[slot + step] >= 0:
                step += 1
            self.keys[slot + step], self.ranks[slot + step] = key, rank
            self.probes = max(self.probes, step + 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], -1)
        for step in range(1, self.probes):
            rest = np.flatnonzero((out < 0) & (self.ranks[slot + (step - 1)] >= 0))
            if not rest.size:
                break
            at = slot[rest] + step
            out[rest] = np.where(self.keys[at] == keys[rest], self.ranks[at], -1)
        return out


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        byte_of = printable_bytes()
        self.byte_id = np.zeros(256, np.int32)
        for char, byte in byte_of.items():
            self.byte_id[byte] = vocab[char]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.pairs = PairRanks(np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs]))
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(byte_of[c] for c in word) for word, i in vocab.items() if i not in self.special.values()}
        texts |= {i: text for text, i in self.special.items()}
        self.pieces = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.binary())
        self.decimals = pa.array([f",{i}".encode() for i in range(max(texts) + 1)], pa.binary())
        self.classes = _char_classes()
        self.known: tuple[pa.Array, pa.ListArray] | None = None

    # -- words ---------------------------------------------------------------------------------

    def word_starts(self, data: bytes, doc_starts: np.ndarray) -> np.ndarray:
        """Byte offsets at which the words of concatenated texts begin; the words tile the data."""
        point = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
        size = np.ones(len(point), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            size += point >= least
        offset = np.cumsum(size, dtype=np.int64) - size
        kind = self.classes[point]
        fresh = np.zeros(len(point) + 1, bool)  # a text or a special token begins here
        fresh[np.searchsorted(offset, doc_starts[doc_starts < len(data)])] = True
        fresh[-1] = True
        for token in self.special:
            at = data.find(token)
            while at >= 0:
                a, b = np.searchsorted(offset, (at, at + len(token)))
                kind[a:b], fresh[a], fresh[b] = SPECIAL, True, True
                at = data.find(token, at + len(token))
        before, changed = kind[:-1], fresh[:-1].copy()
        changed[1:] |= kind[1:] != before
        start = changed.copy()
        # one blank before a word belongs to it; other white space gives its last character away
        start[1:] &= ~((point[:-1] == 32) & (kind[1:] != SPACE)) | fresh[1:-1]
        start[:-1] |= (before == SPACE) & changed[1:] & ~fresh[1:-1]
        self._split_contractions(point, kind, fresh, start)
        return offset[start]

    @staticmethod
    def _split_contractions(point, kind, fresh, start) -> None:
        """'s 't 'm 'd 're 've 'll are words of their own wherever an apostrophe begins a word."""
        n = len(point)
        mark = np.flatnonzero((point == 39) & start)
        mark = mark[mark + 1 < n]
        mark = mark[~fresh[mark + 1] & (kind[mark + 1] == LETTER)]
        one = np.isin(point[mark + 1], [ord(c) for c in "stmd"])
        second = np.where(mark + 2 < n, point[np.minimum(mark + 2, n - 1)], 0)
        two = ~fresh[np.minimum(mark + 2, n)] & np.any(
            [(point[mark + 1] == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        start[mark[one | two] + 1] = False
        for found, length in ((one, 2), (two & ~one, 3)):
            end = mark[found] + length
            start[end[end < n]] = True

    # -- merging -------------------------------------------------------------------------------

    def _merge_rows(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge words of at most ``width`` bytes, one row each; merged-away places become -1."""
        count, width = symbols.shape
        span = 2 * width
        place = np.arange(width, dtype=np.int32)
        follow = np.broadcast_to(place + 1, (count, width)).copy()
        follow[follow >= lengths[:, None]] = width
        ahead = np.broadcast_to(place - 1, (count, width)).copy()
        tree = np.full((count, span), NONE, np.int32)
        rank = self.pairs.find(np.maximum(symbols[:, :-1], 0).ravel(), np.maximum(symbols[:, 1:], 0).ravel())
        rank = rank.reshape(count, width - 1)
        good = (rank >= 0) & (place[1:] < lengths[:, None])
        tree[:, width:span - 1] = np.where(good, rank * np.int32(width) + place[:-1], NONE)
        level = width
        while level > 1:
            level //= 2
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2], out=tree[:, level:2 * level])
        tree, symbols, follow, ahead = tree.ravel(), symbols.ravel(), follow.ravel(), ahead.ravel()
        row = np.arange(count, dtype=np.int64)
        while True:
            root = tree[row * span + 1]
            live = root < NONE
            if not live.any():
                return symbols.reshape(count, width)
            row, root = row[live], root[live]
            rank, at = np.divmod(root, width)
            cell, leaf = row * width, row * span + width
            right = follow[cell + at]
            beyond, prior = follow[cell + right], ahead[cell + at]
            symbols[cell + at] = self.merged[rank]
            symbols[cell + right] = -1
            follow[cell + at] = beyond
            inner, led = beyond < width, prior >= 0
            ahead[(cell + beyond)[inner]] = at[inner]
            tree[leaf + right] = NONE
            tree[leaf + at] = NONE
            for have, a, b in ((inner, at, beyond), (led, prior, at)):
                first, second = symbols[(cell + a)[have]], symbols[(cell + b)[have]]
                new = self.pairs.find(first, second)
                tree[(leaf + a)[have]] = np.where(new >= 0, new * np.int32(width) + a[have], NONE)
            node = np.concatenate((at, right, np.maximum(prior, 0))) + width
            base = np.tile(row * span, 3)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = base + 2 * node
                tree[base + node] = np.minimum(tree[below], tree[below + 1])

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """The same tree for one very long word, in plain lists: no arrays to set up per merge."""
        symbols = self.byte_id[word].tolist()
        size, none = len(symbols), 1 << 62  # above rank * width + place for any length
        width = 1 << (size - 1).bit_length()
        ranks = dict(zip(self.pairs.keys[self.pairs.ranks >= 0].tolist(),
                         self.pairs.ranks[self.pairs.ranks >= 0].tolist()))
        follow, ahead = [*range(1, size), width], list(range(-1, size - 1))
        tree = [none] * (2 * width)

        def leaf(a: int, b: int) -> int:
            rank = ranks.get(symbols[a] << 32 | symbols[b]) if 0 <= a and b < width else None
            return none if rank is None else rank * width + a

        for i in range(size - 1):
            tree[width + i] = leaf(i, i + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            right = follow[at]
            beyond, prior = follow[right], ahead[at]
            symbols[at], symbols[right] = int(self.merged[rank]), -1
            follow[at] = beyond
            if beyond < width:
                ahead[beyond] = at
            for place, key in ((right, none), (at, leaf(at, beyond)), (prior, leaf(prior, at))):
                node = width + place
                if place < 0 or tree[node] == key:
                    continue
                tree[node] = key
                while node > 1:
                    node >>= 1
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        return np.array([s for s in symbols if s >= 0], np.int32)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The token ids of each word."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8) if words.buffers()[2] else np.zeros(0, np.uint8)
        length = np.diff(offsets)
        counts, found = np.ones(len(words), np.int64), []
        done = np.zeros(len(words), bool)
        for token, token_id in self.special.items():
            for i in np.flatnonzero(length == len(token)):
                if words[int(i)].as_py() == token:
                    found.append((np.array([i]), np.array([token_id], np.int32)))
                    done[i] = True
        for i in np.flatnonzero(length > LONG_WORD):
            ids = self._merge_long(data[offsets[i]:offsets[i + 1]])
            counts[i] = len(ids)
            found.append((np.array([i]), ids))
            done[i] = True
        width = 2
        while width <= LONG_WORD:
            rows = np.flatnonzero(~done & (length <= width) & (length > (width // 2 if width > 2 else 0)))
            for part in np.array_split(rows, len(rows) * width // (1 << 16) + 1) if len(rows) else ():
                place = offsets[part][:, None] + np.arange(width)
                inside = np.arange(width) < length[part][:, None]
                symbols = np.where(inside, self.byte_id[data[np.where(inside, place, 0)]], -1)
                merged = self._merge_rows(symbols, length[part])
                kept = merged >= 0
                counts[part] = kept.sum(axis=1)
                found.append((part, merged[kept]))
            width *= 2
        starts = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(starts[-1], np.int32)
        for part, ids in found:
            out[spread(starts[part], counts[part])] = ids
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(out))

    def _encode_known(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Id lists of all words met by this task so far, and the place of each given word."""
        if self.known is None or len(self.known[0]) > KNOWN_WORDS:
            self.known = (words, self.encode_words(words))
            return self.known[1], np.arange(len(words))
        index = pc.index_in(words, value_set=self.known[0])
        new = words.filter(index.is_null())
        count = len(self.known[0])
        self.known = (pa.concat_arrays([self.known[0], new]), pa.concat_arrays([self.known[1], self.encode_words(new)]))
        place = index.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = count + np.arange(len(new))
        return self.known[1], place

    # -- texts ---------------------------------------------------------------------------------

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, end to end, and the offsets of each text's ids.

        Null texts count as empty. Texts of any length are encoded whole.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        ids, ends = [], [np.zeros(1, np.int64)]
        first = total = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
            data = texts.buffers()[2][bounds[first]:bounds[last]].to_pybytes() if bounds[last] > bounds[first] else b""
            got, offsets = self._encode_slice(data, bounds[first:last + 1] - bounds[first])
            ids.append(got)
            ends.append(offsets[1:] + total)
            total += len(got)
            first = last
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate(ends)

    def _encode_slice(self, data: bytes, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not data:
            return np.zeros(0, np.int32), np.zeros(len(docs), np.int64)
        starts = self.word_starts(data, docs[:-1])
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        lists, place = self._encode_known(coded.dictionary)
        taken = lists.take(pa.array(place[coded.indices.to_numpy(zero_copy_only=False)]))
        ends = taken.offsets.to_numpy()
        return taken.flatten().to_numpy(), ends[np.searchsorted(starts, docs)] - ends[0]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Text of each id list as UTF-8; bytes that form no character become U+FFFD."""
        return [x.decode("utf-8", "replace").encode() for x in joined(self.pieces, ids, offsets)]


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The coder of a vocabulary file, built once per process."""
    return ByteBpe(path)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices starts[i] .. starts[i] + counts[i] - 1 of every run, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def joined(table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """For each run of ids, the concatenation of the table's entries."""
    out = []
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 21), "right")) - 1)
        taken = table.take(pa.array(ids[offsets[first]:offsets[last]]))
        at = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:taken.offset + len(taken) + 1]
        data = taken.buffers()[2].to_pybytes() if len(taken) and taken.buffers()[2] else b""
        at = at[offsets[first:last + 1] - offsets[first]] if len(taken) else np.zeros(last - first + 1, int)
        out += [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        first = last
    return out

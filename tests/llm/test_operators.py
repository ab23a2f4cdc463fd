"""Operators against brute-force versions on small rows. All texts and numbers here are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool.llm import (boosting, embedding_links, near_duplicates, packing, private_data, quality_model, quality_rules,
                          repeats, sharding, tokens, warc)
from tidepool.llm.bpe import byte_bpe, vocabulary_path

TEXT = "doc_id long, text string"
ODD = [None, "", " ", "\n\n", "x", "é" * 300, "a" * 3000, "ab " * 900, "I'll say 'tis <|endoftext|> 's\t\n x", "漢字 😀 12½ !!"]


def texts(seed, count, size, letters="abcdefgh é\n"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(0, size))) for _ in range(count)]


def table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), TEXT)


def test_encoding_equals_the_tokenizer():
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "a", "é", "1", "!", "<|endoftext|>", "漢", "\xa0", "\x1c"]
    rows = [x or "" for x in ODD] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    bpe, known = byte_bpe(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    ids, ends = bpe.encode(pa.array(rows))
    expected = [e.ids for e in known.encode_batch(rows, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected
    assert [x.decode() for x in bpe.decode(ids, ends)] == [known.decode(e, skip_special_tokens=False) for e in expected]


def test_very_long_words_use_every_merge():
    word = "".join(random.Random(10).choices("etaoinshrdlucmfw", k=40_000))
    expected = Tokenizer.from_file(vocabulary_path()).encode(word, add_special_tokens=False).ids
    assert byte_bpe(vocabulary_path()).encode(pa.array([word]))[0].tolist() == expected


def test_round_trip_and_column(spark):
    df = table(spark, ODD)
    bpe = byte_bpe(vocabulary_path())
    rows = {r["doc_id"]: r for r in tokens.round_trip(df, bpe).collect()}
    for i, text in enumerate(ODD):
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    counted = tokens.encode_column(df, bpe).selectExpr("doc_id", "size(ids) n").collect()
    assert {r["doc_id"]: r["n"] for r in counted} == {i: r["n_tokens"] for i, r in rows.items()}


def test_packing_is_gapless_and_tight(spark):
    pieces = packing.pack_texts(table(spark, ODD + texts(2, 200, 400)), 64).toPandas()
    assert pieces.length.max() <= 64
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]] and group.length.sum() <= 64
    for _, group in pieces.sort_values("piece").groupby("doc_id"):
        assert group.start.tolist() == [0, *np.cumsum(group.length)[:-1]] and (group.length[1:] == 64).all()
    assert pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / 64 + 2


def brute_repeats(rows, width):
    data = [(t or "").encode() for t in rows]
    seen = Counter(t[i:i + width] for t in data for i in range(len(t) - width + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most", [1 << 20, 1000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    shared, other = "".join(random.Random(3).choices("abcdef é", k=260)), texts(4, 6, 300)
    rows = ODD + other + [other[0] + shared + other[1], shared[7:] + other[2], shared, "ab" * 101, "abcdefghij" * 21, "q" * 210, other[5], other[5]]
    monkeypatch.setattr(repeats, "PART_BYTES", 500)
    find = repeats.repeated_ranges
    monkeypatch.setattr(repeats, "repeated_ranges", lambda texts, size: find(texts, size, most))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeats.removal_report(table(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == brute_repeats(rows, 200)


def test_names_that_occur_once_are_ruled_out(spark):
    data = np.random.default_rng(14).integers(0, 256, 3_000_000, np.uint8)
    names = np.unique(repeats.name_runs(data)[1])
    shared, single = names[::2], names[1::2]
    marks = repeats._bitmap(spark.createDataFrame(pa.table({"name": shared})), "name")
    assert repeats._marked(marks, shared).all()
    assert repeats._marked(marks, single).mean() < 0.02


def test_near_duplicates_groups(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    base = rng.choices(words, k=300)
    near = base[:150] + ["changed"] + base[151:]
    other = base[:100] + rng.choices(words, k=200)
    rows = [" ".join(base), " ".join(near), " ".join(other), " ".join(base).upper(), None, "", "!!", "one two", "one two"]
    found = {r["doc_id"]: r["component"] for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "one two"), (None, "one two"), (None, "three")], TEXT)
    found = [tuple(r) for r in near_duplicates.one_of_each_group(docs).collect()]
    assert sorted(found, key=str) == [(1, "one two"), (None, "one two"), (None, "three")]


def test_near_copies_of_a_text_that_a_third_of_all_rows_share(spark):
    """Only the first two made-up rows are alike enough: their own endings are short."""
    def words(name, count):
        return [f"{name}x{i}" for i in range(count)]

    rows = [" ".join(words("all", 150) + words(f"own{i}", 15 if i < 2 else 60)) for i in range(200)]
    rows += [" ".join(words(f"other{i}", 20)) for i in range(400)]
    found = {r["doc_id"]: r["component"] for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: 0 if i == 1 else i for i in range(600)}


def test_near_copies_in_large_buckets_equal_brute_force(spark, monkeypatch):
    """Two made-up texts and many edited copies, compared in blocks far smaller than their buckets."""
    rng = np.random.default_rng(5)
    bodies = []
    for base in (rng.integers(0, 500, 90), rng.integers(0, 500, 90)):
        for _ in range(40):
            copy = base.copy()
            copy[rng.integers(0, 90, rng.integers(0, 5))] = rng.integers(500, 900)
            bodies.append(" ".join(f"w{x}" for x in copy))
    texts = [body.encode() for body in bodies]
    owner, shingle, times = near_duplicates.shingles(texts)
    counts = np.bincount((shingle % np.uint64(near_duplicates.CELLS)).astype(int), minlength=near_duplicates.CELLS)
    level = near_duplicates.ShingleWeights(counts, len(texts)).levels(shingle, times)
    bands = near_duplicates.band_names(owner, shingle, level, len(texts), near_duplicates.sampling_tables())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = ((shingle[owner == k], level[owner == k]) for k in (i, j))
            if (bands[i] == bands[j]).any() and near_duplicates.similarity(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    monkeypatch.setattr(near_duplicates, "SEEKERS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(set(group)) > 2
    assert found == dict(enumerate(group))


def test_fixed_formats_equal_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(6)
    parts = ["@", ".", "com", "a", "1", "23", "255", "256", "+1", " ", "-", "é", "😀", "555", "1.2.3.4", "a@b.co", "_x@y.com"]
    rows = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(400)] + ["1" * 20_000, "a" * 20_000, None]
    found = private_data.find(table(spark, rows)).select("doc_id", private_data.listing(private_data.F.col("fixed")).alias("s")).collect()
    for row in found:
        text, spans = rows[row["doc_id"]] or "", [s for s in row["s"].split(",") if s and not s.startswith("card")]
        expected = []
        for k, (kind, pattern) in enumerate(plain.items()):
            for m in re.finditer(pattern, text):
                digits = len(re.sub("[^0-9]", "", m[0]))
                if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256 or kind == "phone" and 10 <= digits <= 15:
                    expected.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
        assert spans == [e[2] for e in sorted(expected)]


def test_redaction_keeps_columns_and_clean_text(spark):
    df = spark.sql("select 1L doc_id, 'mail a.b@c.org, card 4111111111111111.' text, 'x' spans union all select 2L, 'plain words', null")
    rows = {r["doc_id"]: r for r in private_data.redacted(df).collect()}
    assert rows[1]["text"] == "mail <email>, card <card>." and rows[1]["spans"] == "x" and rows[2]["text"] == "plain words"


def test_long_credentials_and_addresses_are_redacted_whole(spark):
    """The key and the names are made up for the test."""
    key, name = "".join(random.Random(11).choices("0123456789abcdef", k=700)), "long.name" * 6
    rows = [f"use api_key: {key} here", f"write to {name} [at] example [dot] com now", "a" * 200_000 + " [at] b", "token=" * 30_000]
    found = {r["doc_id"]: r["text"] for r in private_data.redacted(table(spark, rows)).collect()}
    assert found[0] == "use <secret> here" and found[1] == "write to <email> now"


def test_counts_and_verdict(spark):
    prose = " ".join(f"word{i} and" for i in range(40)) + "."
    rows = ODD + texts(7, 60, 300, "ab \n#|\t") + [prose, prose + "\nHome | News | About | Contact", "spam " * 100]
    found = {r["doc_id"]: r["judged"] for r in quality_rules.judge(table(spark, rows)).collect()}
    for i, text in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_dup_lines"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert found[len(rows) - 3]["kept"] and found[len(rows) - 2]["clean_text"] == prose and not found[len(rows) - 1]["kept"]


def test_punctuation_of_sentences_is_no_noise(spark):
    good = ["Die in auf der Bank. Und er. Zu.", '"Oh, no," she said. "It\'s he!" (Or so.)', "Yes. No. Well, go on... Now?"]
    noise = ["BUY!! THIS!! NOW!! TODAY!!", "home | about this | Mit.", "some### words*** with&&& marks", ". , . , ; : ! ? . , . , ."]
    prose = " ".join(f"word{i} and" for i in range(80))
    row = quality_rules.judge(table(spark, ["\n".join([prose, *good, *noise])])).first()["judged"]
    assert row["clean_text"].split("\n") == [prose, *good]


def test_hilbert_curve_is_continuous():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = sharding.hilbert_index(grid, 3)
    path = grid[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_differ_by_one_row(spark):
    rows = spark.range(103).selectExpr("id", "cast(id % 7 as double) a", "cast(null as double) b")
    found = sharding.hilbert_shards(rows, ["a", "b"], 8, ["id"]).toPandas()
    assert set(found.groupby("shard").size()) == {12, 13}
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)


def test_texts_with_a_common_beginning_part_the_shards(spark):
    rows = spark.range(64).selectExpr("id", "concat('https://site', id % 4) source")
    found = sharding.hilbert_shards(rows, ["source"], 4, ["id"]).toPandas()
    assert (found.groupby("shard").source.nunique() == 1).all() and found.source.nunique() == 4


def test_archives_read_back(spark, work):
    pages = spark.createDataFrame([(3, "http://a b", "same"), (1, None, "same"), (2, "u", None), (5, "v", "é" * 9)], "page_id long, url string, html string")
    index = warc.write_archives(pages, work)
    found = {r["id"]: (r["record_type"], r["refers_to"], r["size"]) for r in warc.read_records(index, work).collect()}
    assert found == {1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 5: ("response", None, 18)}
    assert [r["id"] for r in warc.read_records(index.where("id = 5"), work).collect()] == [5]


def test_archived_pages_equal_plain_python(spark, work):
    rows = [None, "", "", "x", "x", "é" * 70_000, "\r\n\r\n", "WARC/1.0\r\n", *texts(11, 60, 3)]
    pages = [(i * 7 % 97, f"http://made.up/{i}", html) for i, html in enumerate(rows)]
    smallest = {}
    for i, _, html in sorted(pages, key=lambda page: page[0]):
        smallest.setdefault((html or "").encode(), i)
    want = {}
    for i, url, html in pages:
        body = (html or "").encode()
        first = smallest[body]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want[i] = (url, digest, len(body), *(("response", None, body) if first == i else ("revisit", first, None)))
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), work)
    read = warc.read_records(index, work)
    assert read.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert {r.id: (r.url, r.digest, r.size, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
            for r in read.collect()} == want
    assert warc.read_records(index.where("false"), work).count() == 0


def test_quality_scores_tell_prose_from_noise(spark):
    draw = random.Random(12)  # made-up texts: sentences of varied words, and runs of marks and repeated words
    words = texts(13, 400, 9, "abcdefghijklmnop")
    good = [" ".join(draw.choices(words, k=80)) + "." for _ in range(150)]
    bad = [" ".join(draw.choices(["buy", "now", "$$$", "###", "||"], k=80)) for _ in range(150)]
    docs = table(spark, good + bad)
    labels = docs.selectExpr("doc_id", "if(doc_id < 150, 1, 0) AS quality")
    forest = quality_model.train(docs, labels.where("doc_id % 3 > 0"))
    found = {r.doc_id: r.score for r in quality_model.score(docs, forest).collect()}
    held_out = [i for i in range(300) if i % 3 == 0]
    assert sum((found[i] >= quality_model.THRESHOLD) == (i < 150) for i in held_out) >= 0.95 * len(held_out)
    odd = quality_model.score(table(spark, ODD), forest).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality_model.score(table(spark, ODD).where("false"), forest).count() == 0


def test_trees_learn_and_match_their_expression(spark):
    rng = np.random.default_rng(8)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosting.fit(x[:2000], y[:2000], trees=20, depth=3)
    assert ((forest.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    df = spark.createDataFrame(x[:50].tolist(), "a double, b double, c double")
    assert np.allclose([r[0] for r in df.select(forest.expression([df.a, df.b, df.c])).collect()], forest.raw(x[:50]))
    assert boosting.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]
    assert len(quality_model.statistics(b"")) == len(quality_model.statistics(b"some words\nand lines"))


@pytest.mark.parametrize(("block", "piece"), [(4096, 4096), (16, 16), (40, 7)])
def test_links_equal_brute_force(spark, monkeypatch, block, piece):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    monkeypatch.setattr(embedding_links, "PIECE", piece)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 6))
    x = centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 6)) * 0.25
    rows = [*x.tolist(), x[0].tolist(), (x[1] * 3).tolist(), None, [0.0] * 6, [float("nan")] * 6, [None] * 6]
    unit = np.zeros((len(rows), 6))
    unit[:152] = [np.array(r) / np.linalg.norm(r) for r in rows[:152]]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min(group[i], *group[near[i]], group[i]) for i in range(len(rows))])
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.linked_vectors(df).collect()}
    assert found == {i: (int(near[i].sum()), int(group[i])) for i in range(len(rows))}


def test_only_one_side_of_a_pair_is_kept_whole(monkeypatch):
    monkeypatch.setattr(embedding_links, "PIECE", 3)
    rows = [(0, 1, False)] * 4 + [(0, 1, True)] * 7 + [(1, 1, False)] * 2
    batch = pa.RecordBatch.from_pylist([{"a": a, "b": b, "second": second} for a, b, second in rows])
    found = [(len(p), *p.slice(0, 1).to_pylist()[0].values()) for p in embedding_links._pieces(iter([batch.slice(0, 9), batch.slice(9)]))]
    assert found == [(3, 0, 1, False), (1, 0, 1, False), (3, 0, 1, True), (2, 0, 1, True), (2, 0, 1, True), (2, 1, 1, False)]


def test_unusable_and_short_vectors():
    rows = [[3.0, 4.0], [5.0], None, [], [0.0, 0.0], [1.0, None], [float("inf"), 1.0], [float("nan")], [1e300, 0.0]]
    unit = embedding_links._unit(pa.array([[9.0], *rows], pa.list_(pa.float64())).slice(1), 2)
    assert np.allclose(unit, [[0.6, 0.8], [1, 0], *[[0, 0]] * 6, [1, 0]])


def test_opposite_centres_keep_their_leaves():
    tree = embedding_links.CoverTree(np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]]), 3)
    assert {(0, 0), (1, 1), (2, 2)} <= set(tree.near_leaves(np.full(3, 0.1), 0.3))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], TEXT)
    for result in (near_duplicates.near_duplicates(empty), repeats.removal_report(empty), packing.pack_texts(empty),
                   private_data.find(empty), quality_rules.keep_good_documents(empty), repeats.without_repeats(empty),
                   embedding_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))):
        assert result.count() == 0


def test_piece_checksums(spark):
    ids = Tokenizer.from_file(vocabulary_path()).encode("a few words", add_special_tokens=False).ids + [2]
    row = packing.pack_texts(table(spark, ["a few words"])).first()
    assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()) and row["length"] == len(ids)

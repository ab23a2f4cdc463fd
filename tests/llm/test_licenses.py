"""Licence templates against texts made from them, and names against a plain word search. All texts are made up."""

import re

import pytest

from tidepool.llm import licenses
from tidepool.llm.license_templates import NAMES, TEMPLATES


@pytest.mark.parametrize("label, template", TEMPLATES)
def test_wording_must_match_exactly(label, template):
    wording = licenses.Wording(template)
    filled = re.sub(r"\{\{\d+\}\}", "Anyone", template)
    texts = [filled.replace("[[", "").replace("]]", ""), re.sub(r"\[\[.*?\]\]", "", filled, flags=re.S)]
    for text in texts:
        words = licenses.words_of(f"Some text. {text} More text.".encode())
        assert wording.places(words) == [(2, len(words) - 2)]
    words = licenses.words_of(texts[1].encode())
    free = {i for i, w in enumerate(words) if w == b"anyone"}
    for place in set(range(len(words))) - free:
        assert not wording.places(words[:place] + [b"unlike"] + words[place + 1:])


def test_regions_accept_a_limited_number_of_words():
    wording = licenses.Wording("made by {{2}} for [[all]] free")
    accepted = ["made by for free", "made by a b for all free", "made made by a for free"]
    refused = ["made by a b c for free", "made by for all all free", "made by a b"]
    assert [len(wording.places(t.encode().split())) for t in accepted + refused] == [1, 1, 1, 0, 0, 0]
    assert wording.places("made by for free x made by a for free".encode().split()) == [(0, 4), (5, 10)]


def test_scan_equals_a_plain_search(spark):
    texts = [None, "", "?!", "MIT License mit-license", "cc by cc by", "Éa cc by x", "word " * 50_000 + "Apache\nLicense",
             "Released under the MIT License.", "Released under the MIT License.", "xmit license"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    rows = licenses.scan(df).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        places = [(label, i, i + len(name.split())) for name, label in NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        assert (row["n_words"], sorted(map(tuple, row["names"]))) == (len(words), sorted(places))
    assert [[tuple(x) for x in r["licenses"]] for r in rows][7:] == [[("mit", 1, 5)], [("mit", 1, 5)], []]
    assert licenses.scan(df.limit(0)).count() == 0

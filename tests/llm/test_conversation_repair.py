"""Repair of conversations against a search over all edit scripts. All turns are made up for the tests."""

import hashlib
import random

import pytest

from tidepool.llm import conversation_repair, min_plus_grammar

BLANKS = " \t\n\x0b\f\r"
FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns):
    """Faults, cost, edits and text of the cheapest repair, keeping the best script for each last role."""
    seen, faults, best = set(), [], {"": (0, "", [])}

    def keep(options, state, cost, audit, lines):
        if state not in options or (cost, audit) < options[state][:2]:
            options[state] = cost, audit, lines
            return True

    def insert(options):
        while any([keep(options, FOLLOWS[s][0], c + 2, a + "I", [*t, FOLLOWS[s] + ":"]) for s, (c, a, t) in list(options.items())]):
            pass

    for role, text in turns:
        bare = text.strip(BLANKS)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        insert(best)
        after = {}
        for state, (cost, audit, lines) in best.items():
            keep(after, state, cost + 3, audit + "D", lines)
            if fault in ("", "truncated"):
                more, fits = int(fault == "truncated"), FOLLOWS[state]
                keep(after, fits[0], cost + 2 + more, audit + "R", [*lines, f"{fits}:{text}"])
                if role[:1] == fits[0] or (not state and role[:1] == "s"):
                    keep(after, role[:1], cost + more, audit + "K", [*lines, f"{role}:{text}"])
        best = after
    insert(best)
    cost, audit, lines = min((best[s] for s in ("", "a") if s in best), key=lambda x: x[:2])
    marks = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [4096, 3])
def test_repair_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rng = random.Random(block)
    roles, texts = ["user", "assistant", "system", "tool", "", "User"], ["", " \n", "Yes.", "No", "Why? ", "é…", "Go!", "So."]
    talks = {c: [(rng.choices(roles, [6, 6, 1, 1, 1, 1])[0], rng.choice(texts) + rng.choice(["", "", f"{i}."]))
                 for i in range(rng.choice([1, 2, 5, 12, 40]))] for c in range(120)}
    rows = [(c, turn * 2, role, text, 0) for c, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, block int")
    known = spark.createDataFrame([(c,) for c in range(121)], "conv_id long")
    report = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, known).collect()}
    assert report.pop(120) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report == {c: (len(t) - 1, *cheapest(t)) for c, t in talks.items()}


def test_null_and_repeated_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, None, None), (1, 5, "assistant", "Yes."), (None, 0, "user", "Me.")]
    plan = conversation_repair.repair_plan(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["audit"]) for r in plan.collect()}
    assert found == {1: (0, 1, 1, "KDDK"), None: (0, 0, 0, "KI")}
    assert conversation_repair.repair_plan(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_ropes_keep_character_order():
    rng = random.Random(2)
    for _ in range(500):
        start = "".join(rng.choices("DIKR", k=rng.randint(0, 300)))
        texts = [start + "".join(rng.choices("DIKR", k=200)) for _ in range(2)]
        ropes = []
        for text in texts:
            parts, rope = sorted(rng.choices(range(len(text)), k=9)), min_plus_grammar.leaf("")
            for a, b in zip([0, *parts], [*parts, len(text)]):
                rope = min_plus_grammar.join(rope, min_plus_grammar.leaf(text[a:b]))
            ropes.append(rope)
        assert [min_plus_grammar.text_of(r) for r in ropes] == texts
        assert min_plus_grammar.less(*ropes) == (texts[0] < texts[1])


def test_grammar_restores_its_sequences():
    rng = random.Random(4)
    sequences = ["".join(rng.choices("suaA", [1, 9, 9, 2], k=rng.randint(1, 60))).encode() for _ in range(200)]
    rules, written = min_plus_grammar.compress(sequences)

    def expand(symbol):
        return bytes([symbol]) if symbol < 256 else b"".join(map(expand, rules[symbol - 256]))

    assert rules and [b"".join(map(expand, s.tolist())) for s in written] == sequences

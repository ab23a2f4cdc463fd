"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn followed by user and assistant turns in
alternation. Turns can be kept (K, free), given the role that fits (R, 2), deleted (D, 3), and empty ones
inserted (I, 2). Blank and repeated turns must go; a cut-off turn that stays costs 1. The cheapest edits are
found by ``min_plus_grammar``, one symbol per turn for its role and fault.

Long conversations are cut into blocks by turn number. Each block gives a transfer matrix, and only those
meet in one task, with one letter per turn for each pair of states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import min_plus_grammar as grammar
from tidepool.llm.store import materialise

BLOCK_TURNS = 4096
FIRST = -(1 << 63)  # place of turns without a number
ROLES = "suax"  # system, user, assistant, any other
SYMBOLS = "suaxSUAX01234567"  # sound, cut off, blank and repeated turns of each role
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
MARGIN = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"


def _insertions() -> grammar.Matrix:
    out = [[None] * 4 for _ in range(4)]
    for state in range(4):
        at, script = state, ""
        while out[state][at] is None:
            out[state][at] = 2 * len(script), grammar.leaf(script)
            at, script = NEXT[at], script + "I"
    return out


def _single(symbol: int) -> grammar.Matrix:
    fault, role = divmod(symbol, 4)
    out = [[None] * 4 for _ in range(4)]
    for state in range(4):
        out[state][state] = 3, grammar.leaf("D")
        if fault < 2:
            out[state][NEXT[state]] = 2 + fault, grammar.leaf("R")
            kept = role + 1
            if kept == NEXT[state] or (state == START and kept == SYSTEM):
                out[state][kept] = fault, grammar.leaf("K")
    return out


def symbol_matrices() -> dict[int, grammar.Matrix]:
    """The matrix of each symbol: insertions, then one edit of the turn."""
    return {ord(s): grammar.product(_insertions(), _single(i)) for i, s in enumerate(SYMBOLS)}


def turn_edits(audit: str, symbols: str) -> list[str]:
    """For every turn the edits at its place: ``U`` or ``A`` inserts a role, ``u`` or ``a`` gives one, K and D stand.

    Insertions come before the turn that follows them; those at the end belong to the last turn.
    """
    out, state, pending = [], START, ""
    for edit in audit:
        if edit == "I":
            state = NEXT[state]
            pending += " SUA"[state]
            continue
        if edit == "R":
            state = NEXT[state]
            edit = " sua"[state]
        elif edit == "K":
            state = SYMBOLS.index(symbols[len(out)]) % 4 + 1
        out.append(pending + edit)
        pending = ""
    out[-1] += pending
    return out


def _order(turn: str = "turn") -> Column:
    return F.coalesce(F.col(turn).cast("bigint"), F.lit(FIRST))


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with block, place and a digest of role and text; equal turns share all of them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.floor(_order() / BLOCK_TURNS).alias("block"), _order().alias("at"), role.alias("role"),
                        text.alias("text"), F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("mark"))


def turn_symbols(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns as symbols, and the lowest, highest and number of turn numbers."""
    bare = F.regexp_replace("text", MARGIN, "")
    fault = F.when(bare == "", 2).when(F.substring(bare, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    equal = (_keyed(turns).select("conv_id", "block", "at", "mark", fault.alias("fault"), role.alias("kind"), "role")
             .groupBy("conv_id", "block", "at", "role", "mark", "fault", "kind").count())
    first = equal.groupBy("conv_id", "mark").agg(F.min("at").alias("first"))

    def symbol(number: Column) -> Column:
        return F.substring(F.lit(SYMBOLS), number * 4 + F.col("kind") + 1, F.lit(1))

    later = F.when(F.col("fault") == 2, 2).otherwise(3)
    letters = F.concat(symbol(F.when(F.col("at") > F.col("first"), later).otherwise(F.col("fault"))),
                       F.repeat(symbol(later), (F.col("count") - 1).cast("int")))
    listed = (equal.join(first.withColumnRenamed("conv_id", "_conv").withColumnRenamed("mark", "_mark"),
                         F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")))
              .groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("at", "role", "mark", letters.alias("letters")))).alias("list")))
    known = F.filter("list.at", lambda at: at != FIRST)
    return listed.select("conv_id", "block", F.array_join("list.letters", "").alias("symbols"), F.array_min(known).alias("low"),
                         F.array_max(known).alias("high"), F.size(F.array_distinct(known)).cast("bigint").alias("numbers"))


def _transfer(blocks: DataFrame) -> DataFrame:
    """Blocks with their transfer matrices as lists of costs and scripts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = symbol_matrices()
        for batch in batches:
            sequences = [s.encode() for s in batch.column(2).to_pylist()]
            solved = {}
            for sequence, matrix in grammar.transfers(sequences, symbols).items():
                cells = [cell for row in matrix for cell in row]
                solved[sequence] = ([c and c[0] for c in cells], [c and grammar.text_of(c[1]) for c in cells])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([solved[s][0] for s in sequences], pa.list_(pa.int64())),
                 pa.array([solved[s][1] for s in sequences], pa.list_(pa.string()))], [*batch.schema.names, "costs", "scripts"])

    schema = blocks.select("*", F.lit(None).cast("array<bigint>").alias("costs"),
                           F.lit(None).cast("array<string>").alias("scripts")).schema
    return blocks.mapInArrow(run, schema)


def repair_plan(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, and turns without a number
    come first. Turns of one number follow each other by role and digest of the text. Gives conv_id, gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles don't follow each
    other), cost, audit (one letter per edit) and edits (per block, those of each turn). Each turn has one fault
    at most: blank, then duplicate of an earlier turn, then truncated, which is an end without ``.``, ``!`` or ``?``.
    """
    blocks = _transfer(turn_symbols(turns))
    whole = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "symbols", "costs", "scripts"))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    key = whole.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = _insertions()
        for batch in batches:
            rows = []
            for parts in batch.column(1):
                parts = parts.as_py()
                matrices = [[[None if cost is None else (cost, grammar.leaf(script)) for cost, script in
                              zip(p["costs"][i:i + 4], p["scripts"][i:i + 4])] for i in range(0, 16, 4)] for p in parts]
                ends = grammar.product(grammar.total(matrices)[:1], closing)[0]
                cost, audit = min((ends[s][0], grammar.text_of(ends[s][1])) for s in (START, ASSISTANT) if ends[s])
                symbols = "".join(p["symbols"] for p in parts)
                edits, done, listed = turn_edits(audit, symbols), 0, []
                for p in parts:
                    listed.append({"block": p["block"], "turns": edits[done:done + len(p["symbols"])]})
                    done += len(p["symbols"])
                places = [SYMBOLS.index(s) for s in symbols]
                roles = "".join(ROLES[p % 4] for p in places)
                rows.append({"blank": sum(p // 4 == 2 for p in places), "duplicate": sum(p // 4 == 3 for p in places),
                             "truncated": sum(p // 4 == 1 for p in places),
                             "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                             "cost": cost, "audit": audit, "edits": listed})
            counts = [pa.array([r[c] for r in rows], pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
            edits = pa.array([r["edits"] for r in rows], pa.list_(pa.struct([("block", pa.int64()), ("turns", pa.list_(pa.string()))])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *counts, pa.array([r["audit"] for r in rows], pa.string()), edits],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])

    return whole.mapInArrow(run, f"conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                 "cost bigint, audit string, edits array<struct<block:bigint,turns:array<string>>>")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan``: conv_id, block, place, part, role and text.

    Sorted by block, place and part they are the repaired conversation. Inserted turns are empty.
    """
    edits = plan.select(F.col("conv_id").alias("_conv"), F.inline("edits")).withColumnRenamed("block", "_block")
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("at", "role", "mark"))
    numbered = _keyed(turns).withColumn("place", place).drop("at", "mark")
    edited = numbered.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
    steps = edited.select("conv_id", "block", "place", "role", "text",
                          F.posexplode(F.split(F.element_at("turns", F.col("place")), "")).alias("part", "edit")).where("edit <> 'D'")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return steps.select("conv_id", "block", "place", "part", role.alias("role"),
                        F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``: conv_id and repaired_sha256.

    A digest takes its text in order, so a conversation is read by one task, turn by turn in constant memory.
    """
    order = ["conv_id", "block", "place", "part"]
    lines = turns.select(*order, F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(line.as_py())
                else:
                    digest.update(b"\n")
                    digest.update(line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return lines.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text for every row of ``conversations`` (conv_id, each once).

    Conversations without turns have no faults and an empty text.
    """
    plan = materialise(repair_plan(turns), "repair_plan")
    report = (conversations.select("conv_id").join(plan.drop("edits"), "conv_id", "left")
              .join(text_digests(repaired_turns(turns, plan)), "conv_id", "left"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

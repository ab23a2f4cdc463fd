"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

Spans in the fixed formats (mail addresses, IP addresses, card and phone numbers) are always taken.
Generators then propose whatever looks remotely like personal data or a credential; trees trained
on format and context score each proposal, and a threshold calibrated per kind selects. Finding,
scoring and redacting are SQL expressions over one row, so a plan is one scan without a shuffle. Only
the training, on a fixed set of small examples, runs outside.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import boosting
from tidepool.llm.private_examples import labelled_spans
from tidepool.llm.quality_rules import bind
from tidepool.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = "A-Za-z0-9._%+-"
# A match can only start where a run of its characters starts or the last match ended; saying so, and
# giving nothing back, keeps the search linear on long runs.
FORMATS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?<![A-Za-z0-9.])[A-Za-z0-9.]{2,}+(?:\x20?(?:@|\[at\]|\(at\))\x20?[A-Za-z0-9-]{2,}+"
             r"(?:\x20?(?:\.|\[dot\])\x20?[a-z]{2,}+)?|\x20at\x20[A-Za-z0-9-]{2,}+\x20dot\x20[a-z]{2,}+)",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?i:password|passwd|token|secret|api[_-]?key|key)\x20?[=:]\x20?[\x22']?[A-Za-z0-9+/_-]{6,}+[\x22']?)",
    "number": r"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])",
}
CUES = (r"tel|phone|call|fax|mobile|\+", "card|visa|pay|credit", "mail|contact|write|reach", "password|token|secret|key|login",
        "ssn|social|passport", "isbn|order|no\\.|version|costs|about|page")
PRECISION = 0.98
SPAN = "array<struct<from:int,to:int,kind:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (from, to, value), in code points; the end is exclusive."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda hit, gap: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int,value:string>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]
        last = first + F.length(pair["hit"])
        return F.struct(last.alias("at"), F.concat(state["out"], F.array(F.struct(
            first.alias("from"), last.alias("to"), pair["hit"].alias("value")))).alias("out"))

    return F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), start, step, lambda state: state["out"])


def passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + bind(
        F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return total % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return bind(digits, lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(F.lit(False)))
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def fixed_spans(text: Column) -> Column:
    """Spans in the four fixed formats; a match that fails its check is dropped."""
    none = F.array().cast(SPAN)
    found = []
    for kind, pattern in FORMATS.items():
        marked = F.transform(F.filter(located(text, pattern), lambda s: valid(kind, s["value"])), lambda s: F.struct(
            s["from"].alias("from"), s["to"].alias("to"), F.lit(KINDS.index(kind)).alias("kind"), s["value"].alias("value")))
        gate = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
        found.append(F.when(gate, marked).otherwise(none))
    return F.concat(*found)


def features(kind: Column, before: Column, value: Column, after: Column) -> list[Column]:
    """Format and context of a proposed span."""
    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", ""))

    cues = [F.lower(F.concat(before, value)).rlike(cue).cast("int") for cue in CUES]
    return [F.when(kind == "email", 0).when(kind == "secret", 1).otherwise(2), F.length(value), count("0-9"), count("A-Z"), count("a-z"),
            count(r"\x20"), count("-"), count("."), count("()/"), count("@"), value.rlike("dot|\\.[a-z]{2,}").cast("int"),
            value.rlike(r"^(?:19|20)[0-9]{2}(?![0-9])").cast("int"), value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}$").cast("int"),
            F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)), F.length(F.regexp_extract(value, "([0-9]+)[^0-9]*$", 1)),
            after.rlike("^[A-Za-z0-9]").cast("int"), *cues]


@cache
def trained(spark: SparkSession) -> tuple[boosting.Forest, dict[str, float]]:
    """The trees, and for each kind of proposal the lowest log-odds with the wanted precision.

    Two thirds of the examples train the trees; the others calibrate the thresholds.
    """
    examples = spark.createDataFrame(labelled_spans(), "kind string, before string, value string, after string, label int")
    rows = examples.select("kind", "label", F.array(*[f.cast("double") for f in features(*map(F.col, ("kind", "before", "value", "after")))]).alias("x")).collect()
    x, label = np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float)
    kind, held = np.array([r["kind"] for r in rows]), np.arange(len(rows)) % 3 == 0
    forest = boosting.fit(x[~held], label[~held], trees=16, depth=3, rate=0.4)
    raw, limits = forest.raw(x), {}
    for name in GENERATORS:
        mine = held & (kind == name)
        order = np.argsort(-raw[mine])
        precise = np.cumsum(label[mine][order]) / np.arange(1, mine.sum() + 1) >= PRECISION
        limits[name] = float(max(raw[mine][order][precise].min(), 0.0)) if precise.any() else float("inf")
    return forest, limits


def proposed_spans(text: Column, spark: SparkSession) -> Column:
    """Proposals that the trees select. Numbers of 13 digits or more count as cards, others as phones."""
    forest, limits = trained(spark)
    none = F.array().cast(SPAN)
    found = []
    for name, pattern in GENERATORS.items():
        def describe(s: Column) -> Column:
            before = F.substr(text, F.greatest(s["from"] - 15, F.lit(1)), F.least(s["from"], F.lit(16)))
            values = features(F.lit(name), before, s["value"], F.substr(text, s["to"] + 1, F.lit(1)))
            return F.struct(s.alias("s"), *[v.cast("double").alias(f"f{i}") for i, v in enumerate(values)])

        def label(s: Column) -> Column:
            digits = F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
            kind = {"email": F.lit(0), "secret": F.lit(4)}.get(name, F.when(digits >= 13, 2).otherwise(3))
            return F.struct(s["from"].alias("from"), s["to"].alias("to"), kind.alias("kind"), s["value"].alias("value"))

        count = len(features(*[F.lit("")] * 4))
        chosen = F.filter(F.transform(located(text, pattern), describe), lambda c: forest.expression(
            [c[f"f{i}"] for i in range(count)]) >= limits[name])
        gate = {"email": text.rlike(r"@|[\[(]at[\])]|\x20dot\x20"), "number": text.rlike("[0-9]")}.get(name, text.rlike("[=:]|AKIA"))
        found.append(F.when(gate, F.transform(chosen, lambda c: label(c["s"]))).otherwise(none))
    return F.concat(*found)


def overlaps(a: Column, b: Column) -> Column:
    return (a["from"] < b["to"]) & (b["from"] < a["to"])


def find(df: DataFrame, text: str = "text", fixed: str = "fixed", spans: str = "spans") -> DataFrame:
    """``df`` with two arrays of (from, to, kind, value): fixed formats, and these plus selected proposals.

    Both are sorted by start, then kind. A proposal that overlaps a fixed span is dropped. Null texts
    have no spans. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    first = df.withColumn(fixed, F.when(body.rlike("[0-9@]"), F.array_sort(fixed_spans(body), by_place)).otherwise(F.array().cast(SPAN)))
    more = F.filter(proposed_spans(body, df.sparkSession), lambda s: ~F.exists(F.col(fixed), lambda f: overlaps(s, f)))
    return first.withColumn(spans, F.when(body.rlike(r"[0-9@=:]|AKIA|[\[(]at[\])]|\x20dot\x20"), F.array_sort(
        F.concat(F.col(fixed), more), by_place)).otherwise(F.array().cast(SPAN)))


def by_place(a: Column, b: Column) -> Column:
    """Order of spans: start, then kind, then end."""
    return F.coalesce(*[F.when(a[f] < b[f], -1).when(a[f] > b[f], 1) for f in ("from", "kind", "to")], F.lit(0))


def listing(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["from"], s["to"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        piece = F.when(s["from"] >= state["at"], F.array(F.substr(text, state["at"] + 1, s["from"] - state["at"]), F.get(names, s["kind"])))
        return F.struct(F.greatest(state["at"], s["to"]).alias("at"), F.concat(state["out"], F.coalesce(
            piece, F.array().cast("array<string>"))).alias("out"))

    return F.aggregate(spans, start, step, lambda state: F.concat(F.array_join(state["out"], ""), F.substr(text, state["at"] + 1)))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their digest, and all spans."""
    found = find(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("fixed", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listing(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all columns stay."""
    columns = docs.columns
    found = find(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text")))
    clean = found.withColumn("text", F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    return clean.select(*[F.col("text").alias(c) if c == "text" else F.length(F.coalesce("text", F.lit(""))).cast(docs.schema[c].dataType).alias(c)
                          if c == "n_chars" else F.col("row")[c].alias(c) for c in columns])

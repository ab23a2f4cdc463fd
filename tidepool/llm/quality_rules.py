"""Line-first cleaning of web text with built-in SQL functions only.

Every line is judged on its own: navigation bars, symbol noise, stuttering and stock phrases fail
it. Failed lines are removed, and a document that loses too much of its text this way is rejected.
Two whole-document rules come before: very short texts and texts made mostly of repeated
three-word windows fail at once.

All work happens inside the row, so a plan is one scan without a shuffle. Arrays that a lambda
reads at other positions are bound as lambda variables, which keeps them evaluated once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

BLANK = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MARKS = r"\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"  # printable ASCII but letters, digits and the space
# Punctuation as sentences have it: single marks at the end of a word, quotes and brackets around words,
# and apostrophes, hyphens, points and @ inside them. Repeated marks such as !! are none.
PUNCTUATION = (rf"(?<=[^{MARKS}{BLANK}])[\x22')]{{0,2}}(?:\.{{3}}|[.,;:!?])?[\x22')]{{0,2}}(?![^{BLANK}])"
               rf"|(?<![^{BLANK}])[\x22'(]{{1,2}}(?=[^{MARKS}{BLANK}])|(?<=[^{MARKS}{BLANK}])['.@-](?=[^{MARKS}{BLANK}])")
# Stock phrases of page furniture; a line that contains one is not prose.
BOILERPLATE = ("enable javascript", "javascript is disabled", "use cookies", "cookie policy", "accept all cookies",
               "lorem ipsum", "click here to", "share on facebook", "sign up for our newsletter", "skip to content",
               "back to top", "page not found")
MAX_MARKS = 0.08     # ASCII marks, as a share of a line's characters
BARS = "|»›•"        # separators of navigation bars
FEW_REPEATS = 16
MIN_JUDGED = 20      # characters; shorter lines are too short for shares
MAX_LOST = 0.4       # share of a document's characters in failed lines


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than space and the ASCII line and tab controls."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(bare) > 0, F.split(bare, f"[{BLANK}]+")).otherwise(F.array().cast("array<string>"))


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``.

    Windows are compared by hash. The repeated hashes come from one primitive sort; where they are
    few, each window is looked up among them, else windows are sorted together with their positions.
    Each repeated window then counts the words up to the next one, three at most.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))

    def positions(h: Column, seen: Column) -> Column:
        listed = F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(seen, x), i)), lambda i: i.isNotNull())
        ordered = bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), lambda s: F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["i"]))
        return F.when(F.size(seen) <= FEW_REPEATS, listed).otherwise(F.sort_array(ordered))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        seen = bind(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i - 1))))
        return bind(seen, lambda r: F.when(F.size(r) > 0, bind(positions(h, r), covered)).otherwise(F.lit(0).cast("bigint")))

    return bind(hashes, count)


def line_fails(line: Column, marks: Column, stutters: Column, stocked: Column) -> Column:
    """True for symbol noise, navigation bars, stuttering and stock phrases.

    ``marks`` is the number of marks in the line. Punctuation of sentences counts as noise only up to the
    number of other marks, so short sentences and dialogue pass. ``stutters`` and ``stocked`` say whether the
    document can have a line of that kind at all.
    """
    size = F.length(line)
    odd = F.length(F.regexp_replace(line, f"[^{MARKS}]+|{PUNCTUATION}", ""))
    noisy = (size >= MIN_JUDGED) & (marks > size * MAX_MARKS) & bind(odd, lambda n: n + F.least(n, marks - n) > size * MAX_MARKS)
    bars = reduce(or_, [F.contains(line, F.lit(bar)) for bar in BARS])
    navigation = bars & line.rlike(f"[{BARS}][^{BARS}]{{1,30}}[{BARS}][^{BARS}]{{1,30}}[{BARS}]")
    stutter = stutters & line.rlike(r"(?:^|\s)(\S{1,40}+)(?:\s+\1(?=\s|$)){3}")
    return noisy | navigation | stutter | (stocked & has_stock_phrase(line))


def has_stock_phrase(text: Column) -> Column:
    return bind(F.lower(text), lambda x: reduce(or_, [F.contains(x, F.lit(phrase)) for phrase in BOILERPLATE]))


def judge(df: DataFrame, text: str = "text", out: str = "judged") -> DataFrame:
    """``df`` with a struct column ``out`` holding the counts, the verdict and the cleaned text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_chars, clean_text,
    base_failed, kept. A null text has no words and fails. ``out`` replaces a column of that name.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    full = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(f"[^{BLANK}]"))
    first = df.withColumn(out, F.struct(
        bind(words_of(body), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("c"),
        bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.regexp_replace(body, f"[^{MARKS}\n]+", "").alias("marks"), has_stock_phrase(body).alias("stocked")))
    j = F.col(out)
    good = bind(F.split(j["marks"], "\n", -1), lambda marks: F.filter(F.split(body, "\n", -1), lambda line, i: ~line_fails(
        line, F.length(F.get(marks, i)), j["c"]["n_repeat_words"] > 0, j["stocked"])))
    second = first.withColumn(out, F.struct(j.alias("f"), F.array_join(good, "\n").alias("clean_text")))
    j, c = F.col(out)["f"], F.col(out)["f"]["c"]
    clean = F.col(out)["clean_text"]
    failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    lost = (F.length(body) - F.length(clean)).cast("bigint")
    return second.withColumn(out, F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        F.length(F.regexp_replace(j["marks"], f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        j["n_dup_lines"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
        lost.alias("lost_chars"), clean.alias("clean_text"), failed.alias("base_failed"),
        (~failed & (lost <= F.length(body) * MAX_LOST)).alias("kept")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *[F.col("judged")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents, without their failed lines; all columns of ``docs`` stay."""
    columns = docs.columns
    judged = judge(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text")))
    # a filter would be pushed below the verdict and judge every text again; generating rows is not
    accepted = judged.select("row", F.explode(F.filter(F.array("judged"), lambda j: j["kept"])).alias("judged"))
    return accepted.select(*[
        F.col("judged.clean_text").alias(c) if c == "text"
        else F.length("judged.clean_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in columns])

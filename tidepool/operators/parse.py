"""Parsing of delimited log lines into typed records, driven by a schema.

A line is split the way ``String.split`` splits it (trailing empty pieces dropped). It is valid
when it has at least as many pieces as the schema has fields and every numeric field is a plain
base-10 integer that fits its type; text fields are taken unchanged and extra pieces are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tidepool.functions.text import java_split

ACCESS_SCHEMA = StructType().add("time", LongType()).add("domain", StringType()).add("traffic", LongType())
TICK_SCHEMA = StructType().add("ts_ms", LongType()).add("word", StringType()).add("n", IntegerType())

VALID = "_valid"


def line_pattern(schema: StructType, sep: str = ",", exact: bool = False) -> str:
    """One regular expression that a valid line matches: a piece per field, then any extra pieces.

    Numeric fields are plain base-10 integers, text fields any run without the separator. With
    ``exact`` no extra pieces are allowed. Checking validity with one anchored match keeps the
    filter cheap after Catalyst pushes it below the projection.
    """
    q = re.escape(sep)
    parts = [r"[+-]?[0-9]+" if isinstance(f.dataType, (LongType, IntegerType)) else f"[^{q}]*" for f in schema.fields]
    tail = "" if exact else f"(?:{q}.*)?"
    return "(?s)^" + q.join(parts) + tail + r"\z"


def parse_fields(df: DataFrame, schema: StructType, line: str = "line", sep: str = ",",
                 strict: bool = False) -> DataFrame:
    """Add the schema's fields and a ``_valid`` flag to every row; fields mean something only
    where ``_valid`` holds.

    With ``strict`` an invalid line fails the job instead, as the plain ``map`` parser does.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    text = F.col(line)
    valid = text.rlike(line_pattern(schema, sep))
    typed = []
    # Split only as far as the schema needs: a long trailing field is not cut into pieces.
    pieces = F.split(text, re.escape(sep), len(schema.fields) + 1)
    for i, field in enumerate(schema.fields):
        piece = F.get(pieces, i)
        if isinstance(field.dataType, (LongType, IntegerType)):
            # the line pattern has already checked the integer syntax; the cast checks the range
            value = piece.try_cast(field.dataType)
        else:
            value = piece.cast(field.dataType)
        typed.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            valid = valid & value.isNotNull()
    if isinstance(schema.fields[-1].dataType, StringType):
        # a trailing text field must not be an empty trailing piece, which String.split drops
        valid = valid & (F.size(java_split(text, sep)) >= F.lit(len(schema.fields)))
    valid = F.coalesce(valid, F.lit(False))
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparsable line: "), F.coalesce(text, F.lit("null")))))
    return df.select("*", *typed, valid.alias(VALID))


def valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Rows that parsed, with the given columns."""
    return parsed.where(F.col(VALID)).select(*columns)


def invalid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Rows that did not parse (the quarantine), with the given columns."""
    return parsed.where(~F.col(VALID)).select(*columns)


def access_records(log: DataFrame, strict: bool = False) -> DataFrame:
    """Valid access-log lines as ``seq, time, domain, traffic`` (plus ``arrived_at`` when present)."""
    extra = [c for c in ("arrived_at",) if c in log.columns]
    parsed = parse_fields(log, ACCESS_SCHEMA, strict=strict)
    return valid_rows(parsed, "seq", "time", "domain", "traffic", *extra)


def tick_records(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """Valid timed-word lines ``epoch_ms,word,n`` as ``seq, ts_ms, word, n``."""
    parsed = parse_fields(ticks, TICK_SCHEMA, strict=strict)
    return valid_rows(parsed, "seq", "ts_ms", "word", "n")


def reject_reason(schema: StructType, line: str = "line", sep: str = ",") -> Column:
    """Why a line does not parse: ``too_few_fields`` or ``bad_<field>`` for the first numeric field
    that is not a plain integer in range; NULL for a valid line."""
    pieces = java_split(F.col(line), sep)
    reason = F.when(F.size(pieces) < F.lit(len(schema.fields)), F.lit("too_few_fields"))
    for i, field in enumerate(schema.fields):
        if isinstance(field.dataType, (LongType, IntegerType)):
            piece = F.get(pieces, i)
            typed = F.when(piece.rlike(r"^[+-]?[0-9]+\z"), piece.try_cast(field.dataType))
            reason = reason.when(typed.isNull(), F.lit(f"bad_{field.name}"))
    return reason

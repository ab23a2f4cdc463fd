"""Headerless CSV with a declared schema.

``strict_csv_fields`` checks each line against the schema exactly (field count, integer and
decimal syntax without spaces) so rows that do not fit are set aside rather than coerced; the
plain Spark reader is offered too, for inputs that need no such checks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType


ACCESS_CSV_SCHEMA = StructType().add("timestamp", LongType()).add("domain", StringType()).add("traffic", DoubleType())


def _field_pattern(dtype, sep: str) -> str:
    if isinstance(dtype, (LongType, IntegerType)):
        return r"[+-]?[0-9]+"
    if isinstance(dtype, DoubleType):
        return r"[+-]?[0-9]+(?:\.[0-9]+)?"
    return f"[^{re.escape(sep)}]*"


def csv_line_pattern(schema: StructType, sep: str = ",") -> str:
    """The pattern of a line with exactly one field per schema column, numbers written plainly."""
    return "(?s)^" + re.escape(sep).join(_field_pattern(f.dataType, sep) for f in schema.fields) + r"\z"


def strict_csv_fields(df: DataFrame, schema: StructType, line: str = "line", sep: str = ",",
                      status: str = "csv_status") -> DataFrame:
    """Typed fields of each CSV line plus ``status``: ``ok``, ``empty`` or ``rejected``.

    A line is accepted when it has exactly as many fields as the schema and every numeric field
    is written plainly (sign, digits, optional fraction for decimals; no spaces or exponents) and
    fits its type. An empty text field reads as NULL. Empty lines are neither accepted nor
    rejected. Fields mean something only where the status is ``ok``.
    """
    text = F.col(line)
    fits = text.rlike(csv_line_pattern(schema, sep))
    typed = []
    pieces = F.split(text, re.escape(sep), len(schema.fields) + 1)
    for i, f in enumerate(schema.fields):
        piece = F.get(pieces, i)
        if isinstance(f.dataType, StringType):
            value = F.when(piece != F.lit(""), piece)
        else:
            value = piece.try_cast(f.dataType)
            fits = fits & value.isNotNull()
        typed.append(value.alias(f.name))
    state = (F.when(text == F.lit(""), F.lit("empty"))
             .when(F.coalesce(fits, F.lit(False)), F.lit("ok"))
             .otherwise(F.lit("rejected")))
    return df.select("*", *typed, state.alias(status))


def csv_scan(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Headerless CSV files read by Spark's own reader with a fixed schema; bad rows fail the job."""
    return spark.read.csv(path, schema=schema, sep=sep, header=False, mode="FAILFAST")

"""String helpers that reproduce the text semantics of the log and word-stream jobs.

``java_split`` follows ``String.split(sep)``: inner empty tokens stay, trailing ones go, an empty
string gives one empty token and a string of separators gives none. Spark's own ``split`` keeps
trailing empty tokens, so the trailing run of separators is removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer with an optional sign and no spaces; \z so that a trailing newline never matches.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits, optional fraction of one or more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Characters String.trim() removes: every code point up to and including U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c, sep: str) -> Column:
    """Tokens of ``c`` split on the literal ``sep`` the way ``String.split`` returns them."""
    c = _col(c)
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))


def split_pieces(c, sep: str) -> Column:
    """All fields of ``c`` split on ``sep``, trailing empty fields kept (CSV field counting)."""
    return F.split(_col(c), re.escape(sep), -1)


def java_trim(c) -> Column:
    """``String.trim()``: strip every character up to U+0020 at both ends (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def strict_bigint(c) -> Column:
    """The text as a 64-bit integer when it is a plain base-10 integer in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(c) -> Column:
    """The text as a 32-bit integer when it is a plain base-10 integer in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_decimal(c) -> Column:
    """The text as a double when it is a plain decimal number (no exponent, no spaces), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def null_text(c) -> Column:
    """String concatenation of Java: a NULL operand prints as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))

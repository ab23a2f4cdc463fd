"""JSON typing of message payloads.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps the JSON type of every
field, so a quoted id, a decimal id, an over-long id and a non-string name can be told apart
without leaving the JVM. Truncated JSON and duplicate keys parse to NULL. The decoding built on
these helpers is ``sources.messages.decode_persons``; it parses in its own projection so that
each payload is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(c) -> Column:
    """The text as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(_col(c))


def variant_type(v: Column, path: str) -> Column:
    """Type name of the field at ``path`` (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))

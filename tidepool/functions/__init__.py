"""Column expressions shared by the operators: Java-style splitting, strict number parsing,
trimming and JSON decoding. All are built-in Spark expressions, so they stay in generated code."""

from tidepool.functions.text import (
    java_split, java_trim, strict_bigint, strict_int, strict_decimal, null_text, split_pieces,
)

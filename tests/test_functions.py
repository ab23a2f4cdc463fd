"""Column expressions, checked against plain Python definitions on made-up strings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.text import java_split, java_trim


def java_split_reference(s: str, sep: str) -> list[str]:
    """String.split of a one-character separator: trailing empty pieces dropped, "" gives [""]."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


TEXT = st.text(alphabet=st.sampled_from(list("ab ,\tß​\U0001F600")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_java_split_and_trim(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", java_split("s", ",").alias("p"), java_split("s", " ").alias("q"),
                    java_trim("s").alias("t")).collect()
    for row in got:
        assert row.p == java_split_reference(row.s, ",")
        assert row.q == java_split_reference(row.s, " ")
        assert row.t == row.s.strip("".join(chr(c) for c in range(0x21)))


def test_upper_uses_the_full_mapping(spark):
    row = spark.createDataFrame([("straße ﬁ",)], "s string").select(F.upper("s").alias("u")).first()
    assert row.u == "STRASSE FI"

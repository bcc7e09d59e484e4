import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.functions.text import WS_CHARS, collapse_ws, trim_ws

WHITESPACE_CASES = json.loads(
    r'''[["  Ann ", "Ann", "Ann"],
 ["\t1  Main\tSt \n", "1  Main\tSt", "1 Main St"],
 [" a  b　", "a  b", "a b"],
 ["​a", "​a", "​a"],
 [" \t ", "", ""], ["", "", ""], [null, "", ""]]'''
)


def _apply(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(trim_ws("v").alias("t"), collapse_ws("v").alias("c")).collect()


def test_whitespace_set_is_python_whitespace():
    assert WS_CHARS == "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def test_trim_and_collapse_cases(spark):
    rows = _apply(spark, [c[0] for c in WHITESPACE_CASES])
    for (value, trimmed, collapsed), row in zip(WHITESPACE_CASES, rows):
        assert row.t == trimmed, value
        assert row.c == collapsed, value


text = st.text(alphabet=st.sampled_from(list(WS_CHARS) + list("ab​é,") + [" "]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_trim_collapse_match_python(spark, values):
    rows = _apply(spark, values)
    for v, r in zip(values, rows):
        assert r.t == v.strip()
        assert r.c == " ".join(v.split())


def test_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in WHITESPACE_CASES], "v string")
    once = df.select(trim_ws("v").alias("v"), collapse_ws("v").alias("w"))
    twice = once.select(trim_ws("v").alias("v"), collapse_ws("w").alias("w"))
    assert once.collect() == twice.collect()
    assert twice.filter(F.col("v").rlike(r"^\s|\s$")).count() == 0

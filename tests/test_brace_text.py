"""Brace-text rendering of skill lists against a plain Python rendering."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsift.functions.text import brace_text

SPECIAL = set(' \t\n,{}"\\')


def render(items):
    if items is None:
        return None
    out = []
    for x in items:
        if x is None:
            out.append("NULL")
        elif x == "" or x.lower() == "null" or any(c in SPECIAL for c in x):
            out.append('"' + x.replace("\\", "\\\\").replace('"', '\\"') + '"')
        else:
            out.append(x)
    return "{" + ",".join(out) + "}"


elements = st.one_of(st.none(), st.sampled_from(["", "NULL", "null", "Power BI", "a,b", "{x}",
                                                 'say "hi"', "back\\slash", "tab\there",
                                                 "Zażółć", "C#", "SQL"]),
                     st.text(max_size=6))


@given(st.lists(st.one_of(st.none(), st.lists(elements, max_size=5)), min_size=1, max_size=8))
@settings(max_examples=25, deadline=None)
def test_brace_text_matches_python(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, kw array<string>")
    got = {r["i"]: r["t"] for r in df.select("i", brace_text(F.col("kw")).alias("t")).collect()}
    assert got == {i: render(r) for i, r in enumerate(rows)}

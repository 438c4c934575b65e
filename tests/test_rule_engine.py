"""Rule evaluation edge cases: chaining, counting on the original text, templates and decoding."""

import json
import re
import time

import pytest
from hypothesis import strategies as st


# Inputs are made up for the test, including the deliberately invalid UTF-8 byte sequences.
CASES = [
    ("chained", b"ab", [("a", "b"), ("b", "c")], [1, 1], "cc"),
    ("order reversed", b"ab", [("b", "c"), ("a", "b")], [1, 1], "bc"),
    ("fires uncounted", b"a", [("a", "b"), ("b", "c")], [1, 0], "c"),
    ("counted never fires", b"ab", [("a", "x"), ("ab", "y")], [1, 1], "xb"),
    ("no overlap", b"aaa", [("aa", "b")], [1], "ba"),
    ("matched unchanged", b"a", [("a", "a")], [1], "a"),
    ("dot wildcard", b"a.b aXb", [("a.b", "z")], [2], "z z"),
    ("spans lines", b"k:\n  old/x", [(r"k:\s*old/([^\s]+)", r"k: new/\1")], [1], "k: new/x"),
    ("literal dollar", b"v", [("v", "${v}")], [1], "${v}"),
    ("crlf", b"a\r\n", [("a.", "X")], [1], "X\n"),
    ("unicode word", b"caf\xc3\xa9", [(r"\w+", "X")], [1], "X"),
    ("empty matches", b"abxd", [("x*", "-")], [5], "-a-b--d-"),
    ("empty file", b"", [("^", "#")], [1], "#"),
    ("invalid byte", b"a\xffb", [("ab", "X")], [1], "X"),
    ("real replacement char", b"a\xff\xef\xbf\xbd", [("a", "X")], [1], "X\N{REPLACEMENT CHARACTER}"),
    ("bad pattern", b"a", [("(", "x"), ("a", "b")], [0, 1], "b"),
    ("bad template", b"a", [("a", r"\2")], [1], "a"),
    ("named group", b"web.legacy", [(r"(?P<h>[a-z]+)\.legacy", r"\g<h>.new")], [1], "web.new"),
]


texts = st.text(alphabet=st.sampled_from(list("abx_ \n\t.é#")), max_size=40)
patterns = st.sampled_from(["a", "x*", r"\w+", "a|b", r"(\w)_(\w)", r"^\s*#.*$", "(?m)^#", "b.", r"\bé"])


def test_repeated_groups_on_long_text_and_many_rules(spark):
    from regatta.operators.matching import evaluate

    rules = [("(ab|cd)+", "x")] + [(f"word{i}", "y") for i in range(2, 51)]
    rules = json.dumps([{"pattern": p, "replacement": r} for p, r in rules])
    df = spark.createDataFrame([("ab" * 500_000, rules)], "text string, rules string")
    done = evaluate(df, ("counts", "new_text", "changed")).where("_eval.changed")
    assert done._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    row = done.select("_eval").first()._eval
    assert row.counts[0] == 1 and row.new_text == "x"

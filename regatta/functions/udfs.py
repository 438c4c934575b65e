"""Arrow-batched UDFs over the rule engine in ``pyregex``.

The ordered rules of a row's set reach the functions as a column of JSON text, joined like any other column, so that neither
the number of rules nor that of manifests is limited by what the driver can collect.  Each Python worker compiles a set once and
keeps the sets it used last.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regatta.functions import linediff, pyregex

#: Compiled rule sets a worker keeps.  Neighbouring files mostly belong to few manifests.
COMPILED_SETS = 256


@lru_cache(COMPILED_SETS)
def compiled(rules: str) -> tuple[pyregex.CompiledRule, ...]:
    """The rules of one set, from a JSON array of objects with ``pattern`` and, unless it is null, ``replacement``."""
    return tuple(pyregex.compile_rule(rule["pattern"], rule.get("replacement")) for rule in json.loads(rules))


EVAL_FIELDS = {
    "counts": T.ArrayType(T.LongType()),
    "hits": T.ArrayType(T.BooleanType()),
    "new_text": T.StringType(),
    "fired": T.ArrayType(T.BooleanType()),
    "changed": T.BooleanType(),
}


def rule_engine(fields: tuple[str, ...] = ("counts", "new_text", "fired", "changed")):
    """Build a UDF ``(text, rules) -> struct`` holding only the requested fields.

    counts: matches of every rule of the set on the original text, in rule order.  hits: per rule, whether it
    matches the original text at all (a search that stops at the first match).  new_text: the text after the
    rules are chained in order.  fired: per rule, whether its step changed the current text.  changed: new_text
    differs from text.  Only what is asked for is computed and sent back.

    The UDF is marked non-deterministic, which keeps the optimiser from copying the call into filters on its result
    and running every rule again.
    """
    want_counts = "counts" in fields
    want_hits = "hits" in fields
    want_chain = any(f in fields for f in ("new_text", "fired", "changed"))
    schema = T.StructType([T.StructField(f, EVAL_FIELDS[f], True) for f in fields])

    @F.pandas_udf(schema)
    def evaluate(text: pd.Series, rule_text: pd.Series) -> pd.DataFrame:
        columns: dict[str, list] = {f: [] for f in fields}
        for value, found in zip(text, rule_text):
            if value is None or found is None:
                for f in fields:
                    columns[f].append(None)
                continue
            rules = compiled(found)
            if want_hits:
                columns["hits"].append(pyregex.hit_all(rules, value))
            if want_counts and want_chain:
                counts, new_text, fired = pyregex.count_and_chain(rules, value)
            elif want_counts:
                counts, new_text, fired = pyregex.count_all(rules, value), None, None
            elif want_chain:
                counts = None
                new_text, fired = pyregex.chain(rules, value)
            if want_counts:
                columns["counts"].append(counts)
            if "new_text" in columns:
                columns["new_text"].append(new_text)
            if "fired" in columns:
                columns["fired"].append(fired)
            if "changed" in columns:
                columns["changed"].append(new_text != value)
        return pd.DataFrame(columns, columns=list(fields))

    return evaluate.asNondeterministic()


def convergence_engine(limit: int):
    """UDF ``(text, rules) -> struct<passes_changing, converged, final_bytes>`` repeating whole passes."""
    schema = T.StructType(
        [
            T.StructField("passes_changing", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
            T.StructField("final_bytes", T.LongType()),
        ]
    )

    @F.pandas_udf(schema)
    def passes(text: pd.Series, rule_text: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(text, rule_text):
            if value is None or found is None:
                rows.append((None, None, None))
                continue
            changing, converged, final = pyregex.converge(compiled(found), value, limit)
            rows.append((changing, converged, len(final.encode("utf-8"))))
        return pd.DataFrame(rows, columns=["passes_changing", "converged", "final_bytes"])

    return passes


def drift_engine():
    """UDF ``(text, rules) -> struct<first, second, refired>``: per rule, its counts in two passes and whether the second changes text."""
    schema = T.StructType(
        [
            T.StructField("first", T.ArrayType(T.LongType())),
            T.StructField("second", T.ArrayType(T.LongType())),
            T.StructField("refired", T.ArrayType(T.BooleanType())),
        ]
    )

    @F.pandas_udf(schema)
    def passes(text: pd.Series, rule_text: pd.Series) -> pd.DataFrame:
        rows = [
            (None, None, None) if value is None or found is None else pyregex.second_pass(compiled(found), value)
            for value, found in zip(text, rule_text)
        ]
        return pd.DataFrame(rows, columns=["first", "second", "refired"])

    return passes.asNondeterministic()


def pattern_finder(pattern: str):
    """UDF ``text -> struct<match_count, first_offset>`` for one pattern, compiled once per worker.

    Marked non-deterministic, like the rule engine, so that a filter on the result does not search again.
    """
    schema = T.StructType([T.StructField("match_count", T.LongType()), T.StructField("first_offset", T.LongType())])

    @F.pandas_udf(schema)
    def find(text: pd.Series) -> pd.DataFrame:
        regex = pyregex.re.compile(pattern)
        rows = [pyregex.search_first(regex, value) if value is not None else (None, None) for value in text]
        return pd.DataFrame(rows, columns=["match_count", "first_offset"])

    return find.asNondeterministic()


_PATCH = T.StructType(
    [T.StructField("patch", T.StringType()), T.StructField("removed", T.LongType()), T.StructField("added", T.LongType())]
)


@F.pandas_udf(_PATCH)
def _patches(path: pd.Series, old: pd.Series, new: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([linediff.unified_diff(*row) for row in zip(path, old, new)], columns=["patch", "removed", "added"])


def line_patch(path: Column, old: Column, new: Column) -> Column:
    """struct<patch, removed, added>: the unified diff from one text to another, and its numbers of lines."""
    return _patches.asNondeterministic()(path, old, new)


@F.pandas_udf(T.StringType())
def _decode_lossy(content: pd.Series) -> pd.Series:
    return pd.Series([pyregex.decode_lossy(value) for value in content], dtype=object)


def decode_utf8(content: Column) -> tuple[Column, Column]:
    """(text, lossy) for the binary content of a readable file: a JVM cast for well-formed UTF-8, Python for
    the rest.  Missing content reads as an empty file, never as null text.

    Spark evaluates a UDF on every row even inside ``when``, so the UDF receives null for valid rows and the
    result is coalesced with the plain cast.
    """
    data = F.coalesce(content, F.lit(b"").cast("binary"))
    as_string = data.cast("string")
    valid = F.is_valid_utf8(as_string)
    repaired = _decode_lossy(F.when(~valid, data))
    text = F.when(valid, as_string).otherwise(repaired)
    return text, ~valid


@F.pandas_udf(T.StructType([T.StructField("compiles", T.BooleanType()), T.StructField("issue", T.StringType())]))
def _check_rules(pattern: pd.Series, replacement: pd.Series) -> pd.DataFrame:
    rows = [pyregex.check_rule(p, r) for p, r in zip(pattern, replacement)]
    return pd.DataFrame(rows, columns=["compiles", "issue"])


def check_rules(pattern: Column, replacement: Column) -> Column:
    """struct<compiles, issue> for each rule, evaluated with Python ``re``."""
    return _check_rules(pattern, replacement)

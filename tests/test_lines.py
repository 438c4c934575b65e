"""Matched lines and patches: the parts alone on made-up texts, then the jobs over whole tables."""

import re
import subprocess
from hypothesis import strategies as st
from pyspark.sql import functions as F
from regatta.plans import search
from regatta.sources.tables import read_table

TEXT = st.text(alphabet="ab\n\r ", max_size=60)


def test_line_counts_add_up_to_file_counts(spark, root):
    lines = search.matched_lines(spark, root).cache()
    key = ["config_id", "repo_id", "path", "rule_id"]
    summed = lines.groupBy(*key).agg(F.sum("n_matches").alias("match_count"))
    counts = search.file_match_counts(spark, root).select(*key, "match_count")
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, counts.collect()))
    assert lines.count() == lines.select(*key, "line_no").distinct().count()
    assert lines.where("first_column < 1 or instr(line_text, '\n') > 0").isEmpty()
    lines.unpersist()

"""Upserts of repeated exports: order, batching and re-merging must not change the result."""

from pyspark.sql import functions as F

from regatta.operators import stages
from regatta.sources.tables import read_table
from tests.conftest import data_root


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stage_log_merge_batches(spark):
    root = data_root("sf0.01")
    log = read_table(spark, root, "stage_log")
    full = stages.merge_stage_log(log)
    late_first = log.where(F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 1 HOUR"))
    step = stages.merge_stage_log(log.exceptAll(late_first))
    step = stages.merge_stage_log(late_first, step)
    again = stages.merge_stage_log(log, step)
    assert rows(step, full.columns) == rows(full, full.columns)
    assert rows(again, full.columns) == rows(full, full.columns)
    assert full.count() == log.select("run_id", "stage_ord").distinct().count()

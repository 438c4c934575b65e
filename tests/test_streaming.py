"""The rollout monitor: stream results equal a batch computation, and a restart does not double count."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from regatta.operators.stages import MICROS_PER_HOUR, utc_hour_start
from regatta.sources.tables import read_table
from regatta.streaming import rollout_monitor
from tests.conftest import data_root


def batch_expected(spark, root):
    log = read_table(spark, root, "stage_log").dropDuplicates(["run_id", "stage_ord"])
    start = utc_hour_start(F.col("logged_at"))
    deadline = F.timestamp_micros(F.unix_micros(start) + 2 * MICROS_PER_HOUR)
    counted = log.withColumn("window_start", start).where(F.col("received_at") <= deadline)
    out = counted.groupBy("window_start", "stage").agg(
        F.count_if("ok").alias("n_ok"), F.count_if(~F.col("ok")).alias("n_failed"), F.count_distinct("repo_id").alias("n_repos")
    )
    return sorted(tuple(r) for r in out.collect())


def test_stream_matches_batch(spark):
    root = data_root("sf0.01")
    got = sorted(tuple(r) for r in rollout_monitor.rollout_status_stream(spark, root).collect())
    assert got == batch_expected(spark, root)


def test_restart_from_checkpoint(spark):
    root = data_root("sf0.01")
    base = tempfile.mkdtemp(prefix="monitor-")
    source = os.path.join(base, "in")
    os.makedirs(source)
    log = read_table(spark, root, "stage_log")
    # Arrivals in received_at order, split into two deliveries.
    cut = log.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    log.where(F.col("received_at") <= F.lit(cut)).write.parquet(os.path.join(source, "part1"))
    first = rollout_monitor.start_rollout_monitor(spark, f"{source}/*", f"{base}/out", f"{base}/ckpt", available_now=True)
    first.awaitTermination()
    log.where(F.col("received_at") > F.lit(cut)).write.parquet(os.path.join(source, "part2"))
    second = rollout_monitor.start_rollout_monitor(spark, f"{source}/*", f"{base}/out", f"{base}/ckpt", available_now=True)
    second.awaitTermination()
    got = sorted(tuple(r) for r in rollout_monitor.current_status(spark, f"{base}/out").collect())
    assert got == batch_expected(spark, root)
    shutil.rmtree(base)


def test_files_out_of_order_over_several_batches(spark):
    """The log, squeezed into a week, in files that hold rows of all days: one file a batch, one of them delivered twice."""
    base = tempfile.mkdtemp(prefix="monitor-")
    log = read_table(spark, data_root("sf0.01"), "stage_log")
    delay = F.unix_micros("received_at") - F.unix_micros("logged_at")
    squeezed = F.expr("unix_micros(logged_at) div 40 + 1700000000000000")
    week = log.withColumns({"logged_at": F.timestamp_micros(squeezed), "received_at": F.timestamp_micros(squeezed + delay)})
    for part in (3, 1, 4, 0, 2, 1):
        rows = week.where(F.pmod(F.xxhash64("run_id", "stage_ord"), F.lit(5)) == part).coalesce(1)
        rows.write.mode("append").parquet(os.path.join(base, "stage_log.parquet"))
    query = rollout_monitor.start_rollout_monitor(spark, f"{base}/stage_log.parquet", f"{base}/out", f"{base}/ckpt", True, 1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 6 and week.count() > 100
    assert sorted(tuple(r) for r in rollout_monitor.current_status(spark, f"{base}/out").collect()) == batch_expected(spark, base)

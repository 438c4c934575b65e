"""Streaming rollout monitor: hourly succeeded and failed stages from the stage log as it arrives.

A row counts for the UTC hour of its ``logged_at`` only if it arrived (``received_at``) no later than one hour
after that hour ends; later rows are dropped.  Copies of a logged stage count once.

Spark's own aggregation keeps the state: per hour, stage and repository the set of logged attempts, in which copies collapse, so a busy
hour spreads over its repositories.  The lateness rule is a plain filter.  The watermark only decides how long state is
kept, and so how far files of the log may arrive out of order.  Each micro-batch's updated rows are written
under their batch id; the current result adds up the newest row of each key.  After a stop, the query restarts from its
checkpoint: state and source offsets are restored and a replayed batch overwrites its own output, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regatta.operators.stages import MICROS_PER_HOUR, utc_hour_start
from regatta.session import work_dir
from regatta.sources.tables import SCHEMAS

#: How much older than the newest logged stage the rows of a file may be when the file arrives.
FILE_DISORDER = "7 days"
UPDATES = "window_start timestamp, stage string, repo_id bigint, n_ok bigint, n_failed bigint, batch_id bigint"


def hourly_status_updates(stream: DataFrame, file_disorder: str = FILE_DISORDER) -> DataFrame:
    """Streaming updates of (window_start, stage, repo_id, n_ok, n_failed) from a stage-log stream."""
    deadline = F.timestamp_micros(F.unix_micros(utc_hour_start(F.col("logged_at"))) + 2 * MICROS_PER_HOUR)
    on_time = stream.where(F.col("received_at") <= deadline).withWatermark("logged_at", file_disorder)
    logged = on_time.groupBy(F.window("logged_at", "1 hour").alias("hour"), "stage", "repo_id").agg(
        F.collect_set(F.struct("run_id", "stage_ord", "ok")).alias("stages")
    )
    count = lambda kept: F.size(F.filter("stages", kept)).cast("bigint")
    return logged.select(
        F.col("hour.start").alias("window_start"),
        "stage",
        "repo_id",
        count(lambda s: s.ok).alias("n_ok"),
        count(lambda s: ~s.ok).alias("n_failed"),
    )


def start_rollout_monitor(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = False, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the monitor on stage-log files under ``source``; updates land under ``output``."""
    reader = spark.readStream.schema(SCHEMAS["stage_log"])
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id:012d}"
        )

    writer = (
        hourly_status_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status(spark: SparkSession, output: str) -> DataFrame:
    """Succeeded and failed stages and distinct repositories of every hour and stage, from the newest updates."""
    updates = spark.read.schema(UPDATES).parquet(f"{output}/batch=*")
    newest = updates.groupBy("window_start", "stage", "repo_id").agg(F.max_by(F.struct("n_ok", "n_failed"), "batch_id").alias("n"))
    return newest.groupBy("window_start", "stage").agg(
        F.sum("n.n_ok").alias("n_ok"), F.sum("n.n_failed").alias("n_failed"), F.count(F.lit(1)).alias("n_repos")
    )


def rollout_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the monitor over the whole stage log as a stream until it is caught up, and return the result."""
    base = work_dir(spark, "rollout-monitor")
    query = start_rollout_monitor(
        spark, f"{root.rstrip('/')}/stage_log.parquet*", f"{base}/updates", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return current_status(spark, f"{base}/updates")

"""The stage log of repository attempts: outcomes, restarts, durations, late arrivals and compaction.

Rows equal in (run_id, stage_ord) are copies of one logged stage, so every job first collapses them on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGE_KEY = ["run_id", "stage_ord"]
STAGE_COLUMNS = ["run_id", "stage_ord", "repo_id", "stage", "ok", "message", "logged_at", "received_at"]
LATE_AFTER_SECONDS = 3600

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def seconds_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND).cast("double")


def _floor_micros(ts: Column, unit: int) -> Column:
    """Microseconds since the epoch rounded down to a multiple of ``unit``, in exact integer arithmetic."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def distinct_stages(stage_log: DataFrame) -> DataFrame:
    return stage_log.dropDuplicates(STAGE_KEY)


def run_outcomes(stages: DataFrame) -> DataFrame:
    """Per attempt: stages logged, whether all succeeded, the first failed stage and whether it loaded."""
    first_failed = F.min(F.when(~F.col("ok"), F.struct("stage_ord", "stage")))
    return stages.groupBy("repo_id", "run_id").agg(
        F.count_distinct("stage_ord").alias("stages"),
        F.bool_and("ok").alias("all_ok"),
        first_failed.stage.alias("first_failed"),
        F.coalesce(F.bool_or((F.col("stage") == "load") & F.col("ok")), F.lit(False)).alias("loaded"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )


def restart_failed_runs(stages: DataFrame) -> DataFrame:
    """Per repository: its latest attempt and the first failed stage a new run must begin from."""
    attempts = stages.groupBy("repo_id", "run_id").agg(
        F.min("logged_at").alias("started_at"),
        F.min(F.when(~F.col("ok"), F.struct("stage_ord", "stage", "message"))).alias("failed"),
    )
    latest = attempts.groupBy("repo_id").agg(F.max(F.struct("started_at", "run_id", "failed")).alias("l"))
    failed_stage = F.col("l.failed.stage")
    return latest.select(
        "repo_id",
        F.col("l.run_id").alias("run_id"),
        failed_stage.alias("failed_stage"),
        F.col("l.failed.stage_ord").alias("failed_ord"),
        F.col("l.failed.message").alias("message"),
        (failed_stage.isNotNull() & (failed_stage != "commit")).alias("needs_restart"),
    )


def stage_durations(stages: DataFrame) -> DataFrame:
    """Time between consecutive logged stages of an attempt, summarised per stage."""
    order = Window.partitionBy("run_id").orderBy("stage_ord")
    timed = stages.withColumn("seconds", seconds_between(F.col("logged_at"), F.lag("logged_at").over(order)))
    return (
        timed.where(F.col("seconds").isNotNull())
        .groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.avg((~F.col("ok")).cast("double")).alias("failed_share"),
        )
    )


def is_late(received: Column, logged: Column) -> Column:
    return seconds_between(received, logged) > LATE_AFTER_SECONDS


def merge_stage_log(batch: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert stage rows by (run_id, stage_ord); repeated and late copies collapse, re-merging is a no-op."""
    rows = batch.select(*STAGE_COLUMNS)
    if current is not None:
        rows = current.select(*STAGE_COLUMNS).unionByName(rows)
    values = [c for c in STAGE_COLUMNS if c not in STAGE_KEY]
    merged = rows.groupBy(*STAGE_KEY).agg(F.max(F.struct(*values)).alias("v"))
    return merged.select(*STAGE_KEY, *[F.col(f"v.{c}").alias(c) for c in values]).withColumn(
        "late", is_late(F.col("received_at"), F.col("logged_at"))
    )


def late_stage_arrivals(stages: DataFrame) -> DataFrame:
    """Per UTC day of logging: rows, rows more than an hour late, and the worst delay."""
    delay = seconds_between(F.col("received_at"), F.col("logged_at"))
    return (
        stages.select(utc_day(F.col("logged_at")).alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def orphan_rows(repositories: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each state table whose repository is not listed, counted per table and repository."""
    listed = repositories.select("repo_id").distinct()
    parts = [
        df.select("repo_id").join(listed, "repo_id", "left_anti").groupBy("repo_id").agg(
            F.count(F.lit(1)).alias("n_rows")
        ).select(F.lit(name).alias("table_name"), "repo_id", "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Stage-log jobs: attempt outcomes, restarts, durations, late arrivals, compaction and orphaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regatta.operators import stages
from regatta.plans.versioned import VersionedTable
from regatta.plans.workspace import Workspace

STATE_TABLES = ("source_files", "file_snapshots", "branch_refs", "ref_commits", "pull_requests", "stage_log")


def _stages(spark: SparkSession, root: str) -> DataFrame:
    return stages.distinct_stages(Workspace(spark, root).table("stage_log"))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per attempt: stages, success, first failure and whether the repository loaded."""
    return stages.run_outcomes(_stages(spark, root))


def restart_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: latest attempt and the stage a restart begins from."""
    return stages.restart_failed_runs(_stages(spark, root))


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time spent per stage between consecutive logged stages."""
    return stages.stage_durations(_stages(spark, root))


def stage_log_merge(spark: SparkSession, root: str) -> DataFrame:
    """The compacted stage log, one row per attempt and stage."""
    return stages.merge_stage_log(Workspace(spark, root).table("stage_log"))


def late_stage_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late stage rows and the worst delay per day."""
    return stages.late_stage_arrivals(_stages(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """State-table rows whose repository is not listed."""
    ws = Workspace(spark, root)
    return stages.orphan_rows(ws.table("repositories"), {name: ws.table(name) for name in STATE_TABLES})


def upsert_stage_log(spark: SparkSession, batch: DataFrame, table_path: str) -> int:
    """Merge a batch of stage rows into the compacted stage log kept at ``table_path``, keyed by
    (run_id, stage_ord); repeated and late rows collapse and re-merging a batch changes nothing."""
    table = VersionedTable(spark, table_path)
    return table.commit(stages.merge_stage_log(batch, table.read_latest_or_none()))

"""Rollout jobs: file status and next commits, branches and history, pull requests and the resume plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.operators import branches, plan as plan_ops, requests, snapshots
from regatta.operators import stages as stage_ops
from regatta.plans.versioned import VersionedTable
from regatta.plans.workspace import Workspace
from regatta.session import work_dir
from regatta.sources import manifests


def _layers(ws: Workspace) -> DataFrame:
    return snapshots.file_layers(ws.table("file_snapshots"))


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """Staged, modified and untracked flags of every path."""
    return snapshots.file_status(_layers(Workspace(spark, root)))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: staged, modified, untracked and unstaged counts, and whether it is dirty."""
    return snapshots.status_counts(snapshots.file_status(_layers(Workspace(spark, root))))


def commit_next_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The next commit of each listed repository, with its message."""
    ws = Workspace(spark, root)
    return snapshots.commit_next_snapshot(_layers(ws), ws.table("repositories"), ws.table("run_configs"))


def commit_staged_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The next commit of each listed repository without automatic staging, read back from a new version."""
    dest = work_dir(spark, "staged-snapshots")
    write_next_snapshot(spark, root, dest, auto_stage=False)
    return VersionedTable(spark, dest).read()


def commit_contents(spark: SparkSession, root: str) -> DataFrame:
    """Added, modified and deleted paths of each repository's next commit."""
    ws = Workspace(spark, root)
    return snapshots.commit_contents(_layers(ws), ws.table("repositories"))


def default_branches(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's default branch name."""
    return branches.default_branches(Workspace(spark, root).table("branch_refs"))


def unpushed_commits(spark: SparkSession, root: str) -> DataFrame:
    """Per local branch: upstream and commits the upstream lacks."""
    ws = Workspace(spark, root)
    return branches.unpushed_commits(ws.table("branch_refs"), ws.table("ref_commits"))


def ahead_behind(spark: SparkSession, root: str) -> DataFrame:
    """Commits ahead of and behind the upstream for every tracking branch."""
    ws = Workspace(spark, root)
    return branches.ahead_behind(ws.table("branch_refs"), ws.table("ref_commits"))


def broken_upstreams(spark: SparkSession, root: str) -> DataFrame:
    """Local branches tracking a remote ref the export lacks."""
    return branches.broken_upstreams(Workspace(spark, root).table("branch_refs"))


def branch_start_points(spark: SparkSession, root: str) -> DataFrame:
    """The ref each repository's target branch starts from."""
    ws = Workspace(spark, root)
    refs = ws.table("branch_refs")
    return branches.branch_start_points(ws.scope, refs, branches.default_branches(refs))


def stranded_branches(spark: SparkSession, root: str) -> DataFrame:
    """Target branches without upstream holding commits no remote has."""
    ws = Workspace(spark, root)
    return branches.stranded_branches(ws.scope, ws.table("branch_refs"), ws.table("ref_commits"))


def pending_change_size(spark: SparkSession, root: str) -> DataFrame:
    """Commits the target branch holds beyond the remote default branch."""
    ws = Workspace(spark, root)
    refs = ws.table("branch_refs")
    return branches.pending_change_size(ws.scope, refs, ws.table("ref_commits"), branches.default_branches(refs))


def merge_pull_request_exports(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every pull request from its exports."""
    merged = requests.merge_pull_request_exports(Workspace(spark, root).table("pull_requests"))
    return merged.select(*requests.MERGED_COLUMNS)


def duplicate_open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Head and base pairs with several requests open."""
    return requests.duplicate_open_requests(
        requests.merge_pull_request_exports(Workspace(spark, root).table("pull_requests"))
    )


def rollout_burndown(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest and day, repositories with their rollout request open, closed or not yet raised."""
    ws = Workspace(spark, root)
    exports = ws.table("pull_requests")
    return requests.rollout_burndown(ws.scope, requests.merge_pull_request_exports(exports), exports)


def _open_requests(ws: Workspace) -> DataFrame:
    refs = ws.table("branch_refs")
    merged = requests.merge_pull_request_exports(ws.table("pull_requests"))
    return requests.open_requests(ws.scope, branches.default_branches(refs), merged)


def open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether an open request exists for each configured repository's head and base."""
    return _open_requests(Workspace(spark, root))


def _repo_totals(ws: Workspace) -> DataFrame:
    return ws.repo_totals()


def plan_with_totals(ws: Workspace, totals: DataFrame) -> DataFrame:
    """The resume plan for per-repository match totals that a job already has."""
    status = snapshots.status_counts(snapshots.file_status(_layers(ws)))
    unpushed = branches.unpushed_commits(ws.table("branch_refs"), ws.table("ref_commits"))
    return plan_ops.resume_plan(ws.scope, totals, status, unpushed, _open_requests(ws))


def _plan(ws: Workspace, totals: DataFrame | None = None) -> DataFrame:
    return plan_with_totals(ws, totals if totals is not None else _repo_totals(ws))


def resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end resume decision for every accepted repository of every accepted manifest."""
    return _plan(Workspace(spark, root))


def plan_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and needed actions per manifest and plan reason."""
    return plan_ops.plan_reason_counts(_plan(Workspace(spark, root)))


def _outbox(ws: Workspace) -> DataFrame:
    refs = ws.table("branch_refs")
    return requests.pull_request_outbox(_plan(ws), ws.scope, branches.default_branches(refs))


def pull_request_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One request payload per repository that needs a request."""
    return _outbox(Workspace(spark, root))


def outbox_errors(spark: SparkSession, root: str) -> DataFrame:
    """Complete and failed payloads per manifest and provider."""
    return requests.outbox_errors(_outbox(Workspace(spark, root)))


def empty_commits(spark: SparkSession, root: str) -> DataFrame:
    """Repositories sent to commit although nothing would change."""
    ws = Workspace(spark, root)
    totals = ws.repo_totals(with_changes=True)
    changes = totals.where(F.col("changed_files") > 0)
    contents = snapshots.commit_contents(_layers(ws), ws.table("repositories"))
    return plan_ops.empty_commits(_plan(ws, totals), contents, changes, totals)


def config_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One roll-up row per manifest, from acceptance to the follow-up actions still needed."""
    ws = Workspace(spark, root)
    totals = ws.repo_totals(with_changes=True)
    files = totals.groupBy("config_id").agg(
        F.sum("files_in_scope").alias("files_in_scope"),
        F.sum("match_total").alias("match_total"),
        F.sum("changed_files").alias("changed_files"),
    )
    plan = _plan(ws, totals).groupBy("config_id").agg(
        F.count_if("needs_commit").alias("n_commit"),
        F.count_if("needs_push").alias("n_push"),
        F.count_if("needs_request").alias("n_request"),
    )
    repos = ws.catalog.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("repos_listed"), F.count_if("accepted").alias("repos_accepted")
    )
    counts = ["files_in_scope", "match_total", "changed_files", "n_commit", "n_push", "n_request"]
    accepted = F.col("accepted")
    return (
        ws.configs.select("config_id", "accepted", "reject_reason")
        .join(repos, "config_id", "left")
        .join(files, "config_id", "left")
        .join(plan, "config_id", "left")
        .select(
            "config_id",
            "accepted",
            "reject_reason",
            F.coalesce("repos_listed", F.lit(0)).cast("bigint").alias("repos_listed"),
            F.coalesce("repos_accepted", F.lit(0)).cast("bigint").alias("repos_accepted"),
            *[F.when(accepted, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in counts],
        )
    )


def write_next_snapshot(spark: SparkSession, root: str, snapshots_path: str, auto_stage: bool = True) -> int:
    """Write the next commit of every listed repository as a new version; earlier versions stay unchanged."""
    ws = Workspace(spark, root)
    commit = snapshots.commit_next_snapshot(_layers(ws), ws.table("repositories"), ws.table("run_configs"), auto_stage)
    return VersionedTable(spark, snapshots_path).commit(commit)


def write_outbox(spark: SparkSession, root: str, dest: str) -> str:
    """Write the pull-request outbox as a table for another tool to send; an existing outbox is never replaced."""
    pull_request_outbox(spark, root).write.mode("errorifexists").parquet(dest)
    return dest


def upsert_pull_request_state(spark: SparkSession, exports: DataFrame, state_path: str) -> int:
    """Merge a batch of pull-request exports into the current-state table kept at ``state_path``.

    The merged state is written as a new version; an export older than the stored one never overwrites it, and
    merging the same batch twice leaves the state unchanged.
    """
    table = VersionedTable(spark, state_path)
    merged = requests.merge_pull_request_exports(exports, table.read_latest_or_none())
    return table.commit(merged)


def rollout_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted repository of an accepted manifest: why the plan sends it where it does, its match
    total, and where its latest logged attempt stopped, so operators see rollout state and restarts together."""
    ws = Workspace(spark, root)
    totals = _repo_totals(ws)
    plan = _plan(ws, totals)
    restarts = stage_ops.restart_failed_runs(stage_ops.distinct_stages(ws.table("stage_log"))).select(
        "repo_id", F.col("run_id").alias("latest_run_id"), "failed_stage", "needs_restart"
    )
    return (
        plan.join(ws.scope.select("config_id", "repo_id", "repo_key"), ["config_id", "repo_id"])
        .join(totals.select("config_id", "repo_id", "match_total"), ["config_id", "repo_id"], "left")
        .join(restarts, "repo_id", "left")
        .select(
            "config_id",
            "repo_id",
            "repo_key",
            "reason",
            "needs_commit",
            "needs_push",
            "needs_request",
            "match_total",
            "latest_run_id",
            "failed_stage",
            F.coalesce("needs_restart", F.lit(False)).alias("needs_restart"),
        )
    )


def rollout_preflight(spark: SparkSession, root: str) -> DataFrame:
    """What would stop each listed repository at any stage of a prod run, found before the run starts."""
    ws = Workspace(spark, root)
    refs = ws.table("branch_refs")
    defaults = branches.default_branches(refs)
    # As if every repository needed a request.
    wanted = ws.scope.select("config_id", "repo_id", F.col("has_pull_request").alias("needs_request"))
    outbox = requests.pull_request_outbox(wanted, ws.scope, defaults)
    return plan_ops.rollout_preflight(ws.catalog, ws.configs, branches.branch_start_points(ws.scope, refs, defaults), outbox)


def write_follow_up_manifests(spark: SparkSession, root: str, folder: str) -> int:
    """Write a manifest file for each manifest with repositories that still need work, listing only those; return their number."""
    ws = Workspace(spark, root)
    left = _plan(ws).where("needs_commit or needs_push or needs_request").select("config_id", "repo_id").checkpoint()
    repositories = ws.table("repositories").join(left, ["config_id", "repo_id"], "left_semi")
    configs = ws.table("run_configs").join(left, "config_id", "left_semi")
    return manifests.write_manifests(configs, repositories, ws.table("rewrite_rules"), folder)


def follow_up_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The repositories that the next run has to touch, read back from the manifest files written for it."""
    folder = work_dir(spark, "follow-up-manifests")
    write_follow_up_manifests(spark, root, folder)
    listed = manifests.read_manifest_files(spark, folder)["repositories"]
    return listed.select("file_name", "pos", "name", "source", "type", "provider_type")

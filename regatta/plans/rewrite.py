"""Rewrite jobs: preview, the change set of prod manifests and the reports and audits built on it."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.functions.text import utf8_length
from regatta.operators import files as file_ops
from regatta.operators import matching
from regatta.operators import rewrite as rewrite_ops
from regatta.operators.matching import FILE_IN_CONFIG
from regatta.plans.published import PublishedTables
from regatta.plans.versioned import VersionedTable
from regatta.plans.workspace import Workspace
from regatta.session import work_dir
from regatta.functions.text import in_hidden_dir
from regatta.functions.udfs import pattern_finder

PROD = ("prod",)


def _changes(ws: Workspace) -> DataFrame:
    return rewrite_ops.changed_files(ws.evaluated(("new_text", "changed"), PROD))


def _changed_rows(ws: Workspace) -> DataFrame:
    """Changed prod files before repeated listings collapse, for reports that drop the text first."""
    return rewrite_ops.changed_rows(ws.evaluated(("new_text", "changed"), PROD))


def rewrite_preview(spark: SparkSession, root: str) -> DataFrame:
    """Every in-scope file with its text after the chained rules, for dev and prod manifests alike."""
    ws = Workspace(spark, root)
    return rewrite_ops.rewrite_preview(ws.evaluated(("new_text", "fired", "changed")))


def apply_rewrites(spark: SparkSession, root: str) -> DataFrame:
    """Changed files of accepted prod manifests with their final text (see ``run_rewrite_job`` to write them)."""
    return _changes(Workspace(spark, root)).select(*rewrite_ops.APPLY_COLUMNS)


def change_patches(spark: SparkSession, root: str) -> DataFrame:
    """One unified diff per changed file of prod manifests, to review a rollout or apply it with ordinary tools."""
    return rewrite_ops.change_patches(Workspace(spark, root).evaluated(("new_text", "changed"), PROD))


def change_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hashes of original bytes and new text for every file the rewrite writes."""
    return rewrite_ops.change_manifest(_changed_rows(Workspace(spark, root)))


def rewrite_size_delta(spark: SparkSession, root: str) -> DataFrame:
    """Changed files and size movement per prod manifest and repository."""
    return rewrite_ops.rewrite_size_delta(_changed_rows(Workspace(spark, root)))


def rerun_drift(spark: SparkSession, root: str) -> DataFrame:
    """Changed files a second run would change again."""
    ws = Workspace(spark, root)
    # The de-duplicated change set is a plan boundary: without it Catalyst would inline the first pass's
    # replacement chain into every use of the second pass's input.
    return rewrite_ops.rerun_drift(_changes(ws), ws.steps)


def rerun_convergence(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Passes of the rule set each changed file needs until the text stops changing, up to ``limit``."""
    ws = Workspace(spark, root)
    return rewrite_ops.rerun_convergence(_changed_rows(ws), limit)


def rule_fire_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: files counted on the original text versus files where its step changed the text."""
    ws = Workspace(spark, root)
    return matching.rule_fire_audit(ws.evaluated(("counts", "fired")), ws.steps)


# A search for the legacy API host the sample manifests migrate, used when no pattern is given.
DEFAULT_SEARCH_PATTERN = r"https://api\.legacy-corp\.test/v[0-9]+"


def pattern_search(spark: SparkSession, root: str, pattern: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Every listed repository's file (hidden directories pruned, no exclusions) matching one pattern.

    The pattern is compiled on the driver first, so a bad pattern fails the job instead of matching nothing.
    """
    re.compile(pattern)
    ws = Workspace(spark, root)
    listed = ws.scope_side(ws.table("repositories").select("repo_id").distinct())
    files = ws.files.where(~in_hidden_dir(F.col("path"))).join(listed, "repo_id", "left_semi")
    found = files.withColumn("_m", pattern_finder(pattern)(F.col("text"))).where(F.col("_m.match_count") > 0)
    return found.select(
        "repo_id", "path", F.col("_m.match_count").alias("match_count"), F.col("_m.first_offset").alias("first_offset")
    ).dropDuplicates(["repo_id", "path"])


def sampled_rule_trial(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate a manifest's matches and changed files from a sample of its in-scope files.

    A file is in the sample when a hash of (seed, repo_id, path) falls below ``fraction``: the choice is random
    across files but stable per file, so repeated listings go together and a retried task picks the same files.
    Estimates divide sample totals by the fraction; with fraction 1 they are the exact values.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    ws = Workspace(spark, root)
    buckets = 1 << 30
    in_sample = F.pmod(F.xxhash64(F.lit(seed), "repo_id", "path"), F.lit(buckets)) < F.lit(int(fraction * buckets))
    scoped = ws.scoped().where(in_sample)
    evaluated = matching.evaluate(ws.with_rules(scoped), ("counts", "changed"))
    per_file = evaluated.select(*FILE_IN_CONFIG, "_eval").dropDuplicates(FILE_IN_CONFIG)
    per_config = per_file.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("sampled_files"), F.count_if("_eval.changed").alias("sampled_changed")
    )
    per_rule = (
        per_file.select("config_id", F.posexplode("_eval.counts").alias("step", "n"))
        .groupBy("config_id", "step")
        .agg(F.sum("n").alias("sampled_matches"), F.count_if(F.col("n") > 0).alias("sampled_files_matched"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        ws.steps.select("config_id", "rule_id", "step")
        .join(per_rule, ["config_id", "step"], "left")
        .join(per_config, "config_id", "left")
        .select(
            "config_id",
            "rule_id",
            F.lit(fraction).alias("sample_fraction"),
            F.coalesce("sampled_files", zero).alias("sampled_files"),
            F.coalesce("sampled_matches", zero).cast("bigint").alias("sampled_matches"),
            F.coalesce("sampled_files_matched", zero).alias("sampled_files_matched"),
            (F.coalesce("sampled_matches", zero) / F.lit(fraction)).alias("est_matches"),
            (F.coalesce("sampled_files_matched", zero) / F.lit(fraction)).alias("est_files_matched"),
            (F.coalesce("sampled_changed", zero) / F.lit(fraction)).alias("est_changed_files"),
        )
    )


INCREMENTAL_COLUMNS = ["config_id", "repo_id", "path", "new_text", "old_bytes", "new_bytes"]


def build_change_set(spark: SparkSession, root: str, store: VersionedTable, cutoff: dt.datetime) -> int:
    """Write the change set of all files modified at or before ``cutoff`` as a new version."""
    ws = Workspace(spark, root, files_where=F.col("modified_at") <= F.lit(cutoff))
    return store.commit(_changes(ws).select(*INCREMENTAL_COLUMNS), cutoff)


def refresh_change_set(spark: SparkSession, root: str, store: VersionedTable) -> DataFrame:
    """Re-process only files modified after the stored cutoff and merge them into the change set by key.

    Their new rows replace stored rows of the same file, and stored rows of files that no longer change are
    dropped.  The merged set is written as a new version and the new cutoff is recorded once it is written.
    """
    found = store.latest()
    if found is None:
        raise FileNotFoundError("refresh needs a stored change set")
    version, cutoff = found
    fresh_filter = F.col("modified_at") > F.lit(cutoff) if cutoff is not None else None
    ws = Workspace(spark, root, files_where=fresh_filter)
    source = ws.table("source_files")
    newer = source if fresh_filter is None else source.where(fresh_filter)
    # Also files that have become unreadable or left the scope lose their stored rows.
    fresh_keys = newer.select("repo_id", "path").distinct()
    fresh_rows = _changes(ws).select(*INCREMENTAL_COLUMNS)
    stored = store.read(version)
    merged = stored.join(fresh_keys, ["repo_id", "path"], "left_anti").unionByName(fresh_rows)
    new_cutoff = newer.agg(F.max("modified_at")).first()[0] or cutoff
    new_version = store.commit(merged, new_cutoff)
    return store.read(new_version)


def incremental_rewrite(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Build a change set up to ``cutoff`` (default: the middle of the modification times), then refresh it
    with the files modified later.  The result equals a full rewrite of the current input."""
    ws = Workspace(spark, root)
    if cutoff is None:
        bounds = ws.table("source_files").agg(F.min("modified_at"), F.max("modified_at")).first()
        cutoff = bounds[0] + (bounds[1] - bounds[0]) / 2 if bounds[0] is not None else dt.datetime(1970, 1, 1)
    store = VersionedTable(spark, work_dir(spark, "change-set"))
    build_change_set(spark, root, store, cutoff)
    return refresh_change_set(spark, root, store)


def written_evaluation(ws: Workspace) -> DataFrame:
    """What one regex pass over the in-scope files gives the jobs that write: counts, and the new text of changed prod files only."""
    writes = (F.col("mode") == "prod") & F.col("_eval.changed")
    return ws.evaluated(("counts", "new_text", "changed")).select(
        *FILE_IN_CONFIG,
        "repo_key",
        "mode",
        "lossy",
        F.struct(F.col("_eval.counts").alias("counts"), F.when(writes, F.col("_eval.new_text")).alias("new_text")).alias("_eval"),
        F.when(writes, utf8_length(F.col("text"))).alias("old_bytes"),
        F.when(writes, F.md5(F.coalesce(F.col("content"), F.lit(b"").cast("binary")))).alias("old_md5"),
    )


def written_changes(evaluation: DataFrame) -> DataFrame:
    """The changed prod files of a stored evaluation, one row each."""
    new = evaluation.where("_eval.new_text is not null").withColumn("new_text", F.col("_eval.new_text"))
    return new.withColumn("new_bytes", utf8_length(F.col("new_text"))).drop("_eval").dropDuplicates(FILE_IN_CONFIG)


def run_rewrite_job(spark: SparkSession, root: str, dest: str, include_hidden: bool = False) -> dict[str, str]:
    """The end-to-end rewrite: report, change set of prod manifests, change manifest and error report, published together.

    One regex pass over the in-scope files feeds every output.  A job that was stopped goes on at the same ``dest`` from the outputs
    that are complete; a finished one is never replaced.  No input is ever modified, so a re-run gives the same files and never
    applies rules twice.  Dev manifests contribute to the report and write no changes.  Returns the folder of each output.
    """
    base = dest.rstrip("/")
    if base.startswith(root.rstrip("/") + "/") or base == root.rstrip("/"):
        raise ValueError("the rewrite writes to a new location, never into its input folder")
    published = PublishedTables(spark, base)
    if published.latest():
        raise FileExistsError(f"{base} already holds a finished rewrite")
    ws = Workspace(spark, root, include_hidden=include_hidden)
    counts = lambda read: matching.file_match_counts(read("evaluated"), ws.steps)
    quarantined = file_ops.quarantine(ws.table("source_files"))
    published.run(
        {
            "evaluated": lambda read: written_evaluation(ws),
            "search_report": lambda read: matching.search_report(ws.scope, ws.steps, counts(read)),
            "changes": lambda read: written_changes(read("evaluated")).select(*rewrite_ops.APPLY_COLUMNS, "old_md5"),
            "change_manifest": lambda read: rewrite_ops.change_manifest(read("changes")),
            "errors": lambda read: matching.error_report(quarantined, ws.steps, read("evaluated"), counts(read)),
        }
    )
    return published.folders()


def rewrite_job_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Run the rewrite job into a new folder and list what it wrote, as read back from there."""
    outputs = run_rewrite_job(spark, root, work_dir(spark, "rewrite-job"))
    read = lambda name: spark.read.parquet(outputs[name])
    none = lambda kind: F.lit(None).cast(kind)
    key = ["config_id", "repo_id"]
    changes = read("changes").select(
        F.lit("changes").alias("output"), *key, "path", none("bigint").alias("rule_id"), F.md5("new_text").alias("digest"), F.col("new_bytes").alias("amount")
    )
    manifest = read("change_manifest").select(
        F.lit("manifest").alias("output"), *key, "path", none("bigint").alias("rule_id"), F.col("new_md5").alias("digest"), none("bigint").alias("amount")
    )
    report = read("search_report").select(
        F.lit("report").alias("output"), *key, none("string").alias("path"), "rule_id", none("string").alias("digest"), F.col("match_count").alias("amount")
    )
    return changes.unionByName(manifest).unionByName(report)

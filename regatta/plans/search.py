"""Search jobs: manifest and repository validation, file scope, per-file counts and the reports.

Each job takes ``(spark, root)`` where ``root`` holds the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.functions.text import in_hidden_dir
from regatta.operators import catalog as catalog_ops
from regatta.operators import configs as config_ops
from regatta.operators import files as file_ops
from regatta.operators import matching
from regatta.operators import scope as scope_ops
from regatta.plans.workspace import Workspace


def rule_lint(spark: SparkSession, root: str) -> DataFrame:
    """Check every rule once before a job: compile status, template validity, empty matches."""
    return config_ops.rule_lint(Workspace(spark, root).checked_rules)


def load_run_configs(spark: SparkSession, root: str) -> DataFrame:
    """Validate each manifest: normalised mode, rule count, acceptance."""
    return Workspace(spark, root).configs.select(*config_ops.CONFIG_COLUMNS)


def config_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest's ordered rule list."""
    ws = Workspace(spark, root)
    return config_ops.config_rules(ws.table("run_configs"), ws.table("rewrite_rules")).select(
        "config_id", "step", "rule_id", "pattern", "replacement"
    )


def repo_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Normalised repositories with their report key and acceptance."""
    return Workspace(spark, root).catalog.select(*catalog_ops.CATALOG_COLUMNS)


def duplicate_repo_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys two entries of one manifest would both report under."""
    return catalog_ops.duplicate_repo_keys(Workspace(spark, root).catalog)


def provider_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Listed and accepted repositories by provider and kind."""
    return catalog_ops.provider_breakdown(Workspace(spark, root).catalog)


def ingest_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The decoded corpus, one row per readable distinct file."""
    return file_ops.ingest_source_files(Workspace(spark, root).source_files)


def run_ingest_job(spark: SparkSession, root: str, dest: str) -> dict[str, str]:
    """Load the raw scan once: write the decoded corpus and the quarantine of unreadable files as tables.

    The corpus is clustered by (repo_id, path) within its files, so later jobs read each file once and a large
    repository spreads over many files.  Outputs go to new folders and are never replaced.
    """
    ws = Workspace(spark, root)
    outputs = {"corpus": f"{dest.rstrip('/')}/corpus", "quarantine": f"{dest.rstrip('/')}/quarantine"}
    corpus = file_ops.ingest_source_files(ws.source_files).sortWithinPartitions("repo_id", "path")
    corpus.write.mode("errorifexists").parquet(outputs["corpus"])
    file_ops.quarantine(ws.table("source_files")).write.mode("errorifexists").parquet(outputs["quarantine"])
    return outputs


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable files with their error, once per distinct file."""
    return file_ops.quarantine(Workspace(spark, root).table("source_files"))


def scan_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-repository profile of the raw scan."""
    return file_ops.scan_quality(Workspace(spark, root).table("source_files"))


def hidden_dir_skips(spark: SparkSession, root: str) -> DataFrame:
    """Hidden directories that pruning skips, with their files and bytes."""
    ws = Workspace(spark, root)
    return file_ops.hidden_dir_skips(ws.table("source_files"), ws.table("repositories"))


def files_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Files each accepted manifest searches and rewrites."""
    ws = Workspace(spark, root)
    return ws.scoped().select("config_id", "repo_id", "path", "lossy").dropDuplicates(["config_id", "repo_id", "path"])


def exclusion_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each exclusion entry really excludes, and why one excludes nothing."""
    ws = Workspace(spark, root)
    return scope_ops.exclusion_audit(ws.table("run_configs"), ws.catalog, ws.table("source_files"), ws.scope_side)


def file_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive match counts per in-scope file and rule, on the original text."""
    return Workspace(spark, root).file_match_counts()


def matched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line on which a manifest's rules match, with its number and text, to judge patterns before a rollout."""
    ws = Workspace(spark, root)
    return matching.matched_lines(ws.with_rules(ws.scoped()), ws.steps)


def rule_totals(spark: SparkSession, root: str) -> DataFrame:
    """Matches and matched files per repository and rule, zeros included."""
    ws = Workspace(spark, root)
    return matching.rule_totals(ws.scope, ws.steps, ws.file_match_counts()).select(
        "config_id", "repo_id", "rule_id", "match_count", "files_matched"
    )


def repo_totals(spark: SparkSession, root: str) -> DataFrame:
    """Matches per repository over all rules of its manifest."""
    ws = Workspace(spark, root)
    return ws.repo_totals()


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """The final report with path-to-count maps, in listing then rule order."""
    ws = Workspace(spark, root)
    return matching.match_summary(ws.scope, ws.steps, ws.file_match_counts())


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end search: validated manifests and repositories, per repository and rule counts and files."""
    ws = Workspace(spark, root)
    return matching.search_report(ws.scope, ws.steps, ws.file_match_counts())


def search_hidden_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Search with hidden directories included, and show what the default search leaves behind in them."""
    ws = Workspace(spark, root, include_hidden=True)
    return matching.hidden_share(ws.scope, ws.steps, ws.file_match_counts())


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable files and unusable rules, with how many files each affects."""
    ws = Workspace(spark, root)
    scoped = ws.scoped()
    fmc = ws.file_match_counts()
    return matching.error_report(file_ops.quarantine(ws.table("source_files")), ws.steps, scoped, fmc)


def directory_match_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Matches per top-level directory of each repository and rule."""
    return matching.directory_match_rollup(Workspace(spark, root).file_match_counts())


def top_matched_files(spark: SparkSession, root: str) -> DataFrame:
    """The ten files with most matches per manifest and rule."""
    return matching.top_matched_files(Workspace(spark, root).file_match_counts(), 10)


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Rule pairs that both match the same files, where order matters."""
    ws = Workspace(spark, root)
    return matching.rule_overlap(ws.evaluated(("counts",)), ws.steps)


def approx_rule_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct files and repositories per rule."""
    ws = Workspace(spark, root)
    return matching.approx_rule_reach(ws.evaluated(("hits",)), ws.steps)


def replaced_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct text that a rule matches and what it becomes, to notice a pattern that catches too much."""
    ws = Workspace(spark, root)
    return matching.replaced_texts(ws.with_rules(ws.scoped()), ws.steps)


def config_rule_drift(spark: SparkSession, root: str) -> DataFrame:
    """Matches of every rule in a first and a second pass, to notice templates that hold their own pattern."""
    ws = Workspace(spark, root)
    return matching.rule_drift(ws.with_rules(ws.scoped()), ws.steps)


def missed_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Repositories that a manifest does not list although its rules match in them."""
    ws = Workspace(spark, root)
    listed = ws.table("repositories")
    manifests = ws.configs.where("accepted").select("config_id", "rule_set_id")
    pairs = matching.unlisted_repositories(ws.table("source_files").select("repo_id").distinct(), manifests, listed).checkpoint()
    files = ws.files.where(~in_hidden_dir(F.col("path"))).select("repo_id", "path", "text")
    searched = files.join(ws.small(pairs.select("repo_id", "rule_set_id").distinct()), "repo_id")
    evaluated = matching.evaluate(ws.with_rules(searched), ("counts",))
    return matching.missed_repositories(evaluated, pairs, ws.steps, listed)

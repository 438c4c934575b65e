"""Which files a manifest's search and rewrite cover, and why exclusion entries do or do not bite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.functions.text import in_hidden_dir, py_strip
from regatta.operators.files import FILE_KEY

SCOPE_COLUMNS = [
    "config_id",
    "repo_id",
    "repo_key",
    "listed_ord",
    "kind",
    "provider",
    "owner",
    "domain",
    "base_url",
    "project",
    "mode",
    "rule_set_id",
    "exclusions",
    "target_branch",
    "base_branch",
    "has_pull_request",
    "pull_request",
    "commit_title",
    "commit_description",
]


def scope_repos(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted repositories of accepted manifests, with the manifest's settings attached."""
    accepted_configs = configs.where("accepted").drop("accepted", "reject_reason")
    accepted_repos = catalog.where("accepted").drop("accepted", "reject_reason")
    return accepted_repos.join(accepted_configs, "config_id").select(*SCOPE_COLUMNS)


def qualified_path() -> F.Column:
    return F.concat(F.col("repo_key"), F.lit("/"), F.col("path"))


def files_in_scope(files: DataFrame, scope: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Files of accepted repositories, minus hidden directories and exact ``repo_key/path`` exclusions.

    ``scope`` is small and is broadcast by the caller after a size check, so the file side keeps its
    partitioning and its content never moves.
    """
    joined = files.join(scope, "repo_id")
    if not include_hidden:
        joined = joined.where(~in_hidden_dir(F.col("path")))
    excluded = F.coalesce(F.array_contains(F.col("exclusions"), qualified_path()), F.lit(False))
    return joined.where(~excluded)


def exclusion_audit(run_configs: DataFrame, catalog: DataFrame, source_files: DataFrame, repos_side) -> DataFrame:
    """For every exclusion entry: the files it excludes, and why an entry that excludes nothing fails.

    ``repos_side`` wraps the accepted-repository side of the join (a size-checked broadcast).
    """
    entries = run_configs.select("config_id", F.posexplode("exclusions").alias("pos", "entry"))
    accepted = repos_side(catalog.where("accepted").select("repo_id", "config_id", "repo_key"))
    quals = (
        source_files.select(*FILE_KEY)
        .join(accepted, "repo_id")
        .select("config_id", "repo_id", "path", qualified_path().alias("qualified"))
    )
    exact = (
        quals.join(entries, (quals.config_id == entries.config_id) & (quals.qualified == entries.entry))
        .select(entries.config_id, entries.pos, quals.repo_id, quals.path)
        .distinct()
        .groupBy("config_id", "pos")
        .agg(F.count(F.lit(1)).alias("n_excluded"))
    )
    parts = F.split(F.col("qualified"), "/")
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    )
    dirs = quals.select(F.col("config_id").alias("dir_config_id"), F.explode(prefixes).alias("prefix"))
    is_dir = (
        dirs.join(entries, (dirs.dir_config_id == entries.config_id) & (dirs.prefix == entries.entry))
        .select(entries.config_id, entries.pos)
        .distinct()
        .withColumn("is_dir", F.lit(True))
    )
    n = F.coalesce(F.col("n_excluded"), F.lit(0)).cast("bigint")
    note = (
        F.when(n > 0, F.lit(None))
        .when(F.col("entry") != py_strip(F.col("entry")), F.lit("padded"))
        .when(F.col("entry").rlike(r"[*?\[]"), F.lit("glob"))
        .when(F.coalesce(F.col("is_dir"), F.lit(False)), F.lit("directory"))
        .otherwise(F.lit("no_such_file"))
    )
    return (
        entries.join(exact, ["config_id", "pos"], "left")
        .join(is_dir, ["config_id", "pos"], "left")
        .select("config_id", F.col("pos").cast("int").alias("pos"), "entry", n.alias("n_excluded"), note.alias("note"))
    )

"""Branches and history: default branches, start points, and commits one ref holds that another lacks.

Commits are always shuffled on their own key (repo_id, sha), so a repository with a long history spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.functions.text import BRANCH_PREFIX, empty_to_null, strip_prefix

REMOTE_PREFIX = "origin/"


def local_branches(refs: DataFrame) -> DataFrame:
    return refs.where(~F.col("is_remote")).select("repo_id", "ref", "upstream").dropDuplicates(["repo_id", "ref"])


def default_branches(refs: DataFrame) -> DataFrame:
    """Each repository's default branch: remote defaults without 'origin/', else local defaults; smallest wins."""
    is_default = F.coalesce(F.col("is_default"), F.lit(False))
    remote = F.when(F.col("is_remote") & is_default, strip_prefix(F.col("ref"), REMOTE_PREFIX))
    local = F.when(~F.col("is_remote") & is_default, F.col("ref"))
    return refs.groupBy("repo_id").agg(
        F.coalesce(F.min(remote), F.min(local)).alias("default_branch")
    )


def _commits(commits: DataFrame) -> DataFrame:
    return commits.select("repo_id", "ref", "sha").distinct()


def commits_apart(tracking: DataFrame, commits: DataFrame) -> DataFrame:
    """Per branch of ``tracking`` (repo_id, ref, upstream): commits only the branch has (ahead) and only its upstream has (behind).

    All refs that hold a commit meet in one aggregation on the commit's key, so a repository with a long history spreads over
    many tasks.  The branches of a repository are then compared with the refs found there, and only counts move on.
    """
    holders = commits.groupBy("repo_id", "sha").agg(F.collect_set("ref").alias("refs"))
    branches = tracking.groupBy("repo_id").agg(F.collect_set(F.struct("ref", "upstream")).alias("branches"))
    has = lambda ref: F.array_contains("refs", ref)
    apart = F.filter("branches", lambda b: has(b.ref) != has(b.upstream))
    rows = holders.join(branches, "repo_id").select("repo_id", F.explode(F.transform(apart, lambda b: F.struct(b.ref.alias("ref"), has(b.ref).alias("ours")))).alias("b"))
    ours = F.col("b.ours")
    return rows.groupBy("repo_id", F.col("b.ref").alias("ref")).agg(
        F.count_if(ours).alias("ahead"), F.count_if(~ours).alias("behind")
    )


def unpushed_commits(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Per local branch: whether it tracks an upstream and how many of its commits the upstream lacks."""
    local = local_branches(refs)
    apart = commits_apart(local.where(F.col("upstream").isNotNull()), commits)
    n = F.coalesce("ahead", F.lit(0)).cast("bigint")
    return local.join(apart, ["repo_id", "ref"], "left").select(
        "repo_id",
        "ref",
        "upstream",
        F.col("upstream").isNotNull().alias("has_upstream"),
        n.alias("ahead"),
        (n > 0).alias("needs_push"),
    )


def ahead_behind(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits a tracking branch has beyond its upstream, and the reverse."""
    tracking = local_branches(refs).where(F.col("upstream").isNotNull())
    a, b = F.coalesce("ahead", F.lit(0)).cast("bigint"), F.coalesce("behind", F.lit(0)).cast("bigint")
    return tracking.join(commits_apart(tracking, commits), ["repo_id", "ref"], "left").select(
        "repo_id", "ref", "upstream", a.alias("ahead"), b.alias("behind"), ((a > 0) & (b > 0)).alias("diverged")
    )


def broken_upstreams(refs: DataFrame) -> DataFrame:
    """Local branches whose upstream is not a remote ref of the repository."""
    remote = refs.where(F.col("is_remote")).select("repo_id", F.col("ref").alias("upstream"))
    return (
        local_branches(refs)
        .where(F.col("upstream").isNotNull())
        .join(remote, ["repo_id", "upstream"], "left_anti")
        .select("repo_id", "ref", "upstream")
    )


def base_branch(base: F.Column, default: F.Column) -> F.Column:
    """The manifest's base without 'refs/heads/'; null or empty falls back to the default branch."""
    return F.coalesce(empty_to_null(strip_prefix(base, BRANCH_PREFIX)), default)


START_KINDS = ("local_target", "remote_target", "local_base", "remote_base")


def branch_start_points(scope: DataFrame, refs: DataFrame, defaults: DataFrame) -> DataFrame:
    """Each repository's starting ref: local target, remote target, local base, remote base, else an error."""
    wanted = scope.select("config_id", "repo_id", "target_branch", "base_branch").join(defaults, "repo_id", "left")
    base = base_branch(F.col("base_branch"), F.col("default_branch"))
    target = F.col("target_branch")
    def candidate(prio: int, ref: F.Column, is_remote: bool) -> F.Column:
        return F.struct(
            F.lit(prio).alias("prio"),
            ref.alias("ref"),
            F.lit(is_remote).alias("is_remote"),
            F.lit(START_KINDS[prio - 1]).alias("kind"),
        )

    candidates = F.array(
        candidate(1, target, False),
        candidate(2, F.concat(F.lit(REMOTE_PREFIX), target), True),
        candidate(3, base, False),
        candidate(4, F.concat(F.lit(REMOTE_PREFIX), base), True),
    )
    exploded = wanted.select("config_id", "repo_id", F.explode(candidates).alias("c")).select(
        "config_id", "repo_id", "c.prio", "c.ref", "c.is_remote", "c.kind"
    )
    present = refs.select("repo_id", "ref", "is_remote").distinct()
    best = (
        exploded.join(present, ["repo_id", "ref", "is_remote"])
        .groupBy("config_id", "repo_id")
        .agg(F.min(F.struct("prio", "ref", "kind")).alias("best"))
    )
    return (
        wanted.select("config_id", "repo_id")
        .join(best, ["config_id", "repo_id"], "left")
        .select(
            "config_id",
            "repo_id",
            F.col("best.ref").alias("start_ref"),
            F.col("best.kind").alias("start_kind"),
            F.when(F.col("best").isNotNull(), F.col("best.kind") == "remote_target").alias("sets_upstream"),
            F.when(F.col("best").isNull(), F.lit("no_start_ref")).alias("error"),
        )
    )


def remote_commit_shas(refs: DataFrame, commits: DataFrame) -> DataFrame:
    remote = refs.where(F.col("is_remote")).select("repo_id", "ref").distinct()
    return _commits(commits).join(remote, ["repo_id", "ref"], "left_semi").select("repo_id", "sha").distinct()


def stranded_branches(scope: DataFrame, refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Local target branches without upstream that hold commits no remote ref of the repository has."""
    targets = scope.select("config_id", "repo_id", F.col("target_branch").alias("ref")).join(
        local_branches(refs).where(F.col("upstream").isNull()).select("repo_id", "ref"), ["repo_id", "ref"], "left_semi"
    )
    held = targets.join(commits.select("repo_id", "ref", "sha", "committed_at"), ["repo_id", "ref"])
    stranded = held.join(remote_commit_shas(refs, commits), ["repo_id", "sha"], "left_anti")
    return (
        stranded.groupBy("config_id", "repo_id", "ref")
        .agg(F.count_distinct("sha").alias("stranded_commits"), F.max("committed_at").alias("last_commit_at"))
        .where(F.col("stranded_commits") > 0)
    )


def pending_change_size(scope: DataFrame, refs: DataFrame, commits: DataFrame, defaults: DataFrame) -> DataFrame:
    """Commits the local target branch holds beyond the remote default branch."""
    pairs = (
        scope.select("config_id", "repo_id", F.col("target_branch").alias("ref"))
        .join(defaults.where(F.col("default_branch").isNotNull()), "repo_id")
        .withColumn("remote_ref", F.concat(F.lit(REMOTE_PREFIX), F.col("default_branch")))
    )
    local = refs.where(~F.col("is_remote")).select("repo_id", "ref")
    remote = refs.where(F.col("is_remote")).select("repo_id", F.col("ref").alias("remote_ref"))
    pairs = pairs.join(local, ["repo_id", "ref"], "left_semi").join(remote, ["repo_id", "remote_ref"], "left_semi")
    own = pairs.join(commits.select("repo_id", "ref", "sha", "committed_at"), ["repo_id", "ref"])
    base = commits.select("repo_id", F.col("ref").alias("remote_ref"), "sha")
    extra = (
        own.join(base, ["repo_id", "remote_ref", "sha"], "left_anti")
        .groupBy("config_id", "repo_id")
        .agg(
            F.count_distinct("sha").alias("n_commits"),
            F.min("committed_at").alias("first_at"),
            F.max("committed_at").alias("last_at"),
        )
    )
    return pairs.select("config_id", "repo_id").join(extra, ["config_id", "repo_id"], "left").select(
        "config_id", "repo_id", F.coalesce("n_commits", F.lit(0)).cast("bigint").alias("n_commits"), "first_at", "last_at"
    )

"""Manifest validation: rule checks, config acceptance and the ordered rule list of each config."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.functions import pyregex
from regatta.functions.text import norm_label
from regatta.functions.udfs import check_rules

MODES = ("prod", "dev")


def checked_rules(rules: DataFrame) -> DataFrame:
    """Rules with ``compiles`` and ``issue`` from Python ``re``; one Python call per rule."""
    check = check_rules(F.col("pattern"), F.col("replacement"))
    return rules.withColumn("_check", check).select(
        "rule_id",
        "rule_set_id",
        "rule_ord",
        "pattern",
        "replacement",
        F.col("_check.compiles").alias("compiles"),
        F.col("_check.issue").alias("issue"),
    )


def rule_lint(checked: DataFrame) -> DataFrame:
    """One row per rule: compile status, first issue, and whether the issue rejects the whole manifest."""
    return checked.select(
        "rule_id",
        "rule_set_id",
        "compiles",
        "issue",
        F.coalesce(F.col("issue").isin(*pyregex.FATAL_ISSUES), F.lit(False)).alias("fatal"),
    )


def load_run_configs(run_configs: DataFrame, checked: DataFrame) -> DataFrame:
    """Validate manifests before any repository is touched.  ``checked`` is the rule table with its checks.

    mode is stripped and lower-cased (null means prod).  A manifest is rejected for an unknown mode, or when a
    rule of its set has a null template or a template naming a group its pattern lacks; both fail at run time.
    Patterns that do not compile or templates with a bad group number only weaken a rule.
    """
    fatal = F.col("replacement").isNull() | (F.col("compiles") & (F.col("issue") == pyregex.BAD_GROUP_NAME))
    per_set = checked.groupBy("rule_set_id").agg(
        F.count(F.lit(1)).alias("rule_count"), F.bool_or(fatal).alias("has_fatal_rule")
    )
    mode = F.coalesce(norm_label(F.col("mode")), F.lit("prod"))
    pr = F.col("pull_request")
    return (
        run_configs.join(per_set, "rule_set_id", "left")
        .withColumn("mode", mode)
        .withColumn(
            "reject_reason",
            F.when(~F.col("mode").isin(*MODES), F.lit("bad_mode")).when(
                F.coalesce(F.col("has_fatal_rule"), F.lit(False)), F.lit("bad_template")
            ),
        )
        .select(
            "config_id",
            "mode",
            F.col("reject_reason").isNull().alias("accepted"),
            "reject_reason",
            F.coalesce(F.col("rule_count"), F.lit(0)).cast("bigint").alias("rule_count"),
            F.coalesce(F.size("exclusions"), F.lit(0)).cast("bigint").alias("exclusion_count"),
            (pr.isNotNull() & (pr.github.isNotNull() | pr.azuredevops.isNotNull())).alias("has_pull_request"),
            "rule_set_id",
            "target_branch",
            "base_branch",
            "commit_title",
            "commit_description",
            "pull_request",
            "exclusions",
        )
    )


CONFIG_COLUMNS = ["config_id", "mode", "accepted", "reject_reason", "rule_count", "exclusion_count", "has_pull_request"]


def config_rules(run_configs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each manifest's rules in application order; ``step`` is the 0-based position by (rule_ord, rule_id)."""
    order = Window.partitionBy("config_id").orderBy("rule_ord", "rule_id")
    return (
        run_configs.select("config_id", "rule_set_id")
        .join(rules, "rule_set_id")
        .withColumn("step", (F.row_number().over(order) - 1).cast("int"))
    )


def rule_texts(steps: DataFrame) -> DataFrame:
    """(rule_set_id, rules): the ordered rules of each set as one JSON text, the form in which files receive them.

    Manifests that share a set have equal steps, which count once.
    """
    rule = F.struct("step", "rule_id", "pattern", "replacement")
    sets = steps.groupBy("rule_set_id").agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    return sets.select("rule_set_id", F.to_json(F.transform("rules", lambda r: F.struct(r.pattern, r.replacement))).alias("rules"))

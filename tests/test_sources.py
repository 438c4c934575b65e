"""Manifest files and working trees built by the tests themselves."""

import json
import os
import tempfile

import pytest


def write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_more_manifests_than_a_driver_should_hold(spark):
    """Rules and manifests have no upper limit: 10,001 manifests, each with a rule of its own."""
    from regatta.operators.matching import search_report
    from regatta.plans.workspace import Workspace

    n = 10_001
    ids = spark.range(n)
    tables = {
        "rewrite_rules": ids.selectExpr("id rule_id", "id rule_set_id", "0 rule_ord", "'k' || id || '\\\\b' pattern", "'' replacement"),
        "run_configs": ids.selectExpr(
            "id config_id", "'dev' mode", "id rule_set_id", "'t' target_branch", "'' base_branch", "'' commit_title",
            "array('') commit_description", "array('') exclusions",
            "cast(null as struct<github:struct<base:string>,azuredevops:struct<title:string>>) pull_request",
        ),
        "repositories": ids.selectExpr(
            "id repo_id", "'r' name", "'remote' kind", "'s' source", "'github' provider", "'' base_url", "'' project", "'d' domain",
            "'o' owner", "id config_id", "0 listed_ord",
        ),
        "source_files": ids.selectExpr("id repo_id", "'f' path", "cast('k' || id || ' k1' as binary) content", "cast(null as string) read_error", "now() modified_at"),
    }
    ws = Workspace(spark, "", tables=tables, spread_small_inputs=False)
    report = search_report(ws.scope, ws.steps, ws.file_match_counts())
    assert report.where("match_count = if(config_id = 1, 2, 1)").count() == n

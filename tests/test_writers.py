"""Jobs that write: outputs land in new folders, dev manifests write nothing, versions never change."""

import os
import tempfile

import pytest

from regatta.plans import rewrite
from regatta.plans.workspace import Workspace
from regatta.sources.tables import read_table
from tests.conftest import data_root


def test_rewrite_job_outputs(spark):
    root = data_root("sf0.01")
    dest = os.path.join(tempfile.mkdtemp(prefix="rewrite-job-"), "out")
    outputs = rewrite.run_rewrite_job(spark, root, dest)
    written = spark.read.parquet(outputs["changes"])
    expected = rewrite.apply_rewrites(spark, root)
    cols = ["config_id", "repo_id", "path", "new_text", "old_bytes", "new_bytes"]
    assert sorted(map(tuple, written.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    modes = {r.config_id: r.mode for r in Workspace(spark, root).configs.collect()}
    assert all(modes[r.config_id] == "prod" for r in written.select("config_id").distinct().collect())
    report = spark.read.parquet(outputs["search_report"])
    from regatta.plans import search

    key = ["config_id", "repo_id", "rule_id", "match_count"]
    assert sorted(map(tuple, report.select(*key).collect())) == sorted(
        map(tuple, search.search_report(spark, root).select(*key).collect())
    )
    assert spark.read.parquet(outputs["change_manifest"]).count() == written.count()
    with pytest.raises(Exception):
        rewrite.run_rewrite_job(spark, root, dest)
    with pytest.raises(ValueError):
        rewrite.run_rewrite_job(spark, root, os.path.join(root, "out"))


def test_ingest_job(spark):
    from regatta.plans import search

    root = data_root("sf0.01")
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    outputs = search.run_ingest_job(spark, root, dest)
    corpus = spark.read.parquet(outputs["corpus"])
    assert corpus.count() == corpus.select("repo_id", "path").distinct().count() == search.ingest_source_files(spark, root).count()
    quarantine = spark.read.parquet(outputs["quarantine"])
    assert quarantine.count() == read_table(spark, root, "source_files").where("read_error is not null").select("repo_id", "path").distinct().count()

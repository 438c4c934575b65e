"""Physical plans: what is pushed into scans, and what may cross a shuffle."""

import re

from pyspark.sql import functions as F

from regatta.operators import matching
from regatta.plans import rewrite, rollout, search
from regatta.plans.workspace import Workspace
from tests.conftest import data_root


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    """Input column lists of every shuffle in a formatted plan."""
    sections = re.split(r"\n\(\d+\) ", plan)
    return [s for s in sections if s.startswith("Exchange") and "BroadcastExchange" not in s.split("\n")[0]]


def test_no_file_text_in_shuffles_at_scale(spark):
    root = data_root("sf0.01")
    ws = Workspace(spark, root, spread_small_inputs=False)
    fmc = ws.file_match_counts()
    report = matching.search_report(ws.scope, ws.steps, fmc)
    for df in (fmc, report):
        plan = formatted(df)
        for section in exchange_inputs(plan):
            header = section.split("Arguments")[0]
            assert "content" not in header and "text#" not in header, section[:400]


def test_scan_pruning_and_pushdown(spark):
    root = data_root("sf0.01")
    plan = formatted(search.file_match_counts(spark, root))
    scan = [s for s in plan.split("\n(") if "Scan parquet" in s and "source_files" in s][0]
    read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "size_bytes" not in read_schema and "modified_at" not in read_schema
    assert "IsNull(read_error)" in scan


def test_cutoff_reaches_the_scan(spark):
    root = data_root("sf0.01")
    ws = Workspace(spark, root, files_where=F.col("modified_at") > F.lit("2026-03-01").cast("timestamp"))
    plan = formatted(ws.scoped().select("repo_id", "path"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(modified_at", plan)


def test_top_k_limits_before_shuffle(spark):
    plan = search.top_matched_files(spark, data_root("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollups_read_search_results_once(spark):
    """The run summary and resume plan read checkpointed totals: their plans never scan the file table again."""
    root = data_root("sf0.01")
    ws = Workspace(spark, root)
    rollup = matching.repo_rollup(ws.evaluated(("counts", "changed")), with_changes=True)
    scans = [s for s in formatted(rollup).split("\n(") if "Scan parquet" in s and "source_files" in s]
    assert len(scans) == 1
    for job in (rollout.config_run_summary, rollout.resume_plan, rollout.empty_commits):
        plan = formatted(job(spark, root))
        assert "source_files" not in plan, job.__name__

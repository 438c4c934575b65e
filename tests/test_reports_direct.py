"""Reports derived from counts and rewrites, checked against the direct computation."""

import hashlib
import re
from collections import defaultdict

from regatta.plans import rewrite, rollout, search, stages
from tests.direct import Direct


def test_load_run_configs_and_rule_lint(spark, root):
    direct = Direct(root)
    got = {r.config_id: r for r in search.load_run_configs(spark, root).collect()}
    assert set(got) == set(direct.configs)
    for cid, c in direct.configs.items():
        assert (got[cid].mode, got[cid].accepted, got[cid].reject_reason) == (c["mode"], c["accepted"], c["reject_reason"])
        assert got[cid].rule_count == len(direct.rule_set(c["rule_set_id"]))
    lint = {r.rule_id: r for r in search.rule_lint(spark, root).collect()}
    assert set(lint) == {r["rule_id"] for r in direct.rules}
    for r in direct.rules:
        rx = direct.compiled(r["pattern"])
        assert lint[r["rule_id"]].compiles == (rx is not None)
        assert lint[r["rule_id"]].fatal == (lint[r["rule_id"]].issue in ("null_template", "bad_group_name"))


def test_ingest_and_scan_quality(spark, root):
    direct = Direct(root)
    got = {(r.repo_id, r.path): r for r in search.ingest_source_files(spark, root).collect()}
    assert set(got) == set(direct.files)
    for key, f in direct.files.items():
        assert (got[key].text, got[key].lossy, got[key].n_bytes) == (f["text"], f["lossy"], len(f["content"]))
    rows = defaultdict(int)
    paths = defaultdict(set)
    unreadable = defaultdict(set)
    for f in direct.source_files:
        rows[f["repo_id"]] += 1
        paths[f["repo_id"]].add(f["path"])
        if f["read_error"] is not None:
            unreadable[f["repo_id"]].add(f["path"])
    quality = {r.repo_id: r for r in search.scan_quality(spark, root).collect()}
    assert set(quality) == set(rows)
    for rid, q in quality.items():
        readable = [f for (r, _), f in direct.files.items() if r == rid]
        assert (q.n_rows, q.n_files, q.n_repeated) == (rows[rid], len(paths[rid]), rows[rid] - len(paths[rid]))
        assert q.n_unreadable == len(unreadable[rid])
        assert q.n_empty == sum(len(f["content"]) == 0 for f in readable)
        assert q.n_lossy == sum(f["lossy"] for f in readable)
        assert q.n_bytes == sum(len(f["content"]) for f in readable)


def test_top_files_rollup_overlap(spark, root):
    direct = Direct(root)
    fmc = direct.file_match_counts
    per_rule = defaultdict(list)
    for cid, rid, path, rule_id, _, n in fmc:
        per_rule[(cid, rule_id)].append((-n, rid, path.encode(), path, n))
    top = {(r.config_id, r.rule_id, r.rank): (r.repo_id, r.path, r.match_count) for r in search.top_matched_files(spark, root).collect()}
    expected = {}
    for key, items in per_rule.items():
        for rank, item in enumerate(sorted(items)[:10], start=1):
            expected[(*key, rank)] = (item[1], item[3], item[4])
    assert top == expected
    rollup = defaultdict(lambda: [0, 0])
    for cid, rid, path, rule_id, _, n in fmc:
        top_dir = path.split("/")[0] if "/" in path else ""
        rollup[(cid, rid, top_dir, rule_id)][0] += n
        rollup[(cid, rid, top_dir, rule_id)][1] += 1
    got = {tuple(r)[:4]: list(r)[4:] for r in search.directory_match_rollup(spark, root).collect()}
    assert got == dict(rollup)
    by_file = defaultdict(dict)
    order = {}
    for cid, rid, path, rule_id, rule_ord, n in fmc:
        by_file[(cid, rid, path)][rule_id] = n
        order[(cid, rule_id)] = (rule_ord, rule_id)
    pairs = defaultdict(lambda: [0, 0, 0])
    for (cid, _, _), counts in by_file.items():
        for a in counts:
            for b in counts:
                if order[(cid, a)] < order[(cid, b)]:
                    p = pairs[(cid, a, b)]
                    p[0] += 1
                    p[1] += counts[a]
                    p[2] += counts[b]
    got = {tuple(r)[:3]: list(r)[3:] for r in search.rule_overlap(spark, root).collect()}
    assert got == dict(pairs)


def test_change_manifest_and_size_delta(spark, root):
    direct = Direct(root)
    changed = {k: v for k, v in direct.preview.items() if v[1] and direct.configs[k[0]]["mode"] == "prod"}
    manifest = {(r.config_id, r.repo_id, r.path): r for r in rewrite.change_manifest(spark, root).collect()}
    assert set(manifest) == set(changed)
    for key, row in manifest.items():
        f = direct.files[(key[1], key[2])]
        assert row.old_md5 == hashlib.md5(f["content"]).hexdigest()
        assert row.new_md5 == hashlib.md5(changed[key][0].encode()).hexdigest()
        assert row.qualified_path == f"{direct.catalog[key[1]]['repo_key']}/{key[2]}"
    delta = defaultdict(lambda: [0, 0, 0, 0])
    for (cid, rid, path), (new, _, _, _) in changed.items():
        f = direct.files[(rid, path)]
        d = delta[(cid, rid)]
        d[0] += 1
        d[1] += len(f["text"].encode())
        d[2] += len(new.encode())
        d[3] += f["lossy"]
    got = {(r.config_id, r.repo_id): (r.changed_files, r.old_bytes, r.new_bytes, r.lossy_files, r.delta_bytes) for r in rewrite.rewrite_size_delta(spark, root).collect()}
    assert got == {k: (*v, v[2] - v[1]) for k, v in delta.items()}


def test_error_report(spark, root):
    direct = Direct(root)
    rows = search.error_report(spark, root).collect()
    reads = {(r.repo_id, r.path, r.detail) for r in rows if r.stage == "read"}
    expected = {(f["repo_id"], f["path"], f["read_error"]) for f in direct.source_files if f["read_error"] is not None}
    assert reads == expected
    in_scope = defaultdict(int)
    for cid, _, _ in direct.in_scope:
        in_scope[cid] += 1
    matched = defaultdict(int)
    for cid, _, _, rule_id, _, _ in direct.file_match_counts:
        matched[(cid, rule_id)] += 1
    expected = set()
    for cid, c in direct.configs.items():
        if not c["accepted"]:
            continue
        for r in direct.steps(cid):
            rx = direct.compiled(r["pattern"])
            if rx is None:
                expected.add(("pattern", cid, r["rule_id"], in_scope[cid]))
            elif direct.template_error(rx, r["replacement"]) == "number":
                expected.add(("template", cid, r["rule_id"], matched[(cid, r["rule_id"])]))
    got = {(r.stage, r.config_id, r.rule_id, r.n_files) for r in rows if r.stage != "read"}
    assert got == expected


def test_pattern_search(spark, root):
    direct = Direct(root)
    pattern = rewrite.DEFAULT_SEARCH_PATTERN
    rx = re.compile(pattern)
    listed = {r["repo_id"] for r in direct.repositories}
    expected = {}
    for (rid, path), f in direct.files.items():
        if rid not in listed or any(s.startswith(".") for s in path.split("/")[:-1]):
            continue
        found = list(rx.finditer(f["text"]))
        if found:
            expected[(rid, path)] = (len(found), found[0].start())
    got = {(r.repo_id, r.path): (r.match_count, r.first_offset) for r in rewrite.pattern_search(spark, root).collect()}
    assert got == expected


def test_sampled_trial_full_fraction_is_exact(spark, root):
    direct = Direct(root)
    totals = defaultdict(int)
    for cid, _, _, rule_id, _, n in direct.file_match_counts:
        totals[(cid, rule_id)] += n
    rows = rewrite.sampled_rule_trial(spark, root, fraction=1.0).collect()
    assert rows
    for r in rows:
        assert r.est_matches == totals[(r.config_id, r.rule_id)]


def test_sampled_trial_is_stable(spark, root):
    first = sorted(map(tuple, rewrite.sampled_rule_trial(spark, root, fraction=0.3, seed=5).collect()))
    again = sorted(map(tuple, rewrite.sampled_rule_trial(spark, root, fraction=0.3, seed=5).collect()))
    assert first == again


def test_incremental_equals_full(spark, root):
    import datetime as dt

    full = {(r.config_id, r.repo_id, r.path): (r.new_text, r.old_bytes, r.new_bytes) for r in rewrite.apply_rewrites(spark, root).collect()}
    for cutoff in (dt.datetime(2000, 1, 1), None, dt.datetime(2100, 1, 1)):
        got = {(r.config_id, r.repo_id, r.path): (r.new_text, r.old_bytes, r.new_bytes) for r in rewrite.incremental_rewrite(spark, root, cutoff).collect()}
        assert got == full


def test_resume_plan_consistency(spark, root):
    plan = rollout.resume_plan(spark, root).collect()
    summary = {r.config_id: r for r in rollout.config_run_summary(spark, root).collect()}
    for cid, s in summary.items():
        rows = [p for p in plan if p.config_id == cid]
        assert s.n_commit == sum(p.needs_commit for p in rows)
        assert s.n_request == sum(p.needs_request for p in rows)


def test_rollout_overview_and_quarantine(spark, root):
    overview = {(r.config_id, r.repo_id): r for r in rollout.rollout_overview(spark, root).collect()}
    plan = {(r.config_id, r.repo_id): r for r in rollout.resume_plan(spark, root).collect()}
    assert set(overview) == set(plan)
    for key, row in overview.items():
        assert row.reason == plan[key].reason
    restarts = {r.repo_id: r for r in stages.restart_failed_runs(spark, root).collect()}
    for (cid, rid), row in overview.items():
        if rid in restarts:
            assert (row.latest_run_id, row.failed_stage) == (restarts[rid].run_id, restarts[rid].failed_stage)
        else:
            assert row.latest_run_id is None and row.needs_restart is False
    direct = Direct(root)
    got = {tuple(r) for r in search.quarantined_files(spark, root).collect()}
    assert got == {(f["repo_id"], f["path"], f["read_error"]) for f in direct.source_files if f["read_error"] is not None}

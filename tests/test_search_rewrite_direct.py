"""Search and rewrite jobs against a direct Python computation over the whole tables."""

from collections import defaultdict

from regatta.plans import rewrite, search
from tests.direct import Direct


def test_files_in_scope(spark, root):
    direct = Direct(root)
    got = {(r.config_id, r.repo_id, r.path) for r in search.files_in_scope(spark, root).collect()}
    assert got == set(direct.in_scope)


def test_file_match_counts(spark, root):
    direct = Direct(root)
    got = {tuple(r) for r in search.file_match_counts(spark, root).collect()}
    assert got == direct.file_match_counts


def test_rule_totals_and_report(spark, root):
    direct = Direct(root)
    totals = defaultdict(int)
    files = defaultdict(list)
    for cid, rid, path, rule_id, _, n in direct.file_match_counts:
        totals[(cid, rid, rule_id)] += n
        files[(cid, rid, rule_id)].append((path, n))
    expected = set()
    for cid, rid in direct.scope:
        for r in direct.steps(cid):
            key = (cid, rid, r["rule_id"])
            expected.add((*key, totals[key], len(files[key])))
    got = {tuple(r) for r in search.rule_totals(spark, root).collect()}
    assert got == expected
    report = search.search_report(spark, root).collect()
    assert len(report) == len(expected)
    for row in report:
        key = (row.config_id, row.repo_id, row.rule_id)
        assert row.match_count == totals[key]
        assert [(f.path, f.match_count) for f in row.matched_files] == sorted(files[key], key=lambda x: x[0].encode())


def test_rewrite_preview_and_apply(spark, root):
    direct = Direct(root)
    preview = {(r.config_id, r.repo_id, r.path): (r.new_text, r.changed, r.rules_fired) for r in rewrite.rewrite_preview(spark, root).collect()}
    assert preview == {k: v[:3] for k, v in direct.preview.items()}
    applied = {(r.config_id, r.repo_id, r.path): r for r in rewrite.apply_rewrites(spark, root).collect()}
    expected = {k for k, v in direct.preview.items() if v[1] and direct.configs[k[0]]["mode"] == "prod"}
    assert set(applied) == expected
    for key, row in applied.items():
        text = direct.files[(key[1], key[2])]["text"]
        assert row.new_text == direct.preview[key][0]
        assert row.old_bytes == len(text.encode()) and row.new_bytes == len(row.new_text.encode())


def test_rerun_drift_and_convergence(spark, root):
    direct = Direct(root)
    changed = {k: v for k, v in direct.preview.items() if v[1] and direct.configs[k[0]]["mode"] == "prod"}
    drift = {(r.config_id, r.repo_id, r.path): r for r in rewrite.rerun_drift(spark, root).collect()}
    conv = {(r.config_id, r.repo_id, r.path): r for r in rewrite.rerun_convergence(spark, root).collect()}
    assert set(conv) == set(changed)
    expected_drift = set()
    for key, (new, _, _, _) in changed.items():
        second, fired = direct.chain(key[0], new)
        if second != new:
            expected_drift.add(key)
            row = drift[key]
            ids = sorted(r["rule_id"] for r, f in zip(direct.steps(key[0]), fired) if f)
            assert row.rules_refiring == ids
            assert row.second_bytes == len(second.encode())
        text = direct.files[(key[1], key[2])]["text"]
        passes, converged = 0, False
        for _ in range(5):
            nxt, _ = direct.chain(key[0], text)
            if nxt == text:
                converged = True
                break
            passes, text = passes + 1, nxt
        assert (conv[key].passes_changing, conv[key].converged, conv[key].final_bytes) == (passes, converged, len(text.encode()))
    assert set(drift) == expected_drift


def test_rule_fire_audit(spark, root):
    direct = Direct(root)
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for cid, rid, path in direct.in_scope:
        text = direct.files[(rid, path)]["text"]
        fired = direct.preview[(cid, rid, path)][3]
        for r, n, f in zip(direct.steps(cid), direct.counts(cid, text), fired):
            s = stats[(cid, r["rule_id"])]
            s[0] += n > 0
            s[1] += f
            s[2] += n > 0 and not f
            s[3] += f and not n > 0
    got = {(r.config_id, r.rule_id): list(r)[2:] for r in rewrite.rule_fire_audit(spark, root).collect()}
    for key, value in got.items():
        assert value == stats[key]
    assert set(got) == {(cid, r["rule_id"]) for cid in {c for c, _ in direct.scope} | {c for c, v in direct.configs.items() if v["accepted"]} for r in direct.steps(cid)}


def test_approx_rule_reach_bounds(spark, root):
    direct = Direct(root)
    exact_files = defaultdict(set)
    exact_repos = defaultdict(set)
    for cid, rid, path, rule_id, _, _ in direct.file_match_counts:
        exact_files[(cid, rule_id)].add((rid, path))
        exact_repos[(cid, rule_id)].add(rid)
    for row in search.approx_rule_reach(spark, root).collect():
        key = (row.config_id, row.rule_id)
        for est, exact in ((row.est_files, len(exact_files[key])), (row.est_repos, len(exact_repos[key]))):
            if exact == 0:
                assert est == 0
            else:
                assert abs(est - exact) / exact <= 0.05

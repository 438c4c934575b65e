"""Jobs that prepare a rollout or follow it up, against a direct computation over whole tables in plain Python."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest
from regatta.plans import rollout, search
from tests.direct import Direct


@pytest.fixture(scope="module")
def direct(root):
    return Direct(root)


def test_replaced_texts(spark, root, direct):
    matches, files, repos = Counter(), defaultdict(set), defaultdict(set)
    for cid, rid, path in direct.in_scope:
        text = direct.files[rid, path]["text"]
        for r in direct.steps(cid):
            rx = direct.compiled(r["pattern"])
            usable = rx is not None and direct.template_error(rx, r["replacement"]) is None
            for m in rx.finditer(text) if rx is not None else ():
                key = cid, r["rule_id"], m[0], m.expand(r["replacement"]) if usable else None
                matches[key] += 1
                files[key].add((rid, path))
                repos[key].add(rid)
    got = {tuple(r[:4]): tuple(r[4:]) for r in search.replaced_texts(spark, root).collect()}
    assert got == {key: (n, len(files[key]), len(repos[key])) for key, n in matches.items()}


def test_config_rule_drift(spark, root, direct):
    expected = {(cid, r["rule_id"]): [0, 0, 0] for cid, c in direct.configs.items() if c["accepted"] for r in direct.steps(cid)}
    for cid, rid, path in direct.in_scope:
        text = direct.files[rid, path]["text"]
        new, _ = direct.chain(cid, text)
        passes = zip(direct.steps(cid), direct.counts(cid, text), direct.counts(cid, new), direct.chain(cid, new)[1])
        for r, *values in passes:
            row = expected[cid, r["rule_id"]]
            row[:] = [a + b for a, b in zip(row, values)]
    got = {(r.config_id, r.rule_id): r for r in search.config_rule_drift(spark, root).collect()}
    assert {k: [r.first_count, r.second_count, r.files_refiring] for k, r in got.items()} == expected
    assert all(r.counts_differ == (r.first_count != r.second_count) for r in got.values())


def test_missed_repositories(spark, root, direct):
    listed = {(r["config_id"], r["repo_id"]) for r in direct.repositories}
    owner = {r["repo_id"]: r["config_id"] for r in direct.repositories}
    expected = defaultdict(lambda: [0, 0])
    for (rid, path), file in direct.files.items():
        if any(part.startswith(".") for part in path.split("/")[:-1]):
            continue
        for cid, config in direct.configs.items():
            if config["accepted"] and (cid, rid) not in listed:
                for r, n in zip(direct.steps(cid), direct.counts(cid, file["text"])):
                    if n:
                        row = expected[cid, rid, r["rule_id"]]
                        row[:] = row[0] + n, row[1] + 1
    got = search.missed_repositories(spark, root).collect()
    assert {(r.config_id, r.repo_id, r.rule_id): [r.match_count, r.n_files] for r in got} == expected
    assert len(got) == len(expected) and all(r.listed_in == owner.get(r.repo_id) for r in got)


def test_rollout_preflight(spark, root, direct):
    starts = {(r.config_id, r.repo_id): r.error for r in rollout.branch_start_points(spark, root).collect()}
    outbox = {(r.config_id, r.repo_id): r.error for r in rollout.pull_request_outbox(spark, root).collect()}
    got = {r.repo_id: r for r in rollout.rollout_preflight(spark, root).collect()}
    assert set(got) == set(direct.catalog)
    for rid, repo in direct.catalog.items():
        config, row = direct.configs.get(repo["config_id"]), got[rid]
        blockers = ["no_manifest"] if config is None else [f"manifest_{config['reject_reason']}"] if config["reject_reason"] else []
        blockers += [f"repository_{repo['reject_reason']}"] if repo["reject_reason"] else []
        assert row.ready == (not row.blockers)
        if blockers:
            assert row.blockers == blockers
            continue
        start, key = starts[repo["config_id"], rid], (repo["config_id"], rid)
        assert ("no_start_ref" in row.blockers) == (start is not None)
        if not (config["pull_request"] and any(config["pull_request"].values())):
            assert set(row.blockers) <= {"no_start_ref"}
        elif key in outbox:
            assert row.blockers == [e for e in (start, outbox[key]) if e]

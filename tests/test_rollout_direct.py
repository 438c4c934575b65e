"""Branches, pull requests, plans and commits against a direct computation over the whole tables in plain Python."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from functools import cached_property

import pytest

from regatta.plans import rollout, search
from tests.direct import Direct, _rows

HEADS = "refs/heads/"


class Rollout(Direct):
    @cached_property
    def refs(self):
        found = defaultdict(dict)
        for r in _rows(self.root, "branch_refs"):
            found[r["repo_id"]][r["ref"], r["is_remote"]] = r
        return found

    @cached_property
    def commits(self):
        found = defaultdict(dict)
        for r in _rows(self.root, "ref_commits"):
            found[r["repo_id"], r["ref"]][r["sha"]] = r["committed_at"]
        return found

    @cached_property
    def requests(self):
        """The latest export of each pull request, with all exports and its first creation time."""
        exports = defaultdict(list)
        for r in _rows(self.root, "pull_requests"):
            exports[r["pr_id"]].append(r)
        return [dict(max(rows, key=lambda r: r["exported_at"]), exports=rows, first=min(r["created_at"] for r in rows)) for rows in exports.values()]

    def default(self, repo_id):
        marked = [(not remote, ref.removeprefix("origin/") if remote else ref) for (ref, remote), r in self.refs[repo_id].items() if r["is_default"]]
        return min(marked)[1] if marked else None

    def request_refs(self, config_id, repo_id):
        config, repo = self.configs[config_id], self.catalog[repo_id]
        template = (config["pull_request"] or {}).get(repo["provider"]) or {}
        base = template.get("base" if repo["provider"] == "github" else "target_ref_name") or self.default(repo_id)
        base = base if base is None or base.startswith(HEADS) else HEADS + base
        return HEADS + config["target_branch"], base, template

    @staticmethod
    def is_open(request):
        return request["state"] == {"github": "open", "azuredevops": "active"}.get(request["provider"])


@pytest.fixture(scope="module")
def direct(root):
    return Rollout(root)


def rows(frame):
    return {tuple(r)[:2]: r for r in frame.collect()}


def test_start_refs(spark, root, direct):
    found = rows(rollout.branch_start_points(spark, root))
    assert set(found) == set(direct.scope)
    for (config_id, repo_id), r in found.items():
        config, refs = direct.configs[config_id], direct.refs[repo_id]
        target, base = config["target_branch"], (config["base_branch"] or "").removeprefix(HEADS) or direct.default(repo_id)
        tried = [("local_target", target, False), ("remote_target", f"origin/{target}", True), ("local_base", base, False), ("remote_base", f"origin/{base}", True)]
        kind, ref = next(((k, ref) for k, ref, remote in tried if (ref, remote) in refs), (None, None))
        assert (r.start_ref, r.start_kind, r.error) == (ref, kind, None if kind else "no_start_ref")
        assert r.sets_upstream == (kind == "remote_target" if kind else None)


def test_open_requests(spark, root, direct):
    found = rows(rollout.open_requests(spark, root))
    assert set(found) == {key for key in direct.scope if any((direct.configs[key[0]]["pull_request"] or {}).values())}
    current = Counter((r["repo_id"], r["head_ref"], r["base_ref"]) for r in direct.requests if direct.is_open(r))
    for (config_id, repo_id), r in found.items():
        head, base, _ = direct.request_refs(config_id, repo_id)
        error = direct.catalog[repo_id]["provider"] not in ("github", "azuredevops") or base is None
        count = 0 if error else current[repo_id, head, base]
        assert (r.head_ref, r.base_ref, r.open_count, r.request_open, r.lookup_error) == (head, base, count, count > 0, error)


def test_request_payloads_and_their_errors(spark, root, direct):
    found = rows(rollout.pull_request_outbox(spark, root))
    plan = rollout.resume_plan(spark, root).collect()
    assert set(found) == {(r.config_id, r.repo_id) for r in plan if r.needs_request} and found
    for (config_id, repo_id), r in found.items():
        repo = direct.catalog[repo_id]
        head, base, template = direct.request_refs(config_id, repo_id)
        github = repo["provider"] == "github"
        error = "unknown_provider" if repo["provider"] not in ("github", "azuredevops") else None if template else "no_template"
        error = error or (None if base else "no_default_branch")
        if error:
            expected = dict.fromkeys(r.asDict())
        elif github:
            api = "https://api.github.com" if repo["domain"] == "github.com" else f"https://{repo['domain']}/api/v3"
            expected = {"api_url": api, "target": f"{repo['owner']}/{repo['repo_key']}", "body": template["body"], "maintainer_can_modify": template["maintainer_can_modify"], "labels": None, "work_item_ids": None}
        else:
            expected = {"api_url": repo["base_url"], "target": repo["project"], "body": template["description"], "maintainer_can_modify": None, "labels": template["labels"], "work_item_ids": template["work_item_ids"]}
        if not error:
            body = None if expected["body"] is None else "\n".join(expected["body"])
            expected |= {"title": template["title"], "body": body, "head_ref": head, "base_ref": base}
        assert r.asDict() == expected | {"config_id": config_id, "repo_id": repo_id, "provider": repo["provider"], "error": error}
    errors = Counter((r.config_id, r.provider, r.error) for r in found.values())
    assert {tuple(r)[:3]: r.n_rows for r in rollout.outbox_errors(spark, root).collect()} == errors
    reasons = defaultdict(lambda: [0, 0, 0, 0])
    for r in plan:
        for i, n in enumerate((1, r.needs_commit, r.needs_push, r.needs_request)):
            reasons[r.config_id, r.reason][i] += n
    assert {tuple(r)[:2]: list(r)[2:] for r in rollout.plan_reason_counts(spark, root).collect()} == reasons


def test_pending_and_stranded_commits(spark, root, direct):
    pending, stranded = {}, {}
    for config_id, repo_id in direct.scope:
        target, default, refs = direct.configs[config_id]["target_branch"], direct.default(repo_id), direct.refs[repo_id]
        own = direct.commits[repo_id, target]
        if (target, False) in refs and (f"origin/{default}", True) in refs:
            times = [t for sha, t in own.items() if sha not in direct.commits[repo_id, f"origin/{default}"]]
            pending[config_id, repo_id] = len(times), min(times, default=None), max(times, default=None)
        if (target, False) in refs and refs[target, False]["upstream"] is None:
            remote = {sha for ref, is_remote in refs if is_remote for sha in direct.commits[repo_id, ref]}
            times = [t for sha, t in own.items() if sha not in remote]
            if times:
                stranded[config_id, repo_id] = target, len(times), max(times)
    plain = lambda values: tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in values)
    for job, expected in ((rollout.pending_change_size, pending), (rollout.stranded_branches, stranded)):
        assert {k: plain(tuple(r)[2:]) for k, r in rows(job(spark, root)).items()} == {k: plain(v) for k, v in expected.items()}


def test_report_totals_and_maps(spark, root, direct):
    files = defaultdict(dict)
    for config_id, repo_id, path, rule_id, _, n in direct.file_match_counts:
        files[config_id, repo_id, rule_id][path] = n
    expected = {}
    for config_id, repo_id in direct.scope:
        for rule in direct.steps(config_id):
            found = files.get((config_id, repo_id, rule["rule_id"]))
            count = sum((found or {}).values())
            expected[config_id, repo_id, rule["rule_ord"]] = (direct.catalog[repo_id]["repo_key"], rule["pattern"], count, found, str(len(found)) if found else "N/A")
    summary = search.match_summary(spark, root).collect()
    assert {(r.config_id, r.repo_id, r.rule_ord): (r.repo_key, r.pattern, r.match_count, r.matched_files, r.files_text) for r in summary} == expected
    totals = {}
    for config_id, repo_id in direct.scope:
        own = [f for (c, r, _), f in files.items() if (c, r) == (config_id, repo_id)]
        totals[config_id, repo_id] = sum(sum(f.values()) for f in own), len(set().union(*own))
    assert {k: tuple(r)[2:] for k, r in rows(search.repo_totals(spark, root)).items()} == totals


def test_exclusions_say_why_they_exclude_nothing(spark, root, direct):
    qualified = defaultdict(set)
    for repo_id, path in {(f["repo_id"], f["path"]) for f in direct.source_files}:
        repo = direct.catalog.get(repo_id)
        if repo and repo["accepted"]:
            qualified[repo["config_id"]].add((repo_id, f"{repo['repo_key']}/{path}"))
    found = {(r.config_id, r.pos): (r.entry, r.n_excluded, r.note) for r in search.exclusion_audit(spark, root).collect()}
    expected = {}
    for config in direct.run_configs:
        for pos, entry in enumerate(config["exclusions"]):
            names = [q for _, q in qualified[config["config_id"]]]
            n = names.count(entry)
            note = "padded" if entry != entry.strip() else "glob" if set(entry) & set("*?[") else "directory" if any(q.startswith(f"{entry}/") for q in names) else "no_such_file"
            expected[config["config_id"], pos] = entry, n, None if n else note
    assert found == expected


def test_burndown_of_every_day(spark, root, direct):
    expected = {}
    for config_id in {c for c, _ in direct.scope}:
        repos = {r for c, r in direct.scope if c == config_id}
        head = HEADS + direct.configs[config_id]["target_branch"]
        own = [r for r in direct.requests if r["repo_id"] in repos and r["head_ref"] == head and r["provider"] in ("github", "azuredevops")]
        if not own:
            continue
        day, last = min(r["first"] for r in own).date(), max(e["exported_at"] for r in own for e in r["exports"]).date()
        while day <= last:
            end = dt.datetime.combine(day + dt.timedelta(1), dt.time())
            states = defaultdict(list)
            for r in own:
                if r["first"].replace(tzinfo=None) < end:
                    seen = [e for e in r["exports"] if e["exported_at"].replace(tzinfo=None) < end]
                    states[r["repo_id"]].append(direct.is_open(max(seen, key=lambda e: e["exported_at"])) if seen else True)
            n_open = sum(any(s) for s in states.values())
            expected[config_id, day] = n_open, len(states) - n_open, len(repos) - len(states)
            day += dt.timedelta(1)
    found = rows(rollout.rollout_burndown(spark, root))
    assert {k: tuple(r)[2:] for k, r in found.items()} == expected and expected


def test_hidden_directories_add_their_share(spark, root, direct):
    found = {tuple(r)[:3]: r for r in search.search_hidden_dirs(spark, root).collect()}
    default = {(r.config_id, r.repo_id, r.rule_id): r.match_count for r in search.search_report(spark, root).collect()}
    assert {k: r.match_count - r.hidden_count for k, r in found.items()} == default
    expected = Counter()
    for config_id, repo_id in direct.scope:
        excluded = set(direct.configs[config_id]["exclusions"] or [])
        for (file_repo, path), file in direct.files.items():
            hidden = any(part.startswith(".") for part in path.split("/")[:-1])
            if file_repo == repo_id and hidden and f"{direct.catalog[repo_id]['repo_key']}/{path}" not in excluded:
                for rule, n in zip(direct.steps(config_id), direct.counts(config_id, file["text"]), strict=True):
                    expected[config_id, repo_id, rule["rule_id"], path] += n
    assert {(*k, f.path): f.match_count for k, r in found.items() for f in r.hidden_files} == {k: n for k, n in expected.items() if n}

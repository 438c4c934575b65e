"""A direct, single-process computation of the search and rewrite results, used as the expected values.

It follows the documented semantics line by line over the whole tables, with plain Python and ``re``, and
shares no code with the library.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow.parquet as pq


def _rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _norm(value):
    return None if value is None else value.strip().lower()


class Direct:
    def __init__(self, root: str):
        self.root = root
        self.rules = _rows(root, "rewrite_rules")
        self.run_configs = _rows(root, "run_configs")
        self.repositories = _rows(root, "repositories")
        self.source_files = _rows(root, "source_files")

    @staticmethod
    def compiled(pattern):
        try:
            return re.compile(pattern)
        except re.error:
            return None

    @staticmethod
    def template_error(regex, template):
        if template is None:
            return "null"
        try:
            regex.sub(template, "")
        except IndexError:
            return "name"
        except re.error:
            return "number"
        return None

    def rule_set(self, set_id):
        return sorted((r for r in self.rules if r["rule_set_id"] == set_id), key=lambda r: (r["rule_ord"], r["rule_id"]))

    @cached_property
    def configs(self) -> dict[int, dict]:
        out = {}
        for c in self.run_configs:
            mode = _norm(c["mode"]) if c["mode"] is not None else "prod"
            fatal = False
            for r in self.rule_set(c["rule_set_id"]):
                rx = self.compiled(r["pattern"])
                if r["replacement"] is None or (rx is not None and self.template_error(rx, r["replacement"]) == "name"):
                    fatal = True
            reason = "bad_mode" if mode not in ("prod", "dev") else ("bad_template" if fatal else None)
            out[c["config_id"]] = dict(c, mode=mode, accepted=reason is None, reject_reason=reason)
        return out

    @cached_property
    def catalog(self) -> dict[int, dict]:
        staged = {}
        for r in self.repositories:
            kind = _norm(r["kind"])
            provider = None if r["provider"] is None else r["provider"].strip().lower().replace(" ", "")
            if kind == "remote":
                key = r["name"]
            elif kind == "local":
                key = r["source"].rstrip("/").split("/")[-1]
            else:
                key = None
            if r["name"] is None:
                reason = "missing_name"
            elif kind not in ("local", "remote"):
                reason = "bad_kind"
            elif r["provider"] is None:
                reason = "missing_provider"
            elif provider == "github" and (r["domain"] is None or r["owner"] is None):
                reason = "missing_field"
            elif provider == "azuredevops" and (r["base_url"] is None or r["project"] is None):
                reason = "missing_field"
            else:
                reason = None
            staged[r["repo_id"]] = dict(r, kind=kind, provider=provider, repo_key=key, reject_reason=reason)
        groups: dict = {}
        for row in staged.values():
            if row["reject_reason"] is None:
                groups.setdefault((row["config_id"], row["repo_key"]), []).append(row)
        for rows in groups.values():
            if len(rows) > 1:
                for row in rows:
                    row["reject_reason"] = "duplicate_key"
        for row in staged.values():
            row["accepted"] = row["reject_reason"] is None
        return staged

    @cached_property
    def files(self) -> dict[tuple, dict]:
        out = {}
        for f in self.source_files:
            key = (f["repo_id"], f["path"])
            if key in out or f["read_error"] is not None:
                continue
            data = f["content"] or b""
            text = data.decode("utf-8", "ignore")
            try:
                data.decode("utf-8")
                lossy = False
            except UnicodeDecodeError:
                lossy = True
            out[key] = {"text": text, "lossy": lossy, "content": data}
        return out

    @cached_property
    def scope(self) -> list[tuple]:
        """(config_id, repo_id) of accepted repositories of accepted configs."""
        return [
            (r["config_id"], rid)
            for rid, r in self.catalog.items()
            if r["accepted"] and r["config_id"] in self.configs and self.configs[r["config_id"]]["accepted"]
        ]

    @cached_property
    def in_scope(self) -> list[tuple]:
        """(config_id, repo_id, path) of in-scope files."""
        by_repo: dict = {}
        for (rid, path) in self.files:
            by_repo.setdefault(rid, []).append(path)
        out = []
        for cid, rid in self.scope:
            excl = set(self.configs[cid]["exclusions"] or [])
            key = self.catalog[rid]["repo_key"]
            for path in by_repo.get(rid, []):
                if any(seg.startswith(".") for seg in path.split("/")[:-1]):
                    continue
                if f"{key}/{path}" in excl:
                    continue
                out.append((cid, rid, path))
        return out

    def steps(self, cid):
        return self.rule_set(self.configs[cid]["rule_set_id"])

    def counts(self, cid, text):
        out = []
        for r in self.steps(cid):
            rx = self.compiled(r["pattern"])
            out.append(0 if rx is None else len(rx.findall(text)))
        return out

    def chain(self, cid, text):
        fired = []
        for r in self.steps(cid):
            rx = self.compiled(r["pattern"])
            if rx is None or self.template_error(rx, r["replacement"]) is not None:
                fired.append(False)
                continue
            new = rx.sub(r["replacement"], text)
            fired.append(new != text)
            text = new
        return text, fired

    @cached_property
    def file_match_counts(self) -> set[tuple]:
        out = set()
        for cid, rid, path in self.in_scope:
            for r, n in zip(self.steps(cid), self.counts(cid, self.files[(rid, path)]["text"])):
                if n > 0:
                    out.add((cid, rid, path, r["rule_id"], r["rule_ord"], n))
        return out

    @cached_property
    def preview(self) -> dict[tuple, tuple]:
        out = {}
        for cid, rid, path in self.in_scope:
            text = self.files[(rid, path)]["text"]
            new, fired = self.chain(cid, text)
            out[(cid, rid, path)] = (new, new != text, sum(fired), fired)
        return out

"""Search results: per-file counts and the reports built from them.

The per-file counts come from one Arrow UDF call per file that evaluates every rule of the file's set.  It runs
map-side on the scanned rows; what leaves the task is keys and counts, never file text.  Repeated listings
of a file produce identical rows, which are removed on those small rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.functions import linediff, pyregex
from regatta.functions.text import in_hidden_dir, top_dir
from regatta.functions.udfs import compiled, drift_engine, rule_engine

FILE_IN_CONFIG = ["config_id", "repo_id", "path"]


def evaluate(df: DataFrame, fields: tuple[str, ...], text_col: str = "text", out: str = "_eval") -> DataFrame:
    """Attach ``out``, the rule engine's struct of the requested fields, for each row's text and its ``rules``.

    One call evaluates all rules of the row's set, so the plan does not grow with the number of rules.
    """
    return df.withColumn(out, rule_engine(fields)(F.col(text_col), F.col("rules")))


def file_match_counts(evaluated: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per in-scope file and rule with a positive count on the original text."""
    exploded = evaluated.select(
        *FILE_IN_CONFIG, F.posexplode("_eval.counts").alias("step", "match_count")
    ).where(F.col("match_count") > 0)
    rule_of_step = steps.select("config_id", "step", "rule_id", "rule_ord")
    return (
        exploded.join(rule_of_step, ["config_id", "step"])
        .select(*FILE_IN_CONFIG, "rule_id", "rule_ord", F.col("match_count").cast("bigint"))
        .dropDuplicates([*FILE_IN_CONFIG, "rule_id"])
    )


#: Characters of matched lines handed to Spark at a time; a longer line makes a batch of its own.
LINE_BATCH = 8 << 20


def matched_lines(files: DataFrame, steps: DataFrame) -> DataFrame:
    """Every line on which a rule of the file's ``rules`` matches its original ``text``, with the matches that start there."""
    columns = [*FILE_IN_CONFIG, "step", "line_no", "n_matches", "first_column", "line_text"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for pdf in batches:
            for config_id, repo_id, path, text, rules in pdf.itertuples(index=False):
                for found in linediff.matched_lines(compiled(rules), text):
                    rows.append((config_id, repo_id, path, *found))
                    size += len(found[-1]) + 100
                    if size >= LINE_BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    schema = (
        "config_id bigint, repo_id bigint, path string, step int, line_no bigint, n_matches bigint, first_column bigint, line_text string"
    )
    lines = files.where(F.col("rules").isNotNull()).select(*FILE_IN_CONFIG, "text", "rules").mapInPandas(find, schema)
    distinct = lines.dropDuplicates([*FILE_IN_CONFIG, "step", "line_no"])
    return distinct.join(steps.select("config_id", "step", "rule_id"), ["config_id", "step"]).select(
        *FILE_IN_CONFIG, "rule_id", "line_no", "n_matches", "first_column", "line_text"
    )


def replaced_texts(files: DataFrame, steps: DataFrame) -> DataFrame:
    """Per rule, every distinct text it matches in the files' original ``text`` and what its template makes of it.

    A task sends one row per file and distinct text.  Counts are first added up per repository, so that a text found
    everywhere, such as the empty one, reaches its last task as one row per repository.
    """
    columns = [*FILE_IN_CONFIG, "step", "matched_text", "new_text", "n"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for pdf in batches:
            for config_id, repo_id, path, text, rules in pdf.itertuples(index=False):
                for step, rule in enumerate(compiled(rules)):
                    for matched, new, n in pyregex.replaced_texts(rule, text):
                        rows.append((config_id, repo_id, path, step, matched, new, n))
                        size += len(matched) + len(new or "") + 100
                        if size >= LINE_BATCH:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    schema = "config_id bigint, repo_id bigint, path string, step int, matched_text string, new_text string, n bigint"
    found = files.where(F.col("rules").isNotNull()).select(*FILE_IN_CONFIG, "text", "rules").mapInPandas(find, schema)
    texts = ["config_id", "step", "matched_text", "new_text"]
    per_repo = found.dropDuplicates([*texts, "repo_id", "path"]).groupBy(*texts, "repo_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))
    totals = per_repo.groupBy(*texts).agg(
        F.sum("n").alias("n_matches"), F.sum("files").alias("n_files"), F.count(F.lit(1)).alias("n_repos")
    )
    return totals.join(steps.select("config_id", "step", "rule_id"), ["config_id", "step"]).select(
        "config_id", "rule_id", "matched_text", "new_text", "n_matches", "n_files", "n_repos"
    )


def rule_drift(files: DataFrame, steps: DataFrame) -> DataFrame:
    """Per manifest and rule: matches in a first and in a second pass, and files whose text the rule changes again in the second."""
    passes = files.withColumn("_p", drift_engine()("text", "rules")).select(
        *FILE_IN_CONFIG, F.arrays_zip(F.col("_p.first").alias("a"), F.col("_p.second").alias("b"), F.col("_p.refired").alias("f")).alias("z")
    )
    per_rule = passes.dropDuplicates(FILE_IN_CONFIG).select("config_id", F.posexplode("z").alias("step", "z"))
    totals = per_rule.groupBy("config_id", "step").agg(
        F.sum("z.a").alias("first_count"), F.sum("z.b").alias("second_count"), F.count_if("z.f").alias("files_refiring")
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("first_count", "second_count", "files_refiring")}
    return steps.select("config_id", "step", "rule_id").join(totals, ["config_id", "step"], "left").withColumns(counts).select(
        "config_id", "rule_id", "first_count", "second_count", (F.col("first_count") != F.col("second_count")).alias("counts_differ"), "files_refiring"
    )


def unlisted_repositories(repo_ids: DataFrame, manifests: DataFrame, listed: DataFrame) -> DataFrame:
    """(repo_id, config_id, rule_set_id) of every repository with each of the ``manifests`` that does not list it."""
    every = manifests.agg(F.collect_list(F.struct("config_id", "rule_set_id")).alias("m")).scalar()
    pairs = repo_ids.select("repo_id", F.explode(every).alias("m")).select("repo_id", "m.config_id", "m.rule_set_id")
    return pairs.join(listed.select("repo_id", "config_id"), ["repo_id", "config_id"], "left_anti")


def missed_repositories(evaluated: DataFrame, pairs: DataFrame, steps: DataFrame, listed: DataFrame) -> DataFrame:
    """Rules of a manifest that match in repositories it does not list, and which manifest lists those.

    ``evaluated`` has the counts of each file for each rule set; manifests that share a set share them.
    """
    file = ["repo_id", "path", "rule_set_id"]
    counts = evaluated.select(*file, F.posexplode("_eval.counts").alias("step", "n")).where("n > 0").dropDuplicates([*file, "step"])
    sums = counts.groupBy("repo_id", "rule_set_id", "step").agg(F.sum("n").alias("match_count"), F.count(F.lit(1)).alias("n_files"))
    owner = listed.groupBy("repo_id").agg(F.min("config_id").alias("listed_in"))
    found = sums.join(pairs, ["repo_id", "rule_set_id"]).join(steps.select("config_id", "step", "rule_id"), ["config_id", "step"])
    return found.join(owner, "repo_id", "left").select("config_id", "repo_id", "rule_id", "match_count", "n_files", "listed_in")


def _repo_rule_pairs(scope: DataFrame, steps: DataFrame) -> DataFrame:
    """Every accepted repository of a manifest with every rule of its set."""
    rules = steps.select("config_id", "rule_id", "rule_ord", "step", "pattern")
    return scope.select("config_id", "repo_id", "repo_key", "listed_ord").join(rules, "config_id")


def _per_repo_rule(fmc: DataFrame, with_files: bool) -> DataFrame:
    aggs = [F.sum("match_count").alias("match_count"), F.count(F.lit(1)).alias("files_matched")]
    if with_files:
        # Sorted by path, which compares as UTF-8 bytes.
        aggs.append(F.sort_array(F.collect_list(F.struct("path", "match_count"))).alias("files"))
    return fmc.groupBy("config_id", "repo_id", "rule_id").agg(*aggs)


def rule_totals(scope: DataFrame, steps: DataFrame, fmc: DataFrame, with_files: bool = False) -> DataFrame:
    """Total matches and matched files per accepted repository and rule; pairs without matches give 0."""
    totals = _repo_rule_pairs(scope, steps).join(
        _per_repo_rule(fmc, with_files), ["config_id", "repo_id", "rule_id"], "left"
    )
    return totals.withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("bigint")).withColumn(
        "files_matched", F.coalesce("files_matched", F.lit(0)).cast("bigint")
    )


def repo_rollup(evaluated: DataFrame, with_changes: bool = False) -> DataFrame:
    """Per manifest and repository: matches over all rules and files with any match, from one regex pass.

    Repeated listings collapse on one small row per file (keys and a total, never text), shuffled on the full
    file key so a monorepo spreads over all tasks; the per-repository aggregate then combines map-side and
    shuffles one row per repository and task.  Without ``with_changes`` only matched files are shuffled.  With
    it every in-scope file is, adding files in scope and changed files of prod manifests; the engine must then
    have produced ``changed``.
    """
    total = F.aggregate(F.col("_eval.counts"), F.lit(0).cast("bigint"), lambda acc, c: acc + c)
    cols = [*FILE_IN_CONFIG, total.alias("match_total")]
    if with_changes:
        cols.append(((F.col("mode") == "prod") & F.col("_eval.changed")).alias("writes"))
    per_file = evaluated.select(*cols)
    if not with_changes:
        per_file = per_file.where(F.col("match_total") > 0)
    aggs = [
        F.sum("match_total").cast("bigint").alias("match_total"),
        F.count_if(F.col("match_total") > 0).cast("bigint").alias("files_matched"),
    ]
    if with_changes:
        aggs += [
            F.count(F.lit(1)).cast("bigint").alias("files_in_scope"),
            F.count_if("writes").cast("bigint").alias("changed_files"),
        ]
    return per_file.dropDuplicates(FILE_IN_CONFIG).groupBy("config_id", "repo_id").agg(*aggs)


def totals_for_scope(scope: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every accepted repository with its rollup, zeros where nothing matched or nothing is in scope."""
    counts = [c for c in rollup.columns if c not in ("config_id", "repo_id")]
    return (
        scope.select("config_id", "repo_id")
        .join(rollup, ["config_id", "repo_id"], "left")
        .select("config_id", "repo_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def match_summary(scope: DataFrame, steps: DataFrame, fmc: DataFrame) -> DataFrame:
    """The final report: key, pattern, total and a path-to-count map, with 'N/A' where nothing matched."""
    totals = rule_totals(scope, steps, fmc, with_files=True)
    matched = F.col("match_count") > 0
    return totals.orderBy("config_id", "listed_ord", "rule_ord").select(
        "config_id",
        "repo_id",
        "repo_key",
        "rule_ord",
        "pattern",
        "match_count",
        F.when(matched, F.map_from_entries("files")).alias("matched_files"),
        F.when(matched, F.col("files_matched").cast("string")).otherwise(F.lit("N/A")).alias("files_text"),
    )


def search_report(scope: DataFrame, steps: DataFrame, fmc: DataFrame) -> DataFrame:
    """Per manifest, repository and rule: matches on the original text and the files they occur in."""
    totals = rule_totals(scope, steps, fmc, with_files=True)
    empty = F.array().cast("array<struct<path:string,match_count:bigint>>")
    return totals.select(
        "config_id",
        "repo_id",
        "repo_key",
        "rule_id",
        "rule_ord",
        "pattern",
        "match_count",
        F.coalesce(F.col("files"), empty).alias("matched_files"),
    )


def hidden_share(scope: DataFrame, steps: DataFrame, fmc: DataFrame) -> DataFrame:
    """Per repository and rule: all matches, and those in files below a hidden directory, which a search leaves out by default."""
    hidden = in_hidden_dir(F.col("path"))
    found = fmc.groupBy("config_id", "repo_id", "rule_id").agg(
        F.sum("match_count").alias("match_count"),
        F.sum(F.when(hidden, F.col("match_count"))).alias("hidden_count"),
        F.sort_array(F.collect_list(F.when(hidden, F.struct("path", "match_count")))).alias("hidden_files"),
    )
    empty = F.array().cast("array<struct<path:string,match_count:bigint>>")
    return _repo_rule_pairs(scope, steps).join(found, ["config_id", "repo_id", "rule_id"], "left").select(
        "config_id",
        "repo_id",
        "rule_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("match_count", "hidden_count")],
        F.coalesce("hidden_files", empty).alias("hidden_files"),
    )


def directory_match_rollup(fmc: DataFrame) -> DataFrame:
    """Matches per top-level directory, repository and rule."""
    return (
        fmc.withColumn("top_dir", top_dir(F.col("path")))
        .groupBy("config_id", "repo_id", "top_dir", "rule_id")
        .agg(F.sum("match_count").cast("bigint").alias("match_count"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("match_count") > 0)
    )


def top_matched_files(fmc: DataFrame, k: int = 10) -> DataFrame:
    """The k files with the most matches per manifest and rule.

    ``row_number() <= k`` lets Spark insert a partial per-partition limit before the shuffle, so each task
    sends at most k rows per (manifest, rule) whatever the size of a repository.
    """
    order = Window.partitionBy("config_id", "rule_id").orderBy(
        F.col("match_count").desc(), F.col("repo_id").asc(), F.col("path").asc()
    )
    return (
        fmc.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("config_id", "rule_id", F.col("rank").cast("int"), "repo_id", "path", "match_count")
    )


def rule_overlap(evaluated: DataFrame, steps: DataFrame) -> DataFrame:
    """Rule pairs of a manifest that both match one file, with the number of such files and their counts.

    Each file pairs only the rules that match it, so rules without matches cost nothing.
    """
    counts = F.transform("_eval.counts", lambda c, i: F.struct(i.alias("step"), c.alias("count")))
    per_file = (
        evaluated.select(*FILE_IN_CONFIG, F.filter(counts, lambda c: c["count"] > 0).alias("hits"))
        .where(F.size("hits") >= 2)
        .dropDuplicates(FILE_IN_CONFIG)
    )
    firsts = per_file.select("config_id", "hits", F.posexplode("hits").alias("i", "a"))
    pairs = firsts.select("config_id", "a", F.explode(F.slice("hits", F.col("i") + 2, F.size("hits"))).alias("b"))
    totals = pairs.groupBy("config_id", F.col("a.step").alias("step_a"), F.col("b.step").alias("step_b")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("a.count").cast("bigint").alias("matches_a"),
        F.sum("b.count").cast("bigint").alias("matches_b"),
    )
    for side in ("a", "b"):
        rule = steps.select("config_id", F.col("step").alias(f"step_{side}"), F.col("rule_id").alias(f"rule_{side}"))
        totals = totals.join(rule, ["config_id", f"step_{side}"])
    return totals.select("config_id", "rule_a", "rule_b", "n_files", "matches_a", "matches_b")


def approx_rule_reach(evaluated: DataFrame, steps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct files and repositories each rule matches.

    Uses the engine's ``hits`` (a search that stops at the first match) and HyperLogLog sketches, which merge
    map-side, so neither file keys nor repeated listings need a shuffle.  Rules without a hit give exactly 0.
    """
    hits = evaluated.select(
        "config_id", "repo_id", "path", F.posexplode("_eval.hits").alias("step", "hit")
    ).where("hit")
    est = hits.groupBy("config_id", "step").agg(
        F.approx_count_distinct(F.xxhash64("repo_id", "path"), rsd).alias("est_files"),
        F.approx_count_distinct("repo_id", rsd).alias("est_repos"),
    )
    return (
        steps.select("config_id", "step", "rule_id")
        .join(est, ["config_id", "step"], "left")
        .select(
            "config_id",
            "rule_id",
            F.coalesce("est_files", F.lit(0)).cast("double").alias("est_files"),
            F.coalesce("est_repos", F.lit(0)).cast("double").alias("est_repos"),
        )
    )


def rule_fire_audit(evaluated: DataFrame, steps: DataFrame) -> DataFrame:
    """Per manifest and rule: files it counts, files where its step changes text, and the two mismatches."""
    per_file = evaluated.select(
        *FILE_IN_CONFIG, F.arrays_zip(F.col("_eval.counts").alias("c"), F.col("_eval.fired").alias("f")).alias("z")
    ).dropDuplicates(FILE_IN_CONFIG)
    flags = per_file.select("config_id", F.posexplode("z").alias("step", "cf")).select(
        "config_id", "step", (F.col("cf.c") > 0).alias("counted"), F.col("cf.f").alias("fired")
    )
    agg = flags.groupBy("config_id", "step").agg(
        F.count_if("counted").alias("files_counted"),
        F.count_if("fired").alias("files_fired"),
        F.count_if(F.col("counted") & ~F.col("fired")).alias("counted_not_fired"),
        F.count_if(F.col("fired") & ~F.col("counted")).alias("fired_not_counted"),
    )
    cols = ["files_counted", "files_fired", "counted_not_fired", "fired_not_counted"]
    return (
        steps.select("config_id", "step", "rule_id")
        .join(agg, ["config_id", "step"], "left")
        .select("config_id", "rule_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


def error_report(quarantined: DataFrame, steps: DataFrame, scoped: DataFrame, fmc: DataFrame) -> DataFrame:
    """Failures a run would only log: unreadable files, uncompilable patterns and unusable templates."""
    read_rows = quarantined.select(
        F.lit("read").alias("stage"),
        F.lit(None).cast("bigint").alias("config_id"),
        "repo_id",
        "path",
        F.lit(None).cast("bigint").alias("rule_id"),
        F.col("read_error").alias("detail"),
        F.lit(1).cast("bigint").alias("n_files"),
    )
    in_scope = scoped.select(*FILE_IN_CONFIG).distinct().groupBy("config_id").agg(F.count(F.lit(1)).alias("n"))
    pattern_rows = (
        steps.where(~F.col("compiles"))
        .join(in_scope, "config_id", "left")
        .select(
            F.lit("pattern").alias("stage"),
            "config_id",
            F.lit(None).cast("bigint").alias("repo_id"),
            F.lit(None).cast("string").alias("path"),
            "rule_id",
            F.lit(None).cast("string").alias("detail"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_files"),
        )
    )
    matched = fmc.groupBy("config_id", "rule_id").agg(F.count(F.lit(1)).alias("n"))
    template_rows = (
        steps.where(F.col("issue") == "bad_group_number")
        .join(matched, ["config_id", "rule_id"], "left")
        .select(
            F.lit("template").alias("stage"),
            "config_id",
            F.lit(None).cast("bigint").alias("repo_id"),
            F.lit(None).cast("string").alias("path"),
            "rule_id",
            F.lit(None).cast("string").alias("detail"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_files"),
        )
    )
    return read_rows.unionByName(pattern_rows).unionByName(template_rows)

"""Shared inputs of the jobs: tables, validated manifests and repositories, rule sets and in-scope files.

A ``Workspace`` builds each derived DataFrame once per job.  Tables that several branches of a job read (checked rules, manifests,
the repository scope, per-repository totals) are checkpointed into ``spark.checkpoint.dir``.  None is collected to the
driver, so the number of rules and manifests has no limit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.operators import catalog as catalog_ops
from regatta.operators import configs as config_ops
from regatta.operators import files as file_ops
from regatta.operators import matching, scope as scope_ops
from regatta.operators.partitioning import BROADCAST_MAX_ROWS, sized_broadcast, spread
from regatta.session import bound_arrow_batches, ensure_checkpoint_dir, ship_library
from regatta.sources.tables import read_table


class Workspace:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        broadcast_rows: int = BROADCAST_MAX_ROWS,
        files_where: Column | None = None,
        spread_small_inputs: bool = True,
        include_hidden: bool = False,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` replaces input tables of the same name, for jobs that start from manifest files or working trees.  ``include_hidden`` also searches and rewrites files below hidden directories.  ``files_where`` restricts the file scan (for example to files modified after a cutoff); it is a
        plain filter, so Catalyst pushes it into the Parquet scan.  ``spread_small_inputs`` hash-partitions a scan
        that arrives in fewer splits than there are cores; large inputs never need it."""
        self.spark = spark
        self.root = root
        self.broadcast_rows = broadcast_rows
        self.files_where = files_where
        self.spread_small_inputs = spread_small_inputs
        self.include_hidden = include_hidden
        self._tables: dict[str, DataFrame] = dict(tables or {})
        ship_library(spark)
        bound_arrow_batches(spark)
        ensure_checkpoint_dir(spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a dimension-sized side only after checking its size."""
        return sized_broadcast(df, self.broadcast_rows)

    # Manifests and repositories -------------------------------------------------------------------------

    @cached_property
    def checked_rules(self) -> DataFrame:
        """Rules with their Python ``re`` checks, computed once."""
        return config_ops.checked_rules(self.table("rewrite_rules")).checkpoint()

    @cached_property
    def configs(self) -> DataFrame:
        return config_ops.load_run_configs(self.table("run_configs"), self.checked_rules).checkpoint()

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_ops.repo_catalog(self.table("repositories"))

    @cached_property
    def scope(self) -> DataFrame:
        """Accepted repositories of accepted manifests, checkpointed once per job.

        At most one row per listed repository.  Most jobs read it in several branches (totals, status, branches,
        requests); the checkpoint in the shared folder gives each branch a plain scan instead of re-deriving the
        catalog's normalisation and duplicate-key window, and keeps plans small.
        """
        return scope_ops.scope_repos(self.configs, self.catalog).checkpoint()

    @cached_property
    def scope_fits_broadcast(self) -> bool:
        """The scope has at most one row per listed repository, so the listing's row count bounds it."""
        listed = self.table("repositories")
        return listed.limit(self.broadcast_rows + 1).count() <= self.broadcast_rows

    def scope_side(self, scope: DataFrame) -> DataFrame:
        return F.broadcast(scope) if self.scope_fits_broadcast else scope

    @cached_property
    def steps(self) -> DataFrame:
        """Ordered rules of every accepted manifest, with their check results."""
        accepted = self.configs.where("accepted").select("config_id", "rule_set_id")
        ordered = config_ops.config_rules(accepted, self.checked_rules)
        steps = ordered.select(
            "config_id", "rule_set_id", "step", "rule_id", "rule_ord", "pattern", "replacement", "compiles", "issue"
        )
        return self.small(steps.checkpoint())

    @cached_property
    def rule_texts(self) -> DataFrame:
        """The ordered rules of each set as one text, joined to the files so that their content stays where it is."""
        return self.small(config_ops.rule_texts(self.steps).checkpoint())

    # Files ----------------------------------------------------------------------------------------------

    @cached_property
    def source_files(self) -> DataFrame:
        scan = self.table("source_files")
        if self.files_where is not None:
            scan = scan.where(self.files_where)
        return spread(scan, *file_ops.FILE_KEY) if self.spread_small_inputs else scan

    @cached_property
    def files(self) -> DataFrame:
        """Readable, decoded rows of the scan; repeated listings are removed later, on small result rows."""
        return file_ops.decode_files(self.source_files)

    def scoped(self, modes: tuple[str, ...] | None = None) -> DataFrame:
        scope = self.scope if modes is None else self.scope.where(F.col("mode").isin(*modes))
        return scope_ops.files_in_scope(self.files, self.scope_side(scope), self.include_hidden)

    def with_rules(self, scoped: DataFrame) -> DataFrame:
        return scoped.join(self.rule_texts, "rule_set_id", "left")

    def evaluated(self, fields: tuple[str, ...], modes: tuple[str, ...] | None = None) -> DataFrame:
        return matching.evaluate(self.with_rules(self.scoped(modes)), fields)

    def file_match_counts(self, evaluated: DataFrame | None = None) -> DataFrame:
        evaluated = evaluated if evaluated is not None else self.evaluated(("counts",))
        return matching.file_match_counts(evaluated, self.steps)

    def repo_totals(self, with_changes: bool = False) -> DataFrame:
        """Per accepted repository: match total and matched files (with ``with_changes`` also files in scope
        and changed prod files), from one regex pass over the in-scope files.

        The result has one row per repository and is checkpointed to the shared checkpoint folder, so every
        branch of a job that reads it (the resume plan, the roll-ups) reuses it instead of re-running the
        rules, and a lost executor does not send the job back to the file scan.
        """
        fields = ("counts", "changed") if with_changes else ("counts",)
        rollup = matching.repo_rollup(self.evaluated(fields), with_changes)
        return matching.totals_for_scope(self.scope, rollup).checkpoint()

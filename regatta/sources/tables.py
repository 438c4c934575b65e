"""Declared schemas of the input tables and a reader that never infers.

Every table is one Parquet dataset named ``<root>/<table>.parquet``.  Reading with the declared schema keeps the
column types fixed whatever the files say, and Catalyst prunes the columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _TS, _BIN = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PULL_REQUEST_TEMPLATE = _struct(
    ("github", _struct(("base", _S), ("title", _S), ("body", T.ArrayType(_S)), ("maintainer_can_modify", _B))),
    (
        "azuredevops",
        _struct(
            ("target_ref_name", _S),
            ("title", _S),
            ("description", T.ArrayType(_S)),
            ("labels", T.ArrayType(_S)),
            ("work_item_ids", T.ArrayType(_S)),
        ),
    ),
)

SCHEMAS: dict[str, T.StructType] = {
    "rewrite_rules": _struct(("rule_id", _L), ("rule_set_id", _L), ("rule_ord", _I), ("pattern", _S), ("replacement", _S)),
    "run_configs": _struct(
        ("config_id", _L),
        ("mode", _S),
        ("rule_set_id", _L),
        ("target_branch", _S),
        ("base_branch", _S),
        ("commit_title", _S),
        ("commit_description", T.ArrayType(_S)),
        ("pull_request", PULL_REQUEST_TEMPLATE),
        ("exclusions", T.ArrayType(_S)),
        ("created_at", _TS),
    ),
    "repositories": _struct(
        ("repo_id", _L),
        ("name", _S),
        ("kind", _S),
        ("source", _S),
        ("provider", _S),
        ("base_url", _S),
        ("project", _S),
        ("domain", _S),
        ("owner", _S),
        ("config_id", _L),
        ("listed_ord", _I),
    ),
    "source_files": _struct(
        ("repo_id", _L), ("path", _S), ("content", _BIN), ("read_error", _S), ("size_bytes", _L), ("modified_at", _TS)
    ),
    "file_snapshots": _struct(("repo_id", _L), ("path", _S), ("layer", _S), ("content_hash", _S), ("captured_at", _TS)),
    "branch_refs": _struct(
        ("repo_id", _L), ("ref", _S), ("is_remote", _B), ("upstream", _S), ("is_default", _B), ("tip_sha", _S)
    ),
    "ref_commits": _struct(("repo_id", _L), ("ref", _S), ("sha", _S), ("committed_at", _TS)),
    "pull_requests": _struct(
        ("pr_id", _L),
        ("repo_id", _L),
        ("provider", _S),
        ("head_ref", _S),
        ("base_ref", _S),
        ("state", _S),
        ("title", _S),
        ("created_at", _TS),
        ("exported_at", _TS),
    ),
    "stage_log": _struct(
        ("run_id", _L),
        ("repo_id", _L),
        ("stage_ord", _I),
        ("stage", _S),
        ("ok", _B),
        ("message", _S),
        ("logged_at", _TS),
        ("received_at", _TS),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

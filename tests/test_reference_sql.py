"""Jobs whose result SQL can state, compared with the reference SQL kept beside them, run in DuckDB."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from regatta.plans import oracle, rewrite, rollout, search, stages

TABLES = [
    "rewrite_rules", "run_configs", "repositories", "source_files", "file_snapshots",
    "branch_refs", "ref_commits", "pull_requests", "stage_log",
]
MODULES = (search, rollout, stages, rewrite)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, float | decimal.Decimal):
        value = float(value)
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, list | tuple):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_matches_reference_sql(spark, root, name):
    names, expected = duck(root, oracle.reference_sql()[name])
    df = job(name)(spark, root)
    assert df.columns == names
    got = [tuple(norm(v) for v in row) for row in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

"""Partitioning helpers: size-checked broadcasts and spreading of under-partitioned scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows of a dimension table that may be broadcast.  Rows here are a few ids and short strings,
# so one million of them stays far below executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows; otherwise leave the join to the planner.

    The count runs on the small side only.  Beyond the bound, the planner's shuffle join (with adaptive skew
    handling) takes over instead of an out-of-memory broadcast.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are left alone, so file content is never shuffled at scale.
    Small inputs stored as one row group would otherwise run every regex on a single core.  Partitioning by the
    file key also places repeated listings of a file in the same partition, so later de-duplication needs no
    further exchange.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)

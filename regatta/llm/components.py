"""Connected components of a graph of links, in alternating star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.llm.storage import cut
from regatta.session import ship_library


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by a link from each of their nodes to the smallest one they reach."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            above[high] = low
            above.setdefault(low, low)
    nodes = np.fromiter(above, np.int64, len(above))
    roots = np.fromiter((root(x) for x in list(above)), np.int64, len(above))
    kept = nodes != roots
    yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(roots[kept])], names=["a", "b"])


def _step(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one; ``a`` > ``b`` holds in and out."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if large else links
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if large:
        hung = turned.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node, where the component is its smallest node.

    ``links`` has columns ``a`` and ``b`` in any order and number; loops are ignored.  Steps repeat until every
    node hangs directly on the smallest of its component, which takes a number of rounds logarithmic in the graph's size.  Each
    task first joins up what its own links connect, so that a graph that fits one partition needs no round at all.
    """
    ship_library(links.sparkSession)
    ordered = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).where("a <> b")
    links = cut(ordered.distinct().mapInArrow(_stars, "a bigint, b bigint"))
    while True:
        # A node with two roots, or a root that hangs on another node, shows that the stars are not complete.
        ends = links.select("a").unionByName(links.select(F.col("b").alias("a")).distinct())
        if ends.groupBy("a").count().where("count > 1").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = cut(_step(_step(links, True), False).mapInArrow(_stars, "a bigint, b bigint"))

"""Exact top-k search by inner product, with bounds from segment statistics at several resolutions.

A vector is cut into segments.  Segment means and deviations bound the inner product from above (the Cauchy-Schwarz
inequality within each segment), which bounds the distance from below.  Few segments are tried first, then more; only
pairs whose bound reaches the k-th best score so far are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.session import ship_library

SCALE = 256
CELL_VALUES = 1 << 20
LEAST_PARTS = 32
RESOLUTIONS = (4, 16)
RESULT = "query_id bigint, vec_id bigint, score bigint"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations per segment; the dot product of two such rows bounds that of the vectors."""
    columns = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        mean = part.mean(axis=1)
        columns += [mean * np.sqrt(part.shape[1]), np.sqrt(np.maximum((part**2).sum(axis=1) - part.shape[1] * mean**2, 0))]
    return np.stack(columns, axis=1)


def merge_best(best: np.ndarray, new: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (query, vector id, score) per query: highest score first, then smallest id."""
    rows = np.concatenate([best, new])
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < k]


def search_batch(queries, query_ids, ids, vectors, best, k) -> np.ndarray:
    """Merge the candidates of one batch of equally long integer vectors into ``best``."""
    floor = np.full(len(queries), -np.inf)
    held, count = np.unique(best[:, 0], return_counts=True)
    last = np.cumsum(count) - 1
    floor[held[count == k]] = best[last[count == k], 2]
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    rows, columns, step = None, None, 1 << 16
    for segments in RESOLUTIONS:
        a, b = segment_statistics(q, segments), segment_statistics(v, segments)
        if rows is None:
            bound = a @ b.T
            rows, columns = np.nonzero(bound >= (floor - 1e-9 * np.abs(floor) - 1e-3)[:, None])
        else:
            keep = [np.einsum("ij,ij->i", a[rows[i : i + step]], b[columns[i : i + step]]) for i in range(0, len(rows), step)]
            keep = np.concatenate(keep or [np.zeros(0)]) >= floor[rows] - 1e-9 * np.abs(floor[rows]) - 1e-3
            rows, columns = rows[keep], columns[keep]
    own = query_ids[rows] == ids[columns]
    rows, columns = rows[~own], columns[~own]
    for i in range(0, len(rows), step):
        r, c = rows[i : i + step], columns[i : i + step]
        best = merge_best(best, np.stack([r, ids[c], np.einsum("ij,ij->i", queries[r], vectors[c])], axis=1), k)
    return best


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of equally long vectors, and the vectors as a matrix."""
    ids = rows.column("vec_id").to_numpy()
    values = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in rows.column("vector").chunks])
    return ids, values.reshape(len(ids), -1)


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The k best candidates of one part of the vectors for each query of one block."""
        query_ids, best = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
        if queries.num_rows and vectors.num_rows:
            (query_ids, wanted), (ids, values) = _matrix(queries), _matrix(vectors)
            # Long vectors tend to score high; with them first, the bounds rule out more of the others.
            order = np.argsort(-np.einsum("ij,ij->i", values, values), kind="stable")
            for part in np.array_split(order, 1 + len(ids) // 512):
                best = search_batch(wanted, query_ids, ids[part], values[part], best, k)
        columns = [pa.array(query_ids[best[:, 0]]), pa.array(best[:, 1]), pa.array(best[:, 2])]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return search


def quantised(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the whole-number vector floor(scale * x), without vectors that hold a null, NaN or infinity."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    vectors = embeddings.where(F.col("embedding").isNotNull()).where(finite & F.col("vec_id").isNotNull())
    return vectors.select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both inputs hold ``vec_id`` and a whole-number ``vector``.  A query never matches rows of its own id and only
    vectors as long as itself.  Ties go to the smaller id; with fewer candidates all are returned.  Queries are dealt into blocks and
    vectors into parts by hash, both of about ``CELL_VALUES`` numbers, and every block meets every part in a task of its
    own, which leaves k rows a query.
    """
    ship_library(vectors.sparkSession)

    def sized(rows: DataFrame) -> tuple[DataFrame, int]:
        rows = rows.select("vec_id", "vector", F.size("vector").alias("length")).where("length > 0")
        return rows, (rows.agg(F.sum("length")).first()[0] or 0) // CELL_VALUES

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("length", "block", "part")

    (queries, size), (vectors, parts) = sized(queries), sized(vectors)
    blocks, parts = 1 + size, LEAST_PARTS + parts
    cells = dealt(queries, "block", blocks, "part", parts).cogroup(dealt(vectors, "part", parts, "block", blocks))
    found = cells.applyInArrow(_search(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

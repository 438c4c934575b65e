"""Whitening of embedding vectors: principal components of unit variance, with MLlib's distributed block matrices.

The covariance is that of the distinct vectors, so that copies do not weigh more.  Rows are centred in whole numbers before
they are multiplied.  Only a matrix as large as the dimension squared, its eigenvectors and row counts of files
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatta.llm.storage import stored

ROWS_PER_BLOCK = 1024
#: Blocks that one task of the transpose-multiplication takes, which bounds its memory.
BLOCKS_PER_TASK = 32
#: Smaller eigenvalues, as a share of the largest, are rounding errors of a constant or dependent dimension.
LEAST_SHARE = 1e-12


@dataclass
class Whitened:
    """``rows`` holds the input rows with two columns more: ``whitened``, the row's values on the components, and
    ``deviation``, the squared distance between n times the vector and the fitted vectors' sum (null beyond 64 bits)."""

    rows: DataFrame
    n: int = 0
    sums: list[int] = field(default_factory=list)
    explained: list[float] = field(default_factory=list)
    identity_error: float = 0.0


def whole_vectors(embedding: Column, scale: int, offset: int) -> Column:
    """floor(scale * x) + offset for each x of a vector; null for vectors that are null or hold a null, NaN, infinity or a
    value too large to be counted in steps of one."""
    x = F.transform(embedding, lambda v: v.cast("double") * scale)
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < 2.0**52))
    return F.when(usable, F.transform(F.when(usable, x), lambda v: F.floor(v).cast("long") + offset))


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows with a ``_row`` from 0 without gaps, and their number.  Every reading of the stored rows finds the same numbers."""
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "whitening-rows")
    counts = sorted(rows.groupBy(F.shiftright("_at", 33).alias("part")).count().collect())
    firsts, before = [], 0
    for part, count in counts:
        firsts.append((part, before - (part << 33)))
        before += count
    firsts = rows.sparkSession.createDataFrame(firsts, "_part long, _shift long")
    joined = rows.join(F.broadcast(firsts), F.shiftright("_at", 33) == F.col("_part"))
    return joined.withColumn("_row", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"), before


def _blocks(rows: DataFrame, vector: Column, n_rows: int, n_columns: int) -> BlockMatrix:
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("_row").alias("index"), array_to_vector(vector).alias("vector")))
    return IndexedRowMatrix(indexed, n_rows, n_columns).toBlockMatrix(ROWS_PER_BLOCK, n_columns)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself; the rows are split over tasks, whose small products are added up."""
    splits = 1 + matrix.numRowBlocks // BLOCKS_PER_TASK
    # The Python method lacks the number of splits, without which one task would take all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, axes: np.ndarray) -> DataFrame:
    """(_row, whitened) of the matrix times ``axes``."""
    spark_context = matrix.blocks.context
    weights = DenseMatrix(axes.shape[0], axes.shape[1], axes.ravel(order="F"))
    product = matrix.multiply(BlockMatrix(spark_context.parallelize([((0, 0), weights)], 1), axes.shape[0], axes.shape[1]))
    # The rows stay in the JVM this way; ``IndexedRowMatrix.rows`` would send each one through Python.
    rows = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened"))


def whiten(rows: DataFrame, components: int = 16) -> Whitened:
    """Project the column ``vector`` (whole numbers) on its principal components, each scaled to variance 1.

    The components are those of the distinct vectors, by falling variance.  There are fewer than ``components`` if fewer have any
    variance, and none for a single distinct vector.  Rows whose vector is null or empty take no part, nor do vectors of
    another length than most rows have (the longest of equally frequent ones).  Repeated rows all stay.  Input columns
    named ``whitened`` or ``deviation`` are replaced.
    """
    rows = rows.drop("whitened", "deviation").where(F.coalesce(F.size("vector"), F.lit(0)) > 0)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema_only = rows.withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array().cast("array<double>")}).limit(0)
    if lengths is None:
        return Whitened(schema_only)
    size = lengths["length"]
    rows, total = _numbered(rows.where(F.size("vector") == size))
    # One row stands for all copies of a vector.
    fitted = stored(rows.groupBy("vector").agg(F.min("_row").alias("_row")), "whitening-fit")
    n = fitted.count()
    summed = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at")
    sums = [r["sum"] for r in summed.collect()]
    centre = F.array(*[F.lit(s).cast("long") for s in sums])
    apart = lambda vector: F.zip_with(vector, centre, lambda x, s: x * n - s)
    centred = lambda vector: F.transform(apart(vector), lambda x: x.cast("double") / n)
    values, axes = np.linalg.eigh(_scatter(_blocks(fitted, centred(F.col("vector")), total, size)) / n)
    values, axes = values[::-1], axes[:, ::-1]
    held = int((values[:components] > values[0] * LEAST_SHARE).sum()) if values[0] > 0 else 0
    if held == 0:
        return Whitened(schema_only, n, sums)
    matrix = _blocks(rows, centred(F.col("vector")), total, size)
    projected = stored(_projected(matrix, axes[:, :held] / np.sqrt(values[:held])), "whitened")
    fit_values = projected.join(fitted.select("_row"), "_row", "left_semi").select(array_to_vector("whitened").alias("vector"))
    gram = RowMatrix(MLUtils.convertVectorColumnsFromML(fit_values), n, held).computeGramianMatrix().toArray() / n
    squares = F.aggregate(apart(F.col("vector")), F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    return Whitened(
        rows.withColumn("deviation", squares).join(projected, "_row").drop("_row"),
        n,
        sums,
        (values[:held] / values.sum()).tolist(),
        float(np.abs(gram - np.eye(held)).max()),
    )

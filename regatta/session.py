"""Session helpers: a tuned local session for tests and tools, and access to the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on.  Arrow batches are kept small because one row carries a whole file,
# and files of hundreds of KB are common.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def local_session(cores: int = 8, app: str = "regatta", scratch: str | None = None) -> SparkSession:
    """A local session for tests and command-line runs.  The web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "16g")
        # Jobs checkpoint small shared tables; remove those files once the DataFrame is garbage-collected.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, scratch)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, scratch: str | None = None) -> str:
    """Return the cluster's shared checkpoint folder, setting one only where the session names none.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; the fallback below is for local runs only.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if scratch is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; jobs keep their intermediate tables there")
    base = scratch or tempfile.mkdtemp(prefix="regatta-ckpt-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for tables a job writes for itself."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, as ``--py-files`` would.

    The regex UDFs import ``regatta`` on the executors; shipping it makes the jobs independent of how the
    workers' path is set up.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="regatta-lib-")
    archive = os.path.join(folder, "regatta.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                out.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(key)


ARROW_BATCH_ROWS = 256


def bound_arrow_batches(spark: SparkSession, rows: int = ARROW_BATCH_ROWS) -> None:
    """Keep Arrow batches to at most ``rows`` rows while jobs send whole files to Python.

    One row carries a whole file, and files of hundreds of KB are common, so the default of 10,000 rows per batch
    could put gigabytes in one batch.  A smaller value already set on the session is kept.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))

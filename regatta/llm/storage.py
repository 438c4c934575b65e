"""Intermediate tables of a job, on the storage that the whole cluster shares."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from regatta.session import ensure_checkpoint_dir, work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files instead of the steps before, also if executors are lost, and know the table's size.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held(frame: DataFrame, step: ExitStack) -> DataFrame:
    """Keep a table that only the current ``step`` needs on the executors, and free it when the step ends.

    It is computed at once, so that its size is known when the next query is planned.  A lost part is computed again.
    """
    frame = frame.persist()
    step.callback(frame.unpersist)
    frame.count()
    return frame


def cut(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, for loops that build on their last result; this writes fewer files than a table does."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()

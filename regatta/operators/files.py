"""The raw file scan: decoding, de-duplication of repeated listings, quarantine and profiling.

File content is the one large column.  Everything here is map-side on the content; the only shuffles carry keys,
flags and lengths, except ``ingest_source_files`` whose output is the decoded corpus itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.functions.text import hidden_dir
from regatta.functions.udfs import decode_utf8

FILE_KEY = ["repo_id", "path"]


def decode_files(source_files: DataFrame) -> DataFrame:
    """Readable rows with ``text``, ``lossy`` and ``n_bytes``; repeated listings are still present."""
    text, lossy = decode_utf8(F.col("content"))
    return source_files.where(F.col("read_error").isNull()).select(
        "repo_id",
        "path",
        "content",
        "modified_at",
        text.alias("text"),
        lossy.alias("lossy"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def ingest_source_files(source_files: DataFrame) -> DataFrame:
    """The decoded corpus: one row per readable distinct file, with text, lossy flag and byte length."""
    return (
        decode_files(source_files)
        .select("repo_id", "path", "text", "lossy", "n_bytes")
        .dropDuplicates(FILE_KEY)
    )


def quarantine(source_files: DataFrame) -> DataFrame:
    """Unreadable files, once per distinct file, with the reader's error."""
    return (
        source_files.where(F.col("read_error").isNotNull())
        .select("repo_id", "path", "read_error")
        .dropDuplicates(FILE_KEY)
    )


def file_facts(source_files: DataFrame) -> DataFrame:
    """Per raw row: key, readability, content length and whether decoding would drop bytes.  No content."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    unreadable = F.col("read_error").isNotNull()
    return source_files.select(
        "repo_id",
        "path",
        unreadable.alias("unreadable"),
        F.when(~unreadable, F.coalesce(F.octet_length("content"), F.lit(0))).cast("bigint").alias("n_bytes"),
        (~unreadable & F.col("content").isNotNull() & ~valid).alias("lossy"),
    )


def scan_quality(source_files: DataFrame) -> DataFrame:
    """Per repository: repeated listings, unreadable, empty and lossy files, and bytes read.

    Two aggregation levels: per file key (no skew, the path spreads a monorepo), then per repository with
    partial aggregation on the map side.
    """
    per_file = file_facts(source_files).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or("unreadable").alias("unreadable"),
        F.max("n_bytes").alias("n_bytes"),
        F.bool_or("lossy").alias("lossy"),
    )
    readable = ~F.col("unreadable")
    return per_file.groupBy("repo_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("unreadable")).alias("n_unreadable"),
        F.count_if(readable & (F.col("n_bytes") == 0)).alias("n_empty"),
        F.count_if(F.coalesce(F.col("lossy"), F.lit(False))).alias("n_lossy"),
        F.coalesce(F.sum(F.when(readable, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.max(F.when(readable, F.col("n_bytes"))).cast("bigint").alias("max_bytes"),
    )


def hidden_dir_skips(source_files: DataFrame, repositories: DataFrame) -> DataFrame:
    """Hidden directories that pruning skips, with the readable files and bytes below each."""
    listed = repositories.select("repo_id").distinct()
    files = (
        file_facts(source_files)
        .where(~F.col("unreadable"))
        .select("repo_id", "path", "n_bytes", hidden_dir(F.col("path")).alias("hidden_dir"))
        .where(F.col("hidden_dir").isNotNull())
        .dropDuplicates(FILE_KEY)
        .join(listed, "repo_id", "left_semi")
    )
    return files.groupBy("repo_id", "hidden_dir").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").cast("bigint").alias("n_bytes")
    )

"""Turn raw documents into a training corpus: the stages in order, each written before the next one starts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.llm.decontamination import find_benchmark_passages
from regatta.llm.language import UNDETERMINED, identify_languages
from regatta.llm.mixing import mixed_documents
from regatta.llm.similarity_join import similar_groups
from regatta.llm.storage import stored
from regatta.llm.token_files import read_token_files, write_token_files
from regatta.session import work_dir

MIX_BLOCK_WORDS = 1024
#: A shorter benchmark item, such as an answer of one word, also occurs in texts that never saw the benchmark.
PASSAGE_WORDS = 8
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``text`` and the ``needed`` columns, with all others in one, where operators that add columns cannot replace them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), *needed, "text")


def _unpacked(found: DataFrame, columns: list[str], **changed: str) -> DataFrame:
    """The columns of the documents again, of which ``text`` and the ``changed`` ones come from the operator."""
    changed = {"text": "text"} | changed
    return found.select(*[F.col(changed[c] if c in changed else f"_doc.`{c}`").alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found.  Without any ``lang`` to learn from, all stay."""
    if docs.where("lang is not null").isEmpty():
        return docs
    found = identify_languages(_packed(docs), docs.select("lang", "text")).where(F.col("lang_pred") != UNDETERMINED)
    return _unpacked(found, docs.columns, lang="lang_pred")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, of the smallest id, of each group of documents that share four fifths of their five-word sequences.

    Rows of one id are one document, of which the first row with words stays.  Each row without an id is a document of its own.
    """
    # Stored, as the numbers may differ when they are computed again.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1) - F.col("_row"))
    groups = similar_groups(rows.select(key.alias("doc_id"), "text"))
    surplus = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_key")).distinct(), "surplus")
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keys = rows.select(key.alias("_key"), "_row", wordless.alias("wordless"))
    first = keys.groupBy("_key").agg(F.min(F.struct("wordless", "_row")).alias("first")).join(surplus, "_key", "left_anti")
    dropped = stored(keys.select("_row").join(first.select("first._row"), "_row", "left_anti"), "dropped-rows")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark: ten words in a row, or a whole item of at least ``PASSAGE_WORDS``."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    found = find_benchmark_passages(_packed(docs, "doc_id"), benchmark.where(n_words >= PASSAGE_WORDS))
    return _unpacked(found.where(F.size("hits") == 0), docs.columns)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares, in mixed order: documents repeated or cut where their source needs more or less."""
    return _unpacked(mixed_documents(_packed(docs, "doc_id", "source"), MIX_BLOCK_WORDS), docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in the order of the mix, and where each document lies in them."""
    folder = work_dir(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder, END_ID, by_id=False)
    return read_token_files(spark, folder, with_ids=False)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_by_weight),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

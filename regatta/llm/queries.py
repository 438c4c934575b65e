"""One report per operator over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regatta.llm.decontamination import find_benchmark_passages
from regatta.llm.language import identify_languages
from regatta.llm.lexical_search import search_documents
from regatta.llm.main_text import extract_main_text
from regatta.llm.mixing import mix_sources
from regatta.llm.personal_data import KINDS, find_personal_data
from regatta.llm.similarity_join import similar_groups
from regatta.llm.site_lines import drop_site_lines
from regatta.llm.token_files import read_token_files, write_token_files
from regatta.llm.toxicity import score_toxicity
from regatta.llm.vector_search import quantised, top_matches
from regatta.llm.whitening import whiten, whole_vectors
from regatta.session import work_dir

TOKENIZER, END_ID = "word_bpe_49k.json", 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.transform("hits", lambda h: h["start"]).alias("hit_starts"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(_table(spark, root, "documents").select("doc_id", "text"), ngram=3, percent=90)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each one starts, its length and its checksum."""
    folder = work_dir(spark, "token-files")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder, END_ID)
    return read_token_files(spark, folder, with_ids=False)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents, by a checksum of the id, is held out from training."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, against the size and target of its source."""
    docs = mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return docs.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    vectors = quantised(_table(spark, root, "embeddings"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)


def _listed(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal identifiers in every document."""
    found = find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed("personal_data").alias("spans"))


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = drop_site_lines(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return docs.select("doc_id", "source", "dropped_lines", "text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents, by a checksum of the id, is held out from training."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    found = score_toxicity(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")), _table(spark, root, "labels"))
    score = F.col("toxicity")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return search_documents(_table(spark, root, "benchmark"), _table(spark, root, "documents"), k=10)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding vector on the 16 strongest components of the distinct vectors, one row for each component."""
    vectors = _table(spark, root, "embeddings").select("vec_id", whole_vectors(F.col("embedding"), 64, 1_000_000).alias("vector"))
    found = whiten(vectors)
    parts = [
        F.struct(F.lit(i + 1).alias("component"), F.col("whitened")[i].alias("whitened"), F.lit(share).alias("explained"))
        for i, share in enumerate(found.explained)
    ]
    kind = "array<struct<component:int,whitened:double,explained:double>>"
    rows = found.rows.select("vec_id", "deviation", F.explode(F.array(*parts).cast(kind)).alias("c"))
    return rows.select(
        "vec_id",
        "c.component",
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "c.whitened",
        "c.explained",
        F.lit(found.identity_error).alias("identity_error"),
    )

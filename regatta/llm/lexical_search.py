"""Ranked search for documents by the terms they share with a query, with an inverted index and a hybrid of two orders.

Tasks write the index in shards of a few thousand documents: for each term the queries use, the documents that hold it.  A
search sums the short lists of a query first, term by term.  The sums then count as one more list, whose largest value is
known, in a search document by document over the long lists.  Documents that only lie in lists too weak to reach the
k-th best score are skipped, and weak lists are only looked up for documents that may still get there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.llm.sharing import built_once
from regatta.llm.storage import stored
from regatta.llm.textbatch import buffers, byte_class, word_hashes, word_ranges
from regatta.session import ship_library

TERM = byte_class(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 1 << 20
WINDOW = 2048
#: Lists that together hold fewer postings than this share of a shard's documents are summed before the search.
SHORT_SHARE = 0.25
#: Query terms that are shared with the workers at a time.
BLOCK_TERMS = 500_000
#: A term is indexed if its bit is set; other terms that share a bit only cost space.  The filter has 2 MB at any size.
FILTER_BITS = 1 << 24
INDEX = (
    "n_docs bigint, n_terms bigint, doc_ids array<bigint>, lengths array<int>, "
    "terms array<bigint>, ends array<int>, docs array<int>, counts array<int>"
)
RESULT = "item_id bigint, doc_id bigint, score bigint"


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the index of each text's first one (one more entry than texts)."""
    data, offsets = buffers(column)
    starts, ends, first = word_ranges(data, offsets, TERM)
    return word_hashes(data, starts, ends).view(np.int64), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, first = text_terms(batch.column("text"))
        ids = np.repeat(batch.column("item_id").to_numpy(zero_copy_only=False), np.diff(first))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(terms)], names=["item_id", "term"])


def _shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row of the index: the lists of all terms one after another, each by ascending document."""
    ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    before = np.cumsum([0] + [len(p[0]) for p in parts[:-1]])
    docs = np.concatenate([p[2] + b for p, b in zip(parts, before)])
    terms = np.concatenate([p[3] for p in parts])
    order = np.lexsort((docs, terms))
    docs, terms = docs[order], terms[order]
    first = np.flatnonzero(np.diff(terms, prepend=~terms[:1]).astype(bool) | np.diff(docs, prepend=-1).astype(bool))
    counts = np.diff(np.append(first, len(terms)))
    docs, terms = docs[first], terms[first]
    heads = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
    row = [ids, lengths, terms[heads], np.append(heads[1:], len(terms))[: len(heads)], docs, counts]
    kinds = [np.int64, np.int32, np.int64, np.int32, np.int32, np.int32]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x.astype(t))) for x, t in zip(row, kinds)]
    totals = [pa.array([int((lengths > 0).sum())], pa.int64()), pa.array([int(lengths.sum())], pa.int64())]
    return pa.RecordBatch.from_arrays([*totals, *lists], names=[c.split()[0] for c in INDEX.split(", ")])


def _index(bits):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = built_once("indexed-terms", bits.value, lambda value: np.unpackbits(value, bitorder="little").astype(bool))
        held, documents, postings = [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                terms, first = text_terms(part.column("text"))
                lengths = np.diff(first)
                docs = np.repeat(np.arange(len(part)), lengths)
                kept = wanted[terms & (FILTER_BITS - 1)]
                held.append((part.column("doc_id").to_numpy(zero_copy_only=False), lengths, docs[kept], terms[kept]))
                documents, postings = documents + len(part), postings + int(kept.sum())
                if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    yield _shard(held)
                    held, documents, postings = [], 0, 0
        if held:
            yield _shard(held)

    return write


@dataclass
class Shard:
    """The lists of one shard with the value of each posting, to be multiplied by the weight of its term."""

    ids: np.ndarray
    terms: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    values: np.ndarray
    tops: np.ndarray

    @classmethod
    def read(cls, row: dict, n_docs: int, n_terms: int, b: int) -> Shard:
        size = 100 - b + (b * row["lengths"].astype(np.int64) * n_docs) // n_terms
        counts = row["counts"].astype(np.int64)
        values = (1_000_000_000 * counts) // (1000 * counts + 8 * size[row["docs"]])
        heads = np.append(0, row["ends"][:-1])
        tops = np.maximum.reduceat(values, heads) if len(heads) and len(values) else np.zeros(0, np.int64)
        return cls(row["doc_ids"], row["terms"], row["ends"], row["docs"], values, tops)


def merge_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, best: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the documents of a shard into the ``best`` (ids, scores) of one query so far."""
    at = np.searchsorted(shard.terms, terms)
    found = at < len(shard.terms)
    found[found] = shard.terms[at[found]] == terms[found]
    at, weights = at[found], weights[found]
    starts, ends = np.where(at > 0, shard.ends[at - 1], 0), shard.ends[at]
    order = np.argsort(ends - starts, kind="stable")
    n_short = int(np.searchsorted(np.cumsum((ends - starts)[order]), SHORT_SHARE * len(shard.ids), "right"))
    sums = np.zeros(len(shard.ids), np.int64)
    for i in order[:n_short]:
        sums[shard.docs[starts[i] : ends[i]]] += weights[i] * shard.values[starts[i] : ends[i]]
    edges = np.arange(0, len(sums) + WINDOW, WINDOW)
    lists, bounds = [], []
    for i in order[n_short:]:
        docs, values = shard.docs[starts[i] : ends[i]], shard.values[starts[i] : ends[i]]
        lists.append((docs, values, weights[i], np.searchsorted(docs, edges)))
        bounds.append(weights[i] * shard.tops[at[i]])
    for w, low in enumerate(edges[:-1]):
        floor = max(1, int(best[1][k - 1]) if len(best[1]) >= k else 1)
        summed = sums[low : low + WINDOW]
        limits = np.array([summed.max(), *bounds], np.int64)
        weakest = np.argsort(limits, kind="stable")
        reach = np.cumsum(limits[weakest])
        first = int(np.searchsorted(reach, floor))
        if first == len(reach):
            continue
        scores = np.zeros(len(summed), np.int64)
        for i in weakest[first:]:
            if i == 0:
                scores += summed
            else:
                docs, values, weight, cuts = lists[i - 1]
                scores[docs[cuts[w] : cuts[w + 1]] - low] += weight * values[cuts[w] : cuts[w + 1]]
        open_ = np.flatnonzero(scores)
        for j in range(first - 1, -1, -1):
            open_ = open_[scores[open_] + reach[j] >= floor]
            if len(open_) == 0:
                break
            if weakest[j] == 0:
                scores[open_] += summed[open_]
            else:
                docs, values, weight, cuts = lists[weakest[j] - 1]
                docs, values = docs[cuts[w] : cuts[w + 1]] - low, values[cuts[w] : cuts[w + 1]]
                place = np.searchsorted(docs, open_)
                hit = place < len(docs)
                hit[hit] = docs[place[hit]] == open_[hit]
                scores[open_[hit]] += weight * values[place[hit]]
        open_ = open_[scores[open_] >= floor]
        if len(open_):
            new = np.concatenate([best[0], shard.ids[low + open_]]), np.concatenate([best[1], scores[open_]])
            best = merge_best(*new, k)
    return best


def _search(shared, n_docs: int, n_terms: int, k: int, b: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in items}
        for batch in batches:
            for r in range(len(batch)):
                row = {c: batch.column(c)[r].values.to_numpy(zero_copy_only=False) for c in batch.schema.names}
                shard = Shard.read(row, n_docs, n_terms, b)
                for i, (terms, weights) in items.items():
                    best[i] = search_shard(shard, terms, weights, best[i], k)
        for i, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return search


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for each possible remainder of a term's hash, set if a query has such a term."""
    place = F.pmod("term", F.lit(FILTER_BITS)) + 1
    rows = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part) :][: len(part)] = part
    return bits


def search_documents(items: DataFrame, docs: DataFrame, k: int = 10, b: int = 75) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII, without regard to the case of A-Z.  A term
    counts more the fewer documents hold it, the more often it occurs and the shorter the document is, by ``b`` percent.
    Equal scores go to the smaller doc_id; only scores above 0 count, so that an item may have fewer than ``k`` rows or none.

    Null and empty texts hold no terms.  Rows without an id take no part.  Texts of one item_id are one item, repeated
    rows counted once; repeated documents are found once for each row.
    """
    ship_library(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null").distinct()
    terms = items.mapInArrow(_query_terms, "item_id bigint, term bigint").groupBy("item_id", "term").count()
    terms = stored(terms, "search-terms")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    index = stored(texts.mapInArrow(_index(context.broadcast(_term_filter(terms))), INDEX), "search-index")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    sizes = F.transform("ends", lambda end, i: end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
    held = index.select(F.explode(F.arrays_zip("terms", sizes.alias("df"))).alias("t")).groupBy("t.terms").agg(F.sum("t.df").alias("df"))
    rarity = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weighed = terms.join(held, terms["term"] == held["terms"]).select("item_id", "term", (rarity * F.col("count")).cast("long").alias("weight"))
    weighed = stored(weighed, "search-weights")
    blocks = 1 + weighed.count() // BLOCK_TERMS
    found = docs.sparkSession.createDataFrame([], RESULT)
    lists = index.select("doc_ids", "lengths", "terms", "ends", "docs", "counts")
    for i in range(blocks):
        block: dict[int, tuple] = {}
        rows = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).orderBy("item_id", "term").toPandas()
        for item, part in rows.groupby("item_id"):
            block[item] = part["term"].to_numpy(np.int64), part["weight"].to_numpy(np.int64)
        found = found.unionByName(lists.mapInArrow(_search(context.broadcast(block), n_docs, n_terms, k, b), RESULT))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")

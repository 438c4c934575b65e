"""Mix sources to target weights.

The words of a source, document after document, are cut into blocks of fixed length.  A source gets as many output
slots as its target needs; slots fall into output shards at random, so that the source counts of a shard are a
multinomial draw.  Slot numbers map to block numbers by a pseudorandom permutation per source and pass.  Permutations
can be run backwards, so every document finds the slots of its own blocks and no list of slots is ever shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.llm.storage import stored
from regatta.llm.textbatch import mix
from regatta.session import bound_arrow_batches, ship_library

BLOCK_WORDS = 64
MAX_REPEATS = 3
SHARD_WORDS = 1 << 20
BUCKETS = 1024
WORD = r"[^\x20\x09-\x0D]+"
PIECES = "array<struct<pass:int,shard:bigint,slot:bigint,first:bigint,words:bigint>>"
_PIECES = pa.list_(
    pa.struct([("pass", pa.int32()), ("shard", pa.int64()), ("slot", pa.int64()), ("first", pa.int64()), ("words", pa.int64())])
)


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray, backwards: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 per seed: a Feistel network, repeated until it lands in the range."""
    half = (np.ceil(np.log2(np.maximum(size, 2).astype(np.float64) + 1)).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo]
        left, right = out[todo] >> h, out[todo] & m
        for key in range(4)[:: -1 if backwards else 1]:
            if backwards:
                left, right = right ^ (mix(left + s + np.uint64(key << 56)) & m), left
            else:
                left, right = right, left ^ (mix(right + s + np.uint64(key << 56)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _pieces(block_words: int, shards: int, seed: int):
    def pieces(start: pa.Array, size: pa.Array, source_size: pa.Array, slots: pa.Array, source_seed: pa.Array) -> pa.Array:
        """For each document, its words in the blocks that fill an output slot, pass after pass."""
        start, size, total, slots, key = (x.to_numpy(zero_copy_only=False) for x in (start, size, source_size, slots, source_seed))
        first, last = start // block_words, np.where(size > 0, (start + size - 1) // block_words, start // block_words - 1)
        n = last - first + 1
        doc = np.repeat(np.arange(len(n)), n)
        block = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + first[doc]
        blocks = -(-total[doc] // block_words)
        begin = np.maximum(block * block_words, start[doc])
        words = np.minimum((block + 1) * block_words, (start + size)[doc]) - begin
        found = []
        for turn in range(MAX_REPEATS):
            turn_seed = mix(key[doc].astype(np.int64).view(np.uint64) + np.uint64(seed * MAX_REPEATS + turn + 1))
            slot = permuted(block, blocks, turn_seed, backwards=True) + turn * blocks
            use = np.flatnonzero(slot < slots[doc])
            shard = mix(slot[use].astype(np.uint64) ^ turn_seed[use]) % np.uint64(shards)
            found.append((doc[use], np.full(len(use), turn), shard.astype(np.int64), slot[use], (begin - start[doc])[use], words[use]))
        owner, turn, shard, slot, at, count = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, turn, owner))
        types = [f.type for f in _PIECES.value_type]
        columns = [pa.array(x[order], t) for x, t in zip((turn, shard, slot, at, count), types, strict=True)]
        bounds = np.searchsorted(owner[order], np.arange(len(n) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays(columns, fields=list(_PIECES.value_type))
        return pa.ListArray.from_arrays(pa.array(bounds), values).cast(_PIECES)

    return pieces


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one per source.

    Sources in order of name, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes by weight.  No target
    exceeds ``MAX_REPEATS`` times the source's size; what is cut off goes to the others by weight.  In order of size per
    weight the sources at their limit come first, so running sums give the share that leaves nothing over.
    """
    limit = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    whole = Window.partitionBy()
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    shared = sources.withColumn("weight", weight).withColumns({"share": share, "place": F.row_number().over(order)})
    free = F.min(F.when(limit >= F.col("share") * F.col("weight"), F.struct("place", "share"))).over(whole)
    target = F.least(limit.cast("double"), free["share"] * F.col("weight"))
    return shared.withColumn("target", target).drop("weight", "share", "place")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """Add to each document its ``size`` in words, ``source_size``, the source's ``target``, the words ``taken`` and ``pieces``.

    ``pieces`` lists each block of the document in the mix: pass, output shard, slot, first word and number of words.
    A null or empty text has size 0 and no pieces; null is a source of its own.  Repeated rows count as documents of
    their own.  Results depend on ids, sources and sizes only, so reruns agree.
    """
    spark = docs.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "_key": F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))),
            "_bucket": F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)),
        }
    )
    parts = sized.groupBy("_key", "_bucket").agg(F.first("source").alias("source"), F.sum("size").alias("part"))
    parts = stored(parts, "mix-parts")
    sources = source_targets(parts.groupBy("_key").agg(F.first("source").alias("source"), F.sum("part").alias("source_size")))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_before", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
    plan = stored(offsets.drop("part", "source").join(sources.drop("source"), "_key"), "mix-plan")
    total = parts.agg(F.sum("part")).first()[0] or 0

    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks))
    slots = F.coalesce(F.least(wanted, MAX_REPEATS * blocks), F.lit(0)).cast("long")
    running = Window.partitionBy("_key", "_bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.drop("source_size", "target").join(plan, ["_key", "_bucket"])
    placed = placed.withColumn("_start", F.col("_before") + F.sum("size").over(running) - F.col("size"))
    find = F.arrow_udf(_pieces(block_words, 1 + total // SHARD_WORDS, seed), PIECES)
    placed = placed.withColumn("pieces", find("_start", "size", "source_size", slots, "_key"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda sum_, piece: sum_ + piece["words"])
    return placed.withColumn("taken", taken).drop("_key", "_bucket", "_before", "_start")


def cut_text(text: str | None, pieces: list[dict]) -> list[dict]:
    """The text of each pass in which the document takes part, with the shard and slot of its first block.

    Neighbouring blocks stay joined as in the original.
    """
    if not pieces:
        return []
    words = [m.span() for m in re.finditer(WORD, text)]
    passes: dict[int, tuple[dict, list[list[int]]]] = {}
    for p in pieces:
        runs = passes.setdefault(p["pass"], (p, []))[1]
        if runs and runs[-1][1] == p["first"]:
            runs[-1][1] += p["words"]
        else:
            runs.append([p["first"], p["first"] + p["words"]])
    whole = [[0, len(words)]]
    return [
        {"shard": p["shard"], "slot": p["slot"], "text": text if runs == whole else "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in runs)}
        for p, runs in passes.values()
    ]


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mix itself: one row per document and pass, with the columns of ``docs`` and the text that the pass takes.

    Rows lie in the order of training: shard after shard, and within a shard the slots of all sources in pseudorandom order.  A
    text lies where its first block does.
    """
    kind = pa.list_(pa.struct([("shard", pa.int64()), ("slot", pa.int64()), ("text", pa.string())]))

    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        return pa.array([cut_text(*x) for x in zip(texts.to_pylist(), pieces.to_pylist(), strict=True)], kind)

    find = F.arrow_udf(cut, "array<struct<shard:bigint,slot:bigint,text:string>>")
    mixed = mix_sources(docs, block_words, seed).withColumn("_cut", F.explode(find("text", "pieces"))).withColumn("text", F.col("_cut.text"))
    mixed = mixed.withColumn("_place", F.xxhash64("_cut.slot", F.coalesce("source", F.lit("")), F.lit(seed)))
    mixed = mixed.repartition("_cut.shard").sortWithinPartitions("_cut.shard", "_place")
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)

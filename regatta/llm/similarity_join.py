"""Exact join of texts by the Jaccard similarity of their word n-grams.

Unrelated texts all have distance 1 from each other, so no pivot can tell them apart by whole sets.  First regions
therefore come from the n-grams: put in one common order, rarest first, two similar sets share n-grams among their
first few, and their places in both tell how much they can still have in common.  Each shared n-gram opens a region.  Within
a region the Jaccard distance works as a metric: members are compared with pivots; by the triangle inequality a member
that is too far from a pivot can only be linked to members in a window of distances, and what remains of the region is joined
again with new pivots until nothing is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatta.llm.components import connected_components
from regatta.llm.storage import held, stored
from regatta.llm.textbatch import NON_SPACE, buffers, mix, shingles, word_hashes, word_ranges
from regatta.session import bound_arrow_batches, ship_library

NGRAM_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 19
LEADING = np.uint64(64 - 19)
SEEN_SETS = 1 << 18
FIRST_PIVOTS = 4


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text."""
    data, offsets = buffers(texts)
    starts, ends, first = word_ranges(data, offsets, NON_SPACE)
    words = word_hashes(data, starts, ends)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield shingles(words[a:b], size)


def spare_places(percent: int) -> int:
    """How many of the first n-grams that two different but similar sets share can be ignored, two at most.

    Such sets have at least ``percent / (100 - percent)`` n-grams in common.
    """
    return min(2, -(-percent // (100 - percent)) - 1) if percent < 100 else 0


def first_places(grams: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of a set that come first in the common order; a similar set has one of them, and the spare ones, among its own.

    ``levels`` says how frequent the n-grams with the same leading bits are; equally frequent ones follow by value.
    """
    places = len(grams) - -(-len(grams) * percent // 100) + 1 + spare_places(percent) if len(grams) else 0
    return grams[np.argsort(levels[grams >> LEADING], kind="stable")[:places]]


def parity(grams: np.ndarray) -> bytes:
    """One bit for about every n-gram: whether an odd number of n-grams falls on it.

    Each difference of two sets changes one bit, so the sets differ at least as much as their bits do.
    """
    size = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _set_id(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ngram_sets(batch.column(1), size))
            columns = [
                batch.column(0),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([parity(s) for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "id", "n", "bits"])

    return describe


def _count(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(batch.column(0), size)])
            counts += np.bincount((grams >> LEADING).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["counter", "n"])

    return count


def frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent n-grams are in all texts, on a logarithmic scale, in a table of fixed size."""
    counts = texts.select("text").mapInArrow(_count(size), "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[found["counter"].to_numpy()] = 4 * np.log2(found["n"].to_numpy())
    return levels


def _regions(size: int, percent: int, shared):
    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, ids, sizes, reach = [np.zeros(0, np.uint64)], [], [], []
            for grams in ngram_sets(batch.column(0), size):
                # Equal sets have the same regions; a task gives them once.
                own = _set_id(grams) if len(grams) else None
                if own is None or own in seen:
                    continue
                seen.add(own)
                keys.append(first_places(grams, shared.value, percent))
                ids.append(own)
                sizes.append(len(grams))
                reach.append(len(grams) - np.arange(len(keys[-1])) + spare_places(percent))
            if len(seen) > SEEN_SETS:
                seen.clear()
            times = [len(k) for k in keys[1:]]
            columns = [
                pa.array(np.concatenate(keys).view(np.int64)),
                pa.array(np.repeat(np.array(ids, np.int64), times)),
                pa.array(np.repeat(np.array(sizes, np.int32), times)),
                pa.array(np.concatenate([np.zeros(0, np.int32), *reach]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["region", "id", "n", "reach"])

    return regions


def _differing_bits(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of differing parity bits of each pair; the longer one is folded to the length of the other."""
    counts = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        short, long = sorted((a, b), key=len)
        size, bits = len(short), int.from_bytes(short)
        for i in range(0, len(long), size):
            bits ^= int.from_bytes(long[i : i + size])
        counts.append(bits.bit_count())
    return pa.array(counts, pa.int64())


def _common(size: int):
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        """Number of common n-grams of each pair of texts."""
        right = right.dictionary_encode()
        pivots = list(ngram_sets(right.dictionary, size))
        counts = []
        for a, i in zip(ngram_sets(left, size), right.indices.to_pylist(), strict=True):
            both = np.concatenate([a, pivots[i]])
            both.sort(kind="stable")
            counts.append(int((both[1:] == both[:-1]).sum()))
        return pa.array(counts, pa.int64())

    return common


def _of_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of ``id`` and of ``pivot`` as ``left`` and ``right``.

    The columns get their names after the joins, as Spark then shuffles or broadcasts ``table`` once for both.
    """
    pairs, one, two = pairs.alias("pairs"), table.select("id", column).alias("one"), table.select("id", column).alias("two")
    joined = pairs.join(one, F.col("pairs.id") == F.col("one.id")).join(two, F.col("pairs.pivot") == F.col("two.id"))
    return joined.select("pairs.*", F.col(f"one.{column}").alias("left"), F.col(f"two.{column}").alias("right"))


def _compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, ngram: int, percent: int, step: ExitStack) -> DataFrame:
    """Add ``least``, a lower bound of the distance of ``id`` and ``pivot``, and ``distance`` and ``linked`` where it leaves a link open.

    The parity bits, a small part of the size of the texts, rule out nearly all pairs that are not linked; only what they
    leave open needs the texts.
    """
    both = F.col("n") + F.col("pivot_n")
    bits = _of_both(pairs, sets, "bits").withColumn("apart", F.arrow_udf(_differing_bits, "bigint")("left", "right")).drop("left", "right")
    bits = held(bits.withColumn("open", (both - F.col("apart")) * 100 >= (both + F.col("apart")) * percent), step)
    left = bits.where("open").select("id", "pivot", "n", "pivot_n")
    wanted = left.select("id").unionByName(left.select(F.col("pivot").alias("id"))).distinct()
    # As the size of the list is known, a short one spares the texts a shuffle.
    wanted = held(sets.join(wanted, "id", "left_semi").select("doc_id"), step)
    wanted = texts.join(wanted, "doc_id", "left_semi")
    texts = stored(wanted.mapInArrow(_identified(ngram), "id bigint, text string").dropDuplicates(["id"]), "open-texts")
    exact = _of_both(left, texts, "text").withColumn("common", F.arrow_udf(_common(ngram), "bigint")("left", "right"))
    exact = exact.withColumn("joint", both - F.col("common"))
    exact = exact.withColumn("distance", 1 - F.col("common") / F.col("joint"))
    exact = exact.select("id", "pivot", F.col("distance").alias("least"), "distance", (F.col("common") * 100 >= F.col("joint") * percent).alias("linked"))
    least = (2 * F.col("apart") / (both + F.col("apart"))).alias("least")
    return exact.unionByName(bits.where("not open").select("id", "pivot", least, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("linked")))


def _join_regions(members: DataFrame, sets: DataFrame, texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which are linked within any region.

    ``members`` has ``region``, ``id``, ``n``, the size of the set, ``reach``, how many of its n-grams do not come before that of the region, and
    ``weight``, the number of regions a set shares.  The text at the centre of a group of near copies shares most, so heavy
    members become pivots first.  A pivot meets every member of its region and then leaves it.  Of the others, only members
    of different components still have to meet.  Someone who is linked with the first pivot stays only if the triangle
    inequality allows a link to a member outside the pivot's component.
    """
    order = Window.partitionBy("region").orderBy(F.desc("weight"), "id")
    known, components, pivots, rest, present = None, None, FIRST_PIVOTS, members.withColumn("component", F.col("id")), sets
    while True:
        chosen = rest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots)
        chosen = chosen.select(
            "region", "place", F.col("id").alias("pivot"), F.col("component").alias("cell"), F.col("n").alias("pivot_n"), F.col("reach").alias("pivot_reach")
        )
        step = ExitStack()
        chosen = held(chosen, step)
        # Before the first n-gram that two sets share, they have nothing in common.
        fits = F.least("reach", "pivot_reach") * (100 + percent) >= (F.col("n") + F.col("pivot_n")) * percent
        pairs = rest.join(chosen, "region").where("component <> cell").where(fits).select("id", "pivot", "n", "pivot_n").distinct()
        if known is not None:
            pairs = pairs.join(known.select("id", "pivot"), ["id", "pivot"], "left_anti")
        compared = stored(_compare(pairs, present, texts, ngram, percent, step), "distances")
        known = compared if known is None else known.unionByName(compared)
        links = known.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b"))

        if components is None or not compared.where("linked").isEmpty():
            components = connected_components(links)
        others = rest.drop("component").join(chosen.select("region", F.col("pivot").alias("id")), ["region", "id"], "left_anti")
        others = others.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        first = chosen.where("place = 1").select("region", "pivot", "pivot_n").join(components.withColumnRenamed("id", "pivot"), "pivot", "left")
        first = first.select("region", "pivot", "pivot_n", F.coalesce("component", "pivot").alias("cell"))
        # Held, as the steps below read it several times and would repeat its joins.
        placed = held(others.join(first, "region").join(known.drop("linked"), ["id", "pivot"], "left"), step)
        # Sets that never met have at least the distance that their sizes tell.
        least = F.coalesce("least", 1 - F.least("n", "pivot_n") / F.greatest("n", "pivot_n"))
        outside = placed.where("component <> cell").groupBy("region").agg(F.min(least).alias("nearest"))
        hidden = (F.col("component") == F.col("cell")) & (F.col("distance") < F.col("nearest") - (1 - percent / 100) - 1e-9)
        kept = placed.join(outside, "region").where(~F.coalesce(hidden, F.lit(False)))
        kept = _with_partners(kept, percent)
        rest = stored(kept.select("region", "id", "n", "reach", "weight", "component"), "regions")
        step.close()
        if rest.isEmpty():
            return links
        present = sets.join(rest.select("id"), "id", "left_semi")
        pivots *= 8


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """Members that could be linked with a member of another component of their region, by size and reach."""
    room = F.col("reach") * (100 + percent) - F.col("n") * percent  # what a partner's size may take
    cells = members.groupBy("region", "component").agg(F.min("n").alias("n"), F.max(room).alias("room"))
    region = Window.partitionBy("region")
    small, wide = region.orderBy("n", "component"), region.orderBy(F.desc("room"), "component")
    other_n = F.when(F.row_number().over(small) == 1, F.lead("n").over(small)).otherwise(F.min("n").over(region))
    other_room = F.when(F.row_number().over(wide) == 1, F.lead("room").over(wide)).otherwise(F.max("room").over(region))
    cells = cells.select("region", "component", other_n.alias("other_n"), other_room.alias("other_room"))
    return members.join(cells, ["region", "component"]).where((room >= F.col("other_n") * percent) & (F.col("other_room") >= F.col("n") * percent))


def _merged_regions(members: DataFrame, percent: int) -> DataFrame:
    """One region for all that have the same members, who keep their greatest reach; ``times`` counts what became one.

    Similar sets share many of their first n-grams and would meet in as many regions.  Members that cannot be linked with any other
    one leave before.  Two sets that are alone in all regions they share, and share no more than the spare ones, are not similar; large
    collections hold many such pairs.  All of this happens where the regions are, and only what is left is dealt out again.
    """
    region = Window.partitionBy("region")
    room = F.col("reach") * (100 + percent) - F.col("n") * percent  # what a partner's size may take
    small, wide = region.orderBy("n", "id"), region.orderBy(F.desc("room"), "id")
    members = members.withColumn("room", room).withColumns(
        {
            "other_n": F.when(F.row_number().over(small) == 1, F.lead("n").over(small)).otherwise(F.min("n").over(region)),
            "other_room": F.when(F.row_number().over(wide) == 1, F.lead("room").over(wide)).otherwise(F.max("room").over(region)),
        }
    )
    members = members.where((F.col("room") >= F.col("other_n") * percent) & (F.col("other_room") >= F.col("n") * percent))
    marks = [F.bit_xor("id").over(region), F.bit_xor(F.xxhash64("id")).over(region)]
    members = members.withColumns({"same": F.xxhash64(*marks), "held": F.count("*").over(region)})
    merged = members.groupBy(F.col("same").alias("region"), "id", "n", "held").agg(F.max("reach").alias("reach"), F.count("*").alias("times"))
    return merged.where((F.col("held") > 2) | (F.col("held") == 2) & (F.col("times") > spare_places(percent))).drop("held")


def _has_partner(percent: int) -> Column:
    """Whether a member could be linked with one of the smallest size in its region; larger ones must share even more."""
    return F.col("reach") * (100 + percent) >= (F.col("n") + F.col("smallest")) * percent


def similar_groups(docs: DataFrame, ngram: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of (doc_id, text): ``n_shingles``, the size of its n-gram set, and ``component_id``.

    Two texts are linked if their sets share at least ``percent`` per cent of their union; the component is the
    smallest doc_id that links reach.  A text with fewer words than an n-gram is one n-gram; one without words is linked
    with nothing.  Rows of the same doc_id count as linked.  Equal sets are one member of the join, so exact copies cost no comparison.
    """
    spark = docs.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe(ngram), "doc_id bigint, id bigint, n bigint, bits binary"), "ngram-sets")

    levels = spark.sparkContext.broadcast(frequency_levels(texts, ngram))
    region = Window.partitionBy("region")
    shared = texts.select("text").mapInArrow(_regions(ngram, percent, levels), "region bigint, id bigint, n int, reach int")
    shared = shared.withColumn("smallest", F.min("n").over(region)).where(_has_partner(percent))
    several = F.min("id").over(region) < F.max("id").over(region)
    shared = shared.withColumn("several", several).where("several").select("region", "id", "n", "reach").distinct()
    shared = stored(_merged_regions(shared, percent), "regions")
    sets = described.join(shared, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"))
    sets = stored(sets, "members")
    links = _join_regions(shared.withColumn("weight", F.sum("times").over(Window.partitionBy("id"))).drop("times"), sets, texts, ngram, percent)

    # Different texts under one doc_id belong together.
    known = described.where("n > 0").select("doc_id", "id")
    same = known.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    same = known.join(same.select("doc_id", "a"), "doc_id").select("a", F.col("id").alias("b"))
    components = connected_components(links.unionByName(same))
    placed = described.join(components, "id", "left").select("doc_id", "n", F.coalesce("component", "id").alias("component"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _identified(size: int):
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_set_id(s) if len(s) else None for s in ngram_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), batch.column(1)], names=["id", "text"])

    return identified

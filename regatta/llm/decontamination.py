"""Find passages of benchmark questions and answers in a corpus.

All windows of consecutive benchmark words form one Aho-Corasick automaton.  A document is normalised to its
lower-case words and scanned once; matches are mapped back to word numbers and character offsets of the original.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.llm.sharing import built_once
from regatta.llm.storage import stored
from regatta.session import bound_arrow_batches, ship_library

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
HITS = "struct<n_words:bigint,hits:array<struct<word:bigint,start:bigint,end:bigint>>,items:array<string>>"
_KEEP = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_KEEP).split()


def windows(text: bytes, size: int) -> set[bytes]:
    """Every run of ``size`` words, each followed and led by a space; a shorter text is one window."""
    words = words_of(text)
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


def build_automaton(items: list[tuple[str | None, bytes]], size: int) -> ahocorasick.Automaton:
    """An automaton whose values are (number of words, the items that hold the window)."""
    owners: dict[bytes, set] = {}
    for item, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, who in owners.items():
        automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, frozenset(x for x in who if x is not None)))
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Words inside any window, with their character offsets, and the items these windows come from."""
    words = words_of(text)
    hit, items = set(), set()
    if words and len(automaton):
        line = " " + b" ".join(words).decode("latin-1") + " "
        last, at = -1, 0
        for end, (size, who) in automaton.iter(line):
            last, at = last + line.count(" ", at, end), end
            hit.update(range(last - size + 1, last + 1))
            items |= who
    found = []
    if hit:
        chars, before = 0, 0
        for i, m in enumerate(re.finditer(rb"[^ ]+", text.translate(_KEEP))):
            if i in hit:
                start = chars + len(text[before : m.start()].decode("utf-8", "replace"))
                chars, before = start + len(m[0].decode("utf-8", "replace")), m.end()
                found.append({"word": i, "start": start, "end": chars})
    return {"n_words": len(words), "hits": found, "items": sorted(items)}


def _scanner(shared, size: int):
    @F.arrow_udf(HITS)
    def scan_batch(texts: pa.Array) -> pa.Array:
        automaton = built_once("benchmark", shared.value, lambda items: build_automaton(items, size))
        return pa.array([scan(t or b"", automaton) for t in texts.to_pylist()], _ARROW)

    return scan_batch


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``hits`` (word number and character range of each benchmark word) and ``items`` to each row.

    Null and empty texts have no words and no hits, on both sides.  An item without an id counts for hits but is not
    listed.  Repeated rows are judged alike.  The benchmark is shared with the workers in blocks of at most about
    ``BLOCK_BYTES`` of text, one automaton at a time, so its size has no limit; a usual benchmark is one block.
    """
    spark = docs.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = docs
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in rows])
        found = out.withColumn("_found", _scanner(shared, window)(F.col("text").cast("binary")))
        for name in ("hits", "items"):
            new = F.col(f"_found.{name}")
            found = found.withColumn(name, new if k == 0 else F.array_sort(F.array_union(name, new)))
        out = found.withColumn("n_words", F.col("_found.n_words")).drop("_found")
        if k + 1 < blocks:
            out = stored(out, "benchmark-hits")
    return out

"""Write documents as compressed token ids and read them back.

A token file is a Parquet table whose rows are segments: a run of whole documents in the order of their ids, with the
length of each in tokens, and the ids of all of them in equally long blocks of the range coder, each with the CRC-32 of
its ids.  Ids above the coder's range are written as two layers of smaller numbers.  Every segment can be read alone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regatta.llm.range_coder import MAX_ID, checksum, decode_blocks, encode_blocks
from regatta.llm.sharing import built_once
from regatta.session import bound_arrow_batches, ship_library

BLOCK_TOKENS = 2048
MIN_BLOCK_TOKENS = 256
SEGMENT_BLOCKS = 1024
KNOWN_PIECES = 200_000
_MARK = "\x01"
SEGMENTS = (
    "part int, segment int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, block_tokens int,"
    " checksums array<bigint>, blocks array<binary>"
)

#: Tokenizers with these two steps encode the matches of the pattern one by one, whatever stands around them.
LOWER_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTER_RUNS = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
#: Latin letters whose lower case is one letter that composition leaves alone, and signs that are no letters, numbers or spaces.
_LOWER = "a-z\xdf-\xf6\xf8-\xff\u0101-\u012f\u0133-\u0137\u013a-\u0148\u014b-\u017e"
_UPPER = "A-Z\xc0-\xd6\xd8-\xde\u0100-\u012e\u0132-\u0136\u0139-\u0147\u014a-\u017d"
_SIGNS = "!-/:-@\\[-`{-~\xa1-\xa7\xab\xb0\xb7\xbb\xbf\xd7\xf7\u2013\u2014\u2018-\u201e\u2020-\u2022\u2026\u20ac"
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LOWER}]+|[0-9]|[{_SIGNS}]+")
UNUSUAL = f"[^ \t-\r0-9{_LOWER}{_UPPER}{_SIGNS}]"
WORD = re.compile(r"[^ \t-\r]+")


class WordEncoder:
    """Encode texts piece by piece, and each distinct piece once.

    Pieces are words, which gives the ids of the whole text for tokenizers that drop white space; for others, texts are encoded whole.
    Where the tokenizer also separates letters, digits and signs and ignores case, pieces are the runs of each, of which a language has
    far fewer.  Words with characters outside ``PIECE`` and those that hold a special token stay whole.
    """

    def __init__(self, tokenizer: tuple[str, bool]):
        tokenizer_json, plain = tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        self.known: dict[str, bytes] = {}
        self.mark = self._encode(_MARK)
        probe = ["it's", "A1-b", "\xc9t\xe9,", "x"]
        self.by_word = len(self.mark) == 1 and np.array_equal(self._encode(" \n".join(probe)), np.concatenate([self._encode(word) for word in probe]))
        steps = json.loads(tokenizer_json)
        self.by_run = self.by_word and steps.get("normalizer") == LOWER_CASE and steps.get("pre_tokenizer") == LETTER_RUNS
        self.whole = re.compile("|".join([UNUSUAL, *(re.escape(token["content"]) for token in steps.get("added_tokens") or [])]))
        # Runs are in the form that the model takes, but for the characters that stand for the bytes of longer ones.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        usual = [chr(i) for i in range(1 << 14) if not re.match(UNUSUAL, chr(i))]
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in [_MARK, *usual] if not c.isascii() or c == _MARK})

    def _encode(self, text: str, tokenizer=None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        alone = self.whole if self.by_run else re.compile(_MARK)
        if alone.search(" ".join(pieces)):
            self.known.update((piece, self._encode(piece).tobytes()) for piece in pieces if alone.search(piece))
            pieces = [piece for piece in pieces if piece not in self.known]
        if pieces:
            joined = f" {_MARK} ".join(pieces)
            ids = self._encode(joined.translate(self.spelling), self.model) if self.by_run else self._encode(joined)
            cuts = np.flatnonzero(ids == self.mark[0]) * 4
            raw = ids.tobytes()
            for piece, a, b in zip(pieces, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)], strict=True):
                self.known[piece] = raw[a:b]

    def _pieces(self, text: str) -> list[str]:
        if not self.by_run:
            return WORD.findall(text)
        if not self.whole.search(text):
            return PIECE.findall(text.lower())
        return [piece for word in WORD.findall(text) for piece in ([word] if self.whole.search(word) else PIECE.findall(word.lower()))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if not self.by_word:
            return [self._encode(text) for text in texts]
        found = []
        for text in texts:
            pieces = self._pieces(text)
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            if new := set(pieces).difference(self.known):
                self._learn(list(new))
            found.append(np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32))
        return found


def pack_segment(ids: np.ndarray) -> tuple[int, list[int], list[bytes]]:
    """Block length, checksums and code of the blocks of a segment; the last block is filled up with zeros.

    Where ids exceed the coder's range, a second code for every block follows, with the ids divided by the range.
    """
    size = int(np.clip(-(-len(ids) // SEGMENT_BLOCKS), MIN_BLOCK_TOKENS, BLOCK_TOKENS))
    blocks = np.zeros((-(-len(ids) // size), size), np.uint32)
    blocks.ravel()[: len(ids)] = ids
    layers = [blocks] if blocks.max(initial=0) < MAX_ID else [blocks % MAX_ID, blocks // MAX_ID]
    coded = [code for layer in layers for i in range(0, len(layer), SEGMENT_BLOCKS) for code in encode_blocks(layer[i : i + SEGMENT_BLOCKS])]
    return size, [checksum(block) for block in blocks], coded


def unpack_segment(size: int, checksums: list[int], blocks: list[bytes]) -> np.ndarray:
    """The ids of a segment, checked block by block."""
    n = len(checksums)
    ids = np.zeros((n, size), np.uint32)
    for layer in range(len(blocks) // n):
        for i in range(0, n, SEGMENT_BLOCKS):
            end = min(n, i + SEGMENT_BLOCKS)
            ids[i:end] += decode_blocks(blocks[layer * n + i : layer * n + end], size) * np.uint32(MAX_ID**layer)
    wrong = [i for i, (block, known) in enumerate(zip(ids, checksums, strict=True)) if checksum(block) != known]
    if wrong:
        raise ValueError(f"token file is damaged: checksum of block {wrong[0]} differs")
    return ids.ravel()


def _writer(shared, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built_once("encoder", shared.value, WordEncoder)
        part, segment, docs, tokens, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(tokens)
            length, checksums, blocks = pack_segment(ids)
            row = {"part": part, "segment": segment, "doc_ids": list(docs), "doc_tokens": [len(t) for t in tokens]}
            row |= {"n_tokens": len(ids), "block_tokens": length, "checksums": checksums, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], _SCHEMA)

        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                docs.append(doc)
                tokens.append(np.append(ids, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS * SEGMENT_BLOCKS:
                    yield flush()
                    docs, tokens, size, segment = [], [], 0, segment + 1
        if docs:
            yield flush()

    return write


_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("block_tokens", pa.int32()),
        ("checksums", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, plain: bool = False, by_id: bool = True) -> None:
    """Encode ``text`` of all documents in ascending order of ``doc_id`` and write them to a new ``folder``.

    Each document ends with ``end_id``, which is all that a null or empty text leaves.  Repeated rows are written
    repeatedly.  Special tokens that a text spells out become their ids, as the tokenizers library does it; with ``plain`` they are
    encoded like other text, so that no document can end itself early.  Without ``by_id``, documents keep the order in which they
    are stored, as a mix needs it.
    """
    spark = docs.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast((file.read(), plain))
    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    if by_id:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(shared, end_id), SEGMENTS).write.parquet(folder)


def _reader(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_segment(row["block_tokens"], row["checksums"], row["blocks"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                pieces = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
                n = len(pieces)
                columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32())]
                columns += [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["doc_tokens"], pa.int64())]
                columns.append(pa.array([checksum(piece) for piece in pieces], pa.int64()))
                names = ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([piece.astype(np.int32) for piece in pieces], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return read


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Per document: doc_id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``."""
    ship_library(spark)
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inside"))
    places = places.join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("before"))
    schema = "part int, segment int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    docs = segments.mapInArrow(_reader(with_ids), schema).join(places, ["part", "segment"])
    return docs.withColumn("start", F.col("start") + F.col("before")).drop("part", "segment", "before")

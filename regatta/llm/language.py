"""Language identification of whole and mixed-language texts.

Each word gets a score per language from the three-byte sequences in it; the scripts that occur in a word narrow the
languages that may have written it.  A Viterbi path over the words, which pays a penalty for every switch of
language, labels spans; the language of most letters is the language of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatta.llm.textbatch import buffers, byte_class, word_ranges
from regatta.session import bound_arrow_batches, ship_library

UNDETERMINED = "und"
TRAIN_DOCS_PER_LANGUAGE = 1500
SWITCH_PENALTY = 20.0
FEATURES = 1 << 16
RESULT = "struct<lang:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>"
_ARROW = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))),
    ]
)
_WORD = byte_class(rb"[A-Za-z'\x80-\xff]")
_SPACED = np.where(_WORD, np.arange(256), 32).astype(np.uint32)
#: First and last lead byte of UTF-8 characters by script; other characters count for no script.
SCRIPTS = {
    "latin": (0xC3, 0xC9),
    "greek": (0xCD, 0xCF),
    "cyrillic": (0xD0, 0xD4),
    "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDD),
    "indic": (0xE0, 0xE0),
    "kana": (0xE3, 0xE3),
    "han": (0xE4, 0xE9),
    "hangul": (0xEA, 0xED),
}
_SCRIPT_BITS = np.zeros(256, np.uint16)
_SCRIPT_BITS[65:91] = _SCRIPT_BITS[97:123] = 1
for _i, (_first, _last) in enumerate(SCRIPTS.values()):
    _SCRIPT_BITS[_first : _last + 1] = 1 << _i
_SLICE_CELLS = 1 << 23


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.fill_null(""))


def _features(data: np.ndarray) -> np.ndarray:
    """A hashed id of the three bytes that end at each position; anything outside words counts as one space."""
    b = np.full(len(data) + 2, 32, np.uint32)
    b[2:] = _SPACED[data]
    key = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    out = (key * np.uint32(2654435761)) >> np.uint32(16)
    out[(b[1:-1] == 32) & (b[2:] == 32)] = FEATURES
    return out


def feature_counts(texts: pa.Array) -> np.ndarray:
    """How often each feature occurs in the texts, then how many words hold each script, then the number of words."""
    data, offsets = buffers(_lower(texts))
    starts, _, _ = word_ranges(data, offsets, _WORD)
    used = np.bitwise_or.reduceat(_SCRIPT_BITS[data], starts) if len(starts) else np.zeros(0, np.uint16)
    scripts = [np.count_nonzero((used >> i) & 1) for i in range(len(SCRIPTS))]
    return np.concatenate([np.bincount(_features(data), minlength=FEATURES + 1), scripts, [len(starts)]])


def model_of(counts: dict[str, np.ndarray]) -> dict:
    """Log probabilities of the features per language, and the scripts each language uses (1 % of its words or more)."""
    languages = sorted(counts)
    if not languages:
        return {"languages": []}
    found = np.stack([counts[language] for language in languages], axis=1).astype(np.float64)
    often = found[FEATURES + 1 : -1] >= 0.01 * np.maximum(found[-1], 1)
    scripts = (often * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint16)
    table = found[: FEATURES + 1] + 0.5
    table = np.log(table / table[:FEATURES].sum(axis=0))
    table[FEATURES] = 0  # the gap between words says nothing
    return {"languages": languages, "table": (table - table.mean(axis=1, keepdims=True)).astype(np.float32), "scripts": scripts}


def train(samples: list[tuple[str, str]]) -> dict:
    """The model of (language, text) rows."""
    languages = {lang for lang, _ in samples}
    return model_of({k: feature_counts(pa.array([text for lang, text in samples if lang == k], pa.string())) for k in languages})


def word_scores(data: np.ndarray, starts: np.ndarray, model: dict) -> np.ndarray:
    """One row per word, one column per language.  A language that lacks one of the word's scripts loses heavily."""
    table, scripts = model["table"], model["scripts"]
    out = np.zeros((len(starts), table.shape[1]), np.float64)
    features = _features(data)
    bounds = np.append(starts, len(data))
    step, a = max(1, _SLICE_CELLS // table.shape[1]), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + step, "right")) - 1)
        out[a:b] = np.add.reduceat(table[features[bounds[a] : bounds[b]]], starts[a:b] - bounds[a], axis=0)
        a = b
    if len(starts):
        used = np.bitwise_or.reduceat(_SCRIPT_BITS[data], starts)
        missing = (used[:, None] & ~scripts[None, :]) != 0
        known = (used & np.bitwise_or.reduce(scripts)) == used
        out[missing & known[:, None]] -= 2 * SWITCH_PENALTY
    return out


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises the summed scores less ``penalty`` per switch.

    A path with s switches has at most s + 1 stretches in other languages than the best single one.  Where no stretch gains
    more than half the penalty, switching never pays, which prefix sums show without the word-by-word recursion.
    """
    base = int(np.argmax(scores.sum(axis=0)))
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, base : base + 1], axis=0, out=gain[1:])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), base)
    switched = np.zeros(scores.shape, bool)
    origin = np.zeros(len(scores), np.int64)
    total = scores[0].copy()
    for i in range(1, len(scores)):
        origin[i] = total.argmax()
        jump = total[origin[i]] - penalty
        np.less(total, jump, out=switched[i])
        total = np.maximum(total, jump) + scores[i]
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        if switched[i, at]:
            at = int(origin[i])
    return path


def label_texts(texts: pa.Array, model: dict, penalty: float = SWITCH_PENALTY) -> list[dict]:
    """Language, share of letters in it, and character spans (start, end, language) of each text."""
    if not model["languages"]:
        return [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
    lowered = _lower(texts)
    data, offsets = buffers(lowered)
    starts, ends, first = word_ranges(data, offsets, _WORD)
    has_letter = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 97) & (data <= 122), out=has_letter[1:])
    ascii_letters = np.diff(has_letter[offsets])
    scores = word_scores(data, starts, model)
    names, out = model["languages"], []
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    for i, text in enumerate(lowered):
        a, b = first[i], first[i + 1]
        if a == b or not ascii_letters[i] and not any(c.isalpha() for c in text.as_py()):
            out.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
            continue
        path = best_path(scores[a:b], penalty)
        letters = np.bincount(path, weights=ends[a:b] - starts[a:b], minlength=len(names))
        top = int(letters.argmax())
        cut = np.flatnonzero(np.diff(path)) + 1
        heads, tails = np.append(0, cut), np.append(cut, b - a) - 1
        base = characters[offsets[i]]
        spans = [
            {"start": int(characters[starts[a + h]] - base), "end": int(characters[ends[a + t]] - base), "lang": names[path[h]]}
            for h, t in zip(heads, tails, strict=True)
        ]
        out.append({"lang": names[top], "score": float(letters[top] / letters.sum()), "spans": spans})
    return out


def training_sample(docs: DataFrame, per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About ``per_language`` different labelled texts of each language, picked by a hash of the text, so that reruns agree."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    hashes = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = {r.lang: r["count"] for r in hashes.groupBy("lang").count().collect()}
    keep = F.lit(False)
    for lang, count in counts.items():
        share = min(1.0, per_language / count)
        keep = keep | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    return [(r.lang, r.text) for r in labelled.where(keep).distinct().collect()]


def language_column(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct of language, score and spans for the column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def label(texts: pa.Array) -> pa.Array:
        return pa.array(label_texts(texts, shared.value, penalty), _ARROW)

    return label(F.col("text"))


def identify_languages(docs: DataFrame, labelled: DataFrame, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` (share of letters in that language) and ``spans`` to each row of ``docs``.

    The model learns from ``lang`` and ``text`` of a bounded sample of ``labelled``; the number of languages, not of
    rows, sets its size.  A text that is null, empty or without any letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from.  Repeated texts get equal labels; ties go to the first language by name.
    """
    ship_library(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    model = train(training_sample(labelled))
    found = docs.withColumn("_found", language_column(docs, model, penalty))
    return found.withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "spans": F.col("_found.spans")}
    ).drop("_found")

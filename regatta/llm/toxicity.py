"""Toxicity scores from a convolutional text classifier that learns from every labelled text.

A word is the sum of three hashed embeddings: of the word and of its first four and six bytes, so that inflected forms and
compounds share what their stem has taught.  Filters of several widths run over the words; the strongest response of
each filter anywhere in the text feeds a logistic unit.  Each language has its own threshold, as words of one may be
scarcer among the labelled texts than those of another.  The language is guessed from the text.

Training is spread over the labelled texts' partitions.  In each pass every task starts from the same model and goes through
its own texts; Spark then averages what the tasks have learned.  Only the model, whose size is fixed, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.llm import language
from regatta.llm.storage import stored
from regatta.llm.textbatch import buffers, byte_class, mix, word_hashes, word_ranges
from regatta.operators.partitioning import sized_broadcast
from regatta.session import bound_arrow_batches, ship_library

#: A language with fewer held-back texts of either class takes the threshold of all languages.
CALIBRATION_TEXTS = 8
BUCKETS, SIZE = 1 << 17, 16
WIDTHS, FILTERS = (1, 2, 3), 8
STEMS = (4, 6)
PASSES, BATCH, RATE = 5, 32, 0.05
SLICE_WORDS = 1 << 16
#: The shapes of the parameters besides the embedding; they are kept in rows of the same size below it.
_SHAPES = [*((w, SIZE, FILTERS) for w in WIDTHS), (len(WIDTHS), FILTERS), (len(WIDTHS) * FILTERS,), (1,)]
_OTHERS = -(-sum(int(np.prod(shape)) for shape in _SHAPES) // SIZE)
_WORD = byte_class(rb"[A-Za-z'\x80-\xff]")


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The three embedding rows of each word, and the index of each text's first word (one more entry than texts)."""
    data, offsets = buffers(pc.utf8_lower(texts.fill_null("")))
    starts, ends, first = word_ranges(data, offsets, _WORD)
    kinds = [word_hashes(data, starts, ends)]
    kinds += [mix(word_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in STEMS]
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in kinds], axis=1), first


def _views(values: np.ndarray) -> dict:
    """The parameters of a model as parts of one table, so that a change of either shows in both."""
    rest, at, parts = values[BUCKETS:].reshape(-1), 0, []
    for shape in _SHAPES:
        size = int(np.prod(shape))
        parts.append(rest[at : at + size].reshape(shape))
        at += size
    *filters, biases, output, bias = parts
    return {"values": values, "embedding": values[:BUCKETS], "filters": filters, "biases": biases, "output": output, "bias": bias}


def _responses(model: dict, buckets: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
    """For each width, the response of its filters to the words from each position on; 0 where the text has no ``room`` left."""
    words = model["embedding"][buckets].sum(axis=1)
    out = []
    for width, weights, bias in zip(WIDTHS, model["filters"], model["biases"], strict=True):
        total = np.tile(bias, (len(words), 1))
        for j in range(min(width, len(words))):
            total[: len(words) - j] += words[j:] @ weights[j]
        out.append(np.where(room[:, None] >= width, np.maximum(total, 0), 0))
    return out


def pooled(model: dict, buckets: np.ndarray, first: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """The strongest response of every filter in each text, taken over the whole text in slices of bounded size.

    ``places``, if given, gets the word at which each of them begins.
    """
    out = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for a in range(0, len(buckets), SLICE_WORDS):
        b = min(len(buckets), a + SLICE_WORDS)
        more = min(len(buckets), b + max(WIDTHS) - 1)
        room = first[text[a:more] + 1] - np.arange(a, more)
        values = np.concatenate(_responses(model, buckets[a:more], room), axis=1)[: b - a]
        heads = np.flatnonzero(np.diff(text[a:b], prepend=-1))
        rows = text[a:b][heads]
        best = np.maximum.reduceat(values, heads, axis=0)
        if places is not None:
            at = np.stack([values[i:j].argmax(axis=0) + a + i for i, j in zip(heads, np.append(heads[1:], b - a), strict=True)])
            places[rows] = np.where(best > out[rows], at, places[rows])
        out[rows] = np.maximum(out[rows], best)
    return out


def _start(held: np.ndarray, texts: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A model whose first embedding value says how much more often toxic texts hold the word, less so for rare words.

    ``held`` has the number of harmless and toxic texts with each word, ``texts`` that of all of them.
    """
    values = np.zeros((BUCKETS + _OTHERS, SIZE), np.float32)
    model = _views(values)
    rates = (held + 0.5) / (texts + 1)
    count = held.sum(axis=1)
    model["embedding"][:] = draw.normal(0, 0.05, (BUCKETS, SIZE))
    model["embedding"][:, 0] = np.log(rates[:, 1] / rates[:, 0]) * count / (count + 5)
    for weights in model["filters"]:
        weights[:] = draw.normal(0, 0.1, weights.shape)
        weights[:, 0] = np.abs(weights[:, 0]) + 0.3 / len(weights)
    model["biases"][:], model["output"][:], model["bias"][:] = -0.5, 0.1, -1
    return values


def _descend(model: dict, buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray, weight: np.ndarray, past: dict) -> None:
    """One step for one batch of texts, with rates that fall as a value's gradients add up in ``past``."""

    def move(value: np.ndarray, total: np.ndarray, gradient: np.ndarray) -> None:
        total += gradient**2
        value -= RATE * gradient / np.sqrt(total)

    places = np.repeat(first[:-1, None], len(WIDTHS) * FILTERS, axis=1)
    flat = pooled(model, buckets, first, places)
    peaks, places = (x.reshape(len(toxic), len(WIDTHS), FILTERS) for x in (flat, places))
    error = ((1 / (1 + np.exp(-(flat @ model["output"] + model["bias"]))) - toxic) * weight / len(toxic)).astype(np.float32)
    back = (error[:, None] * model["output"]).reshape(peaks.shape) * (peaks > 0)
    move(model["output"], past["output"], error @ flat)
    move(model["bias"], past["bias"], error.sum())
    rows, changes = [], []
    for w, width in enumerate(WIDTHS):
        gradient = np.zeros_like(model["filters"][w])
        for j in range(width):
            at = np.minimum(places[:, w] + j, len(buckets) - 1)
            words = model["embedding"][buckets[at]].sum(axis=2)
            gradient[j] = np.einsum("tf,tfd->df", back[:, w], words)
            rows.append(buckets[at].reshape(-1, buckets.shape[1]))
            changes.append((back[:, w][:, :, None] * model["filters"][w][j].T).reshape(-1, SIZE))
        move(model["biases"][w], past["biases"][w], back[:, w].sum(axis=0))
        move(model["filters"][w], past["filters"][w], gradient)
    rows, changes = np.concatenate(rows), np.concatenate(changes)
    live = np.abs(changes).max(axis=1) > 0
    used, place = np.unique(rows[live], return_inverse=True)
    gradient = np.zeros((len(used), SIZE), np.float32)
    np.add.at(gradient, place.reshape(-1, rows.shape[1]), changes[live][:, None])
    past["embedding"][used] += gradient**2
    model["embedding"][used] -= RATE * gradient / np.sqrt(past["embedding"][used])


def best_threshold(values: np.ndarray, toxic: np.ndarray, texts: np.ndarray | int = 1) -> float:
    """The cut with the fewest errors, both classes weighing the same; of equally good cuts the one in the widest gap.

    ``texts`` says how many texts each value stands for.
    """
    order = np.argsort(values, kind="stable")
    values, bad, good = values[order], (toxic * texts)[order], ((1 - toxic) * texts)[order]
    missed = np.cumsum(bad)[:-1] / max(1, bad.sum())
    alarms = (np.cumsum(good[::-1])[::-1])[1:] / max(1, good.sum())
    errors = np.where(np.diff(values) > 0, missed + alarms, np.inf)
    if not len(errors) or np.isinf(errors.min()):
        return 0.0
    gaps = np.where(errors <= errors.min() + 1e-9, np.diff(values), -1)
    i = int(gaps.argmax())
    return float((values[i] + values[i + 1]) / 2)


def _languages(texts: pa.Array, model: dict) -> np.ndarray:
    """The language of each text as its place in the model's list, or -1 if it has no words."""
    out = np.full(len(texts), -1)
    if not model["languages"]:
        return out
    data, offsets = buffers(pc.utf8_lower(texts.fill_null("")))
    starts, _, first = word_ranges(data, offsets, _WORD)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(language.word_scores(data, starts, model), first[some], axis=0).argmax(axis=1)
    return out


def _summed(texts: DataFrame, keys: str, width: int, task: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> pa.Table:
    """Add up, over all tasks, the ``width`` values that ``task`` gives for each key in (keys, table of values) pairs."""
    names = [f"v{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, values in task(batches):
            columns = [pa.array(np.ascontiguousarray(values[:, i], np.float64)) for i in range(width)]
            yield pa.RecordBatch.from_arrays([*key, *columns], names=[*key_names, *names])

    key_names = [part.split()[0] for part in keys.split(", ")]
    found = texts.mapInArrow(run, ", ".join([keys, *(f"{name} double" for name in names)]))
    return found.groupBy(*key_names).agg(*(F.sum(name).alias(name) for name in names)).toArrow()


def _table(found: pa.Table, rows: int) -> np.ndarray:
    """The sums of ``found`` in the order of its integer key ``row``."""
    out = np.zeros((rows, found.num_columns - 1))
    out[found["row"].to_numpy()] = np.stack([c.to_numpy() for c in found.drop_columns("row").columns], axis=1)
    return out


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each embedding row, the number of harmless and of toxic texts with such a word."""
    held = np.zeros((BUCKETS, 2))
    for batch in batches:
        toxic = _labels(batch)
        buckets, first = word_buckets(batch["text"])
        text = np.repeat(np.arange(len(toxic)), np.diff(first))
        seen = np.unique((buckets.astype(np.int64) * len(toxic) + text[:, None]).ravel())
        np.add.at(held, (seen // len(toxic), toxic[seen % len(toxic)]), 1)
    rows = np.flatnonzero(held.any(axis=1))
    yield [pa.array(rows.astype(np.int32))], held[rows]


def _speaking(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """What the language model counts, for each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].drop_null().unique():
            own = batch["text"].filter(pc.equal(batch["lang"], lang).fill_null(False))
            counts[lang.as_py()] = counts.get(lang.as_py(), 0) + language.feature_counts(own)
    for lang, found in counts.items():
        rows = np.flatnonzero(found)
        yield [pa.array([lang] * len(rows), pa.string()), pa.array(rows.astype(np.int32))], found[rows, None]


def _language_model(texts: DataFrame) -> dict:
    found = _summed(texts.select("text", "lang"), "lang string, row int", 1, _speaking)
    own = {lang.as_py(): found.filter(pc.equal(found["lang"], lang)).drop_columns("lang") for lang in found["lang"].unique()}
    size = language.FEATURES + len(language.SCRIPTS) + 2
    return language.model_of({lang: _table(rows, size)[:, 0] for lang, rows in own.items()})


def _pass(texts: DataFrame, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One pass over all texts.  A value becomes the mean of what the tasks that changed it have made of it, weighted by their texts."""
    shared = texts.sparkSession.sparkContext.broadcast(values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        own, past, n = shared.value.copy(), np.full(shared.value.shape, 1e-3, np.float32), 0
        model, totals = _views(own), _views(past)
        for batch in batches:
            toxic = _labels(batch)
            buckets, first = word_buckets(batch["text"])
            some = np.flatnonzero(np.diff(first))
            for a in range(0, len(some), BATCH):
                rows = some[a : a + BATCH]
                part = buckets[first[rows[0]] : first[rows[-1] + 1]]
                _descend(model, part, np.append(first[rows], first[rows[-1] + 1]) - first[rows[0]], toxic[rows], weights[toxic[rows]], totals)
            n += len(some)
        rows = np.flatnonzero((own != shared.value).any(axis=1))
        yield [pa.array(rows.astype(np.int32))], np.concatenate([np.full((len(rows), 1), n), n * own[rows].astype(np.float64)], axis=1)

    found = _table(_summed(texts.select("text", "toxic"), "row int", SIZE + 1, learn), len(values))
    shared.destroy()
    changed = found[:, 0] > 0
    out = values.copy()
    out[changed] = found[changed, 1:] / found[changed, :1]
    return out


def train(texts: DataFrame, seed: int = 11) -> dict | None:
    """Fit the classifier to all rows (text, toxic, lang), one in four of which only set the thresholds.  None without both classes."""
    texts = texts.withColumn("held_back", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(4)) == 0)
    sizes = np.zeros((2, 2))
    for toxic, held_back, n in texts.groupBy("toxic", "held_back").count().collect():
        sizes[int(held_back), toxic] = n
    if not sizes.sum(axis=0).all():
        return None
    fitted, kept = texts.where("not held_back"), texts.where("held_back")
    if not sizes.all():  # so few texts that each has to serve for both
        fitted = kept = texts
        sizes[:] = sizes.sum(axis=0)
    held = _table(_summed(fitted.select("text", "toxic"), "row int", 2, _holding), BUCKETS)
    values = _start(held, sizes[0], np.random.default_rng(seed))
    for _ in range(PASSES):
        values = _pass(fitted, values, sizes[0].sum() / (2 * sizes[0]))
    model = _views(values) | {"language": _language_model(texts)}
    return model | {"thresholds": _thresholds(kept, model)}


def _thresholds(texts: DataFrame, model: dict) -> np.ndarray:
    """The best threshold of each language and, last, of all texts.  Log odds count to a hundredth, so that few values reach the driver."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<value:double,spoken:int>")
    def measure(texts: pa.Array) -> pa.Array:
        values = np.clip(raw_scores(texts, shared.value).astype(np.float64), -100, 100).round(2)
        return pa.StructArray.from_arrays(
            [pa.array(values), pa.array(_languages(texts, shared.value["language"]).astype(np.int32))], names=["value", "spoken"]
        )

    found = texts.select("toxic", measure("text").alias("m")).groupBy("toxic", "m.value", "m.spoken").count().toArrow()
    toxic, values, spoken, n = (c.to_numpy() for c in found.columns)
    out = np.full(len(model["language"]["languages"]) + 1, best_threshold(values, toxic, n))
    for i in range(len(out) - 1):
        own = spoken == i
        if min((toxic * n)[own].sum(), ((1 - toxic) * n)[own].sum()) >= CALIBRATION_TEXTS:
            out[i] = best_threshold(values[own], toxic[own], n[own])
    return out


def raw_scores(texts: pa.Array, model: dict) -> np.ndarray:
    """Log odds before calibration."""
    return pooled(model, *word_buckets(texts)) @ model["output"] + model["bias"]


def score_texts(texts: pa.Array, model: dict) -> np.ndarray:
    """Scores from 0 to 1, where 0.5 is the threshold of the text's language (of all languages for a text without words)."""
    away = raw_scores(texts, model) - model["thresholds"][_languages(texts, model["language"])]
    return 1 / (1 + np.exp(-np.clip(away, -50, 50).astype(np.float64)))


def labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every different labelled text, whole, with its mark (text, toxic, lang), in an order that a hash of the text sets.

    Ids and hashes alone are joined to find the marks, so that many copies of a text meet as small rows.
    """
    texts = texts.where("text <> ''").withColumn("_hash", F.xxhash64("text"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
    marks = texts.select("doc_id", "_hash", "lang").join(known, "doc_id").groupBy("_hash")
    marks = stored(marks.agg(F.min("doc_id").alias("doc_id"), F.max("_toxic").alias("toxic"), F.min("lang").alias("lang")), "marks")
    found = texts.select("doc_id", "_hash", "text").join(sized_broadcast(marks), ["doc_id", "_hash"])
    return stored(found.repartition("_hash").dropDuplicates(["_hash"]).sortWithinPartitions("_hash").select("text", "toxic", "lang"), "labelled")


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each row of ``docs``; from 0.5 on a text counts as toxic.

    The classifier learns from all ``texts`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks with 0 or 1; other
    marks are ignored, and a text marked both ways counts as toxic.  Scores depend on the text alone.  Null and empty texts get the
    score of a text without any response, as do texts without words.  If the labels lack one of the classes, all scores are 0,
    or 1 if every label is toxic.
    """
    spark = docs.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    known = labelled_texts(texts, labels)
    model = train(known)
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0 if known.where("toxic = 1").isEmpty() else 1.0))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, shared.value))

    return docs.withColumn("toxicity", score(F.col("text")))

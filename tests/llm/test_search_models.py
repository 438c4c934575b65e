"""Lexical search, whitening and toxicity scores against brute force and held-out rows.  All texts and vectors are made up."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from regatta.llm import lexical_search, toxicity
from regatta.llm.lexical_search import search_documents
from regatta.llm.toxicity import best_threshold, labelled_texts, score_toxicity
from regatta.llm.whitening import whiten, whole_vectors
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_search(items, docs, k):
    held = [(i, terms(text)) for i, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for t, f in df.items()}
    out = set()
    for item, text in items:
        scores = []
        for (i, c), size in zip(held, sizes, strict=True):
            m = 25 + (75 * size * n) // total
            score = sum(weight[t] * r * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t, r in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("shard", [8192, 50])
def test_search_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "WINDOW", 16)
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    draw = np.random.default_rng(5)
    word = lambda n: " ".join(f"W{int(x)}" for x in draw.zipf(1.3, n) % 400)
    docs = [(i, word(draw.integers(1, 60))) for i in range(700)]
    docs += [(700 + i, "same words here") for i in range(30)] + [(800, None), (801, ""), (802, "élan, ÉLAN! élan"), (803, word(20_000)), (0, docs[0][1])]
    items = [(i, word(12)) for i in range(20)] + [(50, "same same words"), (51, None), (52, "no such term"), (53, "élan"), (54, "")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int")
    found = search_documents(spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string"), table, 10)
    assert {tuple(r) for r in found.collect()} == brute_search(items, docs, 10)


def test_search_of_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search_documents(items.limit(0), docs).isEmpty() and search_documents(items, docs.limit(0)).isEmpty()


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(6)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).round(3)
    vectors[:, 5] = 0.25  # no variance, so that five components remain
    rows = [(i, v.tolist(), "w") for i, v in enumerate(vectors)]
    odd = [(400, None, "w"), (401, [None] * 6, "w"), (402, [float("nan")] * 6, "w"), (403, [1.0], "w"), (404, [], "w"), (405, [1e300] * 6, "w")]
    table = spark.createDataFrame([*rows, *[rows[0]] * 50, *odd], "vec_id long, embedding array<double>, whitened string")
    found = whiten(table.withColumn("vector", whole_vectors(table["embedding"], 64, 1000)))
    whole = np.floor(64 * vectors).astype(int) + 1000
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - fit.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = found.rows.collect()
    assert len(got) == 350 and found.n == len(fit) and found.identity_error < 1e-9
    assert found.explained == pytest.approx((values[:0:-1] / values.sum()).tolist())
    for r in got:
        assert np.abs(r.whitened) == pytest.approx(np.abs(expected[r.vec_id]))
        assert r.deviation == ((found.n * whole[r.vec_id] - fit.sum(axis=0)) ** 2).sum()


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<long>")
    assert whiten(table).rows.isEmpty() and whiten(table).n == 1 and whiten(table.limit(0)).rows.isEmpty()


def test_held_out_toxic_texts_are_found(spark):
    draw = np.random.default_rng(7)
    syllables = {"xx": ["ba", "do", "ki", "lu"], "yy": ["zé", "ra", "öm", "tu"]}

    def text(lang, toxic):
        words = ["".join(draw.choice(syllables[lang], draw.integers(1, 5))) for _ in range(draw.integers(20, 90))]
        for _ in range(3 * toxic):
            words[draw.integers(len(words))] = {"xx": "grumf", "yy": "snarkl"}[lang] + draw.choice(syllables[lang])
        return " ".join(words)

    rows = [(i, text(lang, i % 5 == 0), int(i % 5 == 0), lang, "t") for i, lang in enumerate(["xx", "yy"] * 500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string, toxicity string")
    found = score_toxicity(table.where("doc_id >= 700"), table.where("doc_id < 700"), table).collect()
    assert len(found) == 300
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "doc_id long, text string")
    assert {r.toxicity < 0.5 for r in score_toxicity(odd, table, table).collect()} == {True}
    assert {r.toxicity for r in score_toxicity(odd, table, table.limit(0)).collect()} == {0.0}


def test_long_texts_are_scored_as_a_whole(spark, monkeypatch):
    sample = [(f"plain words number {i} " * 9, 0, "xx") for i in range(60)] + [(f"you grumf number {i}", 1, "xx") for i in range(60)]
    model = toxicity.train(spark.createDataFrame(sample, "text string, toxic int, lang string"))
    texts = pa.array(["some plain words " * 30_000 + "you grumf", "some plain words " * 30_000, None])
    whole = toxicity.score_texts(texts, model)
    assert whole[0] > 0.5 > whole[1]
    monkeypatch.setattr(toxicity, "SLICE_WORDS", 997)
    assert toxicity.score_texts(texts, model) == pytest.approx(whole, abs=1e-4)


def test_toxicity_is_learned_from_whole_texts_of_any_length(spark):
    plain = "some plain words about number {0} and what follows {0} " * 450
    rows = [(i, plain.format(i) + " you grumf" * (i % 2), i % 2, "xx") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    assert labelled_texts(table, table.unionByName(table)).count() == 80 and min(len(row[1]) for row in rows) > 20_000
    found = score_toxicity(spark.createDataFrame([(1, "oh you grumf"), (2, "some plain words")], "doc_id long, text string"), table, table)
    assert {r.doc_id: r.toxicity >= 0.5 for r in found.collect()} == {1: True, 2: False}


def test_thresholds_lie_in_the_widest_gap():
    assert best_threshold(np.array([0.0, 1.0, 1.5, 5.0, 6.0]), np.array([0, 0, 0, 1, 1])) == 3.25
    assert best_threshold(np.array([1.0, 1.0]), np.array([0, 1])) == 0.0
    assert best_threshold(np.array([0.0, 1.0, 2.0, 4.0]), np.array([0, 1, 0, 1]), np.array([9, 1, 1, 9])) == 3.0


def test_toxicity_of_supplied_documents(spark):
    root = data_root("sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = score_toxicity(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 <> 0"), labels).join(labels, "doc_id").collect()
    toxic = np.array([r.toxic for r in held_out]) == 1
    flagged = np.array([r.toxicity for r in held_out]) >= 0.5
    assert flagged[toxic].mean() > 0.75 and flagged[~toxic].mean() < 0.03

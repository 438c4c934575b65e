"""The operators on small tables with nulls, empty texts, repeated rows and clashing column names.  All rows are made up."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language, mixed_by_weight, without_benchmarks, without_near_duplicates
from regatta.llm import url_lists
from regatta.llm.decontamination import find_benchmark_passages
from regatta.llm.language import identify_languages, training_sample
from regatta.llm.main_text import extract_main_text
from regatta.llm.mixing import mix_sources, mixed_documents
from regatta.llm.personal_data import find_personal_data
from regatta.llm.similarity_join import _of_both, similar_groups
from regatta.llm.site_lines import drop_site_lines
from regatta.llm.storage import stored
from regatta.llm.token_files import read_token_files, write_token_files
from regatta.llm.url_lists import judge_captures
from regatta.llm.vector_search import quantised, top_matches
from regatta.session import work_dir

DOCS = "doc_id long, text string, source string, lang string, hits string, size string, spans string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(2)
    words = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 5000, n))
    base = words(120)
    texts = [base, base, base + " more", base.replace("w1", "x", 2), None, "", " \n ", "one", "ONE", words(3000), words(40), words(41)]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "en" if i % 3 else None, "h", "s", "p", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def brute_groups(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        parent[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return {(i, len(s), parent[i]) for i, s in sets.items()}


def test_similar_groups(spark, docs):
    for size, percent in ((3, 90), (5, 80)):
        found = similar_groups(docs, size, percent).collect()
        assert len(found) == docs.count()
        assert {tuple(r) for r in found} == brute_groups([(r.doc_id, r.text) for r in docs.collect()], size, percent)
    assert similar_groups(docs.limit(0)).count() == 0


def test_both_texts_of_a_pair_come_from_one_exchange(spark):
    table = stored(spark.range(50).selectExpr("id", "'t' || id text"), "texts")
    pairs = spark.createDataFrame([(1, 2), (1, 2), (3, 1), (None, 1), (1, None), (99, 1)], "id long, pivot long")
    both = _of_both(pairs, table, "text")
    assert sorted(map(tuple, both.collect())) == [(1, 2, "t1", "t2"), (1, 2, "t1", "t2"), (3, 1, "t3", "t1")]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()


def test_mix_reaches_targets_without_overuse(docs):
    rows = mix_sources(docs, block_words=8).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in mix_sources(docs, block_words=8).collect())
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
        assert r.taken <= 3 * r["size"] and r["size"] == len((r.text or "").split())
    assert sum(s[0].target for s in sources.values()) == pytest.approx(sum(r["size"] for r in rows))
    for group in sources.values():
        assert group[0].source_size == sum(r["size"] for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 16
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_token_files_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        file, folder = os.path.join(os.environ["TOKENIZER_DIR"], name), work_dir(spark, "test-tokens")
        write_token_files(docs, file, folder, 2)
        found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        plain, start = Tokenizer.from_file(file), 0
        for r, doc in zip(found, sorted(docs.collect(), key=lambda d: d.doc_id), strict=True):
            ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 2]
            assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc.doc_id, start, len(ids), ids)
            start += len(ids)


def test_spelled_out_special_tokens(spark):
    """A made-up text that spells out an end marker: one id as in the library, or plain text if asked for."""
    from tokenizers import Tokenizer

    file, text = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "before <|endoftext|> after<|endoftext|>"
    frame, tokenizer = spark.createDataFrame([(1, text)], "doc_id long, text string"), Tokenizer.from_file(file)
    for plain in (False, True):
        folder = work_dir(spark, "test-tokens")
        write_token_files(frame, file, folder, 2, plain)
        tokenizer.encode_special_tokens = plain
        assert read_token_files(spark, folder).first().ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_pipeline_stages_keep_unlabelled_documents_and_other_columns(spark, docs):
    assert known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == docs.count()
    rows = [(i, f"some words of text number {i} " * 5, "a", "en", "h", "s", "p", "c") for i in range(40)]
    table = spark.createDataFrame(rows, DOCS)
    for stage in (known_language, mixed_by_weight):
        found = stage(spark, table, "")
        assert found.columns == table.columns
        assert {(r.hits, r["size"], r.spans, r.score) for r in found.collect()} == {("h", "s", "p", "c")}


def test_columns_pass_through_and_empty_tables_stay_empty(spark, docs):
    benchmark = spark.createDataFrame([(1, None), (2, "one"), (2, "one"), (None, "two")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark)
    assert {r.doc_id for r in found.collect() if r.hits} == {7, 8}
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(hits) > 0").isEmpty()
    assert find_benchmark_passages(docs.limit(0), benchmark).isEmpty()
    languages = identify_languages(docs, docs).collect()
    assert {r.doc_id: r.lang_pred for r in languages}[4] == "und" and len(languages) == docs.count()
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert find_personal_data(docs).where("size(personal_data) > 0").isEmpty()


def test_site_lines_are_dropped_by_ratio(spark):
    rows = [(i, f"own {i}\n Follow us \n\nFollow us", "s" if i else None) for i in range(20)]
    rows += [(20, None, "s"), (21, "", None)]
    found = {r.doc_id: r for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[5].text == "own 5\n" and found[5].dropped_lines == 2
    assert found[0].text == rows[0][1] and found[20].text is None and found[21].text == ""


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [("spam", "Bad.example", "add", 10), ("spam", "bad.example", "remove", 20), ("adult", "ok.example/x/", "add", 5), (None, "ok.example", "add", 1)]
    urls = [("http://www.bad.example:80/a", 9), ("http://www.bad.example/a", 10), ("https://BAD.example", 20), ("http://notbad.example", 15)]
    urls += [("http://ok.example/x/1", 7), ("http://ok.example/y", 7), (None, 7), ("http://bad.example", None)]
    lists = spark.createDataFrame(entries, "list string, pattern string, action string, changed_at int")
    captures = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "id int, url string, fetched_at int")
    found = {r.id: r.blocked_by for r in judge_captures(captures, lists).collect()}
    assert found == {0: [], 1: ["spam"], 2: [], 3: [], 4: ["adult"], 5: [], 6: [], 7: []}


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.integers(-3, 4, 8).astype(float) / 16 for i in range(700)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 700, 50):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)}
    assert {tuple(r) for r in top_matches(table.where("vec_id % 50 = 0"), table).collect()} == expected


def test_site_branches_are_removed_from_pages(spark):
    page = '<body><div class="teaser"><div>Visit our shop</div></div><div class="story"><p>Story number {0} of day {0}</p></div>'
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://i.example/", page.format(9))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 of day 3" and found[8] == "" and found[9] == "Visit our shop Story number 9 of day 9"


def test_copies_of_an_article_are_not_site_furniture(spark):
    marked = "<article><h1>T</h1><div class='story'><p>Text</p></div></article>"
    bare = "<h1>T</h1><div class='story'><p>Text</p></div><div class='latest'>News {}</div>"
    rows = [(i, f"http://a.example/{i}", marked) for i in range(5)] + [(i, "http://b.example/", bare.format(i)) for i in range(10, 15)]
    rows += [(i, f"http://c.example/{i}", bare.format(0)) for i in range(20, 50)] + [(50, "http://c.example/", bare.replace("Text", "Other").format(1))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[0], found[10], found[20], found[50]) == ("T Text", "T Text News 10", "T Text News 0", "T Other News 1")


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0] + " more"), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1])]
    rows += [(3, ""), (3, texts[2]), (None, texts[3]), (None, None), (4, None)]
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    key = lambda row: (row[0] or 0, (row[1] or "")[:2])
    assert sorted(map(key, kept)) == [(0, ""), (0, "b0"), (0, "d0"), (1, "a0"), (3, "c0"), (4, "")]


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    items = [(1, "Paris"), (2, "It is -- in Paris!"), (3, "Which élan took the eight men to Paris?"), (4, " ".join(f"w{i}" for i in range(20)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["She said it is in Paris now", "which élan took the eight men to paris", " ".join(f"w{i}" for i in range(5, 15)), "w1 w2 w3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in without_benchmarks(spark, docs, str(tmp_path)).collect()} == {0, 3}


def test_copies_do_not_crowd_the_training_sample(spark):
    rows = [("en", f"text {i}") for i in range(400)] + [("en", f"copy {i % 4}") for i in range(4000)] + [("de", "copy 1")] * 9
    sample = training_sample(spark.createDataFrame(rows, "lang string, text string"), 200)
    assert len(sample) == len(set(sample)) and ("de", "copy 1") in sample
    assert 150 < sum(lang == "en" for lang, _ in sample) < 250


def test_entries_of_a_large_domain_are_never_held_in_one_row(spark, monkeypatch):
    rows, stored = [], url_lists.stored
    monkeypatch.setattr(url_lists, "stored", lambda frame, name: rows.append(stored(frame, name)) or rows[-1])
    lists = spark.range(3000).selectExpr("'l' || id % 2 list", "'big.example/' || id || '/' pattern", "'add' action", "1 changed_at")
    captures = spark.createDataFrame([(f"http://{h}big.example/{i}/x", 2) for h in ("", "a.") for i in (7, 2998, 3001)], "url string, fetched_at int")
    found = {r.url: r.blocked_by for r in judge_captures(captures, lists).collect()}
    assert found == {f"http://{h}big.example/{i}/x": b for h in ("", "a.") for i, b in ((7, ["l1"]), (2998, ["l0"]), (3001, []))}
    assert max(frame.selectExpr("max(length(to_json(struct(*))))").first()[0] for frame in rows) < 1000


def test_mix_puts_sources_in_turn(spark):
    rows = [(i, "ab"[i % 2], f"{i} " * 8) for i in range(400)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_words=8).collect()
    first = [r.source for r in mixed[: len(mixed) // 2]]
    share = sum(r.source == "b" for r in mixed) / len(mixed)
    assert abs(first.count("b") / len(first) - share) < 0.1
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)


def test_stored_order_of_token_files(spark, tmp_path):
    """Documents that are not written by id keep their order."""
    docs = spark.createDataFrame([(5, "a b"), (3, "c"), (9, None)], "doc_id long, text string").coalesce(1)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, file, str(tmp_path / "tokens"), 2, by_id=False)
    found = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [5, 3, 9]


def test_top_matches_over_several_blocks(spark, monkeypatch):
    from regatta.llm import vector_search

    monkeypatch.setattr(vector_search, "CELL_VALUES", 64)
    draw = np.random.default_rng(8)
    vectors = draw.integers(-9, 9, (200, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    expected = set()
    for q in range(0, 200, 4):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:3]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    found = top_matches(table.where("vec_id % 4 = 0"), table, 3)
    assert {tuple(r) for r in found.collect()} == expected
    assert found.where("false").count() == top_matches(table.where("false"), table, 3).count() == 0

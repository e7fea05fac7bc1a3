"""Text operators against brute force, exact round trips and held-out rows.  All texts are made up."""

import json
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedworks.llm.chats import chat_messages
from feedworks.llm.decontaminate import contaminated_words
from feedworks.llm.jaccard import jaccard_groups
from feedworks.llm.languages import UNKNOWN, fit_languages, predict_languages
from feedworks.llm.licenses import license_notices
from feedworks.llm.neighbours import nearest_vectors
from feedworks.llm.pieces import decode_pieces, encode_pieces
from feedworks.llm.quality import fit_quality, text_statistics
from feedworks.llm.tokens import assign_tokens, section_tokens
from feedworks.llm.wrappers import page_text

ODD = [None, "", " \n", "!?", "a", "É x", "a b", "A b", "x " * 3000]


def _documents(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles string").repartition(3)


def _passages(n, rng):
    """Texts of a small vocabulary, some of them copies with a word or two changed."""
    texts = []
    for _ in range(n):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") * rng.randint(1, 4) for _ in range(rng.randint(1, 60))]
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(["new", "word", "here"])
        texts.append(" ".join(words))
    return texts


def test_near_copies_match_all_pairs(spark):
    texts = _passages(250, random.Random(1)) + ODD
    words = [re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in words]
    least = list(range(len(texts)))
    for _ in range(2):
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(_documents(spark, texts), 3, 90).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


def test_contamination_matches_all_windows(spark):
    rng = random.Random(2)
    texts = _passages(120, rng)
    items = [" ".join(rng.choice(texts).split()[:rng.choice([1, 3, 8, 12, 13, 20, 40])]) for _ in range(20)] + [None, "", "x x x x x x x x x x x x x x"]
    texts += ODD
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for k, item in enumerate(map(split, items)):
            n = min(13, len(item))
            for window in {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if item else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at:at + n]) == window:
                        hit.update(range(at, at + n))
                        found.add(str(k))
        want[i] = len(words), len(hit), sorted(found)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contaminated_words(_documents(spark, texts), bench).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want


def test_pieces_match_the_library_and_come_back(spark):
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    texts = _passages(50, random.Random(3)) + ODD + ["Hello  world, é🦙\n x", "   a  ", "日本語 мир", "def f(x):\n        return x+1"]
    encoded = encode_pieces(_documents(spark, texts), model)
    library = SentencePieceProcessor(model_proto=model)
    assert {r["doc_id"]: r["pieces"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert encoded.where("not restored").isEmpty()
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_neighbours_match_exact_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 16)).astype(np.float32)
    vectors[50:120] = vectors[50]  # one vector fills a large share of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 50 = 0"), k=5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for query in range(0, 300, 50):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query]
        assert len(set(got[query]) & set(order[:5])) >= 4
    assert set(got) == set(range(0, 300, 50))


def test_languages_and_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    endings = {"en": ["the", "ing", "tion"], "de": ["sch", "ung", "keit"], "fr": ["eau", "oux", "que"], "es": ["cion", "dor", "mente"]}
    texts = [(lang, " ".join(rng.choice(ends) + rng.choice(ends) for _ in range(20))) for lang, ends in endings.items() for _ in range(30)]
    labelled = spark.createDataFrame(texts[::2] + [(None, "x"), ("en", None)], "lang string, text string")
    model = fit_languages(labelled, per_language=15)
    docs = _documents(spark, [t for _, t in texts[1::2]] + ODD)
    got = {r["doc_id"]: r for r in predict_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(60)] == [lang for lang, _ in texts[1::2]]
    assert [got[60 + i]["lang_pred"] for i in range(4)] == [UNKNOWN] * 4 and all(0 <= r["score"] <= 1 for r in got.values())
    assert fit_languages(labelled.limit(0)) is None

    good = [" ".join(rng.sample(t.split() + ["extra", "words"], 12)) for _, t in texts]
    bad = [" ".join([rng.choice(t.split()) + "$$$"] * 12) for _, t in texts]
    measured = text_statistics(_documents(spark, good + bad + ODD))
    label = (F.col("doc_id") < len(good)).cast("int")
    rules = fit_quality(measured.where(f"doc_id < {2 * len(good)} and doc_id % 2 = 0").withColumn("label", label))
    scored = measured.where(f"doc_id < {2 * len(good)}").select(((rules.score() >= 0.5).cast("int") == label).alias("right"))
    assert scored.where("right").count() >= 0.95 * scored.count()
    assert measured.select(rules.score().alias("s")).where("s is null or s < 0 or s > 1").isEmpty()


def test_licences(spark):
    texts = ["words before. Released under the MIT License.", "Licensed under the Apache License, Version 2.0 and more", "a licence", *ODD]
    assert {(r["doc_id"], r["license"]) for r in license_notices(_documents(spark, texts)).collect()} == {(0, "MIT"), (1, "Apache-2.0")}


def test_line_tokens_add_up(spark):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    texts = ["one line\n\n\n  two lines é🦙\n", *ODD]
    rows = section_tokens(_documents(spark, texts), ranks).collect()
    for r in rows:
        assert sum(x["n_tokens"] for x in r["lines"]) == r["n_tokens"]
        assert sum(x["n_chars"] for x in r["lines"]) == len(texts[r["doc_id"]] or "")
    assert assign_tokens(np.array([2, 6, 8]), np.array([3, 8])).tolist() == [1, 2]
    assert assign_tokens(np.array([4]), np.array([2, 4])).tolist() == [1, 0]


def test_article_without_the_frame_around_it(spark):
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>{}'
            '<div class="ad">Buy</div><footer>&copy; site</footer></body></html>')
    bodies = ["<article><h1>A &amp; b</h1><p>one\n two<br><p>1 < 2</article>", "<article><p>x<p>y<p>z</p><section class='comments'><p>reply</p></section></article>", ""]
    rows = [(i, f"http://h/{i}", page.format(b)) for i, b in enumerate(bodies)] + [(3, None, None), (4, "http://h/4", "")]
    got = {r["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A & b\none two\n1 < 2", 1: "x\ny\nz", 2: "", 3: "", 4: ""}


def _page_texts(spark, pages):
    rows = [(i, f"http://h/{i}", html) for i, html in enumerate(pages)]
    got = page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_pages_of_two_templates_on_one_host(spark):
    pages = ["<body><article>one</article>", *[f"<body><div class=content>text {i}</div>" for i in range(8)]]
    assert _page_texts(spark, pages) == ["one", *[f"text {i}" for i in range(8)]]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hé"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "b", "f", '{"y": 2, "x": 1}', ["a"]), (1, 1, "a", "f", '{"x": "1"}', []), (1, 1, "c", "f", "{", ["d"]), (1, 1, "d", "g", "{}", ["c"])],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "b", "ok"), (1, "z", "lost")], "conv_id long, call_id string, content string")
    schema = {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    got = {(r["call_id"], r["part"]): r for r in chat_messages(turns, calls, results, schema).where("part > 0").collect()}
    assert got["b", 1]["message"] == '{"role":"assistant","tool_call":{"arguments":{"x":1,"y":2},"id":"b","name":"f"}}'
    assert (got["a", 1]["level"], got["b", 1]["level"], got["b", 2]["level"], got["c", 1]["level"]) == (0, 1, 1, None)
    assert got["b", 1]["fault"] is None and got["a", 1]["fault"] == "$.x: not of type integer"
    assert got["c", 1]["fault"] == "call on a cycle" and got["z", 2]["fault"] == "result without a call"
    assert json.loads(got["z", 2]["message"])["content"] == "lost"


@pytest.mark.parametrize("operator", [jaccard_groups, text_statistics, license_notices])
def test_empty_tables(spark, operator):
    assert operator(_documents(spark, ["x"]).limit(0)).collect() == []


def test_shingle_hashes_do_not_depend_on_the_batch():
    from feedworks.llm.bytestext import shingle_sets
    texts = _passages(20, random.Random(6)) + ODD
    whole = list(shingle_sets(pa.array(texts), 3))
    assert all((a == next(shingle_sets(pa.array([t]), 3))).all() for a, t in zip(whole, texts))


@pytest.mark.parametrize("operator", [jaccard_groups, text_statistics, fit_languages])
def test_long_texts_reach_python_in_small_batches(spark, operator):
    def measured(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "64m")
    try:
        docs = spark.range(0, 900, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 1000) AS text", "'en' AS lang")
        operator(docs)
        sizes = [r["size"] for r in docs.mapInArrow(measured, "size long").collect()]
        assert max(sizes) < 2_200_000 and sum(sizes) > 6_000_000
        spark.conf.set(limit, "1m")
        operator(docs)
        assert spark.conf.get(limit) == "1m"
    finally:
        spark.conf.set(limit, before)

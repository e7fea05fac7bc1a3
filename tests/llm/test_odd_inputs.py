"""Inputs that are rare but real: odd markup, long white space, repeated words, odd tool arguments.  All are made up."""

import json
import os
import random
import re

import pytest

from feedworks.llm.chats import chat_messages
from feedworks.llm.decontaminate import contaminated_words
from feedworks.llm.licenses import NOTICES, license_notices
from feedworks.llm.tokens import SPLIT_PATTERN, _encoding, section_tokens, token_ids
from feedworks.llm.wrappers import page_text

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def _texts(spark, pages, parts=1):
    rows = [(k, f"http://h/{k}", html) for k, html in enumerate(pages)]
    found = page_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article><h1>A</h1><p>b</article>',
    '<div class="content with-sidebar"><article><h1>A</h1><p>b</article></div><div class="sidebar">x</div>',
    "<html><head><title>x</title><meta charset=utf-8><body><article><h1>A</h1><p>b</article>",
    '<main class="comments"><div class="article-header"><h1>A</h1></div><p>b<span class="advert">Buy <span>now</span> this</span></p></main>',
    '<article><header><h1>A</h1></header><p>b</p><div class="comment-list">x</div><ins class="ad-slot">x</ins></article>',
    '<header>x</header><div class="site-footer">x</div><div class="social-history"><h1>A</h1><p>b</div><div role="search">x</div>',
])
def test_articles_in_odd_markup(spark, page):
    assert _texts(spark, [page]) == ["A\nb"]


def test_frame_is_what_different_pages_share(spark):
    same = "word " * 60  # longer than any sample of a text
    pages = [f"<div><p>{same}{k}</p></div><section>Read more</section>" for k in range(6)]
    assert _texts(spark, pages) == [f"{same}{k}" for k in range(6)]
    assert _texts(spark, ["<div><p>one article</p></div>"] * 6) == ["one article"] * 6
    pages = [f"<article><h1>Title {k}</h1><div class=tools>Print this</div></article>" for k in range(6)]
    assert _texts(spark, pages) == [f"Title {k}" for k in range(6)]


def test_page_order_does_not_matter(spark):
    rng = random.Random(8)
    blocks = ["<p>{}</p>", "<div class=a>{}</div>", "<div class=b><p>{}</div>", "<section>Read more</section>", "<h2>{}</h2>"]
    pages = ["<body>" + "".join(b.format(f"{k} {i}") for i, b in enumerate(rng.sample(blocks, 4))) for k in range(30)]
    order = rng.sample(range(30), 30)
    shuffled = _texts(spark, [pages[k] for k in order])
    assert [text for _, text in sorted(zip(order, shuffled))] == _texts(spark, pages)


def test_long_white_space_keeps_its_ids(spark):
    ranks = open(RANKS, "rb").read()
    encoding, spaces, _ = _encoding(ranks, SPLIT_PATTERN)
    for text in ("a" + " " * 30_000 + "b", "\n" * 20_001, "x \n" + " \n" * 9_000 + "1 y" + "\t" * 12_000 + "!", "a b"):
        assert token_ids(text, encoding, spaces) == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b")], "doc_id long, text string")
    assert section_tokens(docs, ranks).first()["n_tokens"] == 1_500_001


def test_odd_tool_arguments(spark):
    texts = {"list": '{"x": null}', "half": '{"x": "\\ud800"}', "deep": '{"x": ' + "[" * 200_000 + "]" * 200_000 + "}", "nan": '{"x": NaN}', "huge": '{"x": 1e999}', "bad": '{"x": 1}'}
    turns = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([(1, 0, k, "f", v, []) for k, v in texts.items()], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, "ok") for k in texts], "conv_id long, call_id string, content string")
    schemas = {"f": {"properties": {"x": {"type": ["string", "null"]}}}}
    found = {r["call_id"]: r for r in chat_messages(turns, calls, results, schemas).where("part = 1").collect()}
    assert {k: r["fault"] for k, r in found.items()} == {
        "list": None, "half": None, "deep": "arguments are nested too deeply", "nan": "arguments are not JSON", "huge": "arguments are not JSON",
        "bad": "$.x: not of type string or null"}
    strict = {k: json.loads(r["message"], parse_constant=pytest.fail) for k, r in found.items()}
    assert strict["half"]["tool_call"]["arguments"] == {"x": "\ud800"} and strict["nan"]["tool_call"]["arguments"] == '{"x": NaN}'


def test_repeated_words_and_phrases_against_every_window(spark):
    rng = random.Random(9)
    items = {"one": ["x"] * 400, "two": ["a", "b"] * 60 + ["end"] + ["x"] * 9, "three": rng.choices("pqrst", k=60)}
    docs = [["x"] * 4000, ["y"] * 5 + ["x"] * 12 + ["y"], ["a", "b"] * 30 + ["end", "x", "x", "x"], ["b"] + ["a", "b"] * 6, items["two"][100:] + items["three"][5:30], ["x"] * 10 + ["end"]]
    docs += [rng.choice(list(items.values()))[k:k + 20] + rng.choices("abx", k=20) for k in range(30)]
    found = contaminated_words(spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string"),
                               spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string"))
    for row in found.collect():
        words = docs[row["doc_id"]]
        hit, names = set(), set()
        for name, item in items.items():
            own = {tuple(item[i:i + 13]) for i in range(len(item) - 12)}
            for i in range(len(words) - 12):
                if tuple(words[i:i + 13]) in own:
                    hit.update(range(i, i + 13))
                    names.add(name)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))


def test_each_license_gets_its_own_name(spark):
    """Every notice between made-up words, whole and with a word changed, against the exact share of its shingles."""
    rng = random.Random(10)
    words = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    shingles = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}

    def contained(notice, text):
        n = min(5, len(words(notice)))
        return len(shingles(words(notice), n) & shingles(words(text), n)) / len(shingles(words(notice), n))

    rows = []
    for name, text in NOTICES:
        changed = words(text)
        if len(changed) > 40:
            changed[len(changed) // 3] = "changed"
        rows += [(name, " ".join(rng.choices("klmno", k=n) + w + rng.choices("klmno", k=300))) for n, w in ((0, words(text)), (150, changed))]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string").repartition(4)
    found = {k: {} for k in range(len(rows))}
    for r in license_notices(docs).collect():
        found[r["doc_id"]][r["license"]] = r["contained"]
    for k, (name, text) in enumerate(rows):
        assert list(found[k]) == [name], (name, found[k])
        assert found[k][name] == pytest.approx(max(contained(t, text) for n, t in NOTICES if n == name))

"""HTML extraction: pages rendered from known rows give those rows back; loose markup holds up."""

import html as htmlmod

import pyarrow as pa
import pytest
from feedworks.operators.crawl import reachable_urls

QUOTES = [("Dr. Ada Lovelace", "“Numbers & dreams”"), ("Yael", "“שלום world”"), ("J. R. Tolk", "“Short”")]
LISTINGS = [("2009' Quenda Ирбис", "₪32,500", {"engine": "50 cc,  Petrol ", "mileage": "113000 km ", "color": "Red "}),
            ("1987' Drumov", "₪24,000", {"engine": " Electric ", "gears": " Manual  "})]


def render_quotes(rows, broken=False):
    blocks = []
    for author, text in rows:
        blocks.append(f'<div class="quote extra"><span class="text">{htmlmod.escape(text)}</span>'
                      f'<span>by <small class="author">{htmlmod.escape(author)}</small></span>'
                      + ("" if broken else "</div>"))
    script = "<script>var t = '<div class=\"quote\"><span class=\"text\">fake</span></div>';</script>"
    return f"<html><head>{script}</head><body>{''.join(blocks)}<ul><li class='next'><a href='../2/'>next</a></li></ul></body></html>"


def render_listings(rows):
    items = []
    for model, price, opts in rows:
        spans = "".join(f'<span class="{k}">{v}</span>' for k, v in opts.items())
        items.append(f'<li class="mdl-list__item mdl-list__item--three-line"><div><a href="/i"><strong>{model}</strong></a>'
                     f'<p class="opts">{spans}<span class="engine extra">x</span></p></div><a href="/c"><p>{price}</p></a></li>')
    return f"<ul>{''.join(items)}</ul><div class='mdl-cell mdl-cell--2-col'><span class='price'>₪1</span><span class='name'>2015' Mirolt Rx</span></div><div class='next'><a href='https://bikes.test/p/3/'>n</a></div>"


def test_reach_ends_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")], "url string, target string")
    seeds = spark.createDataFrame([("a",), ("d",)], "url string")
    got = {r["url"]: r["hops"] for r in reachable_urls(seeds, edges).collect()}
    assert got == {"a": 0, "d": 0, "b": 1, "c": 2}
    capped = {r["url"] for r in reachable_urls(seeds, edges, max_hops=1).collect()}
    assert capped == {"a", "d", "b"}


def test_doubled_jumps_give_least_hops(spark):
    # a chain with a loop back, a shortcut and a side branch, so levels are reached by paths
    # of several lengths
    pairs = [(f"p{i}", f"p{i + 1}") for i in range(12)] + [("p12", "p0"), ("p2", "p7"), ("p5", "q"), ("q", "p11")]
    edges = spark.createDataFrame(pairs, "url string, target string")
    seeds = spark.createDataFrame([("p0",)], "url string")
    got = {r["url"]: r["hops"] for r in reachable_urls(seeds, edges).collect()}
    want = {"p0": 0, "p1": 1, "p2": 2, "p3": 3, "p7": 3, "p4": 4, "p8": 4, "p5": 5, "p9": 5,
            "p6": 6, "q": 6, "p10": 6, "p11": 7, "p12": 8}
    assert got == want
    for most in range(6):
        capped = {r["url"]: r["hops"] for r in reachable_urls(seeds, edges, max_hops=most).collect()}
        assert capped == {u: h for u, h in want.items() if h <= most}

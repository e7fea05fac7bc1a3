"""Document-store jobs checked against plain-Python versions over the same change log."""

import json
import re

import pytest

from feedworks.plans import catalog


def _current(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/catalog_docs.parquet").collect()
    best = {}
    for r in rows:
        key = (r["collection"], r["doc_id"])
        if key not in best or (r["version"], r["change_id"]) > (best[key]["version"], best[key]["change_id"]):
            best[key] = r
    return best


def _leaves(value, path=""):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from _leaves(v, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            yield from _leaves(v, f"{path}[{i}]")
    else:
        yield path, value


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_leaf_paths_match_python(spark, data_root, tables):
    sf001 = f"{data_root}/{tables}"
    want = set()
    for key, r in _current(spark, sf001).items():
        for path, value in _leaves(json.loads(r["source"])):
            want.add((*key, path, json.dumps(value)))
    got = {(r["collection"], r["doc_id"], r["path"], json.dumps(json.loads(r["value"])))
           for r in catalog.catalog_leaf_paths(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_term_search_matches_python(spark, data_root, tables):
    sf001 = f"{data_root}/{tables}"
    terms = ["waterproof", "café"]
    want = {}
    for key, r in _current(spark, sf001).items():
        body = json.loads(r["source"])
        tokens = set()
        for _, value in _leaves(body):
            if isinstance(value, str):
                tokens.update(t for t in re.split(r"[\W_]+", value.lower()) if t)
        hit = sorted({t for t in terms if t in tokens})
        if hit:
            want[key] = hit
    got = {(r["collection"], r["doc_id"]): list(r["matched"]) for r in catalog.catalog_term_search(spark, sf001).collect()}
    assert got == want


def test_upsert_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = {tuple(r) for r in catalog.catalog_upsert(spark, sf001, store_root=root).collect()}
    again = {tuple(r) for r in catalog.catalog_upsert(spark, sf001, store_root=root).collect()}
    assert first == again
    assert len(first) == len(_current(spark, sf001))


def test_version_gaps_on_invented_log(spark, tmp_path):
    import datetime as dt

    when = dt.datetime(2021, 1, 1)
    rows = [  # made-up change log: d1 skips version 2, d2 repeats version 2 with another body
        (1, "products", "d1", 1, when, '{"name": "a"}'), (2, "products", "d1", 3, when, '{"name": "b"}'),
        (3, "products", "d2", 1, when, '{"name": "c"}'), (4, "products", "d2", 2, when, '{"name": "d"}'),
        (5, "products", "d2", 2, when, '{"name": "e"}'), (6, "products", "d3", 1, when, '{"name": "f"}'),
        (7, "products", "d3", 1, when, '{"name": "f"}'), (8, "schools", "d1", 1, when, '{"name": "g"}')]
    schema = "change_id bigint, collection string, doc_id string, version bigint, written_at timestamp, source string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "catalog_docs.parquet"))
    got = {(r["collection"], r["doc_id"]): (r["n_versions"], r["max_version"], r["n_missing"], list(r["conflicting_versions"]))
           for r in catalog.catalog_version_gaps(spark, str(tmp_path)).collect()}
    assert got == {("products", "d1"): (2, 3, 1, []), ("products", "d2"): (2, 2, 0, [2])}
